"""Data quality: dataset contracts, quality gates that enforce them, and non-blocking monitors."""
