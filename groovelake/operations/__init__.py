"""Data lake operations: freshness, health, provider logins, logs and retention."""
