"""Business reports: finance, sales, artists, content and marketing."""
