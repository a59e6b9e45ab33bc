"""Data quality tests and audits for the raw, staged and aggregated data."""
