"""Data quality checks and repairs for the raw, clean, fact and summary layers."""
