"""Batch jobs that ingest hourly archives, load the fact table, refresh summaries and run SQL."""
