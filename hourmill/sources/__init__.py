"""Data sources and sinks: archive files, Parquet tables and relational databases."""
