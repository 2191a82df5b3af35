"""Readers that load landed data (Parquet, zipped CSV, JSON messages) as raw rows."""
