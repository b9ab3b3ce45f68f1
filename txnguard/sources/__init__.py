"""Scans and sinks: parquet, CSV, JSON, JDBC and the stored result tables."""
