"""Readers and writers for sales CSV, JSON responses, HTML pages and Parquet tables."""
