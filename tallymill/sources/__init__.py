"""Readers and writers for text, CSV, Parquet tables, stored results and streams."""
