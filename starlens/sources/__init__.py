"""Readers for Parquet tables, delimited text and databases, and restart-safe table writers."""
