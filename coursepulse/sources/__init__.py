"""Readers: Parquet tables, message topics, line streams and SQL tables."""
