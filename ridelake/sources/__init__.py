"""Readers: Parquet folders and globs, CSV files, catalog tables and binary files."""
