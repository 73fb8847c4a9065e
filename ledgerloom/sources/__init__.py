"""Readers and writers: Parquet tables, positional text files, binary records."""
