"""Readers and writers: stored Parquet tables and tab-separated text files."""
