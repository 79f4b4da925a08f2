"""Readers and writers for Parquet tables, delimited files and incrementally merged tables."""
