"""Readers and writers for Parquet, text, batch-appended tables and scratch storage."""
