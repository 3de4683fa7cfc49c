"""Readers and writers for Parquet, CSV, SQLite, JSON reports and the run log."""
