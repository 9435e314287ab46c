"""Readers and writers: Parquet tables, CSV exports and saved models."""
