"""Readers and writers for Parquet and CSV tables, archives, reports and fitted artifacts."""
