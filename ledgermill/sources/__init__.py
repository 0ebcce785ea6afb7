"""Declared schemas, readers and the Parquet tables that the jobs write."""
