"""Transaction ingestion and data quality: validation, corrections and reconciliation."""
