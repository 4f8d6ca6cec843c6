"""Data quality: input validation, rejected records and run reconciliation."""
