"""A ride-hail trip warehouse on Spark: ingestion, star schema, data quality checks, reports, models and streaming."""

__version__ = "0.2.0"
