"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``.

Tables are read with explicit schemas, so opening one triggers no Spark job. Jobs that ingest
external files into the warehouse use ``parquet.read_validated`` instead.
"""

from pyspark.sql import DataFrame, SparkSession

from hailhouse import schemas
from hailhouse.sources.parquet import read_with_schema, read_stream_with_schema

TRIPS = "trip_records"
DELIVERIES = "trip_deliveries"
ARCHIVE = "trip_archive"
ZONE_LIST = "zone_lookup"
ZONE_FILE_LINES = "zone_file_lines"
RUN_LOG = "etl_run_log"


def path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current monthly trip file."""
    return read_with_schema(spark, path(data_dir, TRIPS), schemas.TRIP)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an archived monthly trip file with the legacy schema."""
    return read_with_schema(spark, path(data_dir, ARCHIVE), schemas.LEGACY_TRIP)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips delivered after the monthly file, with their delivery metadata."""
    return read_with_schema(spark, path(data_dir, DELIVERIES), schemas.DELIVERED_TRIP)


def read_zone_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current zone list, one row per zone."""
    return read_with_schema(spark, path(data_dir, ZONE_LIST), schemas.ZONE_LIST)


def zone_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a newer version of the zone list as numbered raw CSV lines."""
    return read_with_schema(spark, path(data_dir, ZONE_FILE_LINES), schemas.TEXT_LINES)


def read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of previous ingest runs."""
    return read_with_schema(spark, path(data_dir, RUN_LOG), schemas.RUN_LOG)


def read_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream_with_schema(spark, path(data_dir, TRIPS), schemas.TRIP)


def read_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream_with_schema(
        spark, path(data_dir, DELIVERIES), schemas.DELIVERED_TRIP
    )
