"""Run each streaming job over all available input files, writing to a temporary warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hailhouse.schemas import DELIVERED_TRIP
from hailhouse.sources import inputs
from hailhouse.sources.table import TableSpec
from hailhouse.streaming import ingest, spells, totals
from hailhouse.streaming.batches import run_available_now
from hailhouse.warehouse import Warehouse
from hailhouse.warehouse.adhoc import zones
from hailhouse.warehouse.tables import TRIP_RAW


def stream_ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries into staging and return the staged trips."""
    return _run_streaming_job(
        ingest.stage_trips, TRIP_RAW, inputs.read_delivery_stream(spark, data_dir)
    ).select(*DELIVERED_TRIP)


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries and return the deduplicated trips."""
    return _run_streaming_job(
        ingest.distinct_trips,
        ingest.TRIP_DISTINCT,
        inputs.read_delivery_stream(spark, data_dir),
    )


def stream_hourly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streamed trips that arrived before and after each hourly pickup window closed."""
    return _run_streaming_job(
        totals.hourly_close,
        totals.LIVE_HOURS,
        inputs.read_delivery_stream(spark, data_dir),
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the streamed trips into daily trip and revenue totals."""
    trips_df = inputs.read_trip_stream(spark, data_dir)
    return _run_streaming_job(
        totals.daily_revenue, totals.LIVE_REVENUE, trips_df, zones(spark, data_dir)
    )


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streamed pickups per zone and 15-minute window."""
    return _run_streaming_job(
        totals.zone_demand, totals.LIVE_DEMAND, inputs.read_trip_stream(spark, data_dir)
    )


def stream_sliding_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wait times per borough over a one-hour window that slides every 15 minutes."""
    trips_df = inputs.read_trip_stream(spark, data_dir)
    return _run_streaming_job(
        totals.sliding_waits, totals.LIVE_WAITS, trips_df, zones(spark, data_dir)
    ).drop("total_wait_seconds")


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each zone's pickups using a ten-minute inactivity gap."""
    return _run_streaming_job(
        spells.busy_spells, spells.BUSY_SPELLS, inputs.read_trip_stream(spark, data_dir)
    )


def _run_streaming_job(
    job: Callable[..., DataStreamWriter],
    output: TableSpec,
    stream_df: DataFrame,
    *lookups: DataFrame
) -> DataFrame:
    warehouse = Warehouse.temporary(stream_df.sparkSession)
    run_available_now(job(warehouse, stream_df, *lookups))
    return warehouse[output].read()
