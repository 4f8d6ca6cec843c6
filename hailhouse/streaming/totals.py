"""Streaming aggregations per day or time window. Late-arriving trips update their event-time window."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hailhouse.functions.clock import hour_start, period_start
from hailhouse.functions.values import is_flag_set
from hailhouse.schemas import DELIVERED_TRIP, Schema
from hailhouse.sources.table import TableSpec
from hailhouse.streaming.batches import MicroBatch, upsert_totals, for_each_batch
from hailhouse.warehouse import Warehouse
from hailhouse.warehouse.measures import (
    derive_fact_trips,
    exact_sum_expr,
    with_valid_wait,
)
from hailhouse.warehouse.tables import partition_by_day, partition_by_month

QUARTER_HOUR = timedelta(minutes=15)

# How long an hourly window keeps accepting trips after it ends.
ALLOWED_LATENESS = timedelta(hours=48)


def _aggregate_table_spec(name: str, keys: Schema, metrics: Schema) -> TableSpec:
    """Build an aggregate table spec, partitioned by month if the first key is a date and by day otherwise."""
    key = tuple(keys)
    partitioning = (
        partition_by_month(key[0])
        if keys[key[0]] == "date"
        else partition_by_day(key[0])
    )
    return TableSpec(
        "analytics",
        name,
        {**keys, **metrics},
        key,
        partitioning=partitioning,
        sort_by=key,
    )


_REVENUE_SOURCE_COLUMNS = {
    "total_base_fare": "base_passenger_fare",
    "total_tips": "tips",
    "total_revenue": "total_fare",
}

LIVE_REVENUE = _aggregate_table_spec(
    "live_daily_revenue",
    {"full_date": "date"},
    {
        "total_trips": "bigint",
        **dict.fromkeys(_REVENUE_SOURCE_COLUMNS, "decimal(20,2)"),
    },
)
LIVE_DEMAND = _aggregate_table_spec(
    "live_zone_demand",
    {"window_start": "timestamp_ntz", "location_id": "bigint"},
    {"trips": "bigint", "shared_requests": "bigint"},
)
LIVE_WAITS = _aggregate_table_spec(
    "live_borough_waits",
    {"window_start": "timestamp_ntz", "borough": "string"},
    {
        "trips": "bigint",
        "avg_wait_seconds": "double",
        "max_wait_seconds": "double",
        "total_wait_seconds": "double",
    },
)
LIVE_HOURS = _aggregate_table_spec(
    "live_hourly_trips",
    {"hour_start": "timestamp_ntz"},
    {
        "on_time_trips": "bigint",
        "late_trips": "bigint",
        "last_delivered_at": "timestamp_ntz",
    },
)
LATE_TRIPS = TableSpec("staging", "late_trips", DELIVERED_TRIP, appendable=True)


def daily_revenue(
    warehouse: Warehouse, trips: DataFrame, dim_zone: DataFrame
) -> DataStreamWriter:
    """Maintain fact trip counts and exact revenue totals per pickup date."""

    def write_batch(batch: MicroBatch) -> None:
        revenue_aggs = (
            F.expr(exact_sum_expr(amount)).alias(name)
            for name, amount in _REVENUE_SOURCE_COLUMNS.items()
        )
        daily_totals = batch.rows.groupBy("full_date").agg(
            F.count("*").alias("total_trips"), *revenue_aggs
        )
        upsert_totals(
            warehouse[LIVE_REVENUE],
            batch,
            daily_totals,
            *_sum_exprs("total_trips", *_REVENUE_SOURCE_COLUMNS),
        )

    facts = derive_fact_trips(trips, dim_zone).selectExpr(
        "CAST(pickup_datetime AS DATE) AS full_date",
        *(f"{amount}_cents" for amount in _REVENUE_SOURCE_COLUMNS.values()),
    )
    return for_each_batch(facts, warehouse, "daily_revenue", write_batch)


def zone_demand(warehouse: Warehouse, trips: DataFrame) -> DataStreamWriter:
    """Maintain pickup and shared-ride request counts per location in 15-minute tumbling windows."""

    def write_batch(batch: MicroBatch) -> None:
        window_counts = batch.rows.groupBy(*LIVE_DEMAND.key).agg(
            F.count("*").alias("trips"), F.count_if("shared").alias("shared_requests")
        )
        upsert_totals(
            warehouse[LIVE_DEMAND],
            batch,
            window_counts,
            *_sum_exprs("trips", "shared_requests"),
        )

    pickups = trips.where("pulocationid IS NOT NULL").selectExpr(
        f"{period_start('pickup_datetime', QUARTER_HOUR)} AS window_start",
        "pulocationid AS location_id",
        f"{is_flag_set('shared_request_flag')} AS shared",
    )
    return for_each_batch(pickups, warehouse, "zone_demand", write_batch)


def sliding_waits(
    warehouse: Warehouse, trips: DataFrame, dim_zone: DataFrame
) -> DataStreamWriter:
    """Maintain wait time statistics per borough in one-hour windows that slide every 15 minutes.

    Trips are pre-aggregated per quarter hour, so only the aggregates are expanded into four windows.
    """
    merge_exprs = (
        *_sum_exprs("trips", "total_wait_seconds"),
        "max(max_wait_seconds) AS max_wait_seconds",
        "sum(total_wait_seconds) / sum(trips) AS avg_wait_seconds",
    )

    def write_batch(batch: MicroBatch) -> None:
        quarter_hour_stats = batch.rows.groupBy("quarter", "borough").agg(
            F.count("*").alias("trips"),
            F.sum("wait_seconds").alias("total_wait_seconds"),
            F.max("wait_seconds").alias("max_wait_seconds"),
        )
        window_stats = quarter_hour_stats.withColumn(
            "window_start", F.window("quarter", "1 hour", "15 minutes").start
        )
        upsert_totals(
            warehouse[LIVE_WAITS], batch, window_stats.drop("quarter"), *merge_exprs
        )

    waits = with_valid_wait(
        trips.join(dim_zone, F.expr("pulocationid = location_id"))
    ).selectExpr(
        f"{period_start('pickup_datetime', QUARTER_HOUR)} AS quarter",
        "borough",
        "wait_seconds",
    )
    return for_each_batch(waits, warehouse, "sliding_waits", write_batch)


def hourly_close(warehouse: Warehouse, delivered: DataFrame) -> DataStreamWriter:
    """Count trips per pickup hour, and append those delivered after their window closed to ``LATE_TRIPS``.

    Lateness is based on each row's own delivery time, so replays and processing order don't affect it.
    """
    late_trips = warehouse[LATE_TRIPS]

    def append_late_trips(batch: MicroBatch) -> None:
        if batch.is_new_to(late_trips):
            late_trips.append(batch.rows.where("late"), batch.notes)

    def upsert_hourly_counts(batch: MicroBatch) -> None:
        hourly_counts = batch.rows.groupBy("hour_start").agg(
            F.count_if(~F.col("late")).alias("on_time_trips"),
            F.count_if("late").alias("late_trips"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
        merge_exprs = (
            *_sum_exprs("on_time_trips", "late_trips"),
            "max(last_delivered_at) AS last_delivered_at",
        )
        upsert_totals(warehouse[LIVE_HOURS], batch, hourly_counts, *merge_exprs)

    def write_batch(batch: MicroBatch) -> None:
        warehouse.run_together(
            lambda: append_late_trips(batch), lambda: upsert_hourly_counts(batch)
        )

    trips = delivered.selectExpr("*", f"{hour_start('pickup_datetime')} AS hour_start")
    is_late = F.col("delivered_at") >= F.col("hour_start") + F.lit(
        timedelta(hours=1) + ALLOWED_LATENESS
    )
    return for_each_batch(
        trips.withColumn("late", is_late), warehouse, "hourly_close", write_batch
    )


def _sum_exprs(*columns: str) -> list[str]:
    return [f"sum({name}) AS {name}" for name in columns]
