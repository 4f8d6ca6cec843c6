"""An incremental daily revenue summary that handles late, duplicate and corrected files without rescanning old trips.

A small intermediate table stores partial aggregates per file and date. A new delivery overwrites
its file's aggregates, and the summary is recomputed from that table for the affected dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.sources.scratch import materialize_with_metrics
from hailhouse.sources.table import TableSpec
from hailhouse.warehouse.measures import derive_fact_trips, exact_sum_expr
from hailhouse.warehouse.store import Warehouse
from hailhouse.warehouse.tables import partition_by_month

# Maps each monetary total in the summary to the trip column it sums.
_TOTAL_SOURCE_COLUMNS = {
    "total_base_fare": "base_passenger_fare",
    "total_tips": "tips",
    "total_driver_pay": "driver_pay",
    "total_revenue": "total_fare",
}
_METRIC_SCHEMA = {
    "total_trips": "bigint",
    **dict.fromkeys(_TOTAL_SOURCE_COLUMNS, "decimal(20,2)"),
}

DAILY_SUMMARY = TableSpec(
    "analytics",
    "daily_summary",
    {"full_date": "date", **_METRIC_SCHEMA},
    key=("full_date",),
    partitioning=partition_by_month("full_date"),
    sort_by=("full_date",),
)

# ``dataset`` is null for the monthly file. ``revision`` identifies rows not yet applied to the summary.
DAILY_SUMMARY_BY_FILE = TableSpec(
    "analytics",
    "daily_summary_by_file",
    {
        "dataset": "string",
        "delivery_id": "bigint",
        "revision": "bigint",
        "full_date": "date",
        **_METRIC_SCHEMA,
    },
)


def compute_daily_totals(fact_df: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate ``derive_fact_trips`` output into trip counts and exact monetary totals by ``full_date`` and ``group_keys``."""
    return fact_df.groupBy(
        *group_keys, F.expr("CAST(pickup_datetime AS DATE) AS full_date")
    ).agg(
        F.count("*").alias("total_trips"),
        *(
            F.expr(exact_sum_expr(source_column)).alias(name)
            for name, source_column in _TOTAL_SOURCE_COLUMNS.items()
        ),
    )


def apply_monthly_file(
    warehouse: Warehouse, trips: DataFrame, dim_zone: DataFrame
) -> None:
    """Let the summary cover the monthly file, in place of an earlier version of it."""
    totals_df = compute_daily_totals(derive_fact_trips(trips, dim_zone)).selectExpr(
        "*", "CAST(NULL AS STRING) AS dataset"
    )
    existing_df = warehouse[DAILY_SUMMARY_BY_FILE].read()
    _update_contributions(
        warehouse,
        existing_df.where("dataset IS NOT NULL"),
        existing_df.where("dataset IS NULL"),
        totals_df,
    )
    _refresh_changed_days(warehouse)


def apply_deliveries(
    warehouse: Warehouse, deliveries_df: DataFrame, dim_zone: DataFrame
) -> None:
    """Apply each dataset's latest delivery to the summary, skipping already applied and older deliveries."""
    existing_df = warehouse[DAILY_SUMMARY_BY_FILE].read()
    applied_df = existing_df.groupBy("dataset").agg(
        F.max("delivery_id").alias("applied_id")
    )
    latest_df = deliveries_df.groupBy("dataset").agg(
        F.max("delivery_id").alias("delivery_id"),
        F.expr("CAST(max(delivered_at) AS DATE) AS full_date"),
    )
    unapplied_df = latest_df.join(applied_df, "dataset", "left").where(
        "applied_id IS NULL OR delivery_id > applied_id"
    )
    pending_df, metrics = materialize_with_metrics(
        unapplied_df.drop("applied_id"), lowest="min(delivery_id)"
    )
    if metrics["lowest"] is not None:
        recent_df = deliveries_df.where(F.col("delivery_id") >= metrics["lowest"])
        trips = recent_df.join(pending_df, ["dataset", "delivery_id"], "left_semi")
        totals_df = compute_daily_totals(
            derive_fact_trips(trips, dim_zone), "dataset", "delivery_id"
        )
        # Add the pending rows as placeholders without totals, so a delivery with no trips is still marked as applied.
        _update_contributions(
            warehouse,
            existing_df.join(pending_df, "dataset", "left_anti"),
            existing_df.join(pending_df, "dataset", "left_semi"),
            totals_df.unionByName(pending_df, allowMissingColumns=True),
        )
    _refresh_changed_days(warehouse)


def _update_contributions(
    warehouse: Warehouse,
    unchanged_df: DataFrame,
    superseded_df: DataFrame,
    new_totals_df: DataFrame,
) -> None:
    """Write new per-file aggregates. Dates no longer in a file are kept with zero totals to mark them as changed."""
    table = warehouse[DAILY_SUMMARY_BY_FILE]
    updated_df = (
        superseded_df.select("dataset", "delivery_id", "full_date")
        .unionByName(new_totals_df, allowMissingColumns=True)
        .groupBy("dataset", "full_date")
        .agg(F.max("delivery_id").alias("delivery_id"), *_metric_sum_exprs())
        .withColumn("revision", F.lit(table.version().number + 1))
    )
    table.replace(unchanged_df.unionByName(updated_df))


def _refresh_changed_days(warehouse: Warehouse) -> None:
    summary_table = warehouse[DAILY_SUMMARY]
    contributions_table = warehouse[DAILY_SUMMARY_BY_FILE]
    applied_revision = summary_table.notes().get("revision", 0)
    latest_revision = contributions_table.version().number
    if applied_revision == latest_revision:
        return
    contributions_df = contributions_table.read()
    affected_df = contributions_df.join(
        contributions_df.where(contributions_df.revision > applied_revision).select(
            "full_date"
        ),
        "full_date",
        "left_semi",
    )
    summary_table.upsert(
        affected_df.groupBy("full_date").agg(*_metric_sum_exprs()),
        "total_trips > 0",
        {"revision": latest_revision},
    )


def _metric_sum_exprs() -> list:
    return [
        F.expr(f"CAST(coalesce(sum({name}), 0) AS {data_type}) AS {name}")
        for name, data_type in _METRIC_SCHEMA.items()
    ]
