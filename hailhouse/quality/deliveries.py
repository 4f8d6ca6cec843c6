"""Checks on delivered files: changes between redeliveries, late-arriving trips and duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailhouse.functions.values import fingerprint, not_null, nan_to_null
from hailhouse.schemas import DELIVERED_TRIP, TRIP, TRIP_NATURAL_KEY
from hailhouse.sources.scratch import materialize
from hailhouse.warehouse.rules import RAW_LOCATION_COLUMNS

# A HyperLogLog sketch of 2 ** 15 registers takes 32 KiB and has a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15

_DELIVERY_KEY = ["dataset", "delivery_id"]


def diff_redeliveries(delivered_df: DataFrame) -> DataFrame:
    """Count unchanged, added and removed rows in each redelivered file, including duplicates.

    Files delivered only once are filtered out before any wide rows are shuffled.
    """
    window = Window.partitionBy("dataset").orderBy("delivery_id")
    pairs_df = (
        delivered_df.select(*_DELIVERY_KEY)
        .distinct()
        .select(
            "dataset",
            F.col("delivery_id").alias("new_id"),
            F.lag("delivery_id").over(window).alias("old_id"),
        )
        .where("old_id IS NOT NULL")
    )
    # Each delivery appears in at most two pairs: once as new_id and once as old_id.
    pair_lookup_df = materialize(
        pairs_df.selectExpr("*", "explode(array(old_id, new_id)) AS delivery_id")
    )
    row_counts_df = (
        delivered_df.selectExpr(*nan_to_null(DELIVERED_TRIP))
        .join(pair_lookup_df, _DELIVERY_KEY)
        .groupBy("dataset", "new_id", "old_id", *TRIP)
        .agg(
            F.expr("count_if(delivery_id = old_id) AS old"),
            F.expr("count_if(delivery_id = new_id) AS new"),
        )
    )
    return (
        row_counts_df.groupBy(
            "dataset",
            F.col("new_id").alias("delivery_id"),
            F.col("old_id").alias("previous_delivery_id"),
        )
        .agg(
            F.expr("sum(least(old, new)) AS unchanged_rows"),
            F.expr("sum(greatest(new - old, 0)) AS added_rows"),
            F.expr("sum(greatest(old - new, 0)) AS removed_rows"),
        )
        .selectExpr("*", "added_rows + removed_rows = 0 AS identical")
    )


def summarize_late_arrivals(delivered_df: DataFrame) -> DataFrame:
    """Count each delivery's trips and affected pickup dates, bucketed by days from pickup to delivery."""
    daily_counts_df = delivered_df.groupBy(
        "delivery_id",
        F.col("delivered_at").cast("date").alias("landing_date"),
        F.col("pickup_datetime").cast("date").alias("pickup_date"),
    ).count()
    lag_days = F.datediff("landing_date", "pickup_date")
    lateness = (
        F.when(lag_days.isNull(), "unknown")
        .when(lag_days < 0, "future")
        .when(lag_days <= 1, "on_time")
        .when(lag_days <= 7, "within_week")
        .otherwise("older")
    )
    return daily_counts_df.groupBy("delivery_id", lateness.alias("lateness")).agg(
        F.sum("count").alias("trips"),
        F.count_distinct("pickup_date").alias("pickup_dates"),
        F.max(lag_days).alias("max_lag_days"),
    )


def estimate_distinct_counts(delivered_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trips and routes per dataset, plus a grand total with a null dataset.

    The input is scanned once: the grand total is computed by merging the per-dataset sketches.
    """
    route_hash = f"if({not_null(*RAW_LOCATION_COLUMNS)}, xxhash64({', '.join(RAW_LOCATION_COLUMNS)}), NULL)"
    sketches_df = delivered_df.groupBy("dataset").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.expr(fingerprint(TRIP_NATURAL_KEY)), _HLL_LG_CONFIG_K).alias(
            "trips"
        ),
        F.hll_sketch_agg(F.expr(route_hash), _HLL_LG_CONFIG_K).alias("routes"),
    )
    total_df = sketches_df.selectExpr(
        "NULL",
        "coalesce(sum(row_count), 0)",
        "hll_union_agg(trips)",
        "hll_union_agg(routes)",
    )
    return sketches_df.union(total_df).select(
        "dataset",
        "row_count",
        F.hll_sketch_estimate("trips").alias("distinct_trips"),
        F.hll_sketch_estimate("routes").alias("distinct_routes"),
    )
