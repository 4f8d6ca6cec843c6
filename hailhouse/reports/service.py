"""Service level reports: rider wait times by location and vehicle type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.functions.clock import is_peak_hour, time_id
from hailhouse.functions.values import is_flag_set
from hailhouse.operators.quantiles import (
    continuous_quantile,
    value_counts,
    with_positions,
)
from hailhouse.warehouse.measures import with_valid_wait

# Service level target for rider wait time.
TARGET_WAIT_SECONDS = 600


def compute_wait_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact wait time percentiles per pickup location for peak and off-peak hours."""
    group_keys = ["location_id", "is_peak_hour"]
    waits = with_valid_wait(trips.where("pulocationid IS NOT NULL")).selectExpr(
        "pulocationid AS location_id",
        f"{is_peak_hour(time_id('pickup_datetime'))} AS is_peak_hour",
        "wait_seconds",
    )
    return (
        with_positions(value_counts(waits, group_keys, "wait_seconds"), group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("trips"),
            continuous_quantile(0.5).alias("p50_seconds"),
            continuous_quantile(0.9).alias("p90_seconds"),
            continuous_quantile(0.99).alias("p99_seconds"),
            F.expr(
                f"sum(if(value <= {TARGET_WAIT_SECONDS}, n, 0)) / sum(n) AS share_within_10_minutes"
            ),
        )
    )


def compute_accessibility_gap(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Compare median waits for wheelchair-accessible vehicle (WAV) requests and all other trips, per borough."""
    group_keys = ["borough", "wav"]
    waits = with_valid_wait(
        trips.join(dim_zone, F.expr("pulocationid = location_id"))
    ).selectExpr(
        "borough",
        f"{is_flag_set('wav_request_flag')} AS wav",
        f"{is_flag_set('wav_request_flag')} AND {is_flag_set('wav_match_flag')} AS served",
        "wait_seconds",
    )
    segment_stats = (
        with_positions(
            value_counts(waits, [*group_keys, "served"], "wait_seconds"), group_keys
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("trips"),
            F.expr("sum(if(served, n, 0)) AS served"),
            continuous_quantile(0.5).alias("median"),
        )
    )
    borough_stats = segment_stats.groupBy("borough").agg(
        F.expr("sum(if(wav, trips, 0)) AS wav_trips"),
        F.expr("sum(if(wav, 0, trips)) AS other_trips"),
        F.sum("served").alias("wav_served"),
        F.expr("max(median) FILTER (WHERE wav) AS wav_median_wait"),
        F.expr("max(median) FILTER (WHERE NOT wav) AS other_median_wait"),
    )
    return borough_stats.withColumn(
        "wait_ratio", F.try_divide("wav_median_wait", "other_median_wait")
    )
