"""As-of and time range lookups without a row-level self-join.

Rows are counted per instant, and time is split into buckets that are sorted in parallel. A skewed key, such as
one with a third of all rows, is therefore spread over as many tasks as it has buckets.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailhouse.functions.clock import micros_between, period_start

_TIME_BUCKET_SIZE = timedelta(hours=1)


def find_next_event(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count non-event rows per key and ``instant`` as ``n``, and find the first later event as ``next_instant``.

    ``df`` must have the key columns, ``instant`` and ``is_event``, all non-null.
    """
    bucket_keys = [*keys, "slice"]
    instants = (
        df.groupBy(*keys, "instant")
        .agg(
            F.expr("count_if(NOT is_event) AS n"),
            F.expr("min(if(is_event, instant, NULL)) AS event"),
        )
        .selectExpr("*", f"{period_start('instant', _TIME_BUCKET_SIZE)} AS slice")
    )
    first_events = instants.groupBy(*bucket_keys).agg(F.min("event").alias("event"))
    cross_bucket = first_events.select(
        *bucket_keys,
        F.min("event").over(_later_rows_window(keys, "slice")).alias("beyond"),
    )
    in_bucket = instants.withColumn(
        "within", F.min("event").over(_later_rows_window(bucket_keys, "instant"))
    ).where("n > 0")
    return in_bucket.join(cross_bucket, bucket_keys).selectExpr(
        *keys, "instant", "n", "coalesce(within, beyond) AS next_instant"
    )


def count_neighbours_in_time(
    df: DataFrame, keys: Sequence[str], radius: timedelta
) -> DataFrame:
    """Count rows per key and ``instant`` as ``n``, and other rows at most ``radius`` from each as ``neighbours``."""
    radius_us = radius // timedelta.resolution
    bucket_us = max(radius, _TIME_BUCKET_SIZE) // timedelta.resolution
    instants = df.groupBy(*keys, "instant").agg(F.count("*").alias("n"))
    instants = instants.withColumn(
        "at", F.expr(micros_between("TIMESTAMP_NTZ '1970-01-01'", "instant"))
    )
    # Replicate instants near a bucket boundary into the adjacent bucket.
    buckets = F.explode(
        F.expr(
            f"sequence((at - {radius_us}) div {bucket_us}, (at + {radius_us}) div {bucket_us})"
        )
    )
    window = Window.partitionBy(*keys, "slice").orderBy("at")
    count_to_end, count_before_start = (
        F.coalesce(
            F.sum("n").over(window.rangeBetween(Window.unboundedPreceding, offset)),
            F.lit(0),
        )
        for offset in (radius_us, -radius_us - 1)
    )
    counts = instants.withColumn("slice", buckets).withColumn(
        "neighbours", count_to_end - count_before_start - 1
    )
    return counts.where(f"slice = at div {bucket_us}").select(
        *keys, "instant", "n", "neighbours"
    )


def _later_rows_window(keys: Sequence[str], order_col: str) -> Window:
    return (
        Window.partitionBy(*keys)
        .orderBy(F.desc(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
