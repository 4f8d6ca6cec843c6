"""Count overlaps and merge time intervals without a self-join.

Time is split into short buckets that are processed in parallel. Only one row per bucket is carried
forward, so the sequential work for a key scales with its time range rather than its row count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailhouse.functions.clock import period_start

_SWEEP_SLICE = timedelta(minutes=5)


def hourly_peak_overlap(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Count intervals ``started`` per key and ``hour_start``, and find the peak concurrency at those starts.

    Intervals are half-open: [start, end). ``peak_at`` is the earliest start that reaches ``peak``.
    """
    events = intervals.selectExpr(
        *keys,
        f"stack(2, {start_col}, 1, 1, {end_col}, 0, -1) AS (instant, started, change)",
    )
    instants = (
        events.groupBy(*keys, "instant")
        .agg(F.sum("started").alias("started"), F.sum("change").alias("change"))
        .selectExpr("*", f"{period_start('instant', _SWEEP_SLICE)} AS slice")
    )
    # Intervals already open at the start of a bucket add a constant offset, so its peak can be found first.
    buckets = (
        instants.withColumn(
            "level", F.sum("change").over(_running_window([*keys, "slice"], "instant"))
        )
        .groupBy(*keys, "slice")
        .agg(
            F.sum("started").alias("started"),
            F.sum("change").alias("change"),
            _peak_start().alias("peak"),
        )
    )
    open_before = F.sum("change").over(_running_window(keys, "slice")) - F.col("change")
    return (
        buckets.select(
            *keys,
            "slice",
            "started",
            "peak.instant",
            (open_before - F.col("peak.depth")).alias("level"),
        )
        .where("started > 0")
        .groupBy(
            *keys, F.expr(period_start("slice", timedelta(hours=1))).alias("hour_start")
        )
        .agg(F.sum("started").alias("started"), _peak_start().alias("peak"))
        .selectExpr(
            *keys,
            "hour_start",
            "started",
            "-peak.depth AS peak",
            "peak.instant AS peak_at",
        )
    )


def event_spans(
    events: DataFrame, keys: Sequence[str], ts_col: str, gap: timedelta
) -> DataFrame:
    """Pre-aggregate events into spans for ``merge_spans``. Events in the same ``gap``-sized bucket always merge."""
    buckets = events.groupBy(*keys, F.expr(period_start(ts_col, gap)).alias("slice"))
    spans = buckets.agg(
        F.min(ts_col).alias("span_start"),
        F.max(ts_col).alias("span_end"),
        F.count("*").alias("events"),
    )
    return spans.drop("slice")


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart.

    Spans have a ``span_start``, a ``span_end`` and an ``events`` count. Merging is associative, so
    merged spans can be merged again with new ones in any order.
    """
    window = _running_window(keys, "span_start")
    prev_max_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("span_start") - prev_max_end > F.lit(gap))
        .withColumn("gaps", F.count_if("after_gap").over(window))
        .groupBy(*keys, "gaps")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            F.sum("events").alias("events"),
        )
        .drop("gaps")
    )


def _running_window(keys: Sequence[str], order_col: str) -> Window:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _peak_start() -> Column:
    """Select the start with the highest level, earliest on ties. Negating the level lets one ``min`` do both."""
    return F.expr("min(struct(-level AS depth, instant)) FILTER (WHERE started > 0)")
