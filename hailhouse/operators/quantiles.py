"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module instead
pre-aggregates value counts before the shuffle and computes each distinct value's position in the
sorted group, so a quantile becomes an ordinary aggregate::

    counts = value_counts(trips, ["zone"], "fare")
    with_positions(counts, ["zone"]).groupBy("zone").agg(continuous_quantile(0.9))
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Log-scale buckets with a relative width of about 0.4%; roughly 4,000 cover 0 to ten million.
_VALUE_BUCKET_EXPR = (
    "coalesce(floor(signum(value) * log1p(abs(CAST(value AS DOUBLE))) * 256), 0)"
)


def value_counts(df: DataFrame, keys: Sequence[str], value_expr: str) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` per group. Values must be finite and non-null."""
    return df.groupBy(*keys, F.expr(value_expr).alias("value")).agg(
        F.count("*").alias("n")
    )


def with_positions(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each value's ``last_position`` in its sorted group, and the ``group_size``. Keys must be non-null.

    Each group is split into narrow buckets that are sorted independently, then offset by the cumulative
    count of lower buckets. No window partition exceeds one bucket or one group's bucket totals.
    """
    bucket_keys = [*keys, "band"]
    bucketed_df = counts.selectExpr("*", f"{_VALUE_BUCKET_EXPR} AS band").repartition(
        *bucket_keys
    )
    totals_df = bucketed_df.groupBy(*bucket_keys).agg(F.sum("n").alias("n"))
    offsets_df = _add_cumulative_counts(totals_df, keys, "band").selectExpr(
        *bucket_keys, "last_position - n AS below", "group_size"
    )
    joined_df = (
        _add_cumulative_counts(bucketed_df, bucket_keys, "value")
        .drop("group_size")
        .join(offsets_df, bucket_keys)
    )
    return joined_df.selectExpr(
        *counts.columns, "below + last_position AS last_position", "group_size"
    )


def with_positions_unsplit(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``with_positions`` in a single shuffle, for bounded-cardinality values such as integer seconds.

    One task sorts all distinct values of a group, so the cardinality bounds its workload.
    """
    return _add_cumulative_counts(counts, keys, "value")


def discrete_quantile(quantile: float) -> Column:
    """Return the value at 1-based position ``ceil(quantile * n)`` of a group's n sorted values."""
    numerator, denominator = _to_fraction(quantile)
    return F.expr(
        _value_at(f"({numerator} * group_size + {denominator - 1}) div {denominator}")
    )


def continuous_quantile(quantile: float) -> Column:
    """Linearly interpolate a group's n sorted values at 0-based position ``quantile * (n - 1)``."""
    numerator, denominator = _to_fraction(quantile)
    position = f"({numerator} * (group_size - 1)) div {denominator} + 1"
    lower = _value_at(position)
    upper = _value_at(f"least({position} + 1, group_size)")
    weight = f"({numerator} * (sum(n) - 1)) % {denominator} / {denominator}"
    return F.expr(f"{lower} + ({upper} - {lower}) * ({weight})")


def _add_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "last_position": F.sum("n").over(running_window),
            "group_size": F.sum("n").over(full_window),
        }
    )


def _value_at(position: str) -> str:
    return f"min(value) FILTER (WHERE last_position >= {position})"


def _to_fraction(quantile: float) -> tuple[int, int]:
    """Convert the quantile to (numerator, denominator) so that positions use exact integer arithmetic."""
    if not 0 <= quantile <= 1:
        raise ValueError(f"quantile {quantile} is not between 0 and 1")
    return Fraction(quantile).limit_denominator(10**4).as_integer_ratio()
