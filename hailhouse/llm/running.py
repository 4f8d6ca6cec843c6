"""Running totals over arbitrarily large groups, using only DataFrame operations."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_cols: Sequence[str],
    keys: Sequence[str],
    row_count: int,
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the preceding rows of each group.

    Rows follow a deterministic pseudorandom order derived from ``keys``. Each group is hashed into buckets, so
    no window partition has more than about ``sqrt(row_count)`` rows. ``df`` is read twice, so materialize it first.
    """
    bucketed = df.withColumn(
        "_lot", F.pmod(F.xxhash64(*keys), F.lit(math.isqrt(row_count) + 1))
    )
    bucket_totals = bucketed.groupBy(*group_cols, "_lot").agg(
        F.sum(amount).alias("_amount")
    )
    offset = F.sum("_amount").over(
        Window.partitionBy(*group_cols).orderBy("_lot")
    ) - F.col("_amount")
    window = (
        Window.partitionBy(*group_cols, "_lot")
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = bucketed.join(
        bucket_totals.select(*group_cols, "_lot", offset.alias("_before")),
        [*group_cols, "_lot"],
    )
    return joined.withColumn(
        output_col, F.col("_before") + F.sum(amount).over(window) - amount
    ).drop("_lot", "_before")
