"""Null-safe semi and anti joins for splitting rows by whether they match another table.

The right side is materialized first, so Spark knows its size and can broadcast it or split skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailhouse.functions.values import all_of
from hailhouse.sources.scratch import materialize


def find_duplicate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows whose values in ``columns`` occur more than once."""
    duplicate_keys = materialize(df.groupBy(*columns).count().where("count > 1"))
    return df.join(*_prepare_null_safe_join(duplicate_keys, columns), "left_semi")


def find_unmatched_rows(
    df: DataFrame, stored_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in ``stored_df`` on ``columns``."""
    return df.join(*_prepare_null_safe_join(stored_df, columns), "left_anti")


def split_by_match(
    df: DataFrame, other_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that match ``other_df`` on ``columns``, and the rest. In one plan, both share any shuffle."""
    keys, join_condition = _prepare_null_safe_join(
        materialize(other_df.select(*columns).distinct()), columns
    )
    return df.join(keys, join_condition, "left_semi"), df.join(
        keys, join_condition, "left_anti"
    )


def _prepare_null_safe_join(
    other_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, Column]:
    keys = other_df.selectExpr(*(f"{name} AS _{name}" for name in columns))
    return keys, F.expr(all_of(f"{name} <=> _{name}" for name in columns))
