"""Validate unique, not-null and foreign key constraints, which Parquet tables don't enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hailhouse.functions.shapes import quoted, stack_rows
from hailhouse.functions.values import any_of
from hailhouse.operators.numbering import count_ids_by_block

_REPORT_COLUMNS = ("constraint", "column_name", "violations")


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of their target table."""


def violations(
    df: DataFrame,
    unique: Sequence[Sequence[str]] = (),
    required: Sequence[str] = (),
    foreign_keys: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Count the violating rows per ``constraint`` and ``column_name``.

    For each duplicated unique key, all rows but one count as violations. ``foreign_keys`` maps a
    column to a single-column DataFrame of allowed values; a null foreign key is always a violation.
    """
    reports = [_unique_violations(df, columns) for columns in unique]
    if required:
        reports.append(_not_null_violations(df, required))
    if foreign_keys:
        reports.append(_foreign_key_violations(df, foreign_keys))
    return reduce(DataFrame.union, reports).toDF(*_REPORT_COLUMNS)


def raise_on_violations(report: DataFrame, table_name: str) -> None:
    """Raise ``ConstraintError`` if a report from ``violations`` has any nonzero count."""
    failures = [
        f"{constraint} ({column}): {count} rows"
        for constraint, column, count in report.collect()
        if count
    ]
    if failures:
        raise ConstraintError(f"{table_name} would break {'; '.join(sorted(failures))}")


def enforce_ids(df: DataFrame, column: str, ids: range) -> None:
    """Raise ``ConstraintError`` unless the column contains each id exactly once and no other values."""
    blocks = count_ids_by_block(
        df, column, F.col(column).between(ids.start, ids.stop - 1).alias("expected")
    )
    row_count, id_count = (
        blocks.selectExpr("sum(row_count)", "sum(if(expected, distinct_ids, 0))")
        .fillna(0)
        .first()
    )
    if not row_count == id_count == len(ids):
        raise ConstraintError(
            f"{row_count} rows hold {id_count} of the {len(ids)} expected values of {column}"
        )


def _unique_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    if len(columns) == 1 and isinstance(df.schema[columns[0]].dataType, IntegralType):
        groups = count_ids_by_block(df, *columns).selectExpr(
            "row_count - greatest(distinct_ids, 1) AS surplus"
        )
    else:
        groups = df.groupBy(*columns).count().selectExpr("count - 1 AS surplus")
    return groups.selectExpr(
        "'unique'", quoted(", ".join(columns)), "coalesce(sum(surplus), 0)"
    )


def _not_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # The filter is pushed down to the Parquet reader, which skips row groups without nulls.
    rows_with_nulls = df.where(any_of(f"{column} IS NULL" for column in columns))
    # Repeating the filter's null checks in the counts would make the optimizer try all their combinations.
    counts = (
        ("'not_null'", quoted(column), f"count(*) - count({column})")
        for column in columns
    )
    return rows_with_nulls.selectExpr(stack_rows(_REPORT_COLUMNS, counts))


def _foreign_key_violations(
    df: DataFrame, foreign_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Count foreign key violations, pre-aggregating so that the joins process one row per key value."""
    key_counts = df.groupingSets(
        [[column] for column in foreign_keys], *foreign_keys
    ).agg(
        *(
            F.expr(f"if(grouping({column}) = 0, count(*), 0) AS _rows_{column}")
            for column in foreign_keys
        )
    )
    for column, parent in foreign_keys.items():
        key_counts = key_counts.join(
            parent.toDF(f"_{column}"), F.expr(f"{column} = _{column}"), "left"
        )
    counts = (
        (
            "'foreign_key'",
            quoted(column),
            f"coalesce(sum(if(_{column} IS NULL, _rows_{column}, 0)), 0)",
        )
        for column in foreign_keys
    )
    return key_counts.selectExpr(stack_rows(_REPORT_COLUMNS, counts))
