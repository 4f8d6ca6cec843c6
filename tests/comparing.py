"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "trip_records",
    "trip_deliveries",
    "trip_archive",
    "zone_lookup",
    "zone_file_lines",
    "etl_run_log",
)


@cache
def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection loaded with the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        connection.execute(
            f"CREATE TABLE {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_duckdb_rows(data_dir: str, statement: str) -> list[tuple]:
    return duckdb_over(data_dir).execute(statement).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, via Arrow so that the local time zone does not affect naive timestamps."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets. Doubles are compared with a tolerance, other values exactly."""
    actual, expected = (
        sorted(
            map(tuple, collect_rows(rows) if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual, expected)
        if got != wanted and not _rows_match(got, wanted)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_query_schema(query_name: str, result_df: DataFrame) -> DataFrame:
    """Check a predefined query's column names, order and types, which downstream users rely on."""
    expected_schemas = dict(
        line.split(": ")
        for line in Path(__file__)
        .with_name("query_columns.txt")
        .read_text()
        .splitlines()
    )
    actual_schema = ", ".join(map(" ".join, result_df.dtypes))
    assert actual_schema == expected_schemas.get(
        query_name
    ), f"{query_name} returns {actual_schema}"
    return result_df


def _row_sort_key(row: tuple) -> list:
    exact_keys = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    float_keys = [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
    ]
    return [*exact_keys, *float_keys]


def _rows_match(got: tuple, wanted: tuple) -> bool:
    return len(got) == len(wanted) and all(map(_values_match, got, wanted))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
