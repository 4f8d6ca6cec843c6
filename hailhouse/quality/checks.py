"""Pre-load validation of raw trips against the warehouse table constraints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.functions.exact import fits_decimal
from hailhouse.functions.shapes import quoted, stack_rows
from hailhouse.functions.values import is_missing, nan_to_null
from hailhouse.operators.matching import find_duplicate_rows
from hailhouse.schemas import AMOUNT_COLUMNS, FLAG_COLUMNS, TRIP, TRIP_NATURAL_KEY
from hailhouse.warehouse import rules

# Columns that every provider must populate.
REQUIRED_COLUMNS = (
    "hvfhs_license_num",
    "dispatching_base_num",
    "request_datetime",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "trip_miles",
    "trip_time",
    "base_passenger_fare",
    "driver_pay",
)

# Domain constraints per column; {0} is a placeholder for the column name.
_SMALLINT_RANGE_CHECK = "{0} BETWEEN -32768 AND 32767"
TRIP_DOMAINS = {
    **dict.fromkeys(
        ("hvfhs_license_num", "dispatching_base_num", "originating_base_num"),
        "length({0}) <= 10",
    ),
    **dict.fromkeys(rules.RAW_LOCATION_COLUMNS, _SMALLINT_RANGE_CHECK),
    "trip_time": "{0} BETWEEN -2147483648 AND 2147483647",
    "trip_miles": fits_decimal("{0}", 10, 3),
    **dict.fromkeys(AMOUNT_COLUMNS, fits_decimal("{0}", 10, 2)),
    **dict.fromkeys(FLAG_COLUMNS, "{0} IN ('Y', 'N')"),
}
ZONE_DOMAINS = {
    "locationid": _SMALLINT_RANGE_CHECK,
    "zone_name": "length({0}) <= 100",
    "borough": "length({0}) <= 50",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and missing value counts in a single pass, for any schema."""
    profiles = []
    for name, dtype in df.dtypes:
        column = F.col("`" + name.replace("`", "``") + "`")
        nan_count = (
            F.count_if(F.isnan(column))
            if dtype in ("double", "float")
            else F.lit(0).cast("bigint")
        )
        profiles.append(
            F.struct(
                F.lit(name.lower()).alias("column_name"),
                F.lit(dtype).alias("data_type"),
                F.count("*").alias("total_rows"),
                (F.count("*") - F.count(column) + nan_count).alias("missing_count"),
                nan_count.alias("nan_count"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def count_missing_required(delivered_df: DataFrame) -> DataFrame:
    """Count null or NaN values per delivery and required column."""
    count_exprs = (
        (quoted(name), "count(*)", f"count_if({is_missing(name, TRIP[name])})")
        for name in REQUIRED_COLUMNS
    )
    stacked_counts = F.expr(
        stack_rows(("column_name", "checked_rows", "violations"), count_exprs)
    )
    return (
        delivered_df.groupBy("delivery_id")
        .agg(stacked_counts)
        .withColumn("passed", F.col("violations") == 0)
    )


def count_domain_violations(
    df: DataFrame, table_name: str, domains: Mapping[str, str]
) -> DataFrame:
    """Count non-missing values and their domain constraint violations per column, in a single pass."""
    dtypes, count_exprs = dict(df.dtypes), []
    for name, condition in domains.items():
        is_present = f"NOT {is_missing(name, dtypes[name])}"
        is_violation = f"{is_present} AND NOT ({condition.format(name)})"
        count_exprs.append(
            (
                quoted(table_name),
                quoted(name),
                f"count_if({is_present})",
                f"count_if({is_violation})",
            )
        )
    return df.selectExpr(
        stack_rows(("table_name", "column_name", "checked", "violations"), count_exprs)
    )


def find_duplicate_trips(trips_df: DataFrame) -> DataFrame:
    """Return duplicate natural keys with their total (``copies``) and distinct (``versions``) row counts."""
    versions_df = (
        find_duplicate_rows(trips_df, TRIP_NATURAL_KEY)
        .selectExpr(*nan_to_null(TRIP))
        .groupBy(*TRIP)
        .count()
    )
    key_counts_df = versions_df.groupBy(*TRIP_NATURAL_KEY).agg(
        F.sum("count").alias("copies"), F.count("*").alias("versions")
    )
    return key_counts_df.where("copies > 1")


def find_unresolved_keys(trips_df: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Return clean trips' zone IDs missing from the zone dimension, plus one row for trips with a null license.

    Trips are aggregated by key first, so the join processes one row per ID.
    """
    lookups = [
        ("'pu_location_id'", "pulocationid", "true"),
        ("'do_location_id'", "dolocationid", "true"),
        ("'provider_id'", "NULL", "hvfhs_license_num IS NULL"),
    ]
    keys_df = rules.filter_clean_trips(trips_df).selectExpr(
        "*", stack_rows(("fact_column", "missing_id", "in_doubt"), lookups)
    )
    key_stats_df = (
        keys_df.where("in_doubt")
        .groupBy("fact_column", "missing_id")
        .agg(
            F.count("*").alias("trips"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )
    return key_stats_df.join(dim_zone, F.expr("missing_id = location_id"), "left_anti")
