"""Build and maintain the date, hour, zone and provider dimensions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailhouse.functions.clock import (
    date_id,
    day_start,
    is_peak_hour,
    is_weekend,
    period_of_day,
)
from hailhouse.functions.values import unknown_if_missing, provider_name
from hailhouse.operators.numbering import add_sequential_ids
from hailhouse.sources.frames import conform_to_schema
from hailhouse.sources.table import TableSpec
from hailhouse.sources.zone_csv import parse_zone_lines
from hailhouse.warehouse.store import MissingStep, Warehouse
from hailhouse.warehouse.tables import (
    DIM_DATE,
    DIM_PROVIDER,
    DIM_TIME,
    DIM_ZONE,
    ZONE_REJECTS,
)

log = logging.getLogger(__name__)

# Month and day names are right-padded with spaces to the longest name's length, as BI clients expect.
_NAME_PAD_WIDTH = 9


def date_columns(date_expr: str) -> dict[str, str]:
    """Return SQL expressions for the date dimension's columns. Sunday is day 0; week numbers are ISO weeks."""
    return {
        "date_id": date_id(date_expr),
        "full_date": date_expr,
        "year": f"year({date_expr})",
        "month": f"month({date_expr})",
        "month_name": f"rpad(date_format({date_expr}, 'MMMM'), {_NAME_PAD_WIDTH})",
        "day": f"day({date_expr})",
        "day_of_week": f"dayofweek({date_expr}) - 1",
        "day_name": f"rpad(date_format({date_expr}, 'EEEE'), {_NAME_PAD_WIDTH})",
        "is_weekend": is_weekend(date_expr),
        "week_of_year": f"weekofyear({date_expr})",
    }


def build_date_dimension(trips: DataFrame) -> DataFrame:
    """Build the date dimension with one row per distinct pickup date."""
    pickup_days = trips.selectExpr(
        f"{day_start('pickup_datetime')} AS midnight"
    ).distinct()
    columns = date_columns("CAST(midnight AS DATE)")
    return conform_to_schema(
        pickup_days.selectExpr(
            *(f"{expr} AS {name}" for name, expr in columns.items())
        ),
        DIM_DATE.columns,
    )


def build_hour_dimension(spark: SparkSession) -> DataFrame:
    """Build the hour dimension with one row per hour of the day."""
    hours = spark.range(0, 24, numPartitions=1).selectExpr(
        "id AS time_id",
        "id AS hour",
        "format_string('%02d:00', id) AS time_label",
        f"{period_of_day('id')} AS period_of_day",
        f"{is_peak_hour('id')} AS is_peak_hour",
    )
    return conform_to_schema(hours, DIM_TIME.columns)


def build_zone_dimension(zone_list: DataFrame) -> DataFrame:
    """Build the zone dimension, filling in missing names and boroughs. The source has no zone codes."""
    return zone_list.selectExpr(
        "locationid AS location_id",
        "CAST(NULL AS STRING) AS zone_code",
        f"{unknown_if_missing('zone_name')} AS zone_name",
        f"{unknown_if_missing('borough')} AS borough",
    )


def diff_zones(dim_zone: DataFrame, new_zones: DataFrame) -> DataFrame:
    """Return every zone in either snapshot with its latest and previous names, and the change type as ``action``."""
    old_zones = dim_zone.selectExpr(
        "location_id", "zone_name AS old_zone_name", "borough AS old_borough"
    )
    action = (
        F.when(F.isnull("old_zone_name"), "inserted")
        .when(F.isnull("zone_name"), "retired")
        .when(F.expr("zone_name != old_zone_name OR borough != old_borough"), "updated")
        .otherwise("unchanged")
    )
    return old_zones.join(new_zones, "location_id", "full").select(
        "location_id",
        F.coalesce("zone_name", "old_zone_name").alias("zone_name"),
        F.coalesce("borough", "old_borough").alias("borough"),
        "old_zone_name",
        "old_borough",
        action.alias("action"),
    )


def build_provider_dimension(trips: DataFrame) -> DataFrame:
    """Build one provider row per license, assigning ids in code point order so rebuilds are deterministic."""
    licenses = trips.select("hvfhs_license_num").dropna().distinct()
    return conform_to_schema(
        _build_provider_rows(licenses, ["hvfhs_license_num"], after=0),
        DIM_PROVIDER.columns,
    )


def overwrite_dimension(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame
) -> DataFrame:
    """Overwrite one dimension, unless the rows violate its constraints. No other table is modified."""
    table = warehouse[spec]
    table.replace(df.hint("rebalance"), check=warehouse.constraints(spec))
    return table.read()


def read_zone_dimension(warehouse: Warehouse) -> DataFrame:
    """Read the zone dimension. Raise if it is missing, since jobs would otherwise reject every trip."""
    if not warehouse[DIM_ZONE].exists():
        raise MissingStep("the warehouse has no zones yet: load a zone list first")
    return warehouse[DIM_ZONE].read()


def insert_missing_dates(warehouse: Warehouse, trips: DataFrame) -> None:
    """Insert pickup dates that are missing from the date dimension."""
    overwrite_dimension(
        warehouse,
        DIM_DATE,
        warehouse[DIM_DATE].read().union(build_date_dimension(trips)).distinct(),
    )


def insert_missing_providers(
    warehouse: Warehouse, trips: DataFrame, arrival: str
) -> DataFrame:
    """Insert licenses missing from the provider dimension and return them with their ``first_arrival``.

    Existing surrogate keys never change, because facts reference them. New licenses continue the
    sequence, ordered by their trips' minimum ``arrival`` and then by code point.
    """
    existing = warehouse[DIM_PROVIDER].read()
    new_licenses = (
        trips.where("hvfhs_license_num IS NOT NULL")
        .groupBy("hvfhs_license_num")
        .agg(F.min(arrival).alias("first_arrival"))
        .join(existing, "hvfhs_license_num", "left_anti")
    )
    max_id = existing.agg(F.max("provider_id")).first()[0] or 0
    new_providers = _build_provider_rows(
        new_licenses, ["first_arrival", "hvfhs_license_num"], after=max_id
    )
    overwrite_dimension(
        warehouse,
        DIM_PROVIDER,
        existing.union(conform_to_schema(new_providers, DIM_PROVIDER.columns)),
    )
    return new_providers


def load_zone_file(warehouse: Warehouse, lines: DataFrame) -> int:
    """Overwrite the zone dimension from the lines of a zone CSV file and return the number of rejected lines."""
    zones, rejected_count = read_zone_file(warehouse, lines)
    overwrite_dimension(warehouse, DIM_ZONE, zones)
    return rejected_count


def merge_zone_file(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert a new version of the zone file into the dimension and return each zone's change type.

    Zones missing from the file are reported as 'retired' but retained, so historical trips still resolve.
    """
    zones, _ = read_zone_file(warehouse, lines)
    changes = diff_zones(warehouse[DIM_ZONE].read(), zones)
    overwrite_dimension(
        warehouse, DIM_ZONE, changes.selectExpr("*", "NULL AS zone_code")
    )
    return changes


def read_zone_file(warehouse: Warehouse, lines: DataFrame) -> tuple[DataFrame, int]:
    """Parse the zone file, write rejected lines to ``ZONE_REJECTS`` and return the dimension and reject count."""
    zone_list, rejected_lines = parse_zone_lines(lines)
    rejects_table = warehouse[ZONE_REJECTS]
    rejects_table.replace(rejected_lines)
    rejected_count = rejects_table.read().count()
    log.info(
        "%d lines of the zone file were rejected; see %s",
        rejected_count,
        ZONE_REJECTS.full_name,
    )
    return build_zone_dimension(zone_list), rejected_count


def _build_provider_rows(
    licenses: DataFrame, order_by: list[str], after: int
) -> DataFrame:
    # License cardinality is unbounded in a dirty feed, so ids are assigned the same way as for trips.
    providers = add_sequential_ids(licenses, "provider_id", order_by, first=after + 1)
    return providers.selectExpr(
        "*", f"{provider_name('hvfhs_license_num')} AS provider_name"
    )
