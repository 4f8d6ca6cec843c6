"""SCD Type 2 history of the zone dimension, for reporting trips under the zone names valid on their pickup date."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailhouse.sources.frames import create_local_df
from hailhouse.sources.table import Partitioning, TableSpec
from hailhouse.warehouse.store import Warehouse

_ZONE_COLUMNS = {"location_id": "bigint", "zone_name": "string", "borough": "string"}
_VALIDITY_COLUMNS = {"valid_from": "date", "valid_to": "date"}

# ``edition`` identifies a snapshot: the ordinal of its effective date, or 0 if it has no start date.
ZONE_SNAPSHOTS = TableSpec(
    "staging",
    "zone_editions",
    {**_ZONE_COLUMNS, "edition": "int"},
    partitioning=Partitioning("edition", "int", "edition"),
)

# One row per zone version, valid over [valid_from, valid_to). A null bound is open-ended.
ZONE_HISTORY = TableSpec(
    "analytics",
    "dim_zone_history",
    {**_ZONE_COLUMNS, **_VALIDITY_COLUMNS},
    key=("location_id", "valid_from"),
    required=tuple(_ZONE_COLUMNS),
)


def apply_zone_snapshot(
    warehouse: Warehouse, dim_zone: DataFrame, effective_date: date | None
) -> None:
    """Store a zone snapshot valid from ``effective_date`` until the next snapshot, and rebuild the history.

    The history is derived from all snapshots, so they can be applied out of order or more than once.
    """
    snapshot_table = warehouse[ZONE_SNAPSHOTS]
    partition_value = str(effective_date.toordinal() if effective_date else 0)
    snapshot_table.replace_partitions(dim_zone, [partition_value], into=partition_value)

    snapshot_ids = sorted(map(int, snapshot_table.partitions()))
    start_dates = [
        date.fromordinal(snapshot_id) if snapshot_id else None
        for snapshot_id in snapshot_ids
    ]
    periods = zip(
        snapshot_ids, range(len(snapshot_ids)), start_dates, [*start_dates[1:], None]
    )
    periods = create_local_df(
        warehouse.spark,
        periods,
        {"edition": "int", "place": "int", **_VALIDITY_COLUMNS},
    )
    # Gaps and islands: snapshot index minus row number is constant across consecutive snapshots of an unchanged zone.
    version = F.col("place") - F.row_number().over(
        Window.partitionBy(*_ZONE_COLUMNS).orderBy("place")
    )
    history_df = (
        snapshot_table.read()
        .join(periods, "edition")
        .withColumn("version", version)
        .groupBy(*_ZONE_COLUMNS, "version")
        .agg(
            F.min_by("valid_from", "place").alias("valid_from"),
            F.max_by("valid_to", "place").alias("valid_to"),
        )
    )
    warehouse[ZONE_HISTORY].replace(
        history_df, check=warehouse.constraints(ZONE_HISTORY)
    )


def pickups_by_zone_version(trips_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Count trips per pickup date and location, joined to the zone version valid on that date (nulls if none)."""
    pickups_df = trips_df.selectExpr(
        "CAST(pickup_datetime AS DATE) AS pickup_date", "pulocationid AS location_id"
    ).dropna()
    counts_df = pickups_df.groupBy(*pickups_df.columns).agg(F.count("*").alias("trips"))
    join_condition = F.expr(
        "location_id = zone AND coalesce(pickup_date >= valid_from, true) AND coalesce(pickup_date < valid_to, true)"
    )
    joined_df = counts_df.join(
        history_df.withColumnRenamed("location_id", "zone"), join_condition, "left"
    )
    return joined_df.select("pickup_date", *_ZONE_COLUMNS, *_VALIDITY_COLUMNS, "trips")
