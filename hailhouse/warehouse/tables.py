"""Table specs for the core tables in the three layers: staging, modeled and analytics."""

from dataclasses import replace

from hailhouse import schemas
from hailhouse.functions.clock import date_id, month_id
from hailhouse.schemas import AMOUNT_COLUMNS, FLAG_COLUMNS
from hailhouse.sources.table import Partitioning, TableSpec

# A load is one delivery or one directly ingested file. Hashing the dataset name makes the key a safe directory name.
LOAD_KEY_EXPR = "concat(substr(sha2(dataset, 256), 1, 32), '-', coalesce(CAST(delivery_id AS STRING), 'direct'))"

BY_LOAD = Partitioning("load_key", "string", "load_key")

# Lineage columns: the source of a staged row and its occurrence count.
ORIGIN_SCHEMA = {**schemas.DELIVERY, "load_key": "string", "copies": "bigint"}

# Each log page (partition) holds 2 ** 10 entries.
_PAGE_BITS = 10


def partition_by_day(column: str) -> Partitioning:
    return Partitioning("date_id", "int", date_id(column))


def partition_by_month(column: str) -> Partitioning:
    """Partition by month, which suits tables with few rows per day."""
    return Partitioning("month_id", "int", month_id(column))


def partition_by_page(column: str) -> Partitioning:
    """Partition a log into pages of consecutive IDs, so that an upsert rewrites only one small file."""
    return Partitioning("page", "bigint", f"shiftright({column}, {_PAGE_BITS})")


def get_page_number(entry_id: int) -> int:
    return entry_id >> _PAGE_BITS


def _non_nullable_columns(columns: schemas.Schema, *nullable: str) -> tuple[str, ...]:
    return tuple(name for name in columns if name not in nullable)


BY_PICKUP_DATE = partition_by_day("pickup_datetime")

TRIP_RAW = TableSpec(
    "staging",
    "trip_raw",
    # ``copies`` is 1 and ``origins`` is null until duplicate rows are merged.
    {
        **schemas.TRIP,
        **ORIGIN_SCHEMA,
        "origins": f"array<struct<{schemas.to_ddl(ORIGIN_SCHEMA)}>>",
    },
    partitioning=Partitioning("folder", "string", "load_key"),
)

ETL_RUN_LOG = TableSpec(
    "staging",
    "etl_run_log",
    {**schemas.RUN_LOG, "delivery_id": "bigint"},
    key=("run_id",),
    partitioning=partition_by_page("run_id"),
)

ZONE_REJECTS = TableSpec(
    "staging", "zone_rejects", {**schemas.TEXT_LINES, "reason": "string"}
)

_MONEY_COLUMNS = dict.fromkeys((*AMOUNT_COLUMNS, "total_fare"), "decimal(10,2)")

TRIP_CLEAN = TableSpec(
    "modeled",
    "trip_clean",
    {
        "trip_id": "bigint",
        "hvfhs_license_num": "string",
        "dispatching_base_num": "string",
        "originating_base_num": "string",
        "request_datetime": "timestamp_ntz",
        "on_scene_datetime": "timestamp_ntz",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "pu_location_id": "bigint",
        "do_location_id": "bigint",
        "trip_miles": "decimal(10,3)",
        "trip_time_seconds": "int",
        "trip_duration_minutes": "decimal(10,2)",
        "wait_time_minutes": "decimal(12,2)",
        **_MONEY_COLUMNS,
        **dict.fromkeys(FLAG_COLUMNS, "boolean"),
    },
    key=("trip_id",),
    partitioning=BY_LOAD,
)

# Staged trips rejected during cleaning, and clean trips whose dimension keys cannot be resolved.
TRIP_REJECTS = TableSpec(
    "modeled",
    "trip_rejects",
    {**schemas.TRIP, "reasons": "string"},
    partitioning=BY_LOAD,
)
TRIP_ORPHANS = TableSpec(
    "analytics",
    "trip_orphans",
    {**TRIP_CLEAN.columns, "reasons": "string"},
    appendable=True,
)

_DATE_COLUMNS = {
    "date_id": "int",
    "full_date": "date",
    "year": "smallint",
    "month": "smallint",
    "month_name": "string",
    "day": "smallint",
    "day_of_week": "smallint",
    "day_name": "string",
    "is_weekend": "boolean",
    "week_of_year": "smallint",
}
DIM_DATE = TableSpec(
    "analytics",
    "dim_date",
    _DATE_COLUMNS,
    key=("date_id",),
    required=tuple(_DATE_COLUMNS),
)

_DIM_TIME_COLUMNS = {
    "time_id": "smallint",
    "hour": "smallint",
    "time_label": "string",
    "period_of_day": "string",
    "is_peak_hour": "boolean",
}
DIM_TIME = TableSpec(
    "analytics",
    "dim_time",
    _DIM_TIME_COLUMNS,
    key=("time_id",),
    required=tuple(_DIM_TIME_COLUMNS),
)

_DIM_ZONE_COLUMNS = {
    "location_id": "bigint",
    "zone_code": "string",
    "zone_name": "string",
    "borough": "string",
}
DIM_ZONE = TableSpec(
    "analytics",
    "dim_zone",
    _DIM_ZONE_COLUMNS,
    key=("location_id",),
    required=_non_nullable_columns(_DIM_ZONE_COLUMNS, "zone_code"),
)

_DIM_PROVIDER_COLUMNS = {
    "provider_id": "int",
    "hvfhs_license_num": "string",
    "provider_name": "string",
}
DIM_PROVIDER = TableSpec(
    "analytics",
    "dim_provider",
    _DIM_PROVIDER_COLUMNS,
    key=("provider_id",),
    unique=("hvfhs_license_num",),
    required=tuple(_DIM_PROVIDER_COLUMNS),
)

_FACT_TRIP_COLUMNS = {
    "trip_id": "bigint",
    "date_id": "int",
    "time_id": "smallint",
    "pu_location_id": "bigint",
    "do_location_id": "bigint",
    "provider_id": "int",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "request_datetime": "timestamp_ntz",
    "wait_time_minutes": "decimal(12,2)",
    "trip_miles": "decimal(10,3)",
    "trip_time_seconds": "int",
    "trip_duration_minutes": "decimal(10,2)",
    **_MONEY_COLUMNS,
    "shared_request_flag": "boolean",
    "shared_match_flag": "boolean",
    "is_airport_trip": "boolean",
}
FACT_TRIP = TableSpec(
    "analytics",
    "fact_trip",
    _FACT_TRIP_COLUMNS,
    key=("trip_id",),
    required=_non_nullable_columns(
        _FACT_TRIP_COLUMNS,
        "request_datetime",
        "wait_time_minutes",
        "shared_request_flag",
        "shared_match_flag",
    ),
    foreign_keys={
        "date_id": DIM_DATE,
        "time_id": DIM_TIME,
        "pu_location_id": DIM_ZONE,
        "do_location_id": DIM_ZONE,
        "provider_id": DIM_PROVIDER,
    },
    partitioning=BY_PICKUP_DATE,
    sort_by=("pickup_datetime",),
)

# Cold storage for trips older than the retention cutoff.
FACT_TRIP_COLD = replace(FACT_TRIP, name="fact_trip_cold")

# Fact columns shown in trip-level listings.
FACT_SUMMARY_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "trip_miles",
    "total_fare",
)

STAR_TABLES = (DIM_DATE, DIM_TIME, DIM_ZONE, DIM_PROVIDER, FACT_TRIP)
DATA_TABLES = (TRIP_RAW, TRIP_CLEAN, *STAR_TABLES)
AUDIT_TABLES = (ETL_RUN_LOG, ZONE_REJECTS, TRIP_REJECTS, TRIP_ORPHANS)
