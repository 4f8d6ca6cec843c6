"""Data quality rules that a trip must pass to be loaded into the fact table.

The load jobs, quarantine and reject reports all share these definitions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse import schemas
from hailhouse.domain import MAX_VALUE, MAX_WAIT_SECONDS
from hailhouse.functions.values import all_of, not_null, nan_to_null

RAW_LOCATION_COLUMNS = ("pulocationid", "dolocationid")


class Rule(NamedTuple):
    """A data quality rule. A trip fails it if the SQL predicate ``holds`` is false or null."""

    name: str
    stage: str
    holds: str


def _not_null_or_nan(column: str) -> str:
    return f"{column} IS NOT NULL AND NOT isnan({column})"


_ABS_MEASURES_SQL = ", ".join(
    f"abs(nanvl(double({name}), 0D))"
    for name in ("trip_miles", "trip_time", *schemas.AMOUNT_COLUMNS)
)

INGEST_RULES = (
    Rule("missing_pickup", "ingest", "pickup_datetime IS NOT NULL"),
    Rule("missing_dropoff", "ingest", "dropoff_datetime IS NOT NULL"),
    Rule("bad_miles", "ingest", "trip_miles >= 0 AND NOT isnan(trip_miles)"),
    Rule("bad_time", "ingest", "trip_time >= 0"),
)
CLEAN_RULES = (
    Rule("missing_location", "clean", not_null(*RAW_LOCATION_COLUMNS)),
    Rule("missing_fare", "clean", _not_null_or_nan("base_passenger_fare")),
    Rule("missing_driver_pay", "clean", _not_null_or_nan("driver_pay")),
    Rule(
        "dropoff_before_pickup",
        "clean",
        "coalesce(dropoff_datetime >= pickup_datetime, true)",
    ),
    Rule(
        "long_wait",
        "clean",
        f"coalesce(pickup_datetime - request_datetime <= INTERVAL {MAX_WAIT_SECONDS} SECONDS, true)",
    ),
    Rule("out_of_range", "clean", f"greatest(0D, {_ABS_MEASURES_SQL}) <= {MAX_VALUE}"),
)
MISSING_LICENSE = Rule("missing_license", "fact", "hvfhs_license_num IS NOT NULL")
FACT_RULES = (MISSING_LICENSE, Rule("unknown_zone", "fact", "zones_listed"))

ALL_RULES = (*INGEST_RULES, *CLEAN_RULES, *FACT_RULES)


def all_rules_pass_expr(rules: Sequence[Rule]) -> str:
    """Return a SQL predicate that is true when all rules pass, in a form that supports predicate pushdown."""
    return all_of(rule.holds for rule in rules)


def first_failed_rule_index_expr() -> str:
    """Return a SQL expression for the index of the first failed rule, or ``len(ALL_RULES)`` if all pass."""
    when_clauses = " ".join(
        f"WHEN ({rule.holds}) IS NOT TRUE THEN {index}"
        for index, rule in enumerate(ALL_RULES)
    )
    return f"CASE {when_clauses} ELSE {len(ALL_RULES)} END"


def find_invalid_rows(trips: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the trips that fail any rule, with the names of all failed rules in ``reasons``."""
    failed_rules_sql = ", ".join(
        f"if({rule.holds}, NULL, '{rule.name}')" for rule in rules
    )
    return trips.where(f"({all_rules_pass_expr(rules)}) IS NOT TRUE").selectExpr(
        "*", f"concat_ws(',', {failed_rules_sql}) AS reasons"
    )


def apply_ingest_rules(trips: DataFrame) -> DataFrame:
    """Return the trips that pass the ingest rules, replacing NaN with null. Extra columns are preserved."""
    return trips.where(all_rules_pass_expr(INGEST_RULES)).selectExpr(
        *nan_to_null(dict(trips.dtypes))
    )


def filter_clean_trips(trips: DataFrame) -> DataFrame:
    """Filter raw or staged trips to those valid for the modeled table, without transforming them."""
    return trips.where(all_rules_pass_expr((*INGEST_RULES, *CLEAN_RULES)))


def filter_accepted_trips(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Filter raw or staged trips to those valid for the fact table, without transforming them."""
    return filter_by_known_zones(
        filter_clean_trips(trips).where(MISSING_LICENSE.holds), dim_zone
    )


def filter_by_known_zones(
    trips: DataFrame,
    dim_zone: DataFrame,
    location_columns: Sequence[str] = RAW_LOCATION_COLUMNS,
) -> DataFrame:
    """Return the trips whose location IDs all exist in the zone dimension."""
    for column in location_columns:
        trips = trips.join(
            dim_zone.selectExpr("location_id AS _zone"),
            F.expr(f"{column} = _zone"),
            "left_semi",
        )
    return trips


def with_zone_check(
    trips: DataFrame,
    dim_zone: DataFrame,
    location_columns: Sequence[str] = RAW_LOCATION_COLUMNS,
) -> DataFrame:
    """Add ``zones_listed`` for the fact rules: true if every non-null location ID exists in the zone dimension."""
    joined_df = trips
    for column in location_columns:
        zone_ids_df = dim_zone.selectExpr(f"location_id AS _{column}")
        joined_df = joined_df.join(zone_ids_df, F.expr(f"{column} = _{column}"), "left")
    zones_match_sql = all_of(f"{column} <=> _{column}" for column in location_columns)
    return joined_df.selectExpr(*trips.columns, f"{zones_match_sql} AS zones_listed")
