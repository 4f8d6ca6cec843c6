"""Count, reconcile and quarantine the rows rejected between the raw file and the fact table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.functions.exact import from_units, to_units
from hailhouse.functions.shapes import quoted, stack_rows
from hailhouse.schemas import TRIP
from hailhouse.sources.table import TableSpec
from hailhouse.warehouse import Warehouse, rules
from hailhouse.warehouse.tables import (
    FACT_TRIP,
    FACT_TRIP_COLD,
    TRIP_CLEAN,
    TRIP_ORPHANS,
    TRIP_RAW,
    TRIP_REJECTS,
)

TRIP_ACCEPTED = TableSpec("staging", "trip_accepted", TRIP)
TRIP_QUARANTINE = TableSpec("staging", "trip_quarantine", {**TRIP, "reasons": "string"})


def count_rejects(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Count rejected rows per rule, attributing each row to the first rule it fails."""
    validated = rules.with_zone_check(trips, dim_zone).selectExpr(
        f"{rules.first_failed_rule_index_expr()} AS passed"
    )
    outcomes = [
        *((rule.stage, rule.name) for rule in rules.ALL_RULES),
        ("fact", "accepted"),
    ]
    counts = (
        (quoted(stage), quoted(name), f"count_if(passed = {i})")
        for i, (stage, name) in enumerate(outcomes)
    )
    return validated.selectExpr(stack_rows(("stage", "reason", "row_count"), counts))


def reconcile_layers(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Compute row counts and base fare totals by layer and pickup date in one pass over the raw trips."""
    validated = rules.with_zone_check(trips, dim_zone).selectExpr(
        "CAST(pickup_datetime AS DATE) AS pickup_date",
        f"{rules.first_failed_rule_index_expr()} AS passed",
        f"{to_units('base_passenger_fare', 2)} AS cents",
    )
    is_staged = f"passed >= {len(rules.INGEST_RULES)}"
    is_clean = f"passed >= {len(rules.INGEST_RULES) + len(rules.CLEAN_RULES)}"
    is_fact = f"passed = {len(rules.ALL_RULES)}"
    return validated.groupBy("pickup_date").agg(
        F.count("*").alias("raw_rows"),
        F.expr(f"count_if({is_staged}) AS staged_rows"),
        F.expr(f"count_if({is_clean}) AS clean_rows"),
        F.expr(f"count_if({is_fact}) AS fact_rows"),
        F.expr(from_units(f"sum(if({is_clean}, cents, 0))", 2, 20)).alias("clean_fare"),
        F.expr(from_units(f"sum(if({is_fact}, cents, 0))", 2, 20)).alias("fact_fare"),
    )


def reconcile_stored_layers(warehouse: Warehouse) -> DataFrame:
    """Count the rows in each stored table per pickup date and flag whether the counts reconcile.

    A date is ``balanced`` if each layer's row count equals the next layer's plus its rejects or orphans.
    Otherwise a load is incomplete, or staging has changed since the downstream layers were built.
    """
    tables = (
        TRIP_RAW,
        TRIP_CLEAN,
        TRIP_REJECTS,
        FACT_TRIP,
        FACT_TRIP_COLD,
        TRIP_ORPHANS,
    )
    is_balanced = "trip_raw = trip_clean + trip_rejects AND trip_clean = fact_trip + fact_trip_cold + trip_orphans"
    dates_per_table = (
        warehouse[spec]
        .read()
        .selectExpr(
            "CAST(pickup_datetime AS DATE) AS pickup_date", f"'{spec.name}' AS place"
        )
        for spec in tables
    )
    return (
        reduce(DataFrame.union, dates_per_table)
        .groupBy("pickup_date")
        .agg(
            *(
                F.count_if(F.col("place") == spec.name).alias(spec.name)
                for spec in tables
            )
        )
        .selectExpr("*", f"{is_balanced} AS balanced")
    )


def quarantine_invalid_trips(
    warehouse: Warehouse, trips: DataFrame, dim_zone: DataFrame
) -> None:
    """Validate raw trips and split them into the accepted and quarantine tables, overwriting both.

    Quarantined rows keep their raw values so they can be repaired and ingested like any trip file.
    """
    checked = rules.with_zone_check(trips, dim_zone)
    warehouse.run_together(
        lambda: warehouse[TRIP_ACCEPTED].replace(
            checked.where(rules.all_rules_pass_expr(rules.ALL_RULES))
        ),
        lambda: warehouse[TRIP_QUARANTINE].replace(
            rules.find_invalid_rows(checked, rules.ALL_RULES)
        ),
    )
