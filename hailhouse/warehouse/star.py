"""The star schema: the trip fact table and its four dimensions, built from the modeled table."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.functions.clock import day_start
from hailhouse.sources.scratch import materialize
from hailhouse.sources.table import TableSpec
from hailhouse.warehouse import dimensions, rules
from hailhouse.warehouse.dimensions import overwrite_dimension, read_zone_dimension
from hailhouse.warehouse.measures import FACT_KEY_EXPRS
from hailhouse.warehouse.store import MissingStep, Warehouse
from hailhouse.warehouse.tables import (
    DIM_DATE,
    DIM_PROVIDER,
    DIM_TIME,
    DIM_ZONE,
    FACT_TRIP,
    FACT_TRIP_COLD,
    STAR_TABLES,
    TRIP_CLEAN,
    TRIP_ORPHANS,
)

log = logging.getLogger(__name__)

_LOCATION_COLUMNS = ("pu_location_id", "do_location_id")


def build_star(
    warehouse: Warehouse,
    zone_lookup_df: DataFrame | None = None,
    fact_spec: TableSpec = FACT_TRIP,
) -> None:
    """Overwrite the dimensions, then the fact table. Existing zones are kept if ``zone_lookup_df`` is omitted.

    Trips with a missing license or unknown zone go to the orphans table. If new rows violate a key,
    not-null or foreign key constraint, that table keeps its old rows and the job fails. Every step
    overwrites, so the job is safe to retry. Storage layout experiments pass their own ``fact_spec``.
    """
    clean_df = warehouse[TRIP_CLEAN].read()
    progress = _build_progress_metadata(warehouse)
    fact_table = warehouse[fact_spec]
    orphans_table = warehouse[TRIP_ORPHANS]
    # Mark both tables as stale: until overwritten, they may be inconsistent with the dimensions.
    for table in (fact_table, orphans_table):
        if table.exists():
            table.add_notes({"numbering": None})

    def write_provider_and_date_dimensions() -> None:
        first_trips_df = _get_first_trip_per_license_and_date(clean_df)
        warehouse.run_together(
            lambda: overwrite_dimension(
                warehouse,
                DIM_PROVIDER,
                dimensions.build_provider_dimension(first_trips_df),
            ),
            lambda: overwrite_dimension(
                warehouse, DIM_DATE, dimensions.build_date_dimension(first_trips_df)
            ),
        )

    steps = [
        write_provider_and_date_dimensions,
        lambda: overwrite_dimension(
            warehouse, DIM_TIME, dimensions.build_hour_dimension(warehouse.spark)
        ),
    ]
    if zone_lookup_df is not None:
        steps.append(
            lambda: overwrite_dimension(
                warehouse, DIM_ZONE, dimensions.build_zone_dimension(zone_lookup_df)
            )
        )
    warehouse.run_together(*steps)

    warehouse.run_together(
        lambda: fact_table.replace(
            _build_fact_rows(warehouse, clean_df),
            progress,
            warehouse.constraints(FACT_TRIP),
        ),
        lambda: orphans_table.replace(_find_orphans(warehouse, clean_df), progress),
    )


def extend_star(warehouse: Warehouse) -> None:
    """Append new modeled trips, with their dates and providers, to the star schema. Existing rows are unchanged.

    The fact and orphans tables track processed loads in their metadata, so retries are idempotent.
    Falls back to a full rebuild if the modeled table's IDs were reassigned or a rebuild is incomplete.
    """
    progress = _build_progress_metadata(warehouse)
    fact_table = warehouse[FACT_TRIP]
    orphans_table = warehouse[TRIP_ORPHANS]
    if not _is_in_sync(warehouse):
        build_star(warehouse)
    elif fact_table.notes() != progress or orphans_table.notes() != progress:
        fact_candidates_df, orphan_candidates_df = (
            warehouse[TRIP_CLEAN].read(
                set(progress["loads"]).difference(table.notes()["loads"])
            )
            for table in (fact_table, orphans_table)
        )
        first_trips_df = _get_first_trip_per_license_and_date(fact_candidates_df)
        warehouse.run_together(
            lambda: dimensions.insert_missing_providers(
                warehouse, first_trips_df, arrival="trip_id"
            ),
            lambda: dimensions.insert_missing_dates(warehouse, first_trips_df),
            lambda: orphans_table.append(
                _find_orphans(warehouse, orphan_candidates_df), progress
            ),
        )
        fact_table.append(
            _build_fact_rows(warehouse, fact_candidates_df),
            progress,
            warehouse.constraints(FACT_TRIP),
        )


def retract_from_star(warehouse: Warehouse, loads: set[str]) -> None:
    """Delete the trips from the given modeled loads. Only affected date partitions are rewritten; IDs are unchanged."""
    if not _is_in_sync(warehouse):
        return
    retracted_df = warehouse[TRIP_CLEAN].read(loads)
    numbering_token = warehouse[TRIP_CLEAN].notes()["numbering"]
    for table in (
        warehouse[FACT_TRIP],
        warehouse[FACT_TRIP_COLD],
        warehouse[TRIP_ORPHANS],
    ):
        notes = table.notes()
        if notes.get("numbering") != numbering_token:
            continue
        notes["loads"] = sorted(set(notes.get("loads", [])) - loads)
        if table.spec.partitioning:
            partitions = table.partitions_of(retracted_df)
            table.replace_partitions(
                table.read(partitions).join(retracted_df, "trip_id", "left_anti"),
                partitions,
                notes,
            )
        else:
            table.replace(
                table.read().join(retracted_df, "trip_id", "left_anti"), notes
            )


def reprocess_orphans(warehouse: Warehouse) -> DataFrame:
    """Move orphans whose dimension keys now resolve into the fact table, and return them as fact rows.

    Zones are a late-arriving dimension: trips often reference one before the lookup has it. The fact table is
    written first, skipping existing IDs, so a failure before the orphans table is rewritten creates no duplicates.
    """
    if not _is_in_sync(warehouse):
        raise MissingStep(
            "the star is unfinished or older than the modeled table: build it first"
        )
    fact_table = warehouse[FACT_TRIP]
    orphans_table = warehouse[TRIP_ORPHANS]
    orphans_df = orphans_table.read().drop("reasons")
    resolved_df = materialize(
        _build_fact_rows(warehouse, orphans_df).selectExpr(*FACT_TRIP.columns)
    )
    inserts_df = resolved_df.join(
        fact_table.read(fact_table.partitions_of(resolved_df)), "trip_id", "left_anti"
    )
    fact_table.append(inserts_df, check=warehouse.constraints(FACT_TRIP))
    orphans_table.replace(_find_orphans(warehouse, orphans_df), orphans_table.notes())
    log.info(
        "%d orphans now resolve and are in %s", resolved_df.count(), FACT_TRIP.full_name
    )
    return resolved_df


def audit_star(warehouse: Warehouse) -> DataFrame:
    """Return the current violation count for every constraint in the star schema.

    Writes validate only their own rows. This audit also detects violations caused by later changes
    to other tables, such as removing a zone that trips still reference.
    """
    audit_dfs = (
        warehouse.violations(spec, warehouse[spec].read()).selectExpr(
            f"'{spec.name}' AS table_name", "*"
        )
        for spec in STAR_TABLES
    )
    return reduce(DataFrame.union, audit_dfs)


def _get_first_trip_per_license_and_date(clean_df: DataFrame) -> DataFrame:
    """Materialize the first trip ID per license and date, so the provider and date dimensions share one scan."""
    pickup_day = F.expr(day_start("pickup_datetime")).alias("pickup_datetime")
    return materialize(
        clean_df.groupBy("hvfhs_license_num", pickup_day).agg(
            F.min("trip_id").alias("trip_id")
        )
    )


def _build_fact_rows(warehouse: Warehouse, clean_df: DataFrame) -> DataFrame:
    """Return the modeled trips that match the stored dimensions, with their foreign keys added."""
    providers_df = (
        warehouse[DIM_PROVIDER].read().select("hvfhs_license_num", "provider_id")
    )
    matched_df = rules.filter_by_known_zones(
        clean_df, read_zone_dimension(warehouse), _LOCATION_COLUMNS
    )
    return matched_df.join(providers_df, "hvfhs_license_num").selectExpr(
        "*", *FACT_KEY_EXPRS
    )


def _find_orphans(warehouse: Warehouse, clean_df: DataFrame) -> DataFrame:
    return rules.find_invalid_rows(
        rules.with_zone_check(
            clean_df, read_zone_dimension(warehouse), _LOCATION_COLUMNS
        ),
        rules.FACT_RULES,
    )


def _build_progress_metadata(warehouse: Warehouse) -> dict:
    """Return the metadata for a table that has processed all modeled loads."""
    modeled_version = warehouse[TRIP_CLEAN].version()
    if not modeled_version.number:
        raise MissingStep("the warehouse has no modeled table yet")
    return {
        "numbering": modeled_version.notes["numbering"],
        "loads": sorted(modeled_version.notes["loads"]),
    }


def _is_in_sync(warehouse: Warehouse) -> bool:
    """Return whether the star schema was fully built with the modeled table's current ``numbering`` token."""
    numbering_tokens = {
        warehouse[spec].notes().get("numbering")
        for spec in (TRIP_CLEAN, FACT_TRIP, TRIP_ORPHANS)
    }
    return len(numbering_tokens) == 1 and None not in numbering_tokens
