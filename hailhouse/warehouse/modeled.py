"""The modeled layer: staged trips filtered, cast and assigned surrogate IDs.

The modeled and rejects tables are partitioned by staging load. Their metadata lists the processed ``loads``.
The modeled table also tracks the highest ID ever assigned (``last_id``), a high-water mark that never decreases.
"""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.operators.constraints import ConstraintError, enforce_ids
from hailhouse.operators.numbering import add_sequential_ids, number_rows
from hailhouse.schemas import TRIP
from hailhouse.session import limit_codegen_method_size, get_shuffle_partitions
from hailhouse.sources.scratch import checkpoint
from hailhouse.sources.table import Validator
from hailhouse.warehouse import measures, rules
from hailhouse.warehouse.loads import StagedLoads
from hailhouse.warehouse.store import Warehouse
from hailhouse.warehouse.tables import TRIP_CLEAN, TRIP_REJECTS

log = logging.getLogger(__name__)

_WriteFn = Callable[[DataFrame, dict, Validator, str | None], None]

# Load key for trips passed in directly, bypassing staging. No file can replace this load.
_UNSTAGED = "unstaged"

# Sort order used to assign reproducible trip IDs.
_ID_SORT_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "hvfhs_license_num",
    "dispatching_base_num",
)


def build_modeled(warehouse: Warehouse, staged_df: DataFrame | None = None) -> None:
    """Overwrite the modeled table with the clean trips from staging, or from ``staged_df`` if provided.

    Trips get consecutive IDs starting at 1. Rows that fail a cleaning rule, such as a range
    check, are written to the rejects table with their rejection reasons.
    """
    loads = [_UNSTAGED]
    if staged_df is None:
        staging = StagedLoads(warehouse)
        loads = sorted(staging.keys())
        staged_df = staging.read(loads)

    # A new ``numbering`` token invalidates the trip IDs stored in the star schema.
    notes = {"loads": [], "last_id": 0, "numbering": uuid.uuid4().hex}
    warehouse.run_together(
        lambda: _write_clean_trips(
            warehouse[TRIP_CLEAN].replace, staged_df, loads, notes
        ),
        lambda: warehouse[TRIP_REJECTS].replace(
            _find_rejected_trips(staged_df),
            {"loads": loads},
            into=_single_load_or_none(loads),
        ),
    )


def extend_modeled(warehouse: Warehouse) -> None:
    """Append unprocessed staging loads to the modeled table, continuing its ID sequence.

    Each table commits its load keys together with the rows, so retries are idempotent. If a load is
    re-ingested or deduplicated after it was modeled, the change is not applied until the next ``build_modeled``.
    """
    staging = StagedLoads(warehouse)
    clean_table = warehouse[TRIP_CLEAN]
    rejects_table = warehouse[TRIP_REJECTS]
    if not (clean_table.exists() and rejects_table.exists()):
        build_modeled(warehouse)
        return

    def append_clean_trips() -> None:
        notes = clean_table.notes()
        if new_loads := sorted(staging.keys().difference(notes["loads"])):
            _write_clean_trips(
                clean_table.append, staging.read(new_loads), new_loads, notes
            )

    def append_rejected_trips() -> None:
        processed_loads = rejects_table.notes()["loads"]
        if new_loads := sorted(staging.keys().difference(processed_loads)):
            rejects_table.append(
                _find_rejected_trips(staging.read(new_loads)),
                {"loads": [*processed_loads, *new_loads]},
                into=_single_load_or_none(new_loads),
            )

    warehouse.run_together(append_clean_trips, append_rejected_trips)


def get_replaced_loads(warehouse: Warehouse) -> set[str]:
    """Return the keys of loads that were modeled but have since been replaced in staging."""
    modeled_loads = {
        load
        for spec in (TRIP_CLEAN, TRIP_REJECTS)
        for load in warehouse[spec].notes().get("loads", [])
    }
    return modeled_loads - StagedLoads(warehouse).keys() - {_UNSTAGED}


def retract_modeled(warehouse: Warehouse, loads: set[str]) -> None:
    """Drop the given loads from the modeled and rejects tables. Their trip IDs are not reused."""
    for table in (warehouse[TRIP_REJECTS], warehouse[TRIP_CLEAN]):
        if table.exists():
            table.drop_partitions(
                loads, {"loads": sorted(set(table.notes()["loads"]) - loads)}
            )


def get_last_trip_id(warehouse: Warehouse) -> int:
    """Return the highest trip ID assigned so far, or 0 if there is none."""
    return warehouse[TRIP_CLEAN].notes()["last_id"]


def with_reproducible_ids(trips: DataFrame) -> DataFrame:
    """Return trips with a non-null pickup time, numbered from 1 in pickup order regardless of file layout."""
    trips_with_pickup = trips.where("pickup_datetime IS NOT NULL")
    sort_order = [F.asc_nulls_last(name) for name in _ID_SORT_COLUMNS]
    return add_sequential_ids(
        trips_with_pickup,
        "trip_id",
        sort_order,
        tasks=get_shuffle_partitions(trips.sparkSession),
    )


def _write_clean_trips(
    write_fn: _WriteFn, staged_df: DataFrame, loads: list[str], notes: dict
) -> None:
    """Assign IDs to clean trips during the write, and validate the IDs before committing.

    Spark partitions the input files identically for the count and the write, unless the cluster is
    resized in between. Only then is the write retried from a checkpoint, which has fixed partitioning.
    """

    def write_with_ids(clean_df: DataFrame) -> None:
        numbered_df, id_range = number_rows(clean_df, "trip_id", notes["last_id"] + 1)
        typed_df = measures.with_decimal_measures(measures.with_measures(numbered_df))
        updated_notes = {
            **notes,
            "loads": [*notes["loads"], *loads],
            "last_id": id_range.stop - 1,
        }
        with limit_codegen_method_size(staged_df.sparkSession):
            write_fn(
                typed_df,
                updated_notes,
                lambda written_df: enforce_ids(written_df, "trip_id", id_range),
                _single_load_or_none(loads),
            )

    trips = rules.filter_clean_trips(
        staged_df.selectExpr(
            *TRIP, *([] if _single_load_or_none(loads) else ["load_key"])
        )
    )
    try:
        write_with_ids(trips)
    except ConstraintError as error:
        log.warning("numbering the trips again from a checkpoint: %s", error)
        write_with_ids(checkpoint(trips))


def _find_rejected_trips(staged_df: DataFrame) -> DataFrame:
    return rules.find_invalid_rows(staged_df, rules.CLEAN_RULES)


def _single_load_or_none(loads: list[str]) -> str | None:
    return loads[0] if len(loads) == 1 else None
