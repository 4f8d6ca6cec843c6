"""End-to-end jobs that span all warehouse layers."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from hailhouse import schemas
from hailhouse.plans.views import publish_views
from hailhouse.sources import catalog, zone_csv
from hailhouse.sources.parquet import read_validated
from hailhouse.sources.table import TableSpec
from hailhouse.warehouse.deliveries import DeliveryLoader
from hailhouse.warehouse.dimensions import (
    read_zone_file,
    overwrite_dimension,
    build_zone_dimension,
)
from hailhouse.warehouse.loads import StagedLoads
from hailhouse.warehouse.modeled import (
    build_modeled,
    extend_modeled,
    get_replaced_loads,
    retract_modeled,
)
from hailhouse.warehouse.staging import ingest_file
from hailhouse.warehouse.star import build_star, extend_star, retract_from_star
from hailhouse.warehouse.store import Warehouse
from hailhouse.warehouse.tables import (
    AUDIT_TABLES,
    DATA_TABLES,
    DIM_ZONE,
    TRIP_CLEAN,
    TRIP_RAW,
)

log = logging.getLogger(__name__)


def publish_catalog(
    warehouse: Warehouse, optional_specs: Sequence[TableSpec] = ()
) -> None:
    """Register the three namespaces, their typed tables and the views in the catalog, creating any that are missing.

    Tables in ``optional_specs`` are registered only if they have been written.
    """
    existing_specs = [spec for spec in optional_specs if warehouse[spec].exists()]
    for spec in (TRIP_RAW, TRIP_CLEAN, *AUDIT_TABLES, *existing_specs):
        catalog.register(warehouse[spec])
    publish_views(warehouse)


def read_zones(warehouse: Warehouse, path: str) -> DataFrame:
    """Read a zone list as a zone dimension, from CSV if the path ends in .csv and from Parquet otherwise."""
    if path.lower().endswith(".csv"):
        return read_zone_file(warehouse, zone_csv.read_lines(warehouse.spark, path))[0]
    return build_zone_dimension(
        read_validated(warehouse.spark, path, schemas.ZONE_LIST)
    )


def load_zones(warehouse: Warehouse, path: str) -> None:
    """Overwrite the zone dimension with the zone list at ``path``."""
    overwrite_dimension(warehouse, DIM_ZONE, read_zones(warehouse, path))


def build_warehouse(
    warehouse: Warehouse, trips_path: str, zones_path: str
) -> DataFrame:
    """Build every layer from a trip file and a zone list, publish the views and return the row counts.

    Every step overwrites the output of any previous or interrupted run, so the job is safe to rerun.
    """
    warehouse.run_together(
        lambda: ingest_file(warehouse, trips_path, replace=True),
        lambda: load_zones(warehouse, zones_path),
    )
    build_modeled(warehouse)
    build_star(warehouse)
    publish_catalog(warehouse)
    return count_table_rows(warehouse)


def load_new_deliveries(
    warehouse: Warehouse, delivered: DataFrame, retract: bool = False
) -> None:
    """Incrementally load each dataset's latest delivery into all layers, skipping those already loaded.

    By default the star schema is append-only and trip ids are stable, so a file that is redelivered after
    loading is double-counted. With ``retract``, its previous trips are deleted. All other trips keep their ids,
    and the corrected file's trips get previously unused ids.
    """
    DeliveryLoader(warehouse, delivered, replace_earlier=True).run()
    replaced_loads = get_replaced_loads(warehouse)
    if replaced_loads and retract:
        # Retract from the modeled layer last: while it still has these loads, a restart retries the retraction.
        retract_from_star(warehouse, replaced_loads)
        retract_modeled(warehouse, replaced_loads)
    elif replaced_loads:
        log.warning(
            "the star holds trips of files that were sent again; retract them or rebuild"
        )
    extend_modeled(warehouse)
    extend_star(warehouse)


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return ``layer``, ``table_name`` and ``row_count`` for the staging, modeled and star schema tables."""
    counts = (
        warehouse[spec]
        .read()
        .selectExpr(f"'{spec.layer}'", f"'{spec.name}'", "count(*)")
        for spec in DATA_TABLES
    )
    return reduce(DataFrame.union, counts).toDF("layer", "table_name", "row_count")


def compact_tables(
    warehouse: Warehouse, optional_specs: Sequence[TableSpec] = ()
) -> list[str]:
    """Compact the small files written by loads and streams, and return all unreferenced paths.

    These paths are not deleted, because a running query may still be reading them.
    """
    tables = [
        warehouse[spec] for spec in (*DATA_TABLES, *AUDIT_TABLES, *optional_specs)
    ]
    for table in tables:
        if table.spec is TRIP_RAW:
            StagedLoads(warehouse).merge_small_files()
        else:
            table.compact()
    return [path for table in tables for path in table.unused_paths()]
