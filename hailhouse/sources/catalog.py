"""Register stored tables in the Spark catalog so that SQL clients and views can query them by name.

Catalog tables are external: altering or dropping one never touches data files. A single-directory table is updated
by changing its location. A multi-directory table is a view of the active directories, over a partitioned table
``<name>_files``. In both cases, a single statement switches readers to the new version.
"""

from __future__ import annotations

import posixpath
from typing import TYPE_CHECKING

from hailhouse.functions.shapes import quoted
from hailhouse.schemas import to_ddl

if TYPE_CHECKING:
    from hailhouse.sources.table import Table, TableVersion

# Table properties that mark a catalog entry as owned by hailhouse and record its storage path and version.
_PATH = "hailhouse.path"
_VERSION = "hailhouse.version"


def register(table: Table) -> None:
    """Create the namespace and catalog table if missing, and sync the catalog to the current version."""
    spark = table.spark
    spec = table.spec
    table_name = _catalog_table_name(table)
    properties_by_name = {
        name: _get_table_properties(table, name)
        for name in {spec.full_name, table_name}
    }
    for name, properties in properties_by_name.items():
        if properties is not None and _PATH not in properties:
            raise ValueError(f"the catalog already has an unrelated {name}")
    if (
        properties_by_name[table_name]
        and properties_by_name[table_name][_PATH] != table.path
    ):
        spark.sql(f"DROP TABLE {table_name}")
    partitioned_by = (
        f"PARTITIONED BY ({', '.join(spec.folder_columns)})"
        if spec.folder_columns
        else ""
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {spec.layer} LOCATION {quoted(posixpath.dirname(table.path))}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({to_ddl({**spec.columns, **spec.folder_columns})}) "
        f"USING parquet {partitioned_by} LOCATION {quoted(table.data_path)} "
        f"TBLPROPERTIES ('{_PATH}' = {quoted(table.path)})"
    )
    _sync_to_version(table, table.version())


def refresh(table: Table, before: TableVersion, after: TableVersion) -> None:
    """Sync a registered table after a write. Partitions are listed only if the catalog missed a version."""
    properties = _get_table_properties(table, table.spec.full_name) or {}
    if properties.get(_PATH) == table.path:
        _sync_to_version(
            table,
            after,
            (
                set(before.folders)
                if properties.get(_VERSION) == str(before.number)
                else None
            ),
        )


def _catalog_table_name(table: Table) -> str:
    return table.spec.full_name + ("_files" if table.spec.folder_columns else "")


def _get_table_properties(table: Table, name: str) -> dict[str, str] | None:
    spark = table.spark
    return (
        dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if spark.catalog.tableExists(name)
        else None
    )


def _sync_to_version(
    table: Table, version: TableVersion, catalog_partitions: set[str] | None = None
) -> None:
    spark = table.spark
    table_name = _catalog_table_name(table)
    if not table.spec.folder_columns:
        location = (
            f"{table.data_path}/{version.folders[0]}"
            if version.folders
            else f"{table.path}/empty"
        )
        spark.sql(f"ALTER TABLE {table_name} SET LOCATION {quoted(location)}")
        return
    if catalog_partitions is None:
        catalog_partitions = {
            row[0] for row in spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        }
    if added := set(version.folders).difference(catalog_partitions):
        spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(map(_partition_clause, added))}"
        )
    _switch_view(table, version)
    if stale := catalog_partitions.difference(version.folders):
        spark.sql(
            f"ALTER TABLE {table_name} DROP IF EXISTS {', '.join(map(_partition_clause, stale))}"
        )


def _switch_view(table: Table, version: TableVersion) -> None:
    spec = table.spec
    folder_expr = " || '/' || ".join(
        f"'{column}=' || {column}" for column in spec.folder_columns
    )
    is_active = (
        f"{folder_expr} IN ({', '.join(map(quoted, version.folders))})"
        if version.folders
        else "false"
    )
    columns = (
        name for name in {**spec.columns, **spec.folder_columns} if name != "write_id"
    )
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {spec.full_name} "
        f"TBLPROPERTIES ('{_PATH}' = {quoted(table.path)}, '{_VERSION}' = '{version.number}') "
        f"AS SELECT {', '.join(columns)} FROM {_catalog_table_name(table)} WHERE {is_active}"
    )


def _partition_clause(folder: str) -> str:
    pairs = (part.split("=") for part in folder.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {quoted(value)}' for column, value in pairs)})"
