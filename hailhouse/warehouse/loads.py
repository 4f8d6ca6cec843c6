"""Manage the staging table as a set of loads that can be read or replaced independently.

Each load starts in its own partition. Deduplication and compaction combine rows from several loads into a
shared partition, whose loads are listed in the table metadata. A row that appears in several loads is owned
by the first, and records its full lineage in ``origins``.
"""

import logging
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailhouse.schemas import TRIP
from hailhouse.sources.scratch import materialize
from hailhouse.sources.table import TARGET_FILE_BYTES, partition_of
from hailhouse.warehouse.store import Warehouse
from hailhouse.warehouse.tables import ORIGIN_SCHEMA, TRIP_RAW

log = logging.getLogger(__name__)

_ORIGINS_EXPR = f"coalesce(origins, array(struct({', '.join(ORIGIN_SCHEMA)})))"


class StagedLoads:
    """Provides access to the loads in a warehouse's staging table by load key."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse[TRIP_RAW]

    def keys(self) -> set[str]:
        return set().union(*self._by_folder().values())

    def read(self, keys: Iterable[str]) -> DataFrame:
        """Read the given loads, scanning only the partitions that contain them."""
        keys = set(keys)
        partitions = [
            partition
            for partition, load_keys in self._by_folder().items()
            if keys.intersection(load_keys)
        ]
        return self.table.read(partitions).where(F.col("load_key").isin(sorted(keys)))

    def add(
        self,
        df: DataFrame,
        should_replace: Callable[[str], bool],
        target_partition: str | None = None,
    ) -> None:
        """Atomically add rows and remove the loads whose key satisfies ``should_replace``.

        A row that also appears in another load is retained. It is reassigned to that load under a new key,
        ``<key>_<suffix>``, so that downstream layers reprocess it when they retract the replaced load.
        """
        suffix = uuid.uuid4().hex[:8]
        rewritten_partitions = []
        shared_partitions = dict(self.table.notes().get("shared", {}))
        for partition, load_keys in self._by_folder().items():
            replaced_keys = [
                key for key in load_keys if should_replace(key.partition("_")[0])
            ]
            if replaced_keys:
                rewritten_partitions.append(partition)
                shared_partitions.pop(partition, None)
            if 0 < len(replaced_keys) < len(load_keys):
                retained = materialize(
                    _remove_origins(self.table.read([partition]), replaced_keys, suffix)
                )
                retained_keys = {
                    key for (key,) in retained.select("load_key").distinct().collect()
                }
                shared_partitions[partition] = sorted(
                    retained_keys.union(load_keys).difference(replaced_keys)
                )
                df = _with_folder_column(df).unionByName(
                    retained.withColumn("folder", F.lit(partition))
                )
                target_partition = None
        self.table.replace_partitions(
            df,
            rewritten_partitions,
            {"shared": shared_partitions},
            into=target_partition,
        )

    def fold_repeats(self) -> int:
        """Deduplicate on all trip columns and return the number of rows removed.

        Each remaining row's ``copies`` holds its total number of occurrences across all loads.
        """
        staged = self.table.read()
        shared_partition = _new_shared_folder_name()
        origin_columns = [name for name in ORIGIN_SCHEMA if name != "copies"]
        # Aggregate per load first, so each row has one origin per load regardless of its duplicate count.
        per_load = staged.selectExpr(*TRIP, f"inline({_ORIGINS_EXPR})").groupBy(
            *TRIP, *origin_columns
        )
        per_trip = per_load.agg(F.sum("copies").alias("copies")).groupBy(*TRIP)
        deduplicated = _to_staging_schema(
            per_trip.agg(
                F.sort_array(F.collect_list(F.struct(*ORIGIN_SCHEMA))).alias("origins")
            )
        )
        partitioned = deduplicated.withColumn(
            "folder", F.expr(f"if(origins IS NULL, load_key, '{shared_partition}')")
        )
        self.table.replace_partitions(
            partitioned,
            self.table.partitions(),
            {"shared": {shared_partition: sorted(self.keys())}},
        )
        removed_count = staged.count() - self.table.read().count()
        log.info("removed %s repeated rows from staging", f"{removed_count:,}")
        return removed_count

    def merge_small_files(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact small files across loads into files of about ``target_bytes``, without changing any rows."""
        if compaction := self.table.small_file_merge(target_bytes):
            loads_by_partition = self._by_folder()
            target_partition = _new_shared_folder_name()
            shared_partitions = {
                partition: load_keys
                for partition, load_keys in loads_by_partition.items()
                if load_keys != [partition]
            }
            shared_partitions[target_partition] = sorted(
                {
                    key
                    for folder in compaction.folders
                    for key in loads_by_partition[partition_of(folder)]
                }
            )
            shared_compaction = compaction._replace(
                rows=compaction.rows.withColumn("folder", F.lit(target_partition))
            )
            self.table.merge_folders(shared_compaction, {"shared": shared_partitions})

    def _by_folder(self) -> dict[str, list[str]]:
        version = self.table.version()
        shared_partitions = version.notes.get("shared", {})
        return {
            partition: shared_partitions.get(partition, [partition])
            for partition in map(partition_of, version.folders)
        }


def _remove_origins(df: DataFrame, replaced_keys: list[str], suffix: str) -> DataFrame:
    retained = df.withColumn(
        "origins",
        F.filter(
            F.expr(_ORIGINS_EXPR), lambda origin: ~origin.load_key.isin(replaced_keys)
        ),
    )
    retained = retained.where("size(origins) > 0")

    def rekey_if_new_owner(origin: Column, index: Column) -> Column:
        rekeyed = origin.withField(
            "load_key",
            F.concat(F.substring_index(origin.load_key, "_", 1), F.lit(f"_{suffix}")),
        )
        return F.when(
            (index == 0) & (origin.load_key != F.col("load_key")), rekeyed
        ).otherwise(origin)

    return _to_staging_schema(
        retained.withColumn("origins", F.transform("origins", rekey_if_new_owner))
    )


def _to_staging_schema(df: DataFrame) -> DataFrame:
    """Project trips and their ``origins`` onto the staging schema."""
    return df.selectExpr(
        *TRIP,
        *(f"origins[0].{name} AS {name}" for name in ORIGIN_SCHEMA if name != "copies"),
        "aggregate(origins, 0L, (total, origin) -> total + origin.copies) AS copies",
        "if(size(origins) > 1, origins, NULL) AS origins",
    )


def _with_folder_column(df: DataFrame) -> DataFrame:
    return (
        df
        if "folder" in df.columns
        else df.selectExpr(*TRIP_RAW.columns, "load_key AS folder")
    )


def _new_shared_folder_name() -> str:
    return f"shared-{uuid.uuid4().hex[:16]}"
