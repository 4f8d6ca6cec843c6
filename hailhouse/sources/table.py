"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet directory deletes it first, so an interrupted job loses data. Instead, each
write goes to a new directory and is committed by a small version file listing the directories that
make up the table. Until that file exists, readers see the previous version, so a job can read the
table it is overwriting. Files are never deleted. Each table supports one writer at a time.

    <table>/data/write_id=<id>/[<partition column>=<value>/]part-*.parquet
    <table>/versions/<page>/<number>.json
"""

import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailhouse.schemas import Schema, to_ddl
from hailhouse.session import get_shuffle_partitions
from hailhouse.sources import catalog
from hailhouse.sources.filesystem import FileSystem
from hailhouse.sources.frames import conform_to_schema, create_local_df
from hailhouse.sources.scratch import materialize

Validator = Callable[[DataFrame], None]

# Minimum shuffle partitions for a clustered write, so that its few distinct keys rarely collide.
_MIN_SLOTS = 200
_NUM_SALT_BUCKETS = 8

TARGET_FILE_BYTES = 128 * 2**20
# The latest version is found by listing the page directories, then only the files in the last page.
_VERSIONS_PER_PAGE = 1000


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column, its type, and the SQL expression that derives it when absent."""

    column: str
    kind: str
    expression: str

    def within(self, df: DataFrame, partitions: Iterable[str]) -> DataFrame:
        """Filter the DataFrame to rows in the given partitions."""
        return df.where(F.expr(self.expression).cast("string").isin(list(partitions)))


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage layout.

    With ``sort_by``, rows are clustered by the partition column (or the first sort column if unpartitioned)
    and sorted before writing. ``foreign_keys`` maps a column to the table it references.
    """

    layer: str
    name: str
    columns: Schema
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    foreign_keys: Mapping[str, "TableSpec"] = field(default_factory=dict)
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    appendable: bool = False

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def folder_columns(self) -> Schema:
        """The columns encoded in directory names; empty for a single-directory table."""
        if self.partitioning:
            return {
                "write_id": "string",
                self.partitioning.column: self.partitioning.kind,
            }
        return {"write_id": "string"} if self.appendable else {}


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``notes`` holds job progress metadata, committed atomically with the data."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class CompactionPlan(NamedTuple):
    """Directories of small files to compact, and their ``rows`` with one Spark partition per output file."""

    folders: list[str]
    rows: DataFrame


class Table:
    """A versioned Parquet table.

    On writes, ``notes`` is metadata committed with the data. ``check`` validates the written rows before
    they become visible and may raise to abort the commit. If all rows belong to one partition, passing it
    as ``into`` avoids a sort by partition.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._files = FileSystem(spark, path)
        self.path = self._files.absolute(path)
        self.data_path = f"{self.path}/data"

    def version(self) -> TableVersion:
        for page in reversed(self._files.glob(f"{self.path}/versions/*")):
            if latest_file := self._files.last_match(f"{page}/*.json"):
                return TableVersion(**json.loads(self._files.read_text(latest_file)))
        return TableVersion()

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self.version().number > 0

    def notes(self) -> dict:
        return self.version().notes

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current version with columns in schema order, optionally limited to ``partitions``."""
        folders = self.version().folders
        return self._scan(
            folders
            if partitions is None
            else _filter_by_partitions(folders, partitions)
        )

    def partitions(self) -> set[str]:
        """Return the partitions that contain data."""
        return {partition_of(folder) for folder in self.version().folders}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that ``df`` maps to. Collects one value per partition to the driver."""
        existing = self.partitions()
        if not existing:
            return set()
        partition_values = (
            df.selectExpr(self.spec.partitioning.expression).distinct().collect()
        )
        return existing.intersection(str(value) for (value,) in partition_values)

    def replace(
        self,
        df: DataFrame,
        notes: dict | None = None,
        check: Validator | None = None,
        into: str | None = None,
    ) -> None:
        """Overwrite all data and all ``notes`` metadata."""
        current = self.version()
        self._commit(
            TableVersion(current.number, current.folders),
            current.folders,
            self._write(df, into),
            notes,
            check,
        )

    def append(
        self,
        df: DataFrame,
        notes: dict | None = None,
        check: Validator | None = None,
        into: str | None = None,
    ) -> None:
        if not self.spec.folder_columns:
            raise TypeError(f"{self.spec.full_name} is not declared appendable")
        self._commit(self.version(), [], self._write(df, into), notes, check)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable,
        notes: dict | None = None,
        into: str | None = None,
    ) -> None:
        """Atomically drop the given partitions and append ``df``. Data in other partitions is preserved."""
        current = self.version()
        self._commit(
            current,
            _filter_by_partitions(current.folders, partitions),
            self._write(df, into),
            notes,
        )

    def merge_folders(self, plan: CompactionPlan, notes: dict | None = None) -> None:
        """Atomically replace the plan's directories with its compacted data."""
        self._commit(self.version(), plan.folders, self._write(plan.rows), notes)

    def drop_partitions(self, partitions: Iterable, notes: dict | None = None) -> None:
        """Drop the given partitions. This is a metadata-only operation."""
        current = self.version()
        self._commit(
            current, _filter_by_partitions(current.folders, partitions), [], notes
        )

    def upsert(
        self, df: DataFrame, keep_if: str = "true", notes: dict | None = None
    ) -> None:
        """Upsert rows by key, rewriting only the affected partitions. Rows that fail ``keep_if`` act as deletes."""
        df = materialize(conform_to_schema(df, self.spec.columns))
        partitions = self.partitions_of(df)
        target_df = self.read(partitions)
        keys_match = reduce(
            Column.__and__,
            (target_df[name].eqNullSafe(df[name]) for name in self.spec.key),
        )
        self.replace_partitions(
            target_df.join(df, keys_match, "left_anti").union(df.where(keep_if)),
            partitions,
            notes,
        )

    def compact(self) -> int:
        """Compact each partition that spans multiple writes, and return the number of partitions rewritten.

        For an unpartitioned table, compact the directories of small files and return their count instead.
        """
        if not self.spec.partitioning:
            if plan := self.small_file_merge(TARGET_FILE_BYTES):
                self.merge_folders(plan)
            return len(plan.folders) if plan else 0
        write_counts = Counter(map(partition_of, self.version().folders))
        fragmented = [
            partition for partition, count in write_counts.items() if count > 1
        ]
        if fragmented:
            self.replace_partitions(self.read(fragmented), fragmented)
        return len(fragmented)

    def small_file_merge(self, target_bytes: int) -> CompactionPlan | None:
        """Plan the compaction of all directories with no file larger than half of ``target_bytes``.

        Return None if compaction would not reduce the file count.
        """
        folders = self.version().folders
        if not folders:
            return None
        files_df = (
            self._scan(folders)
            .select("_metadata.file_path", "_metadata.file_size")
            .distinct()
        )
        sizes_df = files_df.groupBy(
            F.regexp_extract("file_path", ".*/(write_id=.*)/", 1).alias("folder")
        ).agg(
            F.sum("file_size").alias("bytes"),
            (F.max("file_size") > target_bytes / 2).alias("large"),
        )
        large_folders, small_bytes = sizes_df.selectExpr(
            "collect_list(if(large, folder, NULL))", "sum(if(large, 0, bytes))"
        ).first()
        small_folders = sorted(set(folders).difference(large_folders))
        num_files = math.ceil((small_bytes or 1) / target_bytes)
        df = self._scan(small_folders)
        if len(df.inputFiles()) <= num_files:
            return None
        # A rebalance would size partitions by shuffle bytes rather than by file size.
        return CompactionPlan(
            small_folders,
            df.repartitionByRange(
                num_files, "_metadata.file_path", "_metadata.row_index"
            ),
        )

    def add_notes(self, notes: dict) -> None:
        self._commit(self.version(), [], [], notes)

    def unused_paths(self) -> list[str]:
        """List directories and version files left by superseded versions and aborted writes, for a retention job."""
        current = self.version()
        active_paths = {
            self._version_file(current),
            *(f"{self.data_path}/{folder}" for folder in current.folders),
        }
        all_paths = self._leaf_folders("write_id=*") + self._files.glob(
            f"{self.path}/versions/*/*"
        )
        return [path for path in all_paths if path not in active_paths]

    def _commit(
        self,
        base: TableVersion,
        removed: list[str],
        added: list[str],
        notes: dict | None,
        check: Validator | None = None,
    ) -> None:
        """Commit the version after ``base``. Fails if a concurrent writer has already committed that version."""
        if check:
            check(self._scan(added))
        folders = sorted(set(base.folders).difference(removed).union(added))
        version = TableVersion(
            base.number + 1, folders, {**base.notes, **(notes or {})}
        )
        self._files.create_text(
            self._version_file(version), json.dumps(asdict(version))
        )
        catalog.refresh(self, base, version)

    def _version_file(self, version: TableVersion) -> str:
        return f"{self.path}/versions/{version.number // _VERSIONS_PER_PAGE:09d}/{version.number:012d}.json"

    def _write(self, df: DataFrame, into: str | None = None) -> list[str]:
        """Write ``df`` to a new, uncommitted location and return the directories written."""
        partitioning, folder = self.spec.partitioning, _new_write_dir_name()
        if into:
            folder = f"{folder}/{partitioning.column}={into}"
            columns = {
                name: dtype
                for name, dtype in self.spec.columns.items()
                if name != partitioning.column
            }
            conform_to_schema(df, columns).write.parquet(f"{self.data_path}/{folder}")
            return [folder]
        partition_by = {partitioning.column: partitioning.kind} if partitioning else {}
        if partitioning and partitioning.column not in df.columns:
            df = df.selectExpr(
                "*", f"{partitioning.expression} AS {partitioning.column}"
            )
        df = conform_to_schema(df, {**self.spec.columns, **partition_by})
        if self.spec.sort_by:
            df = _cluster_and_sort(df, [*partition_by, *self.spec.sort_by])
        df.write.partitionBy(*partition_by).parquet(f"{self.data_path}/{folder}")
        return [
            path.removeprefix(f"{self.data_path}/")
            for path in self._leaf_folders(folder)
        ]

    def _leaf_folders(self, pattern: str) -> list[str]:
        return self._files.glob(
            f"{self.data_path}/{pattern}" + ("/*=*" if self.spec.partitioning else "")
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.spec.columns)
        reader = self.spark.read.schema(
            to_ddl({**self.spec.columns, **self.spec.folder_columns})
        )
        if self.spec.folder_columns:
            reader = reader.option("basePath", self.data_path)
        return reader.parquet(
            *(f"{self.data_path}/{folder}" for folder in folders)
        ).selectExpr(*self.spec.columns)


def _cluster_and_sort(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Cluster rows into a few partitions per value of the first sort column, then sort within partitions.

    A key that occurs throughout the input is salted by its source partition ID. Unlike
    repartition, rebalance then splits any remaining oversized partitions and coalesces small ones.
    """
    num_partitions = max(get_shuffle_partitions(df.sparkSession), _MIN_SLOTS)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % _NUM_SALT_BUCKETS)
    return (
        salted_df.hint("rebalance", num_partitions, sort_cols[0], "_salt")
        .drop("_salt")
        .sortWithinPartitions(*sort_cols)
    )


def _new_write_dir_name() -> str:
    return f"write_id={uuid.uuid4().hex[:16]}"


def partition_of(folder: str) -> str:
    return folder.rpartition("=")[2]


def _filter_by_partitions(folders: list[str], partitions: Iterable) -> list[str]:
    partition_values = {str(value) for value in partitions}
    return [folder for folder in folders if partition_of(folder) in partition_values]
