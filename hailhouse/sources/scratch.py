"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hailhouse.session import default_setting
from hailhouse.sources.filesystem import FileSystem

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    root = _get_checkpoint_root(spark)
    return FileSystem(spark, root).create_temporary_folder(root, f"hailhouse-{label}")


class ScratchTable:
    """A DataFrame materialized in a new scratch directory.

    ``rows`` reads the data back, and ``totals`` holds the values of the named SQL aggregates. Upstream shuffle
    files are cleaned up immediately, so a multi-step job needs disk space only for its largest step.
    """

    def __init__(
        self, rows: DataFrame, partition_by: str | None = None, /, **aggregates: str
    ):
        spark = rows.sparkSession
        observation = Observation()
        root = _get_checkpoint_root(spark)
        self._files = FileSystem(spark, root)
        self._partition_by = partition_by
        self._path = (
            f"{self._files.create_temporary_folder(root, 'hailhouse-step')}/rows"
        )
        if aggregates:
            rows = rows.observe(
                observation,
                *(F.expr(expr).alias(name) for name, expr in aggregates.items()),
            )
        with default_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
            rows.write.parquet(self._path, partitionBy=partition_by)
        materialized_df = spark.read.schema(rows.schema).parquet(self._path)
        self.rows = (
            materialized_df.select(*rows.columns) if partition_by else materialized_df
        )
        self.totals = observation.get if aggregates else {}

    def discard(self, partition: str | None = None) -> None:
        """Delete one partition's files, or all files, without waiting for the application to exit."""
        path = (
            self._path
            if partition is None
            else f"{self._path}/{self._partition_by}={quote(partition, safe='')}"
        )
        self._files.remove_temporary(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch directory and read it back, so it is computed only once.

    This truncates the lineage and gives the planner the actual size of the result. Spark then
    broadcasts it in a join if it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles
    it otherwise, which is why lookups derived from trips need no broadcast hint.
    """
    return ScratchTable(rows).rows


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and compute the named SQL aggregates over all rows in the same pass."""
    scratch_table = ScratchTable(rows, **aggregates)
    return scratch_table.rows, scratch_table.totals


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, preserving its partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    root = _get_checkpoint_root(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame while the block runs. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hailhouse-"))
    return sc.getCheckpointDir()
