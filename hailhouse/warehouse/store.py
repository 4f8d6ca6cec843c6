"""Warehouse storage: a directory of tables with one subdirectory per layer."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hailhouse.operators.constraints import raise_on_violations, violations
from hailhouse.sources.scratch import create_scratch_dir
from hailhouse.sources.table import Validator, Table, TableSpec


class MissingStep(RuntimeError):
    """Raised when a job depends on an upstream table that has not been built yet."""


class Warehouse:
    """Provides access to the tables under ``root``. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory, scoped to the application's lifetime."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.folder(spec.layer, spec.name), spec)

    def folder(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def violations(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Count the rows in ``df`` that violate each constraint declared by ``spec``."""
        parent_keys = {
            column: self[parent].read().select(*parent.key)
            for column, parent in spec.foreign_keys.items()
        }
        unique_keys = [spec.key, *((column,) for column in spec.unique)]
        required_columns = [
            column for column in spec.required if column not in parent_keys
        ]
        return violations(df, unique_keys, required_columns, parent_keys)

    def constraints(self, spec: TableSpec) -> Validator:
        """Return a validator that prevents a write from committing if it violates the table's constraints."""
        return lambda df: raise_on_violations(self.violations(spec, df), spec.full_name)

    def run_together(self, *steps: Callable[[], object]) -> None:
        """Run steps that write to different tables concurrently, so small jobs don't leave the cluster idle."""
        with ThreadPoolExecutor(len(steps)) as pool:
            for future in [
                pool.submit(inheritable_thread_target(self.spark)(step))
                for step in steps
            ]:
                future.result()
