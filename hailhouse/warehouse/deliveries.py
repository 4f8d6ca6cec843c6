"""Load landed files into staging exactly once, even if the job is interrupted.

A delivery is complete once it has a SUCCESS entry in the run log. Each delivery is written to its own
staging partition, so a restart overwrites the partition of any incomplete delivery.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.sources.frames import create_local_df
from hailhouse.sources.scratch import materialize
from hailhouse.warehouse.loads import StagedLoads
from hailhouse.warehouse.run_log import SUCCESS, LoadCounts, Run, RunLog
from hailhouse.warehouse.staging import load_count_aggregates, build_staging_rows
from hailhouse.warehouse.store import Warehouse
from hailhouse.warehouse.tables import LOAD_KEY_EXPR

DELIVERY_KEY = ["delivery_id", "dataset"]


class Delivery(NamedTuple):
    delivery_id: int
    dataset: str
    load_key: str

    def new_run(self) -> Run:
        return Run(self.dataset, self.delivery_id)


class DeliveryLoader:
    """Loads the ``delivered`` trips, which include their delivery id, dataset and delivery time.

    A redelivered file is loaded alongside its earlier deliveries. With ``replace_earlier`` it replaces
    them atomically, so readers see either the old rows or the new ones. For completed or
    superseded deliveries, only the id and dataset columns are read.
    """

    _FINISHED = (SUCCESS,)

    def __init__(
        self, warehouse: Warehouse, delivered: DataFrame, replace_earlier: bool = False
    ):
        self._staging = StagedLoads(warehouse)
        self._log = RunLog(warehouse)
        self._delivered = delivered
        self._replace_earlier = replace_earlier
        self._landed = materialize(delivered.select(DELIVERY_KEY).distinct())

    def run(self, batch_size: int = 200) -> int:
        """Load all pending deliveries and return the number loaded.

        Each batch is written by one Spark job, which bounds the work lost on interruption.
        """
        loaded_count = 0
        for batch in self.batches(batch_size):
            self.load(batch)
            loaded_count += len(batch)
        return loaded_count

    def batches(self, size: int) -> Iterator[list[Delivery]]:
        """Yield batches of pending deliveries in arrival order, re-querying before each batch."""
        while batch := self._pending().orderBy(DELIVERY_KEY).limit(size).collect():
            yield [Delivery(*row) for row in batch]
            if len(batch) < size:
                return

    def load(self, batch: Sequence[Delivery]) -> None:
        """Stage the batch, logging one run per delivery."""
        runs = {delivery.load_key: delivery.new_run() for delivery in batch}
        with self._log.running(list(runs.values())):
            for load_key, *counts in (
                self._rows(batch)
                .groupBy("load_key")
                .agg(*load_count_aggregates())
                .collect()
            ):
                runs[load_key].counts = LoadCounts(*counts)
            self.write(batch)

    def write(self, batch: Sequence[Delivery]) -> None:
        """Stage the batch's accepted rows, overwriting any previous attempt."""
        get_match_key = _get_dataset_hash if self._replace_earlier else str
        keys_to_replace = {get_match_key(delivery.load_key) for delivery in batch}
        self._staging.add(
            build_staging_rows(self._rows(batch)),
            lambda key: get_match_key(key) in keys_to_replace,
        )

    def status(self) -> DataFrame:
        """Return each delivery's logged counters with its actual counts of staged rows and SUCCESS entries."""
        counters = ("rows_read", "rows_loaded", "rejected_rows")
        logged_counts = (
            self._finished()
            .groupBy(DELIVERY_KEY)
            .agg(
                *(F.max(counter).alias(counter) for counter in counters),
                F.count("*").alias("success_runs"),
            )
        )
        staged_counts = (
            self._staging.table.read()
            .groupBy(DELIVERY_KEY)
            .agg(F.count("*").alias("staged_rows"))
        )
        return (
            self._landed.join(logged_counts, DELIVERY_KEY, "left")
            .join(staged_counts, DELIVERY_KEY, "left")
            .fillna(0, ["staged_rows", "success_runs"])
            .selectExpr(
                *DELIVERY_KEY,
                *counters,
                "staged_rows",
                "CAST(success_runs AS INT) AS success_runs",
            )
        )

    def _rows(self, batch: Sequence[Delivery]) -> DataFrame:
        """Return the batch's rows with their ``load_key``. The id range filter lets the scan skip other deliveries."""
        schema = {"delivery_id": "bigint", "dataset": "string", "load_key": "string"}
        in_range = self._delivered.where(
            F.col("delivery_id").between(batch[0].delivery_id, batch[-1].delivery_id)
        )
        return in_range.join(
            F.broadcast(create_local_df(in_range.sparkSession, batch, schema)),
            DELIVERY_KEY,
        )

    def _finished(self) -> DataFrame:
        return (
            self._log.read()
            .where(F.col("status").isin(*self._FINISHED))
            .where("delivery_id IS NOT NULL")
        )

    def _pending(self) -> DataFrame:
        completed = self._finished().select(DELIVERY_KEY)
        candidates = self._landed
        if self._replace_earlier:
            latest_deliveries = (
                candidates.union(completed)
                .groupBy("dataset")
                .agg(F.max("delivery_id").alias("delivery_id"))
            )
            candidates = candidates.join(latest_deliveries, DELIVERY_KEY, "left_semi")
        return candidates.join(completed, DELIVERY_KEY, "left_anti").selectExpr(
            "*", f"{LOAD_KEY_EXPR} AS load_key"
        )


def _get_dataset_hash(load_key: str) -> str:
    return load_key.partition("-")[0]
