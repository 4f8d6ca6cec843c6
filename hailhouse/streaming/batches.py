"""Exactly-once micro-batch writes to tables.

After a restart, Spark replays the last micro-batch with the same ID and rows. Each table commits
the batch ID atomically with the data, so replayed batches can be detected and skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hailhouse.sources.scratch import cached
from hailhouse.sources.table import Table
from hailhouse.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of the named stream."""

    stream: str
    number: int
    rows: DataFrame

    @property
    def notes(self) -> dict:
        """The commit metadata that a table must record when writing this batch."""
        return {f"last batch of {self.stream}": self.number}

    def is_new_to(self, table: Table) -> bool:
        (metadata_key,) = self.notes
        last_batch_id = table.notes().get(metadata_key, -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.spec.full_name} is ahead of stream {self.stream}: was its checkpoint lost?"
            )
        return last_batch_id < self.number


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[MicroBatch], None],
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that checkpoints in the warehouse, ready for a trigger and ``start``.

    Projections and filters are pushed down only if applied to ``stream_df``, not inside ``write_batch``.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.folder("checkpoints", name)
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: write_batch(MicroBatch(name, batch_id, batch_df))
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available files, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def upsert_totals(
    table: Table, batch: MicroBatch, totals_df: DataFrame, *agg_exprs: str
) -> None:
    """Upsert a batch's totals into the table, combining rows that share a key with ``agg_exprs``."""
    if not batch.is_new_to(table):
        return
    with cached(totals_df):
        partitions = table.partitions_of(totals_df)
        combined_df = table.read(partitions).unionByName(
            totals_df, allowMissingColumns=True
        )
        table.replace_partitions(
            combined_df.groupBy(*table.spec.key).agg(*map(F.expr, agg_exprs)),
            partitions,
            batch.notes,
        )
