"""Streaming sessionization of pickup activity per zone."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hailhouse.functions.clock import month_id
from hailhouse.operators.intervals import event_spans, merge_spans
from hailhouse.sources.scratch import cached
from hailhouse.sources.table import Table, TableSpec
from hailhouse.streaming.batches import MicroBatch, for_each_batch
from hailhouse.warehouse import Warehouse
from hailhouse.warehouse.tables import partition_by_month

# A session ends when the gap between pickups exceeds this duration.
MAX_GAP = timedelta(minutes=10)

BUSY_SPELLS = TableSpec(
    "analytics",
    "live_busy_spells",
    {
        "location_id": "bigint",
        "spell_start": "timestamp_ntz",
        "spell_end": "timestamp_ntz",
        "trips": "bigint",
    },
    key=("location_id", "spell_start"),
    partitioning=partition_by_month("spell_end"),
    sort_by=("location_id", "spell_start"),
)


def busy_spells(warehouse: Warehouse, trips: DataFrame) -> DataStreamWriter:
    """Merge each micro-batch into the stored sessions. A late pickup may extend a session or merge two."""
    table = warehouse[BUSY_SPELLS]

    def write_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(table):
            return
        with cached(
            event_spans(batch.rows, ["location_id"], "pickup_datetime", MAX_GAP)
        ) as new_spans:
            affected_partitions = table.partitions_of(
                _filter_affected_sessions(
                    table.read(_get_affected_months(table, new_spans)), new_spans
                )
            )
            spans = (
                table.read(affected_partitions)
                .toDF(*new_spans.columns)
                .union(new_spans)
            )
            sessions = merge_spans(spans, ["location_id"], MAX_GAP).toDF(
                *BUSY_SPELLS.columns
            )
            table.replace_partitions(sessions, affected_partitions, batch.notes)

    pickups = trips.selectExpr(
        "pulocationid AS location_id", "pickup_datetime"
    ).dropna()
    return for_each_batch(pickups, warehouse, "busy_spells", write_batch)


def _get_affected_months(table: Table, new_spans: DataFrame) -> list[str]:
    """Return month partitions from ``MAX_GAP`` before the earliest new pickup onward. Earlier ones are unaffected."""
    lower_bound = new_spans.agg((F.min("span_start") - F.lit(MAX_GAP)).alias("moment"))
    (first_month,) = lower_bound.selectExpr(month_id("moment")).first()
    return [month for month in table.partitions() if 0 <= first_month <= int(month)]


def _filter_affected_sessions(sessions: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Return sessions that, padded by ``MAX_GAP`` on both ends, overlap a month with new pickups in their zone."""
    first_month = F.trunc((F.col("spell_start") - F.lit(MAX_GAP)).cast("date"), "month")
    last_month = F.trunc((F.col("spell_end") + F.lit(MAX_GAP)).cast("date"), "month")
    session_months = sessions.withColumn(
        "month",
        F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))),
    )
    pickup_months = new_spans.select(
        "location_id", F.trunc(F.col("span_start").cast("date"), "month").alias("month")
    ).distinct()
    return session_months.join(pickup_months, ["location_id", "month"], "left_semi")
