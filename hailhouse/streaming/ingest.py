"""Streaming jobs that ingest trips into staging or into a deduplicated table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.streaming import DataStreamWriter

from hailhouse.operators.matching import find_unmatched_rows
from hailhouse.schemas import TRIP
from hailhouse.sources.frames import create_local_df
from hailhouse.sources.scratch import cached
from hailhouse.sources.table import TableSpec
from hailhouse.streaming.batches import MicroBatch, for_each_batch
from hailhouse.warehouse import Warehouse, rules
from hailhouse.warehouse.run_log import LoadCounts
from hailhouse.warehouse.staging import load_count_aggregates, build_staging_rows
from hailhouse.warehouse.tables import (
    BY_PICKUP_DATE,
    LOAD_KEY_EXPR,
    TRIP_RAW,
    partition_by_page,
    get_page_number,
)

log = logging.getLogger(__name__)

BATCH_LOG = TableSpec(
    "staging",
    "stream_batch_log",
    {
        "batch_id": "bigint",
        "logged_at": "timestamp_ntz",
        "rows_read": "bigint",
        "rows_loaded": "bigint",
        "rejected_rows": "bigint",
    },
    key=("batch_id",),
    partitioning=partition_by_page("batch_id"),
)

TRIP_DISTINCT = TableSpec(
    "staging",
    "trip_distinct",
    TRIP,
    partitioning=BY_PICKUP_DATE,
    sort_by=("pickup_datetime",),
)


def stage_trips(warehouse: Warehouse, delivered: DataFrame) -> DataStreamWriter:
    """Append each batch's valid rows to staging and record its row counts in the batch log."""
    staging = warehouse[TRIP_RAW]
    batch_log = warehouse[BATCH_LOG]

    def stage_batch(batch: MicroBatch) -> LoadCounts:
        if not batch.is_new_to(staging):
            return LoadCounts(*batch.rows.agg(*load_count_aggregates()).first())
        observation = Observation()
        df = build_staging_rows(
            batch.rows.observe(observation, *load_count_aggregates())
        )
        # A delivery can span batches. Give each part its own load key so that downstream layers pick it up.
        staging.append(
            df.selectExpr(
                "*", f"concat({LOAD_KEY_EXPR}, '-{batch.number}') AS load_key"
            ),
            batch.notes,
        )
        return LoadCounts(**observation.get)

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(batch_log):
            counts = stage_batch(batch)
            entry = (batch.number, datetime.now(), *counts, counts.rejected_rows)
            partitions = [get_page_number(batch.number)]
            log_df = batch_log.read(partitions).union(
                create_local_df(warehouse.spark, [entry], BATCH_LOG.columns)
            )
            batch_log.replace_partitions(log_df.coalesce(1), partitions, batch.notes)
            log.info("batch %d: %s", batch.number, counts)

    return for_each_batch(delivered, warehouse, "stage_trips", write_batch)


def distinct_trips(warehouse: Warehouse, trips: DataFrame) -> DataStreamWriter:
    """Append the first occurrence of each valid row, dropping duplicates however late they arrive.

    Duplicates share a pickup date, so each batch is compared only with the partitions for its own dates.
    """
    table = warehouse[TRIP_DISTINCT]

    def write_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(table):
            return
        with cached(batch.rows.distinct()) as deduped_df:
            table.append(
                find_unmatched_rows(
                    deduped_df, table.read(table.partitions_of(deduped_df)), list(TRIP)
                ),
                batch.notes,
            )

    return for_each_batch(
        rules.apply_ingest_rules(trips.select(*TRIP)),
        warehouse,
        "distinct_trips",
        write_batch,
    )
