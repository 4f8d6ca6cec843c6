"""Audit log of ingest runs, recording the file, timing and outcome of each."""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.sources.frames import create_local_df
from hailhouse.warehouse.store import Warehouse
from hailhouse.warehouse.tables import ETL_RUN_LOG, get_page_number

log = logging.getLogger(__name__)

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
HELD = "HELD"
FAILED = "FAILED"


class LoadCounts(NamedTuple):
    rows_read: int
    rows_loaded: int

    @property
    def rejected_rows(self) -> int:
        return self.rows_read - self.rows_loaded

    def __str__(self) -> str:
        return f"{self.rows_read:,} rows read, {self.rows_loaded:,} loaded, {self.rejected_rows:,} rejected"


@dataclass
class Run:
    """A single attempt to load a file. The job sets ``counts``, and the run log assigns ``run_id``.

    A run that succeeds with a quarantine reason in ``held_for`` is recorded as HELD, with no rows loaded.
    """

    dataset: str
    delivery_id: int | None = None
    counts: LoadCounts | None = None
    held_for: str | None = None
    run_id: int | None = None
    start_ts: datetime = field(default_factory=datetime.now)
    _started: float = field(default_factory=time.monotonic)

    def row(self, status: str, error: str | None) -> tuple:
        end_ts = (
            None
            if status == RUNNING
            else self.start_ts + timedelta(seconds=time.monotonic() - self._started)
        )
        row_counts = (
            (*self.counts, self.counts.rejected_rows)
            if status == SUCCESS
            else (None, None, None)
        )
        if status == SUCCESS and self.held_for:
            status = HELD
            error = self.held_for
            row_counts = (self.counts.rows_read, 0, self.counts.rejected_rows)
        return (
            self.run_id,
            self.dataset,
            self.start_ts,
            end_ts,
            *row_counts,
            status,
            error,
            self.delivery_id,
        )


class RunLog:
    """The run log table, with one row per run."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse[ETL_RUN_LOG]

    def read(self) -> DataFrame:
        return self._table.read()

    def adopt(self, history_df: DataFrame) -> None:
        """Initialize the log from another system's run history. New run IDs continue after its highest ID."""
        if self._table.exists():
            raise ValueError("the run log has entries already")
        last_run_id = history_df.agg(F.max("run_id")).first()[0]
        self._table.replace(
            history_df.selectExpr("*", "NULL AS delivery_id"),
            {"last_run_id": last_run_id or 0},
        )

    def open(self, runs: Sequence[Run]) -> None:
        """Assign sequential IDs to the runs and record them as RUNNING."""
        first_run_id = self._table.notes().get("last_run_id", 0) + 1
        for run_id, run in enumerate(runs, first_run_id):
            run.run_id = run_id
        self._store(runs, RUNNING, notes={"last_run_id": runs[-1].run_id})

    @contextmanager
    def running(self, runs: Sequence[Run]) -> Iterator[None]:
        """Record the runs as RUNNING, then update the same rows to SUCCESS or FAILED on exit.

        If the process is killed, they remain RUNNING.
        """
        self.open(runs)
        try:
            yield
        except Exception as error:
            self._store(runs, FAILED, str(error) or type(error).__name__)
            raise
        self._store(runs, SUCCESS)
        for run in runs:
            log.info("run %d, %s: %s", run.run_id, run.dataset, run.counts)

    def _store(
        self,
        runs: Sequence[Run],
        status: str,
        error: str | None = None,
        notes: dict | None = None,
    ) -> None:
        updates_df = create_local_df(
            self._table.spark,
            [run.row(status, error) for run in runs],
            ETL_RUN_LOG.columns,
        )
        partitions = {get_page_number(run.run_id) for run in runs}
        unchanged_df = self._table.read(partitions).where(
            f"run_id NOT BETWEEN {runs[0].run_id} AND {runs[-1].run_id}"
        )
        self._table.replace_partitions(
            unchanged_df.union(updates_df).coalesce(len(partitions)), partitions, notes
        )
