"""Test that streaming results match batch results regardless of micro-batch boundaries, row order and restarts."""

import random
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from hailhouse import schemas
from hailhouse.crosscheck import get_duckdb_sql
from hailhouse.sources.parquet import read_stream_with_schema
from hailhouse.streaming import ingest, queries, spells, totals
from hailhouse.streaming.batches import run_available_now
from hailhouse.warehouse import build, modeled
from hailhouse.warehouse.loads import StagedLoads
from hailhouse.warehouse.tables import TRIP_CLEAN, TRIP_RAW
from tests import samples
from tests.comparing import assert_same_rows, fetch_duckdb_rows
from tests.faults import killed_before_commit
from tests.samples import MONDAY, make_delivery_rows, make_trip


class FileStreamHarness:
    """Write Parquet files to a landing directory and stream them one file per micro-batch."""

    def __init__(self, warehouse, landing_dir, schema):
        self.warehouse = warehouse
        self.folder = landing_dir
        self.schema = schema
        self.files = 0

    def add(self, rows):
        self.files += 1
        samples.write_parquet(self.folder / f"{self.files}.parquet", rows, self.schema)

    def run(self, job, *lookup_dfs):
        stream_df = read_stream_with_schema(
            self.warehouse.spark, str(self.folder), self.schema, files_per_batch=1
        )
        run_available_now(job(self.warehouse, stream_df, *lookup_dfs))

    def run_shuffled_with_a_stop(self, rows, failing_table, job, *lookup_dfs):
        """Stream the rows as three random splits, failing in the second micro-batch and then restarting."""
        shuffled_rows = random.Random(0).sample(rows, len(rows))
        self.add(shuffled_rows[0::3])
        self.add(shuffled_rows[1::3])
        with pytest.raises(StreamingQueryException), killed_before_commit(
            failing_table, 1, RuntimeError
        ):
            self.run(job, *lookup_dfs)
        self.add(shuffled_rows[2::3])
        self.run(job, *lookup_dfs)


@pytest.fixture
def trip_landing(warehouse, tmp_path):
    return FileStreamHarness(warehouse, tmp_path / "landing", schemas.TRIP)


@pytest.fixture
def delivery_landing(warehouse, tmp_path):
    return FileStreamHarness(warehouse, tmp_path / "landing", schemas.DELIVERED_TRIP)


@pytest.mark.parametrize(
    ("job", "table", "query", "needs_zones"),
    [
        (totals.daily_revenue, totals.LIVE_REVENUE, queries.stream_daily_revenue, True),
        (totals.zone_demand, totals.LIVE_DEMAND, queries.stream_zone_demand, False),
        (totals.sliding_waits, totals.LIVE_WAITS, queries.stream_sliding_waits, True),
        (
            spells.busy_spells,
            spells.BUSY_SPELLS,
            queries.stream_zone_busy_spells,
            False,
        ),
    ],
    ids=["revenue", "demand", "waits", "spells"],
)
def test_aggregates_are_independent_of_batch_boundaries(
    warehouse, trip_landing, dim_zone, awkward_dir, job, table, query, needs_zones
):
    lookup_dfs = [dim_zone] if needs_zones else []
    trip_landing.run_shuffled_with_a_stop(
        samples.make_edge_case_tables()["records"], table, job, *lookup_dfs
    )
    assert_same_rows(
        warehouse[table].read().drop("total_wait_seconds"),
        fetch_duckdb_rows(awkward_dir, get_duckdb_sql(query)),
    )


def test_trips_are_deduplicated_across_batches_and_restarts(
    warehouse, delivery_landing, awkward_dir
):
    rows = samples.make_edge_case_tables()["delivered"]
    delivery_landing.run_shuffled_with_a_stop(
        rows, ingest.TRIP_DISTINCT, ingest.distinct_trips
    )
    expected = fetch_duckdb_rows(
        awkward_dir, get_duckdb_sql(queries.stream_dedupe_trips)
    )
    assert_same_rows(warehouse[ingest.TRIP_DISTINCT].read(), expected)


def test_late_trips_are_counted_and_quarantined_exactly_once(
    warehouse, delivery_landing, awkward_dir
):
    rows = samples.make_edge_case_tables()["delivered"]
    delivery_landing.run_shuffled_with_a_stop(
        rows, totals.LATE_TRIPS, totals.hourly_close
    )

    expected_hourly_totals = fetch_duckdb_rows(
        awkward_dir, get_duckdb_sql(queries.stream_hourly_close)
    )
    late_trips_sql = "FROM trip_deliveries WHERE delivered_at >= date_trunc('hour', pickup_datetime) + INTERVAL 49 HOUR"
    assert_same_rows(warehouse[totals.LIVE_HOURS].read(), expected_hourly_totals)
    assert_same_rows(
        warehouse[totals.LATE_TRIPS].read(),
        fetch_duckdb_rows(awkward_dir, late_trips_sql),
    )


def test_hourly_window_closes_exactly_two_days_after_window_end(
    warehouse, delivery_landing
):
    cutoff = MONDAY + timedelta(hours=49)
    on_time_rows = make_delivery_rows(
        1, "a", [make_trip()], cutoff - timedelta.resolution
    )
    late_rows = make_delivery_rows(2, "b", [make_trip()], cutoff)
    delivery_landing.add(on_time_rows + late_rows)
    delivery_landing.run(totals.hourly_close)
    assert_same_rows(warehouse[totals.LIVE_HOURS].read(), [(MONDAY, 1, 1, cutoff)])


def test_late_pickup_merges_two_sessions_across_month_boundary(warehouse, trip_landing):
    first_pickup, middle_pickup, last_pickup = (
        datetime(2026, 2, 1) + timedelta(minutes=minutes) for minutes in (-11, -1, 9)
    )
    trip_landing.add([make_trip(first_pickup), make_trip(last_pickup)])
    trip_landing.run(spells.busy_spells)
    assert warehouse[spells.BUSY_SPELLS].read().count() == 2
    trip_landing.add([make_trip(middle_pickup)])
    trip_landing.run(spells.busy_spells)
    assert_same_rows(
        warehouse[spells.BUSY_SPELLS].read(), [(2, first_pickup, last_pickup, 3)]
    )


def test_streamed_trips_are_modeled_once_when_staging_is_deduplicated_between_runs(
    warehouse, delivery_landing
):
    for tips in (1.0, 2.0):
        delivery_landing.add(make_delivery_rows(1, "a", [make_trip(tips=tips)]))
        delivery_landing.run(ingest.stage_trips)
        modeled.extend_modeled(warehouse)
        StagedLoads(warehouse).fold_repeats()
    assert_same_rows(
        warehouse[TRIP_CLEAN].read().select("trip_id", "tips"), [(1, 1), (2, 2)]
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (spells.busy_spells, spells.BUSY_SPELLS),
        (totals.zone_demand, totals.LIVE_DEMAND),
        (ingest.distinct_trips, ingest.TRIP_DISTINCT),
    ],
    ids=["spells", "demand", "distinct"],
)
def test_micro_batch_does_not_read_files_from_earlier_months(
    warehouse, trip_landing, job, table
):
    trip_landing.add([make_trip(MONDAY.replace(month=month)) for month in (1, 2, 3)])
    trip_landing.run(job)
    files = [Path(urlparse(uri).path) for uri in warehouse[table].read().inputFiles()]
    original_contents = {path: path.read_bytes() for path in files}
    for path, content in original_contents.items():
        # Corrupt the file so that the stream fails if it reads it.
        path.write_bytes(b"x" * len(content))
    trip_landing.add([make_trip(MONDAY.replace(month=4))])
    trip_landing.run(job)
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert warehouse[table].read().count() == 4


def test_compaction_merges_micro_batch_output_files(warehouse, delivery_landing):
    for tips in (1.0, 2.0, 3.0):
        delivery_landing.add(
            make_delivery_rows(
                1, "a", [make_trip(tips=tips)], MONDAY + timedelta(days=9)
            )
        )
    delivery_landing.run(ingest.stage_trips)
    delivery_landing.run(totals.hourly_close)
    build.compact_tables(warehouse, [totals.LATE_TRIPS])
    for spec in (TRIP_RAW, totals.LATE_TRIPS):
        assert len(warehouse[spec].read().inputFiles()) == 1
        assert_same_rows(
            warehouse[spec].read().select("tips"), [(1.0,), (2.0,), (3.0,)]
        )
