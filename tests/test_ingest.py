"""Test ingestion into staging: run logging, invalid files, crash recovery and redelivery."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest

from hailhouse import schemas
from hailhouse.crosscheck import prepend_layer_definitions
from hailhouse.sources import inputs
from hailhouse.sources.parquet import InputError
from hailhouse.warehouse import current_trips, queries, staging, summary
from hailhouse.warehouse.deliveries import DeliveryLoader
from hailhouse.warehouse.gate import TRIP_HELD, AuditedDeliveryLoader
from hailhouse.warehouse.loads import StagedLoads
from hailhouse.warehouse.run_log import RunLog
from hailhouse.warehouse.tables import ETL_RUN_LOG, TRIP_RAW
from tests import samples
from tests.comparing import assert_same_rows, collect_rows, fetch_duckdb_rows
from tests.faults import SimulatedCrash, killed_before_commit
from tests.samples import MONDAY, make_delivery_rows, make_trip

INVALID_TRIP = make_trip(trip_miles=None)


@pytest.fixture
def trip_file(tmp_path):
    return samples.write_parquet(
        tmp_path / "january.parquet",
        [make_trip(), make_trip(), make_trip(tips=1.0), INVALID_TRIP],
    )


def logged(warehouse, *columns):
    return collect_rows(RunLog(warehouse).read().orderBy("run_id").select(*columns))


def test_ingest_appends_one_completed_run_to_existing_log(spark, awkward_dir):
    run_log_df = queries.ingest_run_log(spark, awkward_dir)
    counts_sql = "SELECT (SELECT count(*) FROM trips), count(*) FROM all_staged WHERE source_table = 'trip_records'"
    [(rows_read, rows_loaded)] = fetch_duckdb_rows(
        awkward_dir, prepend_layer_definitions(counts_sql)
    )

    assert_same_rows(
        run_log_df.where("run_id <= 1023"), inputs.read_run_log(spark, awkward_dir)
    )
    [(run_id, dataset, start, end, *outcome)] = collect_rows(
        run_log_df.where("run_id > 1023")
    )
    assert (run_id, dataset) == (1024, "trips_2026-01.parquet")
    assert start <= end
    assert outcome == [rows_read, rows_loaded, rows_read - rows_loaded, "SUCCESS", None]


def test_reingest_appends_unless_replace_is_set(warehouse, trip_file):
    assert staging.ingest_file(warehouse, trip_file) == (4, 3)
    staging.ingest_file(warehouse, trip_file)
    assert warehouse[TRIP_RAW].read().count() == 6

    assert StagedLoads(warehouse).fold_repeats() == 4
    assert_same_rows(
        warehouse[TRIP_RAW].read().select("tips", "copies"), [(0.0, 4), (1.0, 2)]
    )

    staging.ingest_file(warehouse, trip_file, replace=True)
    assert warehouse[TRIP_RAW].read().count() == 3
    assert logged(warehouse, "run_id", "dataset", "status") == [
        (n, "january.parquet", "SUCCESS") for n in (1, 2, 3)
    ]


def test_crashed_ingest_keeps_running_status_and_stages_nothing(warehouse, trip_file):
    with pytest.raises(SimulatedCrash), killed_before_commit(TRIP_RAW):
        staging.ingest_file(warehouse, trip_file)
    assert logged(warehouse, "status", "end_ts") == [("RUNNING", None)]
    assert warehouse[TRIP_RAW].read().isEmpty()


@pytest.mark.parametrize(
    ("layout", "message"),
    [
        (None, "no Parquet data"),
        (schemas.LEGACY_TRIP, "cbd_congestion_fee is missing"),
        (
            {**schemas.TRIP, "trip_time": "double"},
            "trip_time is double, expected bigint",
        ),
    ],
)
def test_invalid_file_fails_run_with_clear_message(
    warehouse, tmp_path, layout, message
):
    path = tmp_path / "bad.parquet"
    if layout:
        samples.write_parquet(path, [make_trip()], layout)
    with pytest.raises(InputError, match=message):
        staging.ingest_file(warehouse, str(path))
    [(status, error)] = logged(warehouse, "status", "error_message")
    assert status == "FAILED"
    assert message in error


def test_directory_ingest_fails_and_names_file_with_missing_column(warehouse, tmp_path):
    for name, schema in (
        ("a", schemas.TRIP),
        ("b [old]", schemas.LEGACY_TRIP),
        ("c", schemas.TRIP),
    ):
        samples.write_parquet(
            tmp_path / "month" / f"{name}.parquet", [make_trip()], schema
        )
    with pytest.raises(
        InputError, match=r"b \[old\].parquet: column cbd_congestion_fee is missing"
    ):
        staging.ingest_file(warehouse, str(tmp_path / "month"))
    assert logged(warehouse, "status") == [("FAILED",)]


def test_ingest_accepts_different_column_case_and_narrower_types(warehouse, tmp_path):
    schema = {"PULocationID": "int"} | {
        name: dtype for name, dtype in schemas.TRIP.items() if name != "pulocationid"
    }
    staging.ingest_file(
        warehouse,
        samples.write_parquet(
            tmp_path / "a.parquet", [make_trip(PULocationID=7)], schema
        ),
    )
    assert_same_rows(warehouse[TRIP_RAW].read().select("pulocationid"), [(7,)])


@pytest.mark.parametrize(
    ("table", "commits_allowed"),
    [(ETL_RUN_LOG, 2), (TRIP_RAW, 1), (ETL_RUN_LOG, 3)],
    ids=[
        "before its run is opened",
        "before its rows are published",
        "before its run is closed",
    ],
)
def test_restart_stages_each_delivery_exactly_once(
    spark, warehouse, table, commits_allowed
):
    deliveries = (
        make_delivery_rows(1, "a", [make_trip()]),
        make_delivery_rows(2, "a", [make_trip(), make_trip(), INVALID_TRIP]),
        make_delivery_rows(3, "b", [INVALID_TRIP]),
    )
    deliveries_df = samples.make_deliveries_df(spark, *deliveries)
    with pytest.raises(SimulatedCrash), killed_before_commit(table, commits_allowed):
        DeliveryLoader(warehouse, deliveries_df).run(batch_size=1)

    restarted_loader = DeliveryLoader(warehouse, deliveries_df)
    assert restarted_loader.run() == 2
    assert restarted_loader.run() == 0
    assert_same_rows(
        restarted_loader.status(),
        [(1, "a", 1, 1, 0, 1, 1), (2, "a", 3, 2, 1, 2, 1), (3, "b", 1, 0, 1, 0, 1)],
    )


def test_redelivered_file_replaces_only_its_own_rows(spark, warehouse):
    def load_deliveries(*deliveries):
        DeliveryLoader(
            warehouse,
            samples.make_deliveries_df(spark, *deliveries),
            replace_earlier=True,
        ).run()
        return warehouse[TRIP_RAW].read().select("dataset", "tips")

    original = make_delivery_rows(1, "a", [make_trip(tips=1.0), make_trip(tips=2.0)])
    corrected = make_delivery_rows(3, "a", [make_trip(tips=3.0)])
    before_df = load_deliveries(original, make_delivery_rows(2, "b", [make_trip()]))
    with pytest.raises(SimulatedCrash), killed_before_commit(TRIP_RAW):
        load_deliveries(corrected)
    assert_same_rows(warehouse[TRIP_RAW].read().select("dataset", "tips"), before_df)

    assert_same_rows(load_deliveries(corrected), [("a", 3.0), ("b", 0.0)])
    assert_same_rows(load_deliveries(original), [("a", 3.0), ("b", 0.0)])
    remaining_df = load_deliveries(make_delivery_rows(4, "a", [INVALID_TRIP]))
    assert_same_rows(remaining_df, [("b", 0.0)])
    assert set(remaining_df.inputFiles()) < set(before_df.inputFiles())


def test_files_remain_replaceable_after_cross_file_deduplication(spark, warehouse):
    def load_deliveries(*deliveries):
        DeliveryLoader(
            warehouse,
            samples.make_deliveries_df(spark, *deliveries),
            replace_earlier=True,
        ).run()

    def read_staging():
        return warehouse[TRIP_RAW].read().select("dataset", "tips", "copies")

    duplicate_trip = make_trip()
    unique_trip = make_trip(tips=1.0)
    load_deliveries(
        make_delivery_rows(1, "a", [duplicate_trip, duplicate_trip, unique_trip]),
        make_delivery_rows(2, "b", [make_trip(tips=-0.0)]),
        make_delivery_rows(3, "c", [duplicate_trip] * 4),
    )
    assert StagedLoads(warehouse).fold_repeats() == 6
    assert_same_rows(read_staging(), [("a", 0.0, 7), ("a", 1.0, 1)])

    load_deliveries(make_delivery_rows(4, "a", [make_trip(tips=2.0)]))
    assert_same_rows(read_staging(), [("b", 0.0, 5), ("a", 2.0, 1)])
    StagedLoads(warehouse).merge_small_files()
    load_deliveries(make_delivery_rows(5, "b", [INVALID_TRIP]))
    assert_same_rows(read_staging(), [("c", 0.0, 4), ("a", 2.0, 1)])
    assert StagedLoads(warehouse).read(StagedLoads(warehouse).keys()).count() == 2


def test_deduplicating_all_deliveries_leaves_distinct_rows(spark, warehouse, city_dir):
    DeliveryLoader(warehouse, inputs.read_deliveries(spark, city_dir)).run()
    StagedLoads(warehouse).fold_repeats()
    distinct_sql = f"SELECT {', '.join(schemas.TRIP)}, count(*) FROM all_staged WHERE dataset IS NOT NULL GROUP BY ALL"
    deduplicated_df = warehouse[TRIP_RAW].read().select(*schemas.TRIP, "copies")
    assert_same_rows(
        deduplicated_df,
        fetch_duckdb_rows(city_dir, prepend_layer_definitions(distinct_sql)),
    )


def test_compaction_reports_unchanged_row_counts_for_every_delivery(spark, awkward_dir):
    report_df = queries.compact_staging(spark, awkward_dir).where(
        "files_after = 1 AND files_before > 1"
    )
    expected_sql = """
        SELECT delivery_id, dataset, count(source_table), count(source_table)
        FROM (SELECT DISTINCT delivery_id, dataset FROM trip_deliveries) NATURAL LEFT JOIN all_staged GROUP BY ALL"""
    assert_same_rows(
        report_df.drop("files_before", "files_after"),
        fetch_duckdb_rows(awkward_dir, prepend_layer_definitions(expected_sql)),
    )


def test_compaction_merges_small_files_and_skips_large_files(spark, warehouse):
    large_delivery = make_delivery_rows(
        1, "large", samples.make_random_trips(random.Random(0), 5000)
    )
    small_deliveries = [
        make_delivery_rows(delivery_id, "small", [make_trip(tips=float(delivery_id))])
        for delivery_id in (2, 3, 4)
    ]
    DeliveryLoader(
        warehouse,
        samples.make_deliveries_df(spark, large_delivery, *small_deliveries).coalesce(
            1
        ),
    ).run()
    loads = StagedLoads(warehouse)
    before_df = warehouse[TRIP_RAW].read()
    with pytest.raises(SimulatedCrash), killed_before_commit(TRIP_RAW):
        loads.merge_small_files(60_000)
    for _ in range(2):
        loads.merge_small_files(60_000)
        files = set(warehouse[TRIP_RAW].read().inputFiles())
        assert len(files) == 2 and len(files.intersection(before_df.inputFiles())) == 1
    assert_same_rows(warehouse[TRIP_RAW].read(), before_df)


def test_audit_quarantines_whole_files_past_thresholds_after_crashes(spark, warehouse):
    cutoff = MONDAY.replace(hour=20)
    before_cutoff = MONDAY.replace(hour=20) - timedelta.resolution
    deliveries = (
        make_delivery_rows(1, "just clean", [make_trip(cutoff)] * 19 + [INVALID_TRIP]),
        make_delivery_rows(2, "dirty", [make_trip(cutoff)] * 18 + [INVALID_TRIP]),
        make_delivery_rows(
            3,
            "short",
            [
                make_trip(before_cutoff),
                make_trip(cutoff + timedelta(days=1)),
                INVALID_TRIP,
            ],
        ),
        make_delivery_rows(4, "no valid row", [INVALID_TRIP]),
    )
    loader = AuditedDeliveryLoader(
        warehouse, samples.make_deliveries_df(spark, *deliveries)
    )
    for table, commits_allowed in ((TRIP_HELD, 0), (ETL_RUN_LOG, 1)):
        with pytest.raises(SimulatedCrash), killed_before_commit(
            table, commits_allowed
        ):
            loader.run()
    assert (loader.run(), loader.run()) == (4, 0)
    expected = [
        (1, cutoff, "published", 19, 0),
        (2, cutoff, "too_dirty", 0, 19),
        (3, before_cutoff, "cut_short", 0, 3),
        (4, None, "too_dirty", 0, 1),
    ]
    assert_same_rows(
        loader.status().drop("dataset", "rows_read", "rejected_rows", "main_date"),
        expected,
    )
    assert logged(warehouse, "status", "rows_loaded")[-4:] == [
        ("SUCCESS", 19),
        *[("HELD", 0)] * 3,
    ]


def test_trip_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    table = warehouse[current_trips.TRIP_CURRENT]
    tuesday = MONDAY + timedelta(days=1)
    current_trips.merge_trips(
        warehouse, samples.trips(spark, make_trip(tips=9.0), make_trip(tuesday))
    )
    unaffected_files = table.read([20260106]).inputFiles()

    changes_df = samples.make_deliveries_df(
        spark,
        make_delivery_rows(
            1,
            "a",
            [make_trip(tips=1.0), make_trip(tips=2.0), make_trip(pulocationid=None)],
        ),
    )
    for _ in range(2):
        assert current_trips.merge_trips(warehouse, changes_df) == {
            "kept": 1,
            "inserted": 1,
            "matched": 1,
        }
        assert_same_rows(
            table.read().select("action", "tips"),
            [("kept", 0.0), ("inserted", 0.0), ("matched", 2.0)],
        )
    assert table.read([20260106]).inputFiles() == unaffected_files


def test_summary_retracts_replaced_delivery(spark, warehouse, dim_zone):
    table = warehouse[summary.DAILY_SUMMARY]
    december = MONDAY - timedelta(days=20)
    march = MONDAY.replace(month=3)

    def update_summary(*deliveries):
        summary.apply_deliveries(
            warehouse, samples.make_deliveries_df(spark, *deliveries), dim_zone
        )
        return table.read().selectExpr("month(full_date)", "total_trips", "total_tips")

    summary.apply_monthly_file(
        warehouse, samples.trips(spark, make_trip(), make_trip(march)), dim_zone
    )
    unaffected_files = table.read([202603]).inputFiles()
    original = make_delivery_rows(1, "a", [make_trip(tips=1.0), make_trip(december)])
    corrected = make_delivery_rows(2, "a", [make_trip(tips=2.505)])
    assert_same_rows(update_summary(original), [(12, 1, 0), (1, 2, 1), (3, 1, 0)])

    with pytest.raises(SimulatedCrash), killed_before_commit(summary.DAILY_SUMMARY):
        update_summary(corrected)
    for delivery in (corrected, original):
        assert_same_rows(update_summary(delivery), [(1, 2, Decimal("2.51")), (3, 1, 0)])
    assert table.read([202603]).inputFiles() == unaffected_files
