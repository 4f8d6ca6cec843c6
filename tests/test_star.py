"""Test the modeled table and star schema: contents, surrogate keys, crash recovery and idempotent loads."""

from datetime import timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from hailhouse.crosscheck import get_duckdb_sql, prepend_layer_definitions
from hailhouse.operators.numbering import number_rows
from hailhouse.plans import queries as reports
from hailhouse.plans import views
from hailhouse.quality.rejects import reconcile_stored_layers
from hailhouse.sources import inputs
from hailhouse.warehouse import build, dimensions, modeled, queries, staging, star
from hailhouse.warehouse.adhoc import build_temp_warehouse
from hailhouse.warehouse.retention import archive_expired_trips
from hailhouse.warehouse.store import MissingStep
from hailhouse.warehouse.tables import (
    DIM_DATE,
    DIM_PROVIDER,
    FACT_TRIP,
    FACT_TRIP_COLD,
    TRIP_CLEAN,
    TRIP_ORPHANS,
    TRIP_REJECTS,
)
from tests import samples
from tests.comparing import assert_same_rows, collect_rows, fetch_duckdb_rows
from tests.faults import SimulatedCrash, killed_before_commit
from tests.samples import MONDAY, make_delivery_rows, make_trip

VIEW_QUERIES = {
    "v_daily_demand": reports.daily_demand,
    "v_top5_busiest_days": reports.five_busiest_days,
    "v_peak_hours": reports.peak_hours,
    "v_service_responsiveness": reports.service_responsiveness,
    "v_trip_efficiency": reports.trip_efficiency,
    "v_revenue_components": reports.revenue_components,
    "v_top_pickup_zones": reports.top_pickup_zones,
    "v_top_dropoff_zones": reports.top_dropoff_zones,
    "v_location_hotspots": reports.location_hotspots,
}


@pytest.fixture(scope="module")
def awkward_star(spark, awkward_dir):
    return build_temp_warehouse(spark, awkward_dir)


@pytest.fixture
def small_star(spark, warehouse, tmp_path):
    """Build a warehouse with two fact rows and one orphan trip from unknown zone 8."""
    rows = [
        make_trip(),
        make_trip(hvfhs_license_num="HV0005"),
        make_trip(pulocationid=8),
    ]
    staging.ingest_file(
        warehouse, samples.write_parquet(tmp_path / "trips.parquet", rows)
    )
    modeled.build_modeled(warehouse)
    star.build_star(warehouse, samples.make_zone_lookup_df(spark))
    return warehouse


@pytest.mark.parametrize("folder", ["awkward_dir", "city_dir"])
def test_modeled_trips_match_sql_and_have_gapless_ids(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    clean_df = queries.build_clean_trips(spark, data_dir)
    expected = fetch_duckdb_rows(data_dir, prepend_layer_definitions("FROM clean"))
    assert_same_rows(clean_df.drop("trip_id"), expected)
    assert_same_rows(clean_df.select("trip_id"), zip(range(1, len(expected) + 1)))


@pytest.mark.parametrize("folder", ["awkward_dir", "city_dir"])
def test_fact_rows_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fact_df = queries.build_star_schema(spark, data_dir)
    assert_same_rows(
        fact_df.drop("trip_id"),
        fetch_duckdb_rows(data_dir, prepend_layer_definitions("FROM fact_table")),
    )


def test_every_staged_trip_is_a_fact_an_orphan_or_a_reject(awkward_star, awkward_dir):
    clean_df, fact_df, orphans_df, rejects_df = (
        awkward_star[spec].read()
        for spec in (TRIP_CLEAN, FACT_TRIP, TRIP_ORPHANS, TRIP_REJECTS)
    )
    common_columns = [name for name in fact_df.columns if name in clean_df.columns]
    assert_same_rows(
        fact_df.select(common_columns).union(orphans_df.select(common_columns)),
        clean_df.select(common_columns),
    )
    staged_count_sql = prepend_layer_definitions(
        "SELECT count(*) FROM all_staged WHERE source_table = 'trip_records'"
    )
    assert [(clean_df.count() + rejects_df.count(),)] == fetch_duckdb_rows(
        awkward_dir, staged_count_sql
    )
    assert not rejects_df.where("reasons = 'out_of_range'").isEmpty()


def test_published_views_match_sql(spark, awkward_star, awkward_dir):
    views.publish_views(awkward_star)
    for name in views.VIEWS:
        expected = fetch_duckdb_rows(awkward_dir, get_duckdb_sql(VIEW_QUERIES[name]))
        assert_same_rows(spark.sql(f"SELECT * FROM analytics.{name}"), expected)


def test_views_reflect_rebuilt_star_schema(spark, small_star):
    views.publish_views(small_star)
    assert spark.table("analytics.v_daily_demand").first().total_trips == 2
    modeled.build_modeled(small_star, samples.trips(spark, *[make_trip()] * 5))
    star.extend_star(small_star)
    assert spark.table("analytics.v_daily_demand").first().total_trips == 5


def test_full_build_can_be_rerun_after_crash(warehouse, tmp_path):
    data_dir = samples.write_input_tables(
        tmp_path / "in", [make_trip(), make_trip(pulocationid=8), make_trip(wait=9000)]
    )
    paths = f"{data_dir}/trip_records.parquet", f"{data_dir}/zone_lookup.parquet"
    with pytest.raises(SimulatedCrash), killed_before_commit(FACT_TRIP):
        build.build_warehouse(warehouse, *paths)
    row_counts = dict(
        collect_rows(build.build_warehouse(warehouse, *paths).drop("layer"))
    )
    assert row_counts == dict(
        trip_raw=3,
        trip_clean=2,
        dim_date=1,
        dim_time=24,
        dim_zone=8,
        dim_provider=1,
        fact_trip=1,
    )


def test_incremental_load_recovers_from_crashes_and_preserves_keys(spark, small_star):
    original_fact_rows = collect_rows(small_star[FACT_TRIP].read())
    rows = [
        make_trip(),
        make_trip(MONDAY + timedelta(days=40), hvfhs_license_num="HV0002"),
        make_trip(hvfhs_license_num=None),
    ]
    deliveries_df = samples.make_deliveries_df(spark, make_delivery_rows(1, "a", rows))
    for spec in (TRIP_CLEAN, TRIP_ORPHANS, FACT_TRIP):
        with pytest.raises(SimulatedCrash), killed_before_commit(spec):
            build.load_new_deliveries(small_star, deliveries_df)
    for _ in range(2):
        build.load_new_deliveries(small_star, deliveries_df)

    fact_df = small_star[FACT_TRIP].read()
    assert_same_rows(fact_df.where("trip_id <= 3"), original_fact_rows)
    assert_same_rows(
        fact_df.where("trip_id > 3").select("date_id", "provider_id"),
        [(20260105, 1), (20260214, 3)],
    )
    expected_providers = [
        (1, "HV0003", "Uber"),
        (2, "HV0005", "Lyft"),
        (3, "HV0002", "Juno"),
    ]
    assert_same_rows(small_star[DIM_PROVIDER].read(), expected_providers)
    assert_same_rows(
        small_star[DIM_DATE].read().select("date_id"), [(20260105,), (20260214,)]
    )
    assert_same_rows(
        small_star[TRIP_ORPHANS].read().select("reasons"),
        [("unknown_zone",), ("missing_license",)],
    )


def test_only_superseded_delivery_is_retracted_even_after_crashes(spark, small_star):
    december = MONDAY - timedelta(days=20)
    march = MONDAY.replace(month=3)
    april = MONDAY.replace(month=4)
    original_delivery = make_delivery_rows(
        1,
        "a",
        [
            make_trip(december),
            make_trip(march, tips=1.0),
            make_trip(pulocationid=9),
            make_trip(wait=9000),
        ],
    )
    same_load_delivery = make_delivery_rows(2, "b", [make_trip(march, tips=2.0)])
    later_delivery = make_delivery_rows(3, "c", [make_trip(april, tips=2.0)])
    corrected_df = samples.make_deliveries_df(
        spark, make_delivery_rows(4, "a", [make_trip(march, tips=3.0)])
    )
    for deliveries in ((original_delivery, same_load_delivery), (later_delivery,)):
        build.load_new_deliveries(
            small_star, samples.make_deliveries_df(spark, *deliveries)
        )
    fact_table = small_star[FACT_TRIP]
    unaffected_df = fact_table.read().where("trip_id <= 3 OR tips = 2")
    unaffected_files = fact_table.read([20260405]).inputFiles()

    for spec in (TRIP_ORPHANS, TRIP_REJECTS, TRIP_CLEAN):
        with pytest.raises(SimulatedCrash), killed_before_commit(spec):
            build.load_new_deliveries(small_star, corrected_df, retract=True)
    build.load_new_deliveries(small_star, corrected_df, retract=True)

    assert_same_rows(fact_table.read().where("tips != 3"), unaffected_df)
    assert_same_rows(
        fact_table.read().where("tips = 3").select("trip_id", "date_id"),
        [(9, 20260305)],
    )
    assert fact_table.read([20260405]).inputFiles() == unaffected_files
    assert reconcile_stored_layers(small_star).where("NOT balanced").isEmpty()


def test_expired_trips_are_archived_once_even_after_crash_or_rebuild(spark, small_star):
    february = MONDAY.replace(month=2, day=1)
    build.load_new_deliveries(
        small_star,
        samples.make_deliveries_df(
            spark, make_delivery_rows(1, "a", [make_trip(february)])
        ),
    )
    fact_table = small_star[FACT_TRIP]
    cold_table = small_star[FACT_TRIP_COLD]
    expired_df = fact_table.read([20260105])
    retained_files = fact_table.read([20260201]).inputFiles()
    with pytest.raises(SimulatedCrash), killed_before_commit(FACT_TRIP):
        archive_expired_trips(small_star, february.date())
    assert [archive_expired_trips(small_star, february.date()) for _ in range(2)] == [
        1,
        0,
    ]
    assert_same_rows(cold_table.read(), expired_df)
    assert fact_table.read().inputFiles() == retained_files

    modeled.build_modeled(small_star)
    star.build_star(small_star)
    archive_expired_trips(small_star, february.date())
    assert reconcile_stored_layers(small_star).where("NOT balanced").isEmpty()


def test_orphan_reprocessing_is_idempotent_after_crash(spark, small_star):
    dimensions.merge_zone_file(
        small_star, samples.make_text_lines_df(spark, samples.ZONE_CSV_LINES)
    )
    with pytest.raises(SimulatedCrash), killed_before_commit(TRIP_ORPHANS):
        star.reprocess_orphans(small_star)
    star.reprocess_orphans(small_star)
    assert_same_rows(small_star[FACT_TRIP].read().select("trip_id"), [(1,), (2,), (3,)])
    assert small_star[TRIP_ORPHANS].read().isEmpty()


def test_audit_reports_foreign_key_violations_for_removed_zones(spark, awkward_dir):
    audit_df = queries.star_constraint_audit(spark, awkward_dir)
    sql_template = "SELECT 'fact_trip', 'foreign_key', '{0}', count(*) FROM facts ANTI JOIN file_zones ON {0} = location_id"
    expected_sql = prepend_layer_definitions(
        f"{sql_template.format('pu_location_id')} UNION ALL {sql_template.format('do_location_id')}"
    )
    assert_same_rows(
        audit_df.where("violations > 0"), fetch_duckdb_rows(awkward_dir, expected_sql)
    )


def test_trip_ids_are_reassigned_when_input_partitioning_changes(
    spark, warehouse, tmp_path, configure, monkeypatch, caplog
):
    data_dir = samples.write_input_tables(
        tmp_path / "in", [make_trip(tips=float(tips)) for tips in range(30)]
    )

    def number_rows_then_increase_partitions(*args):
        configure("spark.sql.files.minPartitionNum", "1")
        numbered = number_rows(*args)
        configure("spark.sql.files.minPartitionNum", "3")
        return numbered

    monkeypatch.setattr(modeled, "number_rows", number_rows_then_increase_partitions)
    modeled.build_modeled(warehouse, inputs.trips(spark, data_dir))

    clean_df = warehouse[TRIP_CLEAN].read()
    assert "numbering the trips again" in caplog.text
    assert_same_rows(clean_df.select("trip_id"), zip(range(1, 31)))
    assert_same_rows(clean_df.select("tips"), zip(range(30)))


def test_ids_stay_gapless_after_task_retries(spark, warehouse, tmp_path):
    data_dir = samples.write_input_tables(
        tmp_path / "in", [make_trip(seconds=seconds) for seconds in range(900)]
    )

    @F.udf("boolean")
    def fail_on_first_attempt(seconds):
        if seconds >= 600 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this task's executor is lost")
        return True

    trips_df = inputs.trips(spark, data_dir).where(fail_on_first_attempt("trip_time"))
    modeled.build_modeled(warehouse, trips_df)
    clean_df = warehouse[TRIP_CLEAN].read()
    assert_same_rows(clean_df.select("trip_id"), zip(range(1, 901)))
    assert_same_rows(clean_df.select("trip_time_seconds"), zip(range(900)))
    assert_same_rows(
        modeled.with_reproducible_ids(trips_df).select("trip_id", "trip_time"),
        enumerate(range(900), 1),
    )


def test_build_star_reports_missing_upstream_table(spark, warehouse):
    with pytest.raises(MissingStep, match="no modeled table"):
        star.build_star(warehouse)
    modeled.build_modeled(warehouse, samples.trips(spark, make_trip()))
    with pytest.raises(MissingStep, match="no zones"):
        star.build_star(warehouse)
