"""Test that storage layouts change how much data a query scans without changing its results."""

from datetime import datetime

import pytest

from hailhouse.crosscheck import prepend_layer_definitions
from hailhouse.plans import layout, queries
from hailhouse.plans.metrics import run_with_metrics
from hailhouse.plans.views import VIEWS
from hailhouse.warehouse.adhoc import build_temp_warehouse
from hailhouse.warehouse.tables import FACT_TRIP
from tests.comparing import assert_query_schema, assert_same_rows, fetch_duckdb_rows


def test_benchmark_shows_each_layout_scans_less_for_its_drill_down(
    spark, small_city_dir
):
    benchmark_df = assert_query_schema(
        "layout_benchmark", queries.layout_benchmark(spark, small_city_dir)
    )
    costs = {(row.query, row.layout): row for row in benchmark_df.collect()}

    assert len(costs) == (len(VIEWS) + 5) * 4
    for (query, _), cost in costs.items():
        assert cost.seconds > 0
        assert cost.result_rows == costs[query, layout.PLAIN].result_rows
    for query, layout_name, max_scan_ratio in (
        ("one_date", layout.BY_DATE, 1 / 10),
        ("one_pickup_range", layout.BY_TIME, 1 / 20),
        ("one_hour", layout.BY_TIME, 1 / 2),
        ("one_pickup_zone", layout.BY_ZONE, 1 / 3),
        ("one_dropoff_zone", layout.BY_ZONE, 1 / 3),
    ):
        full_scan = costs["v_daily_demand", layout_name]
        pruned_scan = costs[query, layout_name]
        assert (
            0 < pruned_scan.rows_read < max_scan_ratio * full_scan.rows_read
            and pruned_scan.files < full_scan.files / 3
        )
        assert (
            costs[query, layout.PLAIN].files
            == costs["v_daily_demand", layout.PLAIN].files
        )


def test_layouts_preserve_fact_rows_and_adjacent_ranges_union_to_full_range(
    spark, awkward_dir
):
    warehouse = build_temp_warehouse(spark, awkward_dir)
    tables = layout.write_layouts(
        warehouse, layout.PLAIN, layout.BY_DATE, layout.BY_TIME, layout.BY_ZONE
    )
    start = datetime(2026, 1, 9, 17)
    middle = datetime(2026, 1, 10)
    end = datetime(2026, 1, 11, 12)
    range_filters = [
        layout.pickup_range_filter(*bounds)
        for bounds in ((start, end), (start, middle), (middle, end))
    ]
    for layout_name, table in tables.items():
        assert table.read().dtypes == list(FACT_TRIP.columns.items())
        assert_same_rows(table.read(), warehouse[FACT_TRIP].read())
        union_df = (
            range_filters[1]
            .read(layout_name, table)
            .union(range_filters[2].read(layout_name, table))
        )
        assert_same_rows(
            union_df, range_filters[0].read(layout.PLAIN, tables[layout.PLAIN])
        )
    fact_table = tables[layout.BY_DATE]
    assert (
        run_with_metrics(
            range_filters[0].read(layout.BY_DATE, fact_table), fact_table.path
        )[1].files
        == 3
    )


@pytest.mark.parametrize(("folder", "zone"), [("awkward_dir", 132), ("empty_dir", 138)])
def test_both_layouts_return_expected_trips_for_dropoff_zone(
    spark, request, folder, zone
):
    data_dir = request.getfixturevalue(folder)
    result_df = assert_query_schema(
        "layout_dropoff_zone_reads",
        queries.layout_dropoff_zone_reads(spark, data_dir, zone),
    )
    before_df, after_df = (
        result_df.where(f"layout = '{label}'").drop("layout")
        for label in ("before", "after")
    )
    assert_same_rows(after_df, before_df)
    expected_sql = f"SELECT {', '.join(after_df.columns[1:])} FROM fact_table WHERE do_location_id = {zone}"
    assert_same_rows(
        after_df.drop("trip_id"),
        fetch_duckdb_rows(data_dir, prepend_layer_definitions(expected_sql)),
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_both_layouts_return_expected_totals_for_hour_and_range(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = assert_query_schema(
        "layout_hour_range_reads", queries.layout_hour_range_reads(spark, data_dir)
    )
    totals_template = "SELECT unnest(['before', 'after']), '{}', count(*), coalesce(sum(trip_time_seconds), 0) FROM facts"
    weekend_filter = (
        "pickup_datetime >= '2026-01-16 17:00' AND pickup_datetime < '2026-01-19 06:00'"
    )
    expected_sql = f"{totals_template.format('hour')} WHERE hour = 8 UNION ALL {totals_template.format('range')} WHERE {weekend_filter}"
    totals_df = result_df.where("rows_scanned >= total_trips AND run_seconds > 0").drop(
        "rows_scanned", "run_seconds"
    )
    assert_same_rows(
        totals_df, fetch_duckdb_rows(data_dir, prepend_layer_definitions(expected_sql))
    )
