"""Test data quality checks on boundary values and ties against hand-calculated results."""

import math
from datetime import timedelta
from decimal import Decimal

from hailhouse import schemas
from hailhouse.quality import (
    checks,
    deliveries,
    drift,
    outliers,
    rejects,
    runs,
    times,
    zones,
)
from hailhouse.sources.frames import create_local_df
from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import MONDAY, make_delivery_rows, make_trip


def test_tax_outliers_include_taxed_non_positive_fares_and_single_trip_months(spark):
    rows = [
        make_trip(base_passenger_fare=20.0, sales_tax=tax)
        for tax in [1.78] * 30 + [1.80, 1.81]
    ]
    rows += [
        make_trip(base_passenger_fare=fare, sales_tax=1.78) for fare in (0.0, -20.0)
    ]
    rows += [
        make_trip(base_passenger_fare=0.0),
        make_trip(MONDAY.replace(year=2031), base_passenger_fare=20.0),
    ]
    outliers_df = outliers.find_sales_tax_outliers(samples.trips(spark, *rows))
    tax = Decimal("1.78")
    expected = [
        (20, Decimal("1.81"), tax, 32),
        (0, tax, 0, 32),
        (-20, tax, 0, 32),
        (20, 0, tax, 1),
    ]
    assert_same_rows(
        outliers_df.select(
            "taxable_amount", "sales_tax", "expected_tax", "month_trips"
        ),
        expected,
    )


def test_fare_at_iqr_bound_is_not_an_outlier(spark):
    fares = [10.0] * 9 + [12.0] * 9 + [18.0, 18.01, 4.0, 3.99]
    outliers_df = outliers.find_fare_outliers(
        samples.trips(spark, *(make_trip(base_passenger_fare=fare) for fare in fares))
    )
    assert_same_rows(
        outliers_df.select("fare", "side"),
        [(Decimal("18.01"), "high"), (Decimal("3.99"), "low")],
    )


def test_duplicate_check_matches_null_keys_and_treats_nan_as_null(spark):
    rows = [
        make_trip(dispatching_base_num=None, tips=tips)
        for tips in (None, math.nan, 1.0)
    ] + [make_trip()]
    assert_same_rows(
        checks.find_duplicate_trips(samples.trips(spark, *rows)).select(
            "copies", "versions"
        ),
        [(3, 2)],
    )


def test_nan_is_missing_but_infinity_and_blank_text_are_not(spark):
    rows = [
        make_trip(trip_miles=miles, dispatching_base_num=" ")
        for miles in (math.nan, None, math.inf)
    ]
    profile_df = checks.profile_columns(samples.trips(spark, *rows)).where(
        "missing_count > 0"
    )
    assert_same_rows(
        profile_df,
        [
            ("trip_miles", "double", 3, 2, 1),
            ("originating_base_num", "string", 3, 3, 0),
        ],
    )
    failed_checks_df = checks.count_missing_required(
        samples.make_deliveries_df(spark, make_delivery_rows(1, "a", rows))
    ).where("NOT passed")
    assert_same_rows(failed_checks_df, [(1, "trip_miles", 3, 2, False)])


def test_domain_checks_use_rounded_values_and_character_length(spark):
    rows = [
        make_trip(
            tips=99_999_999.994, dispatching_base_num="é" * 10, pulocationid=-32_768
        )
    ]
    rows += [
        make_trip(
            tips=99_999_999.995, dispatching_base_num="é" * 11, pulocationid=32_768
        ),
        make_trip(tips=math.nan),
    ]
    violations_df = checks.count_domain_violations(
        samples.trips(spark, *rows), "trips", checks.TRIP_DOMAINS
    ).where("violations > 0")
    assert_same_rows(
        violations_df.drop("table_name"),
        [("tips", 2, 1), ("dispatching_base_num", 3, 1), ("pulocationid", 3, 1)],
    )


def test_trip_is_rejected_once_but_can_violate_multiple_foreign_keys(spark, dim_zone):
    orphan_trip = make_trip(
        hvfhs_license_num=None,
        pulocationid=9,
        dolocationid=9,
        base_passenger_fare=1.005,
    )
    trips_df = samples.trips(
        spark,
        make_trip(),
        orphan_trip,
        make_trip(pickup_datetime=None, dolocationid=9),
        make_trip(wait=7201),
    )
    reason_counts_df = (
        rejects.count_rejects(trips_df, dim_zone).where("row_count > 0").drop("stage")
    )
    assert_same_rows(
        reason_counts_df,
        [
            ("accepted", 1),
            ("missing_license", 1),
            ("missing_pickup", 1),
            ("long_wait", 1),
        ],
    )
    unresolved_keys_df = checks.find_unresolved_keys(trips_df, dim_zone).select(
        "fact_column", "missing_id", "trips"
    )
    assert_same_rows(
        unresolved_keys_df,
        [("pu_location_id", 9, 1), ("do_location_id", 9, 1), ("provider_id", None, 1)],
    )
    expected_totals = [
        (MONDAY.date(), 3, 3, 2, 1, Decimal("13.01"), 12),
        (None, 1, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(rejects.reconcile_layers(trips_df, dim_zone), expected_totals)


def test_runs_match_latest_prior_delivery_and_status_is_case_sensitive(spark):
    delivered_at = MONDAY
    redelivered_at = MONDAY + timedelta(days=1)
    log_entries = [
        (1, "a", delivered_at, "SUCCESS"),
        (2, "a", redelivered_at, "RUNNING"),
        (3, "b", delivered_at, "success"),
    ]
    run_log_df = create_local_df(
        spark,
        [(*run[:3], None, 5, 4, 0, run[3], None) for run in log_entries],
        schemas.RUN_LOG,
    )
    delivery_batches = (
        make_delivery_rows(1, "a", [make_trip()], delivered_at),
        make_delivery_rows(2, "a", [make_trip()], redelivered_at),
        make_delivery_rows(3, "b", [make_trip()], redelivered_at),
    )
    statuses_df = runs.get_delivery_statuses(
        samples.make_deliveries_df(spark, *delivery_batches), run_log_df
    ).select("delivery_id", "state", "superseded")
    assert_same_rows(
        statuses_df,
        [(1, "loaded", True), (2, "interrupted", False), (3, "waiting", False)],
    )
    audit_df = runs.audit_runs(run_log_df).select(
        "dataset", "bad_counter_runs", "rows_loaded", "verdict"
    )
    assert_same_rows(
        audit_df, [("a", 1, 4, "leftovers_possible"), ("b", 0, 0, "never_loaded")]
    )
    assert_same_rows(
        runs.get_latest_run(run_log_df).select("run_id", "status"), [(3, "success")]
    )


def test_deliveries_are_compared_as_multisets(spark):
    original_rows = make_delivery_rows(
        1,
        "a",
        [
            make_trip(),
            make_trip(),
            make_trip(),
            make_trip(tips=math.nan),
            make_trip(tips=1.0),
        ],
    )
    redelivered_rows = make_delivery_rows(
        5, "a", [make_trip(tips=-0.0), make_trip(tips=None), make_trip(tips=2.0)]
    )
    diff_df = deliveries.diff_redeliveries(
        samples.make_deliveries_df(
            spark,
            original_rows,
            redelivered_rows,
            make_delivery_rows(3, "A", [make_trip()]),
        )
    )
    assert_same_rows(diff_df, [("a", 5, 1, 2, 1, 3, False)])


def test_lateness_counts_calendar_days(spark):
    rows = [
        make_trip(MONDAY.replace(hour=23) - timedelta(days=lag))
        for lag in (-1, 0, 1, 2, 7, 8)
    ]
    rows.append(make_trip(pickup_datetime=None))
    summary_df = deliveries.summarize_late_arrivals(
        samples.make_deliveries_df(spark, make_delivery_rows(1, "a", rows, MONDAY))
    )
    expected = [
        ("future", 1, -1),
        ("on_time", 2, 1),
        ("within_week", 2, 7),
        ("older", 1, 8),
        ("unknown", 0, None),
    ]
    assert_same_rows(
        summary_df.select("lateness", "pickup_dates", "max_lag_days"), expected
    )


def test_psi_assigns_boundary_value_to_lower_bin(spark):
    baseline_df = samples.trips(spark, *[make_trip()] * 10)
    current_df = samples.trips(spark, *[make_trip(trip_miles=2.501)] * 10)
    drift_df = drift.compute_psi(baseline_df, current_df).where("psi > 0")
    assert_same_rows(drift_df, [("trip_miles", 10, 10, math.log(11))])


def test_duration_tolerance_is_one_minute_and_single_missing_time_is_imputed(
    spark, dim_zone
):
    trips_df = samples.trips(
        spark, *(make_trip(trip_time=seconds) for seconds in (539, 540, 660, 661, 662))
    )
    assert_same_rows(
        times.count_duration_mismatches(trips_df),
        [("HV0003", MONDAY.date(), 5, 2, 1, 0.6)],
    )
    time_columns = ("pickup_datetime", "dropoff_datetime", "trip_time")
    incomplete_df = samples.trips(
        spark,
        *(make_trip(**{name: None}) for name in time_columns),
        make_trip(**dict.fromkeys(time_columns[1:])),
    )
    imputed_df = times.impute_missing_times(incomplete_df, dim_zone).select(
        *time_columns, "restored_column"
    )
    assert_same_rows(
        imputed_df,
        [(MONDAY, MONDAY + timedelta(minutes=10), 600, name) for name in time_columns],
    )


def test_zone_change_impact_counts_clean_trips_in_changed_zones(spark, dim_zone):
    snapshot_df = dim_zone.replace(7, 8, "location_id").replace(
        "Old Town", "Old town", "zone_name"
    )
    trips_df = samples.trips(
        spark,
        make_trip(pulocationid=8),
        make_trip(),
        make_trip(pulocationid=7, trip_miles=-1.0),
    )
    impact_df = zones.compute_zone_change_impact(
        trips_df, dim_zone, snapshot_df
    ).select("location_id", "action", "pickups", "dropoffs")
    assert_same_rows(
        impact_df, [(4, "updated", 0, 2), (7, "retired", 0, 0), (8, "inserted", 1, 0)]
    )
