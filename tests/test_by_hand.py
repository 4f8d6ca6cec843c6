"""Check reports against hand-computed results on small inputs covering boundary values and ties."""

from datetime import date, timedelta
from decimal import Decimal

from hailhouse.plans.views import Star
from hailhouse.quality import outliers
from hailhouse.reports import demand, fleet, network, places, providers, routes, service
from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import MONDAY, make_trip


def view(spark, dim_zone, name, *rows):
    return Star.unstored(samples.trips(spark, *rows), dim_zone).view(name)


def test_tied_days_share_rank_and_top_five_prefers_earlier_dates(spark, dim_zone):
    rows = [
        make_trip(MONDAY + timedelta(days=day)) for day in (0, 1, 2, 3, 4, 5, 5, 6, 6)
    ]
    ranked_df = (
        view(spark, dim_zone, "v_daily_demand", *rows)
        .where("full_date >= '2026-01-09'")
        .drop("full_date")
    )
    assert_same_rows(
        ranked_df,
        [
            ("Friday   ", False, 1, 3),
            ("Saturday ", True, 2, 1),
            ("Sunday   ", True, 2, 1),
        ],
    )
    busiest_days_df = view(spark, dim_zone, "v_top5_busiest_days", *rows).select(
        "full_date"
    )
    assert_same_rows(
        busiest_days_df, [(date(2026, 1, day),) for day in (5, 6, 7, 10, 11)]
    )
    assert_same_rows(
        view(spark, dim_zone, "v_peak_hours", *rows),
        [(8, "08:00", "Morning", True, 5, 4, 9)],
    )


def test_wait_stats_include_zero_to_two_hours_and_round_median_half_up(spark, dim_zone):
    rows = [
        *(make_trip(wait=wait) for wait in (-60, 0, 60, 60.6, 7200, 7201)),
        make_trip(request_datetime=None),
    ]
    waits_df = view(spark, dim_zone, "v_service_responsiveness", *rows)
    assert_same_rows(
        waits_df.select(waits_df.columns[4:]),
        [(4, Decimal("30.50"), 0, 120, Decimal("1.01"))],
    )


def test_exactly_100_mph_is_flagged_as_unrealistic(spark, dim_zone):
    rows = [
        make_trip(seconds=360, trip_miles=miles) for miles in (10.0, 9.999, 0.0)
    ] + [make_trip(seconds=0)]
    speeds_df = view(spark, dim_zone, "v_trip_efficiency", *rows)
    assert_same_rows(
        speeds_df.select("total_trips", "unrealistic_speed_count"), [(2, 1)]
    )
    outliers_df = outliers.find_speed_outliers(samples.trips(spark, *rows), dim_zone)
    assert_same_rows(outliers_df.select("trip_miles", "speed_mph"), [(10, 100)])


def test_revenue_is_rounded_after_summing_and_tip_pct_is_null_for_zero_fare(
    spark, dim_zone
):
    zero_fare_trip = make_trip(
        base_passenger_fare=0.0, tolls=0.004, bcf=None, tips=1.004
    )
    revenue_df = view(spark, dim_zone, "v_revenue_components", zero_fare_trip)
    totals_df = revenue_df.select(
        "total_tips", "total_tolls", "total_revenue", "tips_pct_of_fare"
    )
    assert_same_rows(totals_df, [(1, 0, Decimal("1.01"), None)])


def test_routes_count_reverse_trips_and_break_ties_by_lowest_destination_id(spark):
    rows = [
        make_trip(seconds=100),
        make_trip(seconds=300),
        make_trip(pulocationid=4, dolocationid=2),
    ]
    trips = samples.trips(
        spark, *rows, *(make_trip(dolocationid=zone) for zone in (7, 2, 5))
    )
    matrix_df = routes.build_origin_destination_matrix(trips).where(
        "pu_location_id = 2 AND do_location_id < 5"
    )
    expected = [(2, 2, 1, 2.5, 600.0, 600.0, 1), (2, 4, 2, 2.5, 200.0, 280.0, 1)]
    assert_same_rows(matrix_df, expected)
    top_destinations_df = (
        routes.find_top_destinations(trips)
        .where("pu_location_id = 2")
        .select("route_rank", "do_location_id")
    )
    assert_same_rows(top_destinations_df, [(1, 4), (2, 2), (3, 5)])


def test_next_request_is_strictly_after_dropoff_and_may_be_hours_later(spark):
    def make_dropoff(minutes):
        return make_trip(
            request_datetime=None, dropoff_datetime=MONDAY + timedelta(minutes=minutes)
        )

    def make_request(minutes, **overrides):
        return make_trip(
            MONDAY + timedelta(minutes=minutes),
            wait=0,
            pulocationid=4,
            dolocationid=None,
            **overrides
        )

    rows = [
        make_dropoff(0),
        make_dropoff(10),
        make_dropoff(10),
        make_dropoff(59),
        make_dropoff(70),
        make_dropoff(300),
    ]
    rows += [
        make_request(0),
        make_request(70),
        make_request(250),
        make_request(5, hvfhs_license_num="other"),
    ]
    gaps_df = fleet.compute_request_gaps(
        samples.trips(spark, *rows), timedelta(hours=1)
    ).drop("hvfhs_license_num", "location_id")
    assert_same_rows(
        gaps_df,
        [(8, 4, 3, 2620.0, 3600.0), (9, 1, 0, None, None), (13, 1, 0, None, None)],
    )


def test_poolable_trips_match_within_five_minutes_across_midnight(spark):
    late_pickup = MONDAY.replace(hour=23, minute=58)
    max_gap = timedelta(minutes=5)
    rows = [
        make_trip(late_pickup),
        make_trip(late_pickup, tips=1.0),
        make_trip(late_pickup, dispatching_base_num=None),
        make_trip(late_pickup + max_gap),
    ]
    rows += [
        make_trip(late_pickup + 2 * max_gap + timedelta.resolution),
        make_trip(late_pickup, dolocationid=2),
    ]
    expected = [(2, 4, 4, 3, 0.75, 3, 2), (2, 2, 1, 0, 0.0, 0, 0)]
    assert_same_rows(
        fleet.count_poolable_trips(samples.trips(spark, *rows), max_gap), expected
    )


def test_revenue_cube_has_all_eight_grouping_sets(spark, dim_zone):
    trips = samples.trips(spark, make_trip(tips=1.0), make_trip(pulocationid=5))
    cube_df = providers.build_revenue_cube(trips, dim_zone).select(
        "rollup_level", "borough", "total_trips", "total_revenue"
    )
    by_borough = [
        (level, *rest)
        for level in (0, 2, 4, 6)
        for rest in (("North", 1, 13), ("Unknown", 1, 12))
    ]
    assert_same_rows(
        cube_df, [*by_borough, *((level, None, 2, 25) for level in (1, 3, 5, 7))]
    )


def test_market_share_licenses_are_case_sensitive_and_ties_share_rank(spark):
    license_nums = ["HV0003", "HV0003", "hv0003", "hv0003", "HV0005", None]
    shares_df = providers.compute_daily_market_share(
        samples.trips(
            spark,
            *(make_trip(hvfhs_license_num=license_num) for license_num in license_nums)
        )
    )
    expected = [
        ("HV0003", "Uber", 2, 0.4, 1),
        ("hv0003", "Unknown", 2, 0.4, 1),
        ("HV0005", "Lyft", 1, 0.2, 3),
    ]
    assert_same_rows(shares_df.drop("pickup_date"), expected)


def test_pay_rates_are_ratios_of_sums(spark):
    rows = [
        make_trip(driver_pay=12.0),
        make_trip(seconds=3000, trip_miles=7.5, driver_pay=18.0),
        make_trip(driver_pay=0.0),
    ]
    assert_same_rows(
        providers.compute_pay_rates(samples.trips(spark, *rows)),
        [("HV0003", 8, 2, 3.0, 30.0, 1.25, 1)],
    )


def test_flags_are_true_only_for_exact_uppercase_y(spark):
    flags = [("Y", "Y"), ("Y", "y"), ("Y ", "Y"), (None, None)]
    rows = [
        make_trip(shared_request_flag=request_flag, shared_match_flag=match_flag)
        for request_flag, match_flag in flags
    ]
    summary_df = providers.summarize_shared_rides(
        samples.trips(spark, *rows, make_trip(MONDAY.replace(hour=9)))
    )
    assert_same_rows(
        summary_df,
        [("HV0003", 8, 4, 2, 1, 1, 0.5, 0.5), ("HV0003", 9, 1, 0, 0, 0, 0.0, None)],
    )


def test_base_scorecard_timings_exclude_out_of_order_timestamps(spark):
    rows = [
        make_trip(wait=400, originating_base_num="b1"),
        make_trip(wait=7200, originating_base_num="b1"),
    ]
    rows += [
        make_trip(wait=7201, originating_base_num="B1"),
        make_trip(on_scene_datetime=MONDAY + timedelta.resolution),
    ]
    assert_same_rows(
        providers.build_base_scorecard(samples.trips(spark, *rows)),
        [("B1", 4, 2, 1, 2, 2850.0, 950.0)],
    )


def test_wait_percentiles_interpolate_and_ten_minute_threshold_is_inclusive(spark):
    trips = samples.trips(spark, *(make_trip(wait=wait) for wait in (-1, 0, 600, 700)))
    assert_same_rows(
        service.compute_wait_percentiles(trips),
        [(2, True, 3, 600.0, 680.0, 698.0, 2 / 3)],
    )


def test_accessibility_gap_ratio_is_null_for_zero_baseline_wait(spark, dim_zone):
    rows = [
        make_trip(wait=100, wav_request_flag="Y", wav_match_flag="Y"),
        make_trip(wait=201, wav_request_flag="Y"),
    ]
    rows += [
        make_trip(wait=0, wav_request_flag=None, wav_match_flag="Y"),
        make_trip(pulocationid=4),
    ]
    expected = [
        ("North", 2, 1, 1, 150.5, 0.0, None),
        ("South", 0, 1, 0, None, 300.0, None),
    ]
    assert_same_rows(
        service.compute_accessibility_gap(samples.trips(spark, *rows), dim_zone),
        expected,
    )


def test_daily_trend_windows_use_calendar_days(spark):
    rows = [make_trip(MONDAY + timedelta(days=day)) for day in (20, 20, 21, 27)]
    trend_df = (
        demand.compute_daily_trend(samples.trips(spark, *rows))
        .where("pickup_date > '2026-01-25'")
        .drop("location_id")
    )
    assert_same_rows(
        trend_df,
        [
            (date(2026, 1, 26), 1, 3 / 7, 0, None, 3),
            (date(2026, 2, 1), 1, 2 / 7, 2, 0.5, 1),
        ],
    )


def test_spike_baseline_is_lower_median_for_day_type(spark):
    rows = [
        make_trip(MONDAY + timedelta(days=day))
        for day, count in enumerate([1, 2, 4, 4, 0, 9])
        for _ in range(count)
    ]
    expected = [
        (1, 2, MONDAY + timedelta(days=2), 4, 2, 2),
        (2, 2, MONDAY + timedelta(days=3), 4, 2, 2),
    ]
    assert_same_rows(demand.find_demand_spikes(samples.trips(spark, *rows)), expected)


def test_running_net_flow_resets_at_midnight(spark, dim_zone):
    flow_df = demand.compute_hourly_flow(
        samples.trips(spark, make_trip(MONDAY.replace(hour=22), seconds=7200)), dim_zone
    )
    assert_same_rows(
        flow_df.groupBy("running_net").count(),
        [(-1, 2), (1, 24), (0, 48 * len(samples.ZONES) - 26)],
    )


def test_back_to_back_trips_are_not_concurrent(spark):
    next_pickup = MONDAY + timedelta(minutes=10)
    trips = samples.trips(
        spark,
        make_trip(),
        make_trip(next_pickup),
        make_trip(next_pickup),
        make_trip(next_pickup, seconds=0),
    )
    assert_same_rows(
        demand.compute_peak_concurrency(trips), [("HV0003", MONDAY, 3, 2, next_pickup)]
    )


def test_trip_between_airports_counts_at_both(spark):
    rows = [
        make_trip(pulocationid=1, dolocationid=138, airport_fee=2.5, trip_miles=None),
        make_trip(pulocationid=1),
    ]
    expected = [(1, "from", 8, 2, 2.5, 12.0, 1), (138, "to", 8, 1, None, 12.0, 0)]
    assert_same_rows(
        places.summarize_airport_traffic(samples.trips(spark, *rows)), expected
    )


def test_year_over_year_share_ratio_is_null_for_new_zone(spark):
    previous_df = samples.trips(spark, make_trip())
    current_df = samples.trips(
        spark, make_trip(seconds=300), make_trip(pulocationid=9, seconds=0)
    )
    expected = [
        (2, 1, 1, 1.0, 0.5, 0.5, 15.0, 30.0),
        (9, 0, 1, 0.0, 0.5, None, None, None),
    ]
    assert_same_rows(places.compare_year_over_year(previous_df, current_df), expected)


def test_shortest_paths_require_three_trips_per_edge_and_break_ties_by_fewest_hops(
    spark, dim_zone
):
    durations_by_edge = {
        (2, 3): [100, 100, 200, 200],
        (3, 4): [50] * 3,
        (2, 4): [150] * 3,
        (4, 5): [1, 1],
    }
    rows = [
        make_trip(seconds=duration, pulocationid=src, dolocationid=dst)
        for (src, dst), durations in durations_by_edge.items()
        for duration in durations
    ]
    expected = [(2, 3, 100, 1, 100), (3, 4, 50, 1, 50), (2, 4, 150, 1, 150)]
    assert_same_rows(
        network.compute_shortest_travel_times(samples.trips(spark, *rows), dim_zone),
        expected,
    )
