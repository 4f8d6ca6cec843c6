"""Test model accuracy on holdout trips and check that holdout data does not leak into training."""

import math
import random
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hailhouse.crosscheck import prepend_layer_definitions
from hailhouse.models import (
    anomalies,
    forecast,
    queries,
    rate_card,
    registry,
    specs,
    supervised,
)
from hailhouse.sources import inputs
from tests import brute_force, samples
from tests.comparing import assert_same_rows, collect_rows, fetch_duckdb_rows
from tests.samples import MONDAY, make_trip

CUTOFF_DATE = date(2026, 1, 25)
HOLDOUT_FILTER = "pickup_datetime >= '2026-01-25'"
VALID_DISTANCE_AND_DURATION_FILTER = (
    "trip_miles > 0 AND trip_miles <= 200 AND trip_time BETWEEN 1 AND 21600"
)
VALID_FARE_FILTER = "base_passenger_fare > 0 AND base_passenger_fare <= 2000"


def load_labeled_trips(spark, data_dir):
    return specs.with_tipped(inputs.trips(spark, data_dir))


def read_model_metrics(warehouse):
    return dict(
        collect_rows(warehouse[registry.MODEL_METRICS].read().select("metric", "value"))
    )


@pytest.mark.parametrize("folder", ["small_city_dir", "city_dir"])
@pytest.mark.parametrize(
    ("spec", "usable", "allowed"),
    [
        (
            specs.FARE_MODEL,
            f"{VALID_DISTANCE_AND_DURATION_FILTER} AND {VALID_FARE_FILTER}",
            0.5,
        ),
        (specs.TRIP_TIME_MODEL, VALID_DISTANCE_AND_DURATION_FILTER, 0.6),
    ],
    ids=["fare", "duration"],
)
def test_regression_outperforms_median_baseline(
    spark, warehouse, request, folder, spec, usable, allowed
):
    data_dir = request.getfixturevalue(folder)
    scored_df = supervised.train_and_score(
        warehouse, spec, load_labeled_trips(spark, data_dir), CUTOFF_DATE
    )
    holdout_sql = f"SELECT {', '.join(spec.shown)} FROM trip_records WHERE {usable} AND {HOLDOUT_FILTER}"
    assert_same_rows(
        scored_df.drop(spec.prediction), fetch_duckdb_rows(data_dir, holdout_sql)
    )

    [(median,)] = fetch_duckdb_rows(
        data_dir,
        f"SELECT median({spec.target}) FROM trip_records WHERE {usable} AND NOT {HOLDOUT_FILTER}",
    )
    actual, predicted = np.array(
        collect_rows(scored_df.select(spec.target, spec.prediction))
    ).T
    mae = np.abs(actual - predicted).mean()
    baseline_mae = np.abs(actual - median).mean()
    assert mae <= allowed * baseline_mae
    assert read_model_metrics(warehouse) == pytest.approx(
        {"mean_absolute_error": mae, "baseline_error": baseline_mae}, abs=0.005
    )


def test_tip_probabilities_meet_auc_threshold_and_match_tip_rate(
    spark, warehouse, city_dir
):
    scored_df = supervised.train_and_score(
        warehouse, specs.TIP_MODEL, load_labeled_trips(spark, city_dir), CUTOFF_DATE
    )
    tipped, probabilities = map(
        pd.Series, zip(*collect_rows(scored_df.select("tipped", "tip_probability")))
    )
    auc = (probabilities.rank()[tipped].mean() - (tipped.sum() + 1) / 2) / (
        ~tipped
    ).sum()
    holdout_count_sql = f"SELECT count(*) FROM trip_records WHERE isfinite(tips) AND {VALID_FARE_FILTER} AND {HOLDOUT_FILTER}"
    assert [(len(probabilities),)] == fetch_duckdb_rows(city_dir, holdout_count_sql)
    assert auc >= 0.62
    assert probabilities.mean() == pytest.approx(tipped.mean(), abs=0.03)
    assert read_model_metrics(warehouse)["area_under_roc"] == pytest.approx(
        auc, abs=1e-3
    )


@pytest.mark.parametrize("spec", specs.TRIP_MODELS.values(), ids=specs.TRIP_MODELS)
def test_holdout_trips_do_not_leak_into_stored_model(
    spark, warehouse, awkward_dir, spec
):
    trips_df = load_labeled_trips(spark, awkward_dir)
    scored_df = supervised.train_and_score(warehouse, spec, trips_df, CUTOFF_DATE)
    supervised.train_and_score(
        warehouse, spec, trips_df.where(f"NOT {HOLDOUT_FILTER}"), CUTOFF_DATE
    )
    relabeled_df = trips_df.where(f"{HOLDOUT_FILTER} AND {spec.usable}").withColumn(
        spec.target, F.lit(1)
    )
    rescored_df = supervised.score(warehouse, spec, relabeled_df)
    predictions = (
        sorted(collect_rows(df.select(spec.prediction)))
        for df in (scored_df, rescored_df)
    )
    np.testing.assert_allclose(*predictions, rtol=1e-4)

    unknown_category_trips = [
        make_trip(hvfhs_license_num=None, pulocationid=None),
        make_trip(hvfhs_license_num="HV0004", pulocationid=-7),
    ]
    for row in supervised.score(
        warehouse,
        spec,
        specs.with_tipped(samples.trips(spark, *unknown_category_trips)),
    ).collect():
        assert 0 < row[spec.prediction] < (math.inf if spec.bounds else 1)


def test_only_zones_and_licenses_seen_in_training_affect_predictions(spark, warehouse):
    holdout_time = MONDAY + timedelta(days=21)
    slow_trip = make_trip(
        seconds=1800,
        pulocationid=132,
        hvfhs_license_num="NEW",
        base_passenger_fare=90.0,
    )
    training_trips = [
        make_trip(),
        slow_trip,
        {**slow_trip, "hvfhs_license_num": "OTHER", "base_passenger_fare": 20.0},
    ] * 50
    holdout_trips = [
        make_trip(holdout_time, pulocationid=zone)
        for zone in (2, 132, 302, 432, 999, None)
    ]
    holdout_trips += [
        make_trip(holdout_time, hvfhs_license_num=license_num)
        for license_num in ("NEW", "OTHER")
    ]
    trips_df = samples.trips(spark, *training_trips, *holdout_trips)

    duration_predictions_df = supervised.train_and_score(
        warehouse, specs.TRIP_TIME_MODEL, trips_df, CUTOFF_DATE
    )
    seconds = dict(
        collect_rows(
            duration_predictions_df.select("pulocationid", "predicted_seconds")
        )
    )
    assert (
        seconds[2]
        < seconds[302]
        == seconds[432]
        == seconds[999]
        == seconds[None]
        < seconds[132]
    )
    fare_predictions_df = supervised.train_and_score(
        warehouse, specs.FARE_MODEL, trips_df, CUTOFF_DATE
    )
    fares = dict(
        collect_rows(fare_predictions_df.select("hvfhs_license_num", "predicted_fare"))
    )
    assert fares["NEW"] > 3 * fares["OTHER"]


@pytest.mark.parametrize(
    ("spec", "expected"),
    [(specs.FARE_MODEL, 12.0), (specs.TRIP_TIME_MODEL, 600.0), (specs.TIP_MODEL, 0.0)],
    ids=["fare", "duration", "tip"],
)
def test_model_fits_single_trip_and_predicts_null_without_training_data(
    spark, warehouse, spec, expected
):
    def train_and_predict(*rows):
        scored_df = supervised.train_and_score(
            warehouse, spec, specs.with_tipped(samples.trips(spark, *rows)), CUTOFF_DATE
        )
        return scored_df.select(spec.prediction)

    holdout_trip = make_trip(MONDAY + timedelta(days=21))
    assert_same_rows(train_and_predict(holdout_trip), [(None,)])
    assert_same_rows(
        train_and_predict(
            make_trip(hvfhs_license_num=None, pulocationid=None), holdout_trip
        ),
        [(expected,)],
    )
    assert_same_rows(train_and_predict(make_trip(), holdout_trip), [(expected,)])


@pytest.mark.parametrize("folder", ["awkward_dir", "city_dir"])
def test_rate_cards_match_least_squares_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    regression_data_sql = f"""
        SELECT hvfhs_license_num, list([1, trip_miles, trip_time / 60, base_passenger_fare]) FROM trip_records
        WHERE hvfhs_license_num IS NOT NULL AND {VALID_DISTANCE_AND_DURATION_FILTER} AND {VALID_FARE_FILTER} GROUP BY 1 HAVING count(*) >= 30"""
    for license_num, rows in fetch_duckdb_rows(data_dir, regression_data_sql):
        coefficients, (squared_error_sum,), *_ = np.linalg.lstsq(
            np.array(rows)[:, :3], np.array(rows)[:, 3]
        )
        expected.append(
            (
                license_num,
                len(rows),
                *coefficients.tolist(),
                math.sqrt(squared_error_sum / len(rows)),
            )
        )
    assert_same_rows(queries.fare_rate_card(spark, data_dir), expected)


def test_rate_card_is_null_without_unique_solution(spark):
    rows = [
        make_trip(seconds=60 * n, hvfhs_license_num="same miles") for n in range(1, 31)
    ]
    rows += [
        make_trip(seconds=60 * n, trip_miles=0.1 * n + 1, hvfhs_license_num="lockstep")
        for n in range(1, 31)
    ]
    rows += [
        make_trip(seconds=60 * n, trip_miles=n % 7 + 1.0, hvfhs_license_num="too few")
        for n in range(1, 30)
    ]
    rate_cards_df = rate_card.rate_cards(samples.trips(spark, *rows))
    assert_same_rows(
        rate_cards_df,
        [(name, 30, None, None, None, None) for name in ("same miles", "lockstep")],
    )


def test_price_index_reflects_surcharge_but_not_trip_distance(spark):
    def make_priced_trip(provider, hour, miles, minutes, surcharge=1.0):
        fare = surcharge * (3 + 2 * miles + 0.5 * minutes)
        row = make_trip(
            MONDAY.replace(hour=hour), seconds=60 * minutes, hvfhs_license_num=provider
        )
        return row | {"trip_miles": miles, "base_passenger_fare": fare}

    rows = [make_priced_trip("too few", 8, 1.0, 1)]
    for miles, minutes in product([1.0, 2.0, 3.0, 4.0], [5, 10, 15, 20]):
        rows += [
            make_priced_trip("surging", 3, miles, minutes),
            make_priced_trip("surging", 8, miles, minutes, surcharge=1.5),
        ]
        rows += [
            make_priced_trip("steady", 3, miles, minutes),
            make_priced_trip("steady", 8, 5 * miles, minutes),
        ]
    price_index_df = rate_card.price_index(samples.trips(spark, *rows)).select(
        "hvfhs_license_num", "hour", "price_index"
    )
    assert_same_rows(
        price_index_df,
        [
            ("surging", 3, 0.8),
            ("surging", 8, 1.2),
            ("steady", 3, 1.0),
            ("steady", 8, 1.0),
        ],
    )


@pytest.mark.parametrize("folder", ["small_city_dir", "city_dir"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    forecast_df = queries.demand_forecast(spark, data_dir)
    actuals_sql = """
        WITH cells AS (SELECT pulocationid AS zone, date_trunc('hour', pickup_datetime) AS hour, count(*) AS trips
                       FROM trip_records GROUP BY ALL),
             grid AS (SELECT locationid, TIMESTAMP '2026-01-25' + to_hours(unnest(range(168))) AS hour FROM zone_lookup)
        SELECT locationid, grid.hour, coalesce(now.trips, 0), coalesce(before.trips, 0) FROM grid
        LEFT JOIN cells AS now ON now.zone = locationid AND now.hour = grid.hour
        LEFT JOIN cells AS before ON before.zone = locationid AND before.hour = grid.hour - INTERVAL 7 DAY"""
    assert_same_rows(
        forecast_df.drop("forecast_trips"), fetch_duckdb_rows(data_dir, actuals_sql)
    )
    actual, previous_week, predicted = np.array(
        collect_rows(forecast_df.drop("location_id", "hour_start"))
    ).T
    assert predicted.min() >= 0
    assert (
        np.square(predicted - actual).sum()
        <= 0.8 * np.square(previous_week - actual).sum()
    )


def test_holdout_week_does_not_leak_into_forecast(spark, awkward_dir, dim_zone):
    trips_df = inputs.trips(spark, awkward_dir)
    forecast_dfs = (
        forecast.forecast_week(df, dim_zone, CUTOFF_DATE)
        for df in (trips_df, trips_df.where(f"NOT {HOLDOUT_FILTER}"))
    )
    assert_same_rows(
        *(forecast_df.drop("actual_trips") for forecast_df in forecast_dfs)
    )


def test_empty_input_yields_zero_forecast_and_no_clusters(spark, empty_dir):
    forecast_df = queries.demand_forecast(spark, empty_dir)
    assert_same_rows(
        forecast_df.groupBy("forecast_trips").count(), [(0.0, 168 * len(samples.ZONES))]
    )
    assert queries.zone_demand_clusters(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("folder", ["awkward_dir", "city_dir"])
def test_every_zone_is_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    slots_sql = """
        SELECT location_id, list(hour(pickup_datetime) + if(isodow(pickup_datetime) > 5, 24, 0))
        FROM trips JOIN zones ON location_id = pulocationid WHERE pickup_datetime IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 10"""
    slots_by_zone = dict(
        fetch_duckdb_rows(data_dir, prepend_layer_definitions(slots_sql))
    )
    profiles = {
        zone: np.bincount(slots, minlength=48) / len(slots)
        for zone, slots in slots_by_zone.items()
    }
    clusters_df = queries.zone_demand_clusters(spark, data_dir)
    brute_force.assert_clusters_converged(
        profiles, collect_rows(clusters_df.drop("trips")), clusters=4
    )
    assert_same_rows(
        clusters_df.select("location_id", "trips"),
        [(zone, len(slots)) for zone, slots in slots_by_zone.items()],
    )


def test_multivariate_outliers_get_highest_anomaly_scores(spark):
    rng, rows = random.Random(1), []

    def make_typical_trip(miles):
        seconds, fare, pay = (
            miles * rate * rng.uniform(0.8, 1.25) for rate in (200, 4, 3)
        )
        row = make_trip(wait=rng.uniform(60, 600), seconds=int(seconds))
        return row | {
            "trip_miles": miles,
            "base_passenger_fare": fare,
            "driver_pay": pay,
        }

    rows += [make_typical_trip(rng.uniform(2, 20)) for _ in range(500)]
    rows += [
        make_typical_trip(18.0) | {"base_passenger_fare": 10.0},
        make_typical_trip(3.0) | {"trip_time": 3500, "driver_pay": None},
    ]
    top_anomalies_df = (
        anomalies.anomaly_scores(samples.trips(spark, *rows))
        .orderBy(F.desc("anomaly_score"))
        .limit(2)
    )
    expected = [(18.0, 5, "base_passenger_fare"), (3.0, 4, "trip_time")]
    assert_same_rows(
        top_anomalies_df.select("trip_miles", "measures_used", "odd_measure"), expected
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_trip_gets_a_finite_anomaly_score(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored_df = queries.trip_anomaly_scores(spark, data_dir).where(
        "anomaly_score BETWEEN 0 AND 1e9"
    )
    assert scored_df.count() == inputs.trips(spark, data_dir).count()
