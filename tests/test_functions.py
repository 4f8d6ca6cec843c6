"""Test the scalar helpers against Python's decimal and datetime arithmetic."""

import math
import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from hailhouse.functions import clock, exact, values
from hailhouse.sources.frames import create_local_df
from tests.comparing import collect_rows


def evaluate(spark, expression, data_type, inputs):
    """Evaluate a SQL expression for each input ``x``, using codegen as a real job would."""
    df = create_local_df(
        spark, [(value,) for value in inputs], {"x": data_type}
    ).coalesce(1)
    return [value for (value,) in collect_rows(df.selectExpr(expression))]


def round_half_up_reference(value: float, scale: int) -> Decimal:
    return Decimal(f"{value:.14e}").quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)


def get_adjacent_floats(value: float, steps: int = 30) -> list[float]:
    return [value + step * math.ulp(value) for step in range(-steps, steps + 1)]


@pytest.mark.parametrize("places", [2, 3])
def test_doubles_round_half_up_from_15_significant_digits(spark, places):
    rng = random.Random(places)
    ties = [
        (rng.randrange(10**digits) + 0.5) / 10**places
        for digits in range(10)
        for _ in range(5)
    ]
    inputs = [
        sign * value
        for tie in ties
        for value in get_adjacent_floats(tie)
        for sign in (1, -1)
    ]
    inputs += [0.0, -0.0, 1e-300, *(rng.uniform(-1e7, 1e7) for _ in range(500))]
    expression = exact.from_units(exact.to_units("x", places), places, 12)
    assert evaluate(spark, expression, "double", inputs) == [
        round_half_up_reference(value, places) for value in inputs
    ]


def test_null_non_finite_and_overflowing_values_round_to_null(spark):
    assert (
        evaluate(
            spark, exact.to_units("x", 2), "double", [None, math.nan, math.inf, -1e300]
        )
        == [None] * 4
    )


@pytest.mark.parametrize("precision", [12, 20])
def test_units_round_trip_through_decimals(spark, precision):
    units = [0, 1, -1, 29, -57, 100_500, 10**12 - 1, 1 - 10**12, None]
    expression = exact.decimal_to_units(exact.from_units("x", 2, precision), 2)
    assert evaluate(spark, expression, "bigint", units) == units


@pytest.mark.parametrize("places", [2, 3])
def test_fits_decimal_checks_range_after_rounding(spark, places):
    limit = 10 ** (10 - places)
    inputs = [
        sign * value
        for value in get_adjacent_floats(limit - 0.5 / 10**places)
        for sign in (1, -1)
    ]
    fits = evaluate(spark, exact.fits_decimal("x", 10, places), "double", inputs)
    assert fits == [
        abs(round_half_up_reference(value, places)) < limit for value in inputs
    ]


def test_ratio_is_rounded_only_once(spark):
    ratios = evaluate(
        spark,
        exact.rounded_ratio("5000", "x", 2, 10),
        "bigint",
        [1_000_001, 1_000_000, -1_000_000, 0],
    )
    assert ratios == [Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), None]


def test_elapsed_time_ignores_daylight_saving(spark):
    start = datetime(2026, 3, 8, 1, 30)
    micros = [7_200_000_000, 300_000, 299_999, -300_000, -299_999, 1, -(10**15)]
    end_times = [start + timedelta(microseconds=elapsed) for elapsed in micros]

    def evaluate_elapsed(duration_fn):
        return evaluate(
            spark,
            duration_fn(f"TIMESTAMP_NTZ '{start}'", "x"),
            "timestamp_ntz",
            end_times,
        )

    assert evaluate_elapsed(clock.micros_between) == micros
    assert evaluate_elapsed(clock.seconds_between) == [
        elapsed / 1e6 for elapsed in micros
    ]
    assert evaluate_elapsed(clock.centiminutes_between) == [
        12_000,
        1,
        0,
        -1,
        0,
        0,
        -1_666_666_667,
    ]


def test_hour_start_truncates_wall_clock_time(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 11, 1, 1, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 1),
    ]
    hour_starts = evaluate(spark, clock.hour_start("x"), "timestamp_ntz", timestamps)
    assert hour_starts == [
        timestamp.replace(minute=0, second=0, microsecond=0) for timestamp in timestamps
    ]


def test_only_exact_missing_value_markers_become_unknown(spark):
    names = evaluate(
        spark,
        values.unknown_if_missing("x"),
        "string",
        [None, "", "N/A", "NA", "NULL", " N/A", "na"],
    )
    assert names == [*["Unknown"] * 5, " N/A", "na"]


def test_fingerprint_distinguishes_null_positions(spark):
    df = create_local_df(spark, [(1, None), (None, 1)], {"a": "bigint", "b": "bigint"})
    assert df.selectExpr(values.fingerprint(["a", "b"])).distinct().count() == 2
