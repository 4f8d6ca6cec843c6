"""Derive dimension keys and exact measures from raw trip columns.

Each decimal column in the stored tables has a fixed-point integer equivalent (cents, thousandths of a mile,
hundredths of a minute), and all aggregation uses these integer columns.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from hailhouse.domain import MAX_WAIT_SECONDS, UNREALISTIC_MPH
from hailhouse.functions.clock import (
    centiminutes_between,
    date_id,
    seconds_between,
    time_id,
)
from hailhouse.functions.exact import decimal_to_units, from_units, to_units
from hailhouse.functions.shapes import pushdown_barrier
from hailhouse.functions.values import is_airport, zero_if_missing
from hailhouse.schemas import AMOUNT_COLUMNS, FLAG_COLUMNS, RIDER_CHARGE_COLUMNS
from hailhouse.warehouse import rules


class FixedPointMeasure(NamedTuple):
    """The integer representation of a decimal column, in units of ``10 ** -places``."""

    units: str
    places: int
    precision: int


MEASURES = {
    "trip_miles": FixedPointMeasure("millimiles", 3, 10),
    "trip_duration_minutes": FixedPointMeasure("duration_centiminutes", 2, 10),
    "wait_time_minutes": FixedPointMeasure("wait_centiminutes", 2, 12),
    **{
        name: FixedPointMeasure(f"{name}_cents", 2, 10)
        for name in (*AMOUNT_COLUMNS, "total_fare")
    },
}

# Fact table columns derived from a trip's pickup time and locations.
FACT_KEY_EXPRS = (
    f"{date_id('pickup_datetime')} AS date_id",
    f"{time_id('pickup_datetime')} AS time_id",
    f"{is_airport('pu_location_id')} OR {is_airport('do_location_id')} AS is_airport_trip",
)

# Evaluates miles / seconds * 3600 >= limit using integer arithmetic.
_UNREALISTIC_SPEED_EXPR = f"trip_time_seconds > 0 AND millimiles * 36 >= trip_time_seconds * {UNREALISTIC_MPH * 10}L AS is_unrealistic_speed"

# Select expressions that give stored fact rows the columns produced by ``derive_fact_trips``.
DECIMAL_TO_FIXED_POINT_EXPRS = (
    *(
        f"{decimal_to_units(name, measure.places)} AS {measure.units}"
        for name, measure in MEASURES.items()
    ),
    _UNREALISTIC_SPEED_EXPR,
)


def with_measures(trips: DataFrame) -> DataFrame:
    """Replace the raw columns of cleaned trips with fixed-point measures and boolean flags.

    Missing amounts default to 0. The total is rounded after summing, so it can differ by a cent from
    the sum of its rounded components.
    """
    replaced_columns = {
        *rules.RAW_LOCATION_COLUMNS,
        "trip_miles",
        "trip_time",
        *AMOUNT_COLUMNS,
        *FLAG_COLUMNS,
    }
    return (
        trips.selectExpr(
            *(
                f"{zero_if_missing(name)} AS {name}" if name in AMOUNT_COLUMNS else name
                for name in trips.columns
            )
        )
        .selectExpr("*", f"{' + '.join(RIDER_CHARGE_COLUMNS)} AS total_fare")
        .selectExpr(
            *(name for name in trips.columns if name not in replaced_columns),
            "pulocationid AS pu_location_id",
            "dolocationid AS do_location_id",
            "trip_time AS trip_time_seconds",
            f"{to_units('trip_miles', 3)} AS millimiles",
            "(trip_time * 100 + 30) div 60 AS duration_centiminutes",
            f"{centiminutes_between('request_datetime', 'pickup_datetime')} AS wait_centiminutes",
            *(
                f"{to_units(name, 2)} AS {name}_cents"
                for name in (*AMOUNT_COLUMNS, "total_fare")
            ),
            *(f"{flag} = 'Y' AS {flag}" for flag in FLAG_COLUMNS),
        )
    )


def derive_fact_trips(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Return the raw trips that qualify for the fact table, with dimension keys and fixed-point measures.

    Nothing is persisted or shuffled, so reports can run directly on a file or a stream.
    """
    return with_measures(rules.filter_accepted_trips(trips, dim_zone)).selectExpr(
        "*", *FACT_KEY_EXPRS, _UNREALISTIC_SPEED_EXPR
    )


def with_valid_wait(trips: DataFrame) -> DataFrame:
    """Filter raw trips to those with a valid wait time and add the unrounded ``wait_seconds``."""
    wait_expr = pushdown_barrier(
        wait_seconds=seconds_between("request_datetime", "pickup_datetime")
    )
    nonnegative_waits = trips.where("request_datetime <= pickup_datetime")
    return nonnegative_waits.selectExpr("*", wait_expr).where(
        f"wait_seconds <= {MAX_WAIT_SECONDS}"
    )


def with_decimal_measures(trips: DataFrame) -> DataFrame:
    """Add decimal columns derived from the fixed-point measures."""
    decimal_exprs = (
        f"{from_units(*measure)} AS {name}" for name, measure in MEASURES.items()
    )
    return trips.selectExpr("*", *decimal_exprs)


def exact_sum_expr(amount_column: str) -> str:
    """Return a SQL aggregate expression for the exact sum of an amount column."""
    return from_units(f"sum({amount_column}_cents)", 2, 20)
