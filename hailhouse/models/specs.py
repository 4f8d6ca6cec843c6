"""Specifications for the trip-level fare, duration and tip models."""

from pyspark.sql import DataFrame

from hailhouse.functions.clock import hour_and_day_type
from hailhouse.functions.values import (
    all_of,
    is_airport,
    is_finite,
    is_positive,
    is_flag_set,
    zero_if_missing,
)
from hailhouse.models.linear import ModelSpec

# Trips exceeding these limits are treated as invalid and excluded from training and scoring.
MAX_MILES = 200
MAX_SECONDS = 21_600
MAX_FARE = 2_000

HAS_VALID_DISTANCE_AND_TIME = all_of(
    (is_positive("trip_miles", MAX_MILES), is_positive("trip_time", MAX_SECONDS))
)
HAS_VALID_FARE = is_positive("base_passenger_fare", MAX_FARE)

_TRIP_COLUMNS = ("hvfhs_license_num", "pickup_datetime", "pulocationid", "dolocationid")
_HOUR = hour_and_day_type("pickup_datetime")
_AIRPORTS = (
    f"if({is_airport('pulocationid')}, 1, 0) + if({is_airport('dolocationid')}, 2, 0)"
)
_SHARED = f"CAST({is_flag_set('shared_request_flag')} AS INT)"

FARE_MODEL = ModelSpec(
    name="fare_model",
    usable=f"{HAS_VALID_DISTANCE_AND_TIME} AND {HAS_VALID_FARE}",
    target="base_passenger_fare",
    prediction="predicted_fare",
    bounds=(0.01, MAX_FARE),
    categories={
        "provider": "hvfhs_license_num",
        "hour": _HOUR,
        "airports": _AIRPORTS,
        "shared": _SHARED,
    },
    numbers={"log_miles": "log1p(trip_miles)", "log_minutes": "log1p(trip_time / 60)"},
    shown=(*_TRIP_COLUMNS, "trip_miles", "trip_time", "base_passenger_fare"),
)

TRIP_TIME_MODEL = ModelSpec(
    name="trip_time_model",
    usable=HAS_VALID_DISTANCE_AND_TIME,
    target="trip_time",
    prediction="predicted_seconds",
    bounds=(1, MAX_SECONDS),
    categories={"hour": _HOUR, "pickup_zone": "pulocationid"},
    numbers={"log_miles": "log1p(trip_miles * 10)"},
    shown=(*_TRIP_COLUMNS, "trip_miles", "trip_time"),
)

TIP_MODEL = ModelSpec(
    name="tip_model",
    usable=f"{is_finite('tips')} AND {HAS_VALID_FARE}",
    target="tipped",
    prediction="tip_probability",
    categories={
        "provider": "hvfhs_license_num",
        "three_hours": f"{_HOUR} div 3",
        "airports": _AIRPORTS,
        "shared": _SHARED,
        "central": f"CAST({zero_if_missing('congestion_surcharge')} > 0 AS INT)",
    },
    numbers={"log_fare": "log1p(base_passenger_fare)"},
    shown=(*_TRIP_COLUMNS, "base_passenger_fare", "tipped"),
)

TRIP_MODELS = {spec.name: spec for spec in (FARE_MODEL, TRIP_TIME_MODEL, TIP_MODEL)}


def with_tipped(trips: DataFrame) -> DataFrame:
    """Add the tip model's target column."""
    return trips.selectExpr("*", "tips > 0 AS tipped")
