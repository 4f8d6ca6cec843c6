"""Estimate each provider's effective rate card from its trips by least squares."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailhouse.functions.clock import is_weekend
from hailhouse.models.specs import HAS_VALID_FARE, HAS_VALID_DISTANCE_AND_TIME
from hailhouse.sources.scratch import materialize

# Relative tolerance: a smaller fraction of a variance is treated as floating-point error.
_EPSILON = 1e-12

_VARIABLES = ("miles", "minutes", "fare")
_PAIRS = tuple(combinations_with_replacement(_VARIABLES, 2))


def rate_cards(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Return each license's flat charge, per-mile and per-minute rates, and the RMSE of the fit.

    Means and covariances are computed in one pass, then the normal equations are solved in closed form.
    If miles or minutes are constant or collinear, there is no unique solution and all estimates are null.
    """
    return _solve_normal_equations(_compute_moments(trips), min_trips)


def price_index(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Return the ratio of actual to rate card fares by day type and hour, for each provider with a rate card.

    Trip distance and speed vary by hour, so mean fares are a poor measure of price. An index
    above 1 indicates a surcharge on trips of the same distance and duration.
    """
    weekend = F.expr(is_weekend("pickup_datetime"))
    hour = F.hour("pickup_datetime").cast("smallint")
    hourly_moments = materialize(
        _compute_moments(trips, weekend.alias("is_weekend"), hour.alias("hour"))
    )
    rates = (
        _solve_normal_equations(_pool_moments(hourly_moments), min_trips)
        .where("per_mile IS NOT NULL")
        .drop("trips")
    )
    expected_fare = "flat_charge + per_mile * mean_miles + per_minute * mean_minutes"
    return (
        hourly_moments.where("hour IS NOT NULL")
        .join(rates, "hvfhs_license_num")
        .selectExpr(
            "hvfhs_license_num",
            "is_weekend",
            "hour",
            "trips",
            "mean_fare AS avg_fare",
            f"try_divide(mean_fare, {expected_fare}) AS price_index",
        )
    )


def _compute_moments(trips: DataFrame, *keys: Column) -> DataFrame:
    groups = _select_priced_trips(trips).groupBy("hvfhs_license_num", *keys)
    return groups.agg(
        F.count("*").alias("trips"),
        *(
            F.expr(f"{stat}({name}) AS {stat}_{name}")
            for stat in ("min", "max", "mean")
            for name in _VARIABLES
        ),
        *(F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in _PAIRS),
    )


def _pool_moments(moments: DataFrame) -> DataFrame:
    """Pool group moments per license, summing the within-group and between-group covariances."""
    license_window = Window.partitionBy("hvfhs_license_num")
    shares = moments.withColumn(
        "share", F.col("trips") / F.sum("trips").over(license_window)
    )
    means = {
        name: F.sum(F.col("share") * F.col(f"mean_{name}")).over(license_window)
        for name in _VARIABLES
    }
    by_license = shares.withColumns(means).groupBy("hvfhs_license_num")
    return by_license.agg(
        F.sum("trips").alias("trips"),
        *(
            F.expr(f"{stat}({stat}_{name}) AS {stat}_{name}")
            for stat in ("min", "max")
            for name in _VARIABLES
        ),
        *(F.first(name).alias(f"mean_{name}") for name in _VARIABLES),
        *(
            F.expr(
                f"sum(share * ({a}_{b} + (mean_{a} - {a}) * (mean_{b} - {b}))) AS {a}_{b}"
            )
            for a, b in _PAIRS
        ),
    )


def _solve_normal_equations(moments: DataFrame, min_trips: int) -> DataFrame:
    has_variance = "min_miles < max_miles AND min_minutes < max_minutes"
    determinant = "miles_miles * minutes_minutes - miles_minutes * miles_minutes"
    is_solvable = f"{has_variance} AND {determinant} > {_EPSILON}D * miles_miles * minutes_minutes"
    residual_variance = "fare_fare - per_mile * miles_fare - per_minute * minutes_fare"
    return (
        moments.where(F.col("trips") >= min_trips)
        .selectExpr("*", f"if({is_solvable}, {determinant}, NULL) AS determinant")
        .selectExpr(
            "*",
            "(miles_fare * minutes_minutes - minutes_fare * miles_minutes) / determinant AS per_mile",
            "(minutes_fare * miles_miles - miles_fare * miles_minutes) / determinant AS per_minute",
        )
        .selectExpr(
            "hvfhs_license_num",
            "trips",
            "mean_fare - per_mile * mean_miles - per_minute * mean_minutes AS flat_charge",
            "per_mile",
            "per_minute",
            f"sqrt(if({residual_variance} < {_EPSILON}D * fare_fare, 0D, {residual_variance})) AS rmse",
        )
    )


def _select_priced_trips(trips: DataFrame) -> DataFrame:
    return trips.where(
        f"hvfhs_license_num IS NOT NULL AND {HAS_VALID_DISTANCE_AND_TIME} AND {HAS_VALID_FARE}"
    ).selectExpr(
        "*",
        "trip_miles AS miles",
        "trip_time / 60 AS minutes",
        "base_passenger_fare AS fare",
    )
