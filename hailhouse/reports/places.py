"""Zone-level reports: airport traffic, year-over-year change and trip percentiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailhouse.domain import MAX_VALUE
from hailhouse.functions.values import (
    is_airport,
    is_finite,
    is_positive,
    zero_if_missing,
)
from hailhouse.sources.scratch import materialize

PERCENTILE_MEASURES = ("trip_miles", "trip_time", "base_passenger_fare")

# A KLL sketch of this size uses about 50 KB and has a rank error below 0.15% at 99% confidence.
_SKETCH_SIZE = 2048


def summarize_airport_traffic(trips: DataFrame) -> DataFrame:
    """Summarize trips from and to each airport by pickup hour. A trip between two airports counts at both."""
    airport_trips = (
        trips.where(
            f"pickup_datetime IS NOT NULL AND ({is_airport('pulocationid')} OR {is_airport('dolocationid')})"
        )
        .selectExpr(
            "*",
            "stack(2, pulocationid, 'from', dolocationid, 'to') AS (airport_id, direction)",
        )
        .where(is_airport("airport_id"))
    )
    return airport_trips.groupBy(
        "airport_id",
        "direction",
        F.hour("pickup_datetime").cast("smallint").alias("hour"),
    ).agg(
        F.count("*").alias("trips"),
        _mean_in_valid_range("trip_miles").alias("avg_miles"),
        _mean_in_valid_range("base_passenger_fare").alias("avg_fare"),
        F.expr(f"count_if({zero_if_missing('airport_fee')} <= 0) AS trips_without_fee"),
    )


def compare_year_over_year(old_trips: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Compare each pickup location's trip share and average speed between the archived and current trips."""
    joined = _aggregate_trips_and_speeds(old_trips, "old").join(
        _aggregate_trips_and_speeds(new_trips, "new"), "location_id", "full"
    )
    joined = materialize(joined.fillna(0, ["old_trips", "new_trips"]))
    shares = {
        f"{prefix}_share": F.try_divide(
            f"{prefix}_trips", joined.agg(F.sum(f"{prefix}_trips")).scalar()
        )
        for prefix in ("old", "new")
    }
    return joined.withColumns(shares).selectExpr(
        "location_id",
        "old_trips",
        "new_trips",
        *shares,
        "try_divide(new_share, old_share) AS share_ratio",
        "old_mph",
        "new_mph",
    )


def estimate_percentiles(
    trips: DataFrame, measures: Sequence[str] = PERCENTILE_MEASURES
) -> DataFrame:
    """Estimate percentiles of each measure per pickup location and citywide (null ``location_id``).

    A single scan builds fixed-size KLL sketches per zone, which are merged for the citywide estimates.
    """
    value_exprs = [
        f"if({name} >= 0 AND {is_finite(name)}, CAST({name} AS DOUBLE), NULL) AS {name}"
        for name in measures
    ]
    summaries_sql = ", ".join(
        f"struct('{name}' AS measure, count({name}) AS value_count, "
        f"kll_sketch_agg_double({name}, {_SKETCH_SIZE}) AS sketch)"
        for name in measures
    )
    zone_sketches = (
        trips.where("pulocationid IS NOT NULL")
        .selectExpr("pulocationid AS location_id", *value_exprs)
        .groupBy("location_id")
        .agg(F.expr(f"array({summaries_sql}) AS summaries"))
        .select("location_id", F.inline("summaries"))
        .where("value_count > 0")
    )
    city_sketches = zone_sketches.groupBy("measure").agg(
        F.sum("value_count").alias("value_count"),
        F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
    )
    return zone_sketches.unionByName(
        city_sketches, allowMissingColumns=True
    ).selectExpr(
        "measure",
        "location_id",
        "value_count",
        *(
            f"kll_sketch_get_quantile_double(sketch, {percent / 100}D) AS p{percent}"
            for percent in (50, 90, 99)
        ),
    )


def _mean_in_valid_range(column: str) -> Column:
    return F.avg(F.when(F.col(column).between(0, MAX_VALUE), F.col(column)))


def _aggregate_trips_and_speeds(trips: DataFrame, prefix: str) -> DataFrame:
    valid_speed_filter = (
        f"FILTER (WHERE {is_positive('trip_miles')} AND {is_positive('trip_time')})"
    )
    return (
        trips.where("pulocationid IS NOT NULL")
        .groupBy(F.col("pulocationid").alias("location_id"))
        .agg(
            F.count("*").alias(f"{prefix}_trips"),
            F.expr(
                f"3600 * sum(trip_miles) {valid_speed_filter} / sum(trip_time) {valid_speed_filter} AS {prefix}_mph"
            ),
        )
    )
