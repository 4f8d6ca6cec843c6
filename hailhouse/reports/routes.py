"""Route reports. A route is an ordered pair of pickup and dropoff locations."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailhouse.functions.clock import period_of_day
from hailhouse.functions.values import is_positive, not_null
from hailhouse.operators.quantiles import continuous_quantile, with_positions_unsplit
from hailhouse.warehouse.rules import RAW_LOCATION_COLUMNS

ROUTE_KEY = ("pu_location_id", "do_location_id")


def build_origin_destination_matrix(trips: DataFrame) -> DataFrame:
    """Compute trip count, mean distance, exact median and p90 duration, and return trip count per route."""
    durations = (
        _filter_trips_with_route(trips)
        .where(f"{is_positive('trip_miles')} AND {is_positive('trip_time')}")
        .groupBy(*ROUTE_KEY, F.col("trip_time").alias("value"))
        .agg(F.count("*").alias("n"), F.sum("trip_miles").alias("miles"))
    )
    # Co-locate both directions of a route in one partition to avoid further shuffles below.
    undirected_key = {
        "low_end": F.least(*ROUTE_KEY),
        "high_end": F.greatest(*ROUTE_KEY),
    }
    group_keys = [*undirected_key, *ROUTE_KEY]
    route_stats = (
        with_positions_unsplit(
            durations.withColumns(undirected_key).repartition(*undirected_key),
            group_keys,
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("trips"),
            (F.sum("miles") / F.sum("n")).alias("avg_miles"),
            continuous_quantile(0.5).alias("median_seconds"),
            continuous_quantile(0.9).alias("p90_seconds"),
        )
    )
    reverse_trips = F.sum("trips").over(Window.partitionBy(*undirected_key)) - F.col(
        "trips"
    )
    return_trips = F.when(
        F.col("low_end") == F.col("high_end"), F.col("trips")
    ).otherwise(reverse_trips)
    return route_stats.withColumn("return_trips", return_trips).drop(*undirected_key)


def find_top_destinations(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Find the ``top_n`` most common destinations per pickup location and period of day."""
    origin_window = Window.partitionBy("pu_location_id", "period_of_day")
    return (
        _filter_trips_with_route(trips)
        .where("pickup_datetime IS NOT NULL")
        .groupBy(
            *ROUTE_KEY,
            F.expr(period_of_day("hour(pickup_datetime)")).alias("period_of_day"),
        )
        .agg(F.count("*").alias("trips"))
        .select(
            "pu_location_id",
            "period_of_day",
            F.row_number()
            .over(origin_window.orderBy(F.desc("trips"), "do_location_id"))
            .alias("route_rank"),
            "do_location_id",
            "trips",
            (F.col("trips") / F.sum("trips").over(origin_window)).alias("trip_share"),
        )
        .where(F.col("route_rank") <= top_n)
    )


def find_frequent_routes(
    trips: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find the routes that account for at least ``min_share`` of all trips.

    A task's partial route counts are no larger than a heavy-hitter sketch of useful accuracy, so
    exact counting is just as fast and ``estimated_trips`` has no approximation error.
    """
    route_counts = (
        _filter_trips_with_route(trips)
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("estimated_trips"))
    )
    with_total = route_counts.withColumn(
        "total_trips", route_counts.agg(F.sum("estimated_trips")).scalar()
    )
    return with_total.where(
        f"estimated_trips * {min_share.denominator} >= total_trips * {min_share.numerator}"
    )


def _filter_trips_with_route(trips: DataFrame) -> DataFrame:
    return trips.where(not_null(*RAW_LOCATION_COLUMNS)).withColumnsRenamed(
        dict(zip(RAW_LOCATION_COLUMNS, ROUTE_KEY))
    )
