"""Demand time series: trends, spikes, vehicle flow and peak concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailhouse.functions.clock import at_hour, hour_start, is_weekend
from hailhouse.functions.values import not_null
from hailhouse.operators.intervals import hourly_peak_overlap
from hailhouse.warehouse import rules

_HAS_PICKUP_LOCATION_AND_TIME = not_null("pulocationid", "pickup_datetime")


def count_hourly_pickups(trips: DataFrame) -> DataFrame:
    """Count ``pickups`` per ``location_id`` and ``hour_start``, omitting hours with no pickups."""
    pickups = trips.where(_HAS_PICKUP_LOCATION_AND_TIME).selectExpr(
        "pulocationid AS location_id", f"{hour_start('pickup_datetime')} AS hour_start"
    )
    return pickups.groupBy("location_id", "hour_start").agg(
        F.count("*").alias("pickups")
    )


def compute_daily_trend(trips: DataFrame) -> DataFrame:
    """Compute daily trips per location with a 7-day moving average, week-over-week ratio and month-to-date total.

    Window frames are calendar ranges, so missing dates count as 0.
    """
    daily_counts = (
        trips.where(_HAS_PICKUP_LOCATION_AND_TIME)
        .groupBy(
            F.col("pulocationid").alias("location_id"),
            F.col("pickup_datetime").cast("date").alias("pickup_date"),
        )
        .agg(F.count("*").alias("trips"))
    )
    date_window = Window.partitionBy("location_id").orderBy(F.unix_date("pickup_date"))
    month_window = Window.partitionBy(
        "location_id", F.trunc("pickup_date", "month")
    ).orderBy("pickup_date")
    prior_week_trips = F.sum("trips").over(date_window.rangeBetween(-7, -7))
    return daily_counts.select(
        "*",
        (F.sum("trips").over(date_window.rangeBetween(-6, 0)) / 7).alias("avg_7_days"),
        F.coalesce(prior_week_trips, F.lit(0)).alias("trips_week_before"),
        (F.col("trips") / prior_week_trips).alias("week_ratio"),
    ).withColumn("month_to_date", F.sum("trips").over(month_window))


def find_demand_spikes(trips: DataFrame, top_n: int = 100) -> DataFrame:
    """Find the location-hours that most exceed the median pickups for their location, hour of day and day type."""
    baseline_window = Window.partitionBy(
        "location_id", F.hour("hour_start"), F.expr(is_weekend("hour_start"))
    )
    median_pickups = (
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY pickups)")
        .over(baseline_window)
        .cast("bigint")
    )
    sort_order = (F.desc("excess"), "hour_start", "location_id")
    # Both windows are small: a baseline partition has at most one row per date, and only the top rows are ranked.
    top_spikes = (
        count_hourly_pickups(trips)
        .withColumn("usual_pickups", median_pickups)
        .selectExpr("*", "pickups - usual_pickups AS excess")
        .where("excess > 0")
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return top_spikes.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("spike_rank"), "*"
    )


def compute_hourly_flow(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Compute pickups, dropoffs and the day's running net inflow for every zone and hour of each date with trips."""
    endpoints = rules.filter_by_known_zones(
        trips.where("dropoff_datetime >= pickup_datetime"), dim_zone
    ).selectExpr(
        "stack(2, pulocationid, pickup_datetime, 1, 0, dolocationid, dropoff_datetime, 0, 1) "
        "AS (location_id, moment, pickups, dropoffs)"
    )
    sum_exprs = F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")
    hourly_counts = endpoints.groupBy(
        "location_id", F.expr(hour_start("moment")).alias("hour_start")
    ).agg(*sum_exprs)

    # Zero-fill hours with no trips. Joining on the hour gives the Cartesian product of dates and zones, which
    # matches the output size and does not grow with the number of trips.
    hour_expr = "explode(sequence(0, 23)) AS hour"
    dates = (
        hourly_counts.where("pickups + dropoffs > 0")
        .selectExpr("CAST(hour_start AS DATE) AS day")
        .distinct()
    )
    hourly_spine = (
        dates.selectExpr("day", hour_expr)
        .join(dim_zone.selectExpr("location_id", hour_expr), "hour")
        .selectExpr(
            "location_id",
            f"{at_hour('day', 'hour')} AS hour_start",
            "0L AS pickups",
            "0L AS dropoffs",
        )
    )

    intraday_window = Window.partitionBy("location_id", "day").orderBy("hour_start")
    return (
        hourly_counts.union(hourly_spine)
        .withColumn("day", F.col("hour_start").cast("date"))
        .repartition("location_id", "day")
        .groupBy("location_id", "day", "hour_start")
        .agg(*sum_exprs)
        .selectExpr("*", "dropoffs - pickups AS net_inflow")
        .withColumn("running_net", F.sum("net_inflow").over(intraday_window))
        .drop("day")
    )


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips per provider and hour, and the time each peak was first reached."""
    valid_trips = trips.where(
        "hvfhs_license_num IS NOT NULL AND dropoff_datetime > pickup_datetime"
    )
    peaks = hourly_peak_overlap(
        valid_trips, ["hvfhs_license_num"], "pickup_datetime", "dropoff_datetime"
    )
    return peaks.withColumnsRenamed({"started": "trips_started", "peak": "peak_trips"})
