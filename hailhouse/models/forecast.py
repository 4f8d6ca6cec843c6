"""Forecast one week of hourly pickups per zone from the preceding weeks.

The forecast is the typical citywide total for the weekday, times the hour's share of the day, times
the zone's share of the hour. Shares use hierarchical shrinkage: a broad prior is updated with
observations for the day type (weekday or weekend) and then the day of the week, weighted by trip
count. Low-volume zones therefore follow the citywide profile, while high-volume zones keep their own.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailhouse.functions.clock import at_hour
from hailhouse.models.registry import record_metrics
from hailhouse.reports.demand import count_hourly_pickups
from hailhouse.sources.scratch import materialize
from hailhouse.sources.table import TableSpec
from hailhouse.warehouse import Warehouse, rules

DEMAND_FORECAST = TableSpec(
    "analytics",
    "demand_forecast",
    {
        "location_id": "bigint",
        "hour_start": "timestamp_ntz",
        "actual_trips": "bigint",
        "week_before_trips": "bigint",
        "forecast_trips": "double",
    },
    key=("location_id", "hour_start"),
)

_WEEK_HOURS = 7 * 24

# Prior weights: the trip count at which a finer-grained average weighs as much as its prior.
_KIND_OF_DAY_TRIPS, _WEEKDAY_TRIPS = 8, 200

# A slot is the hour of the week, counted from Monday 00:00.
_SLOT = "weekday(hour_start) * 24 + hour(hour_start) AS slot"
_SLOT_PARTS = ("slot div 24 AS weekday", "slot >= 120 AS weekend", "slot % 24 AS hour")


def forecast_week(trips: DataFrame, dim_zone: DataFrame, first_day: date) -> DataFrame:
    """Return forecast, actual and prior-week pickups per zone and hour for the week starting on ``first_day``."""
    zone_hours = materialize(
        rules.filter_by_known_zones(
            count_hourly_pickups(trips), dim_zone, ["location_id"]
        )
    )
    start = f"TIMESTAMP_NTZ '{first_day}'"
    history = _cap_spikes(zone_hours.where(f"hour_start < {start}"))
    eval_weeks = zone_hours.where(
        f"hour_start >= {start} - INTERVAL 7 DAYS AND hour_start < {start} + INTERVAL 7 DAYS"
    )

    slot_spine = dim_zone.selectExpr(
        "location_id",
        f"explode(sequence(0, {_WEEK_HOURS - 1})) AS slot",
        "0L AS seen",
        "0L AS actual",
        "0L AS before",
    )
    eval_exprs = (
        f"if(hour_start >= {start}, pickups, 0L)",
        f"if(hour_start < {start}, pickups, 0L)",
    )
    slots = (
        slot_spine.union(
            history.selectExpr("location_id", _SLOT, "pickups", "0L", "0L")
        )
        .union(eval_weeks.selectExpr("location_id", _SLOT, "0L", *eval_exprs))
        .repartition("location_id")
        .groupBy("location_id", "slot")
        .agg(*(F.sum(name).alias(name) for name in ("seen", "actual", "before")))
        .join(F.broadcast(_forecast_citywide_week(history)), "slot", "left")
    )

    share = F.try_divide(_window_sum("seen", "location_id"), F.col("city_total"))
    day_type_hour_pickups = _window_sum("seen", "location_id", "weekend", "hour")
    share = _posterior_share(
        share, day_type_hour_pickups, F.col("city_at_hour"), _KIND_OF_DAY_TRIPS
    )
    share = _posterior_share(share, F.col("seen"), F.col("city_seen"), _WEEKDAY_TRIPS)
    hours_ahead = f"pmod(slot - {first_day.weekday() * 24}, {_WEEK_HOURS})"
    return slots.select(
        "location_id",
        F.expr(at_hour(start, hours_ahead)).alias("hour_start"),
        F.col("actual").alias("actual_trips"),
        F.col("before").alias("week_before_trips"),
        F.coalesce(F.col("city_forecast") * share, F.lit(0.0)).alias("forecast_trips"),
    )


def store_forecast(
    warehouse: Warehouse, trips: DataFrame, dim_zone: DataFrame, first_day: date
) -> DataFrame:
    """Store and return the forecast, recording its squared error and that of a prior-week baseline."""
    table = warehouse[DEMAND_FORECAST]
    table.replace(forecast_week(trips, dim_zone, first_day))
    errors = table.read().selectExpr(
        "sum(pow(forecast_trips - actual_trips, 2)) AS squared_error",
        "sum(pow(week_before_trips - actual_trips, 2)) AS baseline_error",
    )
    record_metrics(warehouse, DEMAND_FORECAST.name, errors.first().asDict())
    return table.read()


def _cap_spikes(zone_hours: DataFrame) -> DataFrame:
    """Cap pickups per zone and hour of day at 2 * second highest + 2, so one-off events don't skew the forecast."""
    window = Window.partitionBy("location_id", F.hour("hour_start")).orderBy(
        F.desc("pickups")
    )
    second_max = F.nth_value("pickups", 2).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return zone_hours.withColumn("pickups", F.least("pickups", second_max * 2 + 2))


def _forecast_citywide_week(history: DataFrame) -> DataFrame:
    """Return citywide historical and forecast pickups, one row per slot of the week."""
    hourly_sums = (
        F.expr(f"sum(if(hour(hour_start) = {hour}, pickups, 0)) AS at_{hour}")
        for hour in range(24)
    )
    days = history.groupBy(F.col("hour_start").cast("date").alias("day")).agg(
        F.sum("pickups").alias("total"), *hourly_sums
    )
    # Weight the median by trips to ignore near-empty dates caused by late-arriving rows and bad timestamps.
    weighted_median = F.expr("percentile(total, 0.5, total)")
    weekdays = days.groupBy(F.weekday("day").alias("weekday")).agg(
        weighted_median.alias("typical"),
        F.array(*(F.sum(f"at_{hour}") for hour in range(24))).alias("hours"),
    )
    slots = (
        history.sparkSession.range(0, _WEEK_HOURS, numPartitions=1)
        .selectExpr("id AS slot")
        .selectExpr("slot", *_SLOT_PARTS)
        .join(F.broadcast(weekdays), "weekday", "left")
        .selectExpr("*", "coalesce(hours[hour], 0) AS seen")
    )
    day_type_hour_pickups = _window_sum("seen", "weekend", "hour")
    share = F.try_divide(_window_sum("seen", "hour"), _window_sum("seen"))
    share = _posterior_share(
        share, day_type_hour_pickups, _window_sum("seen", "weekend"), _KIND_OF_DAY_TRIPS
    )
    share = _posterior_share(
        share, F.col("seen"), _window_sum("seen", "weekday"), _WEEKDAY_TRIPS
    )
    return slots.select(
        "slot",
        "weekend",
        "hour",
        F.col("seen").alias("city_seen"),
        day_type_hour_pickups.alias("city_at_hour"),
        _window_sum("seen").alias("city_total"),
        (
            F.coalesce("typical", F.avg("typical").over(Window.partitionBy())) * share
        ).alias("city_forecast"),
    )


def _window_sum(column: str, *keys: str) -> Column:
    return F.sum(column).over(Window.partitionBy(*keys))


def _posterior_share(
    prior: Column, observed: Column, total: Column, prior_weight: int
) -> Column:
    """Return the gamma-Poisson posterior mean of a share, given ``observed`` out of ``total`` trips."""
    return prior * (observed + prior_weight) / (prior * total + prior_weight)
