"""Provider and dispatching base reports: market share, revenue, driver pay and shared rides."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hailhouse.domain import MAX_WAIT_SECONDS
from hailhouse.functions.clock import seconds_between
from hailhouse.functions.values import (
    all_of,
    is_positive,
    is_flag_set,
    not_null,
    provider_name,
)
from hailhouse.warehouse.measures import derive_fact_trips, exact_sum_expr

_HAS_LICENSE_AND_PICKUP_TIME = not_null("hvfhs_license_num", "pickup_datetime")


def compute_daily_market_share(trips: DataFrame) -> DataFrame:
    """Compute each provider's daily trip count, market share and rank."""
    date_window = Window.partitionBy("pickup_date")
    return (
        trips.where(_HAS_LICENSE_AND_PICKUP_TIME)
        .groupBy(
            F.col("pickup_datetime").cast("date").alias("pickup_date"),
            "hvfhs_license_num",
        )
        .agg(
            F.expr(provider_name("hvfhs_license_num")).alias("provider_name"),
            F.count("*").alias("trips"),
        )
        .withColumn("trip_share", F.col("trips") / F.sum("trips").over(date_window))
        .withColumn("share_rank", F.rank().over(date_window.orderBy(F.desc("trips"))))
    )


def build_revenue_cube(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Aggregate fact trips, revenue, tips and driver pay by date, provider and pickup borough, with all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: date (4), provider (2) and borough (1).
    Trips are pre-aggregated by zone, so the cube's eightfold expansion applies only to those totals.
    """
    measures = {
        "total_revenue": "total_fare",
        "total_tips": "tips",
        "total_driver_pay": "driver_pay",
    }
    zone_totals = (
        derive_fact_trips(trips, dim_zone)
        .groupBy(
            F.col("pickup_datetime").cast("date").alias("full_date"),
            "hvfhs_license_num",
            "pu_location_id",
        )
        .agg(
            F.count("*").alias("trips"),
            *(
                F.sum(f"{name}_cents").alias(f"{name}_cents")
                for name in measures.values()
            ),
        )
    )
    dimensions = ("full_date", "hvfhs_license_num", "borough")
    cube = (
        zone_totals.join(dim_zone, F.expr("pu_location_id = location_id"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            F.sum("trips").alias("total_trips"),
            *(
                F.expr(exact_sum_expr(measure)).alias(name)
                for name, measure in measures.items()
            ),
        )
    )
    return cube.select("rollup_level", *dimensions, "total_trips", *measures)


def compute_pay_rates(trips: DataFrame) -> DataFrame:
    """Compute driver pay per mile, per hour and as a share of the fare. Rates are ratios of sums, excluding tips."""
    paid_trips = trips.where(
        all_of(
            map(
                is_positive,
                ("trip_miles", "trip_time", "base_passenger_fare", "driver_pay"),
            )
        )
    )
    total_pay = F.sum("driver_pay")
    return _group_by_provider_and_hour(paid_trips).agg(
        F.count("*").alias("trips"),
        (total_pay / F.sum("trip_miles")).alias("pay_per_mile"),
        (total_pay * 3600 / F.sum("trip_time")).alias("pay_per_hour"),
        (total_pay / F.sum("base_passenger_fare")).alias("pay_share"),
        F.expr("count_if(driver_pay > base_passenger_fare) AS trips_paid_above_fare"),
    )


def summarize_shared_rides(trips: DataFrame) -> DataFrame:
    """Compute shared ride request and match rates per provider and hour of day."""
    is_requested = F.expr(is_flag_set("shared_request_flag"))
    is_matched = F.expr(is_flag_set("shared_match_flag"))
    counts = _group_by_provider_and_hour(trips).agg(
        F.count("*").alias("trips"),
        F.count_if(is_requested).alias("requested"),
        F.count_if(is_requested & is_matched).alias("matched"),
        F.count_if(~is_requested & is_matched).alias("matched_unrequested"),
    )
    return counts.selectExpr(
        "*",
        "requested / trips AS request_rate",
        "try_divide(matched, requested) AS match_rate",
    )


def build_base_scorecard(trips: DataFrame) -> DataFrame:
    """Summarize each dispatching base's trips, takeovers from other bases, and mean approach and boarding times."""
    is_chronological = (
        "request_datetime <= on_scene_datetime AND on_scene_datetime <= pickup_datetime"
    )
    waits = trips.where("dispatching_base_num IS NOT NULL").selectExpr(
        "dispatching_base_num",
        "nullif(originating_base_num, dispatching_base_num) AS other_base",
        f"if({is_chronological}, {seconds_between('request_datetime', 'pickup_datetime')}, NULL) AS wait",
        f"if({is_chronological}, {seconds_between('request_datetime', 'on_scene_datetime')}, NULL) AS approach",
    )
    valid_wait_filter = f"FILTER (WHERE wait <= {MAX_WAIT_SECONDS})"
    origin_totals = waits.groupBy("dispatching_base_num", "other_base").agg(
        F.count("*").alias("trips"),
        F.expr(f"count(*) {valid_wait_filter} AS timed_trips"),
        F.expr(f"sum(approach) {valid_wait_filter} AS approach_seconds"),
        F.expr(f"sum(wait - approach) {valid_wait_filter} AS boarding_seconds"),
    )
    return origin_totals.groupBy("dispatching_base_num").agg(
        F.sum("trips").alias("trips"),
        F.expr("sum(if(other_base IS NULL, 0, trips)) AS taken_over"),
        F.count("other_base").alias("origin_bases"),
        F.sum("timed_trips").alias("timed_trips"),
        F.expr(
            "try_divide(sum(approach_seconds), sum(timed_trips)) AS avg_approach_seconds"
        ),
        F.expr(
            "try_divide(sum(boarding_seconds), sum(timed_trips)) AS avg_boarding_seconds"
        ),
    )


def _group_by_provider_and_hour(trips: DataFrame) -> GroupedData:
    hour = F.hour("pickup_datetime").cast("smallint").alias("hour")
    return trips.where(_HAS_LICENSE_AND_PICKUP_TIME).groupBy("hvfhs_license_num", hour)
