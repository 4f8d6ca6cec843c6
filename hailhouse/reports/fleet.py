"""Fleet utilization: time to the next request and ride-pooling potential."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.functions.clock import micros_between
from hailhouse.functions.values import not_null
from hailhouse.operators.neighbours import count_neighbours_in_time, find_next_event
from hailhouse.operators.quantiles import continuous_quantile, with_positions
from hailhouse.reports.routes import ROUTE_KEY
from hailhouse.schemas import TRIP_NATURAL_KEY
from hailhouse.sources.scratch import materialize
from hailhouse.warehouse.rules import RAW_LOCATION_COLUMNS


def compute_request_gaps(trips: DataFrame, max_gap: timedelta) -> DataFrame:
    """Compute the exact mean and median time from dropoff to next request, per provider, zone and dropoff hour.

    An arrival is matched if the provider's next request in that zone occurs within ``max_gap``.
    One request can match multiple arrivals.
    """
    match_keys = ["hvfhs_license_num", "location_id"]
    group_keys = ["hvfhs_license_num", "location_id", "hour"]
    timeline = trips.selectExpr(
        "hvfhs_license_num",
        "stack(2, dolocationid, dropoff_datetime, false, pulocationid, request_datetime, true) "
        "AS (location_id, instant, is_event)",
    )
    arrivals = find_next_event(timeline.dropna(), match_keys)
    is_matched = F.col("next_instant") - F.col("instant") <= F.lit(max_gap)
    gap_micros = F.when(is_matched, F.expr(micros_between("instant", "next_instant")))
    gaps = arrivals.groupBy(
        *match_keys,
        F.hour("instant").cast("smallint").alias("hour"),
        gap_micros.alias("value")
    )
    gaps = materialize(gaps.agg(F.sum("n").alias("n")))

    medians = with_positions(gaps.where("value IS NOT NULL"), group_keys).groupBy(
        *group_keys
    )
    medians = medians.agg((continuous_quantile(0.5) / 1e6).alias("median_gap_seconds"))
    totals = gaps.groupBy(*group_keys).agg(
        F.expr("sum(n) AS arrivals"),
        F.expr("sum(if(value IS NULL, 0, n)) AS matched_arrivals"),
        F.expr(
            "double(sum(CAST(value AS DECIMAL(18)) * n)) / sum(nvl2(value, n, NULL)) / 1e6D AS avg_gap_seconds"
        ),
    )
    return totals.join(medians, group_keys, "left")


def count_poolable_trips(trips: DataFrame, max_pickup_gap: timedelta) -> DataFrame:
    """Count distinct trips per route that start within ``max_pickup_gap`` of another trip on the same route.

    Pooling partners are counted from running totals to avoid a self-join.
    """
    distinct_trips = (
        trips.where(not_null("pickup_datetime", *RAW_LOCATION_COLUMNS))
        .select(*TRIP_NATURAL_KEY)
        .distinct()
    )
    departures = distinct_trips.withColumnsRenamed(
        {**dict(zip(RAW_LOCATION_COLUMNS, ROUTE_KEY)), "pickup_datetime": "instant"}
    )
    by_route = count_neighbours_in_time(departures, ROUTE_KEY, max_pickup_gap).groupBy(
        *ROUTE_KEY
    )
    return by_route.agg(
        F.expr("sum(n) AS trips"),
        F.expr("sum(if(neighbours > 0, n, 0)) AS poolable_trips"),
        F.expr("sum(if(neighbours > 0, n, 0)) / sum(n) AS poolable_share"),
        F.expr("sum(CAST(n AS DECIMAL(18)) * neighbours) div 2 AS partner_pairs"),
        F.expr("max(neighbours) AS max_partners"),
    )
