"""Assess how a new version of the zone list would affect the reports before loading it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.warehouse import rules
from hailhouse.warehouse.dimensions import diff_zones


def compute_zone_change_impact(
    trips: DataFrame, dim_zone: DataFrame, new_dim_zone: DataFrame
) -> DataFrame:
    """Return each added, updated or removed zone with its pickup and dropoff counts from clean trips."""
    endpoints = rules.filter_clean_trips(trips).selectExpr(
        "stack(2, pulocationid, 1, 0, dolocationid, 0, 1) AS (location_id, pickups, dropoffs)"
    )
    counts = endpoints.groupBy("location_id").agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")
    )
    changed_zones = diff_zones(dim_zone, new_dim_zone).where("action != 'unchanged'")
    return changed_zones.join(counts, "location_id", "left").fillna(
        0, ["pickups", "dropoffs"]
    )
