"""K-means clustering of zones by their hourly pickup profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.functions.clock import hour_and_day_type
from hailhouse.operators.kmeans import k_means
from hailhouse.sources.scratch import materialize
from hailhouse.warehouse import rules


def hourly_demand_profiles(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Return each zone's ``trips`` count and ``profile``: pickup shares for 24 weekday, then 24 weekend hours."""
    pickups = trips.where("pickup_datetime IS NOT NULL").selectExpr(
        "pulocationid AS location_id", f"{hour_and_day_type('pickup_datetime')} AS slot"
    )
    shares = "transform(sequence(0, 47), slot -> coalesce(counts[slot], 0) / trips)"
    return (
        rules.filter_by_known_zones(
            pickups.groupBy("location_id", "slot").count(), dim_zone, ["location_id"]
        )
        .groupBy("location_id")
        .agg(
            F.sum("count").alias("trips"),
            F.expr("map_from_entries(collect_list(struct(slot, count))) AS counts"),
        )
        .selectExpr("location_id", "trips", f"{shares} AS profile")
    )


def cluster_zones(
    trips: DataFrame, dim_zone: DataFrame, num_clusters: int = 4, min_trips: int = 10
) -> DataFrame:
    """Return each zone's ``cluster_id`` (the lowest zone id in the cluster) and its distance from the centroid."""
    profiles = hourly_demand_profiles(trips, dim_zone).where(
        F.col("trips") >= min_trips
    )
    points = materialize(
        profiles.selectExpr(
            "location_id AS id", "trips AS confidence", "profile AS features"
        )
    )
    return k_means(points, num_clusters).selectExpr(
        "id AS location_id", "confidence AS trips", "cluster AS cluster_id", "distance"
    )
