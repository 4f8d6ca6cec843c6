"""Graph analytics with zones as nodes and trip routes as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.functions.values import is_airport, is_positive
from hailhouse.operators import graphs
from hailhouse.operators.quantiles import (
    discrete_quantile,
    value_counts,
    with_positions,
)
from hailhouse.sources.scratch import materialize
from hailhouse.warehouse import rules

_EDGE_COLUMNS = ["source", "target"]


def compute_zone_pagerank(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Compute each zone's outbound and inbound trips and its PageRank ``score``, weighting edges by trip count."""
    edges = materialize(
        _build_trip_edges(trips, dim_zone)
        .groupBy(*_EDGE_COLUMNS)
        .agg(F.count("*").alias("weight"))
    )
    scores = graphs.page_rank(dim_zone.selectExpr("location_id AS node"), edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, trips_out, trips_in)"
    )
    return (
        scores.selectExpr("*", "0L AS trips_out", "0L AS trips_in")
        .unionByName(endpoints, allowMissingColumns=True)
        .groupBy(F.col("node").alias("location_id"))
        .agg(*(F.sum(name).alias(name) for name in ("trips_out", "trips_in", "score")))
    )


def compute_shortest_travel_times(
    trips: DataFrame, dim_zone: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Compute all-pairs shortest paths between zones, weighting each edge by its route's lower median duration."""
    timed_trips = _build_trip_edges(trips, dim_zone).where(
        f"source != target AND {is_positive('trip_time')}"
    )
    edges = materialize(
        with_positions(
            value_counts(timed_trips, _EDGE_COLUMNS, "trip_time"), _EDGE_COLUMNS
        )
        .where(F.col("group_size") >= min_trips)
        .groupBy(*_EDGE_COLUMNS)
        .agg(discrete_quantile(0.5).alias("length"))
    )
    paths = graphs.shortest_paths(edges).join(
        edges.withColumnRenamed("length", "direct_seconds"), _EDGE_COLUMNS, "left"
    )
    return paths.selectExpr(
        "source AS from_location_id",
        "target AS to_location_id",
        "length AS fastest_seconds",
        "hops AS legs",
        "direct_seconds",
    )


def find_service_areas(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Link each zone to its most common destination and label the resulting connected components.

    Airports are excluded because they are hubs that would merge all areas into one component.
    """
    local_trips = _build_trip_edges(
        trips, dim_zone.where(f"NOT {is_airport('location_id')}")
    ).where("source != target")
    top_destinations = (
        local_trips.groupBy(*_EDGE_COLUMNS)
        .count()
        .groupBy(F.col("source").alias("node"))
        .agg(F.expr("min(struct(-count, target)).target AS target"))
    )
    edges = materialize(
        dim_zone.selectExpr("location_id AS node").join(
            top_destinations, "node", "left"
        )
    )
    return edges.join(graphs.pointer_components(edges), "node").selectExpr(
        "node AS location_id",
        "target AS main_destination",
        "component AS area_id",
        "size AS area_zones",
    )


def _build_trip_edges(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    known_zone_trips = rules.filter_by_known_zones(trips, dim_zone)
    return known_zone_trips.selectExpr(
        "pulocationid AS source", "dolocationid AS target", "trip_time"
    )
