"""Deterministic k-means whose result is independent of input partitioning.

MLlib's version samples initial centroids per partition, stops at a tolerance and may leave a
cluster empty. This version initializes deterministically and runs until no assignment changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.functions.shapes import double_array

# Centroids by cluster id. A seed gets an unused id; a computed centroid gets the lowest id among its points.
Centroids = dict[int, tuple[float, ...]]

# Centroids are rounded to this many decimals to mask differences from floating-point summation order.
_CENTROID_DECIMALS = 12


def k_means(points: DataFrame, k: int) -> DataFrame:
    """Add each point's ``cluster`` (the lowest id in the cluster) and Euclidean ``distance`` to its centroid.

    ``points`` has a unique integer ``id``, a ``features`` array and a positive ``confidence``, and is
    read once per iteration. Confidence only affects initialization, down-weighting points that
    differ by noise alone. There are ``k`` clusters unless there are fewer distinct points.
    """
    centroids: Centroids = {}
    # Compare against all previous centroids, not just the last, so cycles between tied assignments terminate.
    history = []
    while centroids not in history:
        history.append(dict(centroids))
        while len(centroids) < k and (seed := _sample_next_centroid(points, centroids)):
            centroids[max(centroids, default=0) + 1] = seed
        centroids = _compute_centroids(_assign_clusters(points, centroids))
    return _assign_clusters(points, centroids)


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add each point's nearest centroid and distance to it. With no centroids, all distances are equal."""
    if not centroids:
        return points.selectExpr("*", "0L AS cluster", "1D AS distance")
    literals = ", ".join(
        f"struct({label}L AS name, {double_array(coords)} AS at)"
        for label, coords in centroids.items()
    )
    sq_dist = "aggregate(zip_with(features, centre.at, (a, b) -> (a - b) * (a - b)), 0D, (total, x) -> total + x)"
    nearest = f"array_min(transform(array({literals}), centre -> struct({sq_dist} AS squares, centre.name AS name)))"
    return points.selectExpr("*", f"{nearest} AS nearest").selectExpr(
        *points.columns, "nearest.name AS cluster", "sqrt(nearest.squares) AS distance"
    )


def _sample_next_centroid(
    points: DataFrame, centroids: Centroids
) -> tuple[float, ...] | None:
    """Sample a point weighted by squared distance to its centroid (k-means++), or None if all lie on a centroid.

    Always picking the farthest point would give every outlier a cluster. Hashing ids keeps sampling deterministic.
    """
    candidates = _assign_clusters(points, centroids).where(
        F.col("distance") > 10.0 ** (2 - _CENTROID_DECIMALS)
    )
    exp_variate = (
        f"-ln((pmod(xxhash64(id, {len(centroids)}), 1000000) + 0.5D) / 1000000)"
    )
    priority = F.expr(
        f"round(log1p(confidence) * distance * distance / {exp_variate}, {_CENTROID_DECIMALS})"
    )
    sampled = candidates.orderBy(priority.desc(), "id").first()
    return tuple(sampled.features) if sampled else None


def _compute_centroids(assignments: DataFrame) -> Centroids:
    """Compute the mean of each non-empty cluster. Only the centroids are collected to the driver."""
    means = (
        assignments.selectExpr("cluster", "id", "posexplode(features) AS (axis, value)")
        .groupBy("cluster", "axis")
        .agg(F.min("id"), F.round(F.avg("value"), _CENTROID_DECIMALS))
    )
    centroids: Centroids = {}
    for _, _, min_id, value in sorted(means.collect()):
        centroids[min_id] = (*centroids.get(min_id, ()), value)
    return centroids
