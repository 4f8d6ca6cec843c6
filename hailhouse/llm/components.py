"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.sources.scratch import materialize, materialize_with_metrics


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``root``, the smallest id in its component, for every non-root node.

    ``pairs`` has two id columns. Each pass hooks every node to its smallest neighbour, flattens the trees by
    pointer jumping, and contracts the graph to their roots. Two passes at least halve the node count.
    """
    edges, edge_count = _distinct_edges(pairs)
    roots = None
    while edge_count:
        new_roots = _compress_paths(
            edges.groupBy(F.col("high").alias("doc_id")).agg(F.min("low").alias("root"))
        )
        roots = (
            new_roots
            if roots is None
            else materialize(map_to_roots(roots, "root", new_roots).union(new_roots))
        )
        edges, edge_count = _distinct_edges(
            map_to_roots(map_to_roots(edges, "low", new_roots), "high", new_roots)
        )
    return edges.toDF("doc_id", "root") if roots is None else roots


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with its root, leaving unmatched ids unchanged."""
    joined = df.join(
        roots.selectExpr(f"doc_id AS {column}", "root AS _root"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def _distinct_edges(pairs: DataFrame) -> tuple[DataFrame, int]:
    edges = pairs.select(
        F.least(*pairs.columns).alias("low"), F.greatest(*pairs.columns).alias("high")
    )
    edges, metrics = materialize_with_metrics(
        edges.where("low < high").distinct(), edges="count(*)"
    )
    return edges, metrics["edges"]


def _compress_paths(parents: DataFrame) -> DataFrame:
    parents, changed = materialize(parents), True
    while changed:
        updated = map_to_roots(
            map_to_roots(parents.withColumn("before", F.col("root")), "root", parents),
            "root",
            parents,
        )
        updated, metrics = materialize_with_metrics(
            updated, moved="count_if(root != before)"
        )
        parents = updated.drop("before")
        changed = metrics["moved"]
    return parents
