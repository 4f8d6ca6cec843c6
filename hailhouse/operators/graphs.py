"""Graph algorithms implemented as iterative joins.

Each pass chains several steps in one Spark job and materializes the result, which truncates the lineage
and lets the planner broadcast whichever side turns out to be small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.sources.scratch import materialize, materialize_with_metrics

_WALK_STEPS_PER_PASS = 10
_HOPS_PER_PASS = 4
_JUMPS_PER_PASS = 8


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score``, its stationary probability in a random walk.

    ``edges`` has ``source``, ``target`` and ``weight``. The walk follows an edge with probability
    ``damping``; otherwise, or at a dangling node, it teleports to a random node. Iteration stops
    once the total change in scores is within ``tolerance``.
    """
    outflow = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = edges.join(outflow, "source").selectExpr(
        "source AS node", "target", "weight / outflow AS chance"
    )
    # Zero-probability self-loops keep nodes without incoming edges in the result of every step.
    transitions = materialize(transitions.union(nodes.selectExpr("node", "node", "0D")))

    scores = nodes.join(outflow.withColumnRenamed("source", "node"), "node", "left")
    scores, metrics = _materialize_scores(
        scores.selectExpr(
            "node", "outflow IS NULL AS stuck", "1D AS score", "0D AS old"
        )
    )
    while metrics["nodes"] and metrics["change"] > tolerance * metrics["mass"]:
        # The teleport term is held constant within a pass. This affects the sum that the scores
        # converge to, but not their proportions.
        teleport = (
            (1 - damping) * metrics["mass"] + damping * metrics["stuck_mass"]
        ) / metrics["nodes"]
        updated = scores
        for _ in range(_WALK_STEPS_PER_PASS):
            contributions = updated.join(transitions, "node").groupBy(
                F.expr("target AS node")
            )
            updated = contributions.agg(
                F.expr(f"{damping}D * sum(score * chance) + {teleport!r}D AS score")
            )
        scores, metrics = _materialize_scores(
            scores.selectExpr("node", "stuck", "score AS old").join(updated, "node")
        )
    return scores.select(
        "node", (F.col("score") / F.lit(metrics["mass"])).alias("score")
    )


def _materialize_scores(scores: DataFrame) -> tuple[DataFrame, dict]:
    return materialize_with_metrics(
        scores,
        nodes="count(*)",
        mass="sum(score)",
        stuck_mass="sum(if(stuck, score, 0D))",
        change="sum(abs(score - old))",
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest ``length`` from each ``source`` to each other reachable ``target``, ties broken by ``hops``.

    ``edges`` has ``source``, ``target`` and a positive integer ``length``, one row per pair. Each
    pass extends only the paths improved by the previous pass, until no path improves.
    """
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    # A shortest path has fewer hops than there are nodes, so one packed cost orders by length, then hops.
    base = nodes.count() + 1
    edge_costs = edges.selectExpr(
        "source AS via", "target", f"length * {base}L + 1 AS step"
    )
    edge_costs = materialize(edge_costs.union(nodes.selectExpr("node", "node", "0L")))
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism

    best_paths = edge_costs.selectExpr(
        "via AS source", "target", "step AS cost", "step > 0 AS fresh"
    )
    improved = True
    while improved:
        frontier = best_paths.where("fresh").repartition(num_partitions, "source")
        for _ in range(_HOPS_PER_PASS):
            extended = frontier.withColumnRenamed("target", "via").join(
                edge_costs, "via"
            )
            frontier = extended.groupBy("source", "target").agg(
                F.expr("min(cost + step) AS cost")
            )
        merged = (
            best_paths.selectExpr("source", "target", "cost", "cost AS known")
            .unionByName(frontier, allowMissingColumns=True)
            .groupBy("source", "target")
            .agg(
                F.min("cost").alias("cost"),
                F.expr("NOT min(cost) <=> min(known) AS fresh"),
            )
        )
        best_paths, metrics = materialize_with_metrics(
            merged, improved="count_if(fresh)"
        )
        improved = metrics["improved"]
    return best_paths.where("source != target").selectExpr(
        "source",
        "target",
        f"cost div {base} AS length",
        f"CAST(cost % {base} AS INT) AS hops",
    )


def pointer_components(pointers: DataFrame) -> DataFrame:
    """Find the connected components of a graph in which each ``node`` points to at most one ``target`` node.

    Returns ``node``, ``component`` (its lowest node) and ``size``. All nodes in a component lead to
    the same cycle, which identifies the component. Pointer jumping multiplies the jump distance on
    each pass, so the number of passes is logarithmic even for long chains.
    """
    jumps = materialize(
        pointers.selectExpr(
            "node", "coalesce(target, node) AS target", "node AS lowest_passed"
        )
    )
    node_count, jump_distance = jumps.count(), 1
    while jump_distance < node_count:
        extended = jumps
        for _ in range(_JUMPS_PER_PASS - 1):
            extended = _advance_pointers(extended, jumps).selectExpr(
                "node",
                "next_target AS target",
                "least(lowest_passed, next_lowest) AS lowest_passed",
            )
        jumps = materialize(extended)
        jump_distance = jump_distance * _JUMPS_PER_PASS

    cycles = _advance_pointers(jumps, jumps).selectExpr("node", "next_lowest AS loop")
    components = cycles.groupBy("loop").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return cycles.join(components, "loop").drop("loop")


def _advance_pointers(pointers: DataFrame, jumps: DataFrame) -> DataFrame:
    successors = jumps.selectExpr(
        "node AS target", "target AS next_target", "lowest_passed AS next_lowest"
    )
    return pointers.join(successors, "target")
