"""Sharding by balanced label propagation, using only DataFrame operations.

Linked documents are initially distributed evenly. In each pass, every document requests a move to the shard that
holds most of its neighbours. Moves are approved in priority order, subject to each shard's byte quota. Unlinked
documents do not affect the edge cut, so they are assigned last to balance the shard sizes.
"""

import json
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hailhouse.llm import corpus
from hailhouse.llm.running import with_exclusive_running_total
from hailhouse.sources.scratch import materialize, materialize_with_metrics

# A node is large if it exceeds this fraction of a shard, so there are at most 64 large nodes per shard.
_LARGE_NODE_FRACTION = 1 / 64
# Move requests are approved in batches, grouped by gain per byte (log base 4) and then by hash bucket.
_GAIN_CLASSES, _LOTS = 8, 16


def shared_line_links(docs: DataFrame, min_bytes: int = 40) -> DataFrame:
    """Link each document (``source``) to the first one (``target``) that has the same line of ``min_bytes`` or more.

    ``weight`` is the total bytes of the shared lines. A line in n documents produces n - 1 links, not all pairs.
    """
    lines = corpus.select_texts(docs).select(
        "doc_id", F.explode(F.split("text", "\n")).alias("line")
    )
    lines = lines.selectExpr(
        "doc_id AS source", "xxhash64(line) AS line", "octet_length(line) AS weight"
    )
    lines = materialize(lines.where(F.col("weight") >= min_bytes))
    doc_id_ranges = lines.groupBy("line").agg(
        F.min("source").alias("target"), F.max("source").alias("last")
    )
    # Materialize both sides of the join so Spark can split partitions skewed by very common lines.
    shared_lines = materialize(doc_id_ranges.where("target < last").drop("last"))
    links = lines.join(shared_lines, "line").where("source != target")
    return links.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int = 16,
    tolerance: float = 0.01,
    max_passes: int = 6,
) -> DataFrame:
    """Assign documents to shards of similar byte size while keeping the cross-shard link weight low.

    ``links`` has ``source`` and ``target`` ids and a positive ``weight``. Returns ``doc_id``, ``size`` (text
    bytes plus 1), ``shard`` and ``slot``, the zero-based position within the shard. No move takes a shard more
    than ``tolerance`` from the mean size. Identical texts are co-located unless their total size exceeds one shard.
    Driver-side work is quadratic in ``shards`` and independent of the number of documents.

    Null text is treated as empty. Null and duplicate ids are resolved by ``corpus.ensure_unique_ids``; links to
    unknown ids are ignored. A text larger than a shard is not split. Ties are broken by id and shard number.
    Empty input returns no rows.
    """
    doc_sizes = corpus.ensure_unique_ids(corpus.select_texts(docs)).selectExpr(
        "doc_id", "octet_length(text) + 1L AS size", "xxhash64(text) AS content"
    )
    doc_sizes, metrics = materialize_with_metrics(
        doc_sizes, docs="count(*)", bytes="coalesce(sum(size), 0)"
    )
    doc_count = metrics["docs"]
    mean_size = metrics["bytes"] / shards
    doc_nodes = _merge_duplicates(doc_sizes, mean_size)
    edges = _build_symmetric_edges(links, doc_nodes)

    nodes = doc_nodes.groupBy("node").agg(F.sum("size").alias("size"))
    nodes = nodes.join(
        edges.selectExpr("node", "true AS linked").distinct(), "node", "left"
    )
    role = (
        F.when(F.col("size") > mean_size * _LARGE_NODE_FRACTION, "bulky")
        .when(F.col("linked"), "linked")
        .otherwise("free")
    )
    nodes, role_bytes = materialize_with_metrics(
        nodes.select("node", "size", role.alias("role")),
        **{
            name: f"coalesce(sum(if(role = '{name}', size, 0)), 0)"
            for name in ("linked", "free")
        },
    )
    large_nodes, loads = _assign_large_nodes(nodes.where("role = 'bulky'"), shards)
    assignments = materialize(
        large_nodes.union(
            _fill_shards_evenly(
                nodes.where("role = 'linked'"), role_bytes["linked"], loads, doc_count
            )
        )
    )

    quota = (
        mean_size * (1 - tolerance) - role_bytes["free"],
        mean_size * (1 + tolerance),
    )
    assignments, loads = _propagate_labels(
        assignments, edges, shards, quota, max_passes
    )
    assignments = materialize(
        assignments.union(
            _fill_shards_evenly(
                nodes.where("role = 'free'"), role_bytes["free"], loads, doc_count
            )
        )
    )
    doc_shards = materialize(
        doc_nodes.join(assignments.drop("size"), "node").drop("node")
    )
    doc_slots = with_exclusive_running_total(
        doc_shards, "slot", F.lit(1), ["shard"], ["doc_id"], doc_count
    )
    return doc_slots.select("doc_id", "size", "shard", "slot")


def approve_moves(
    requests: list[Row], loads: list[int], quota: tuple[float, float]
) -> tuple[list[int], list[int]]:
    """Approve all batches of moves, then roll back the lowest-priority ones until every shard is within quota.

    This allows offsetting moves even between full shards. Returns the minimum approved priority for each pair
    of shards, indexed by ``shard * len(loads) + wanted``, and the shard loads after the moves.
    """
    loads, num_shards = list(loads), len(loads)
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    for request in sorted(
        requests, key=lambda request: (-request.priority, request.shard, request.wanted)
    ):
        incoming[request.wanted].append(request)
        outgoing[request.shard].append(request)
        loads[request.wanted] += request.size
        loads[request.shard] -= request.size

    min_priority = [0] * num_shards**2
    pending = list(range(num_shards))
    while pending:
        shard = pending.pop()
        candidates = (
            incoming[shard]
            if loads[shard] > quota[1]
            else outgoing[shard] if loads[shard] < quota[0] else []
        )
        if candidates:
            request = candidates.pop()
            pair = request.shard * num_shards + request.wanted
            if request.priority >= min_priority[pair]:
                min_priority[pair] = request.priority + 1
                loads[request.wanted] -= request.size
                loads[request.shard] += request.size
            pending += [request.shard, request.wanted]
    return min_priority, loads


def _merge_duplicates(doc_sizes: DataFrame, max_bytes: float) -> DataFrame:
    """Map each document to a ``node``: its duplicate group's lowest id, or its own if the group exceeds ``max_bytes``."""
    groups = doc_sizes.groupBy("content").agg(
        F.min("doc_id").alias("first"),
        F.count("*").alias("copies"),
        F.sum("size").alias("bytes"),
    )
    groups = groups.where((F.col("copies") > 1) & (F.col("bytes") <= max_bytes))
    merged = doc_sizes.join(
        materialize(groups.select("content", "first")), "content", "left"
    )
    return materialize(
        merged.selectExpr("doc_id", "size", "coalesce(first, doc_id) AS node")
    )


def _build_symmetric_edges(links: DataFrame, doc_nodes: DataFrame) -> DataFrame:
    """Aggregate document links into edges between nodes, with one row per direction."""
    edges = links.select("source", "target", F.col("weight").cast("double")).where(
        "weight > 0"
    )
    for end in ("source", "target"):
        edges = edges.join(
            doc_nodes.selectExpr(f"doc_id AS {end}", f"node AS {end}_node"), end
        )
    symmetric_edges = edges.where("source_node != target_node").selectExpr(
        "stack(2, source_node, target_node, target_node, source_node) AS (node, neighbour)",
        "weight",
    )
    return materialize(
        symmetric_edges.groupBy("node", "neighbour").agg(
            F.sum("weight").alias("weight")
        )
    )


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    shards: int,
    quota: tuple[float, float],
    max_passes: int,
) -> tuple[DataFrame, list[int]]:
    """Return the assignment with the lowest edge cut found, and its shard loads.

    Stops early when two consecutive passes together reduce the cut by less than 1%.
    """
    shard_sizes = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    loads = [shard_sizes.get(shard, 0) for shard in range(shards)]
    history = []
    for iteration in range(max_passes + 1):
        moves, metrics = materialize_with_metrics(
            _propose_moves(assignments, edges, iteration), cut="coalesce(sum(cut), 0D)"
        )
        history.append((metrics["cut"], moves.select("node", "size", "shard"), loads))
        if (
            iteration == max_passes
            or not metrics["cut"]
            or (iteration >= 2 and metrics["cut"] > 0.99 * history[-3][0])
        ):
            break
        requests = moves.where("wanted IS NOT NULL").groupBy(
            "shard", "wanted", "priority"
        )
        min_priority, loads = approve_moves(
            requests.agg(F.sum("size").alias("size")).collect(), loads, quota
        )
        is_approved = (
            F.col("priority")
            >= _typed_literal(min_priority, "array<int>")[
                F.col("shard") * shards + F.col("wanted")
            ]
        )
        assignments = moves.select(
            "node",
            "size",
            F.coalesce(F.when(is_approved, F.col("wanted")), "shard").alias("shard"),
        )
    return min(history, key=lambda entry: entry[0])[1:]


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, iteration: int
) -> DataFrame:
    """Return each node's ``cut`` weight and, if a move would reduce it, the target shard (``wanted``)."""
    # Alternate between following lower-id and higher-id neighbours, so that two neighbours never swap shards.
    follow_condition = "neighbour > node" if iteration % 2 else "neighbour < node"
    affinities = edges.join(
        assignments.selectExpr("node AS neighbour", "shard"), "neighbour"
    )
    affinities = affinities.selectExpr(
        "node",
        "shard",
        "weight",
        f"{follow_condition} AS leads",
        "CAST(NULL AS BIGINT) AS size",
    )
    by_shard = (
        affinities.union(assignments.selectExpr("node", "shard", "0D", "false", "size"))
        .groupBy("node", "shard")
        .agg(
            F.sum("weight").alias("pull"),
            F.bool_or("leads").alias("leads"),
            F.max("size").alias("size"),
        )
    )
    # ``size`` is non-null only in the row for the node's current shard.
    nodes = by_shard.groupBy("node").agg(
        F.max("size").alias("size"),
        F.expr("max(shard) FILTER (WHERE size IS NOT NULL) AS shard"),
        F.expr("max(pull) FILTER (WHERE size IS NOT NULL) AS held"),
        F.expr("sum(pull) FILTER (WHERE size IS NULL) AS cut"),
        F.expr("max(struct(pull, shard)) FILTER (WHERE leads) AS best"),
    )
    gain_class = f"least(greatest(floor(log(4, (best.pull - held) / size)) + 6, 0), {_GAIN_CLASSES - 1})"
    return nodes.selectExpr(
        "node",
        "size",
        "shard",
        "cut",
        "if(best.pull > held, best.shard, NULL) AS wanted",
        f"{gain_class} * {_LOTS} + pmod(xxhash64(node, {iteration}), {_LOTS}) AS priority",
    )


def _assign_large_nodes(nodes: DataFrame, shards: int) -> tuple[DataFrame, list[int]]:
    """Greedily assign each node to the least-loaded shard, in descending order of size."""
    loads, assignments = [0] * shards, []
    for node, size, _ in sorted(nodes.collect(), key=lambda row: (-row.size, row.node)):
        shard = loads.index(min(loads))
        loads[shard] += size
        assignments.append({"node": node, "size": size, "shard": shard})
    rows = F.inline(
        _typed_literal(
            assignments, "array<struct<node: bigint, size: bigint, shard: int>>"
        )
    )
    return nodes.sparkSession.range(1, numPartitions=1).select(rows), loads


def _fill_shards_evenly(
    nodes: DataFrame, total_bytes: int, loads: list[int], row_count: int
) -> DataFrame:
    """Range-partition nodes by cumulative size so that shards are filled to the same target load."""
    target_load = min(
        (total_bytes + cum_load) / count
        for count, cum_load in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = _typed_literal(
        list(accumulate(max(target_load - load, 0.0) for load in loads[:-1])),
        "array<double>",
    )
    node_offsets = with_exclusive_running_total(
        nodes, "before", F.col("size"), [], ["node"], row_count
    )
    shard = F.size(
        F.filter(
            boundaries, lambda boundary: boundary <= F.col("before") + F.col("size") / 2
        )
    )
    return node_offsets.select("node", "size", shard.alias("shard"))


def _typed_literal(values: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), schema)
