"""Test the distributed operators against brute-force results on small random inputs with skewed keys and ties."""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from hailhouse.operators import (
    constraints,
    graphs,
    intervals,
    matching,
    numbering,
    quantiles,
)
from hailhouse.operators.kmeans import k_means
from hailhouse.sources.frames import create_local_df
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import MONDAY


def numbers(spark, rows, *columns):
    return create_local_df(spark, rows, dict.fromkeys(columns, "bigint"))


def test_row_numbers_are_contiguous_across_skewed_and_empty_partitions(spark):
    df = spark.range(0, 700, numPartitions=7).where("id < 150 OR id > 520")
    numbered_df, id_range = numbering.number_rows(df, "number", first=10)
    assert id_range == range(10, 339)
    assert sorted(row.number for row in numbered_df.collect()) == list(id_range)


def test_sequential_ids_distribute_ties_across_partitions(spark):
    df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 500, id) AS value"
    )
    numbered_df = numbering.add_sequential_ids(df, "number", ["value"], tasks=8)
    assert sorted(collect_rows(numbered_df)) == list(
        enumerate(sorted(value for (value,) in collect_rows(df)), 1)
    )
    assert (
        numbered_df.where("value = 500")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 2
    )


def test_id_blocks_count_distinct_ids_exactly(spark):
    ids = [0, 0, 1, 63, 63, 64, -1, -64, -65, 2**62, 2**62, None]
    blocks_df = numbering.count_ids_by_block(numbers(spark, zip(ids), "id"), "id")
    assert blocks_df.selectExpr("sum(row_count)", "sum(distinct_ids)").first() == (
        12,
        8,
    )


def test_violations_count_offending_rows(spark):
    df = create_local_df(
        spark,
        [(1, "a", 10, 10), (1, "b", 11, None), (1, "b", 99, 10), (2, None, 99, 11)],
        {"id": "int", "name": "string", "left": "smallint", "right": "bigint"},
    )
    parent_df = numbers(spark, [(10,), (11,)], "key")
    violations_df = constraints.violations(
        df, [["id"], ["name"]], ["id", "name"], {"left": parent_df, "right": parent_df}
    )
    expected = [
        ("unique", "id", 2),
        ("unique", "name", 1),
        ("not_null", "id", 0),
        ("not_null", "name", 1),
        ("foreign_key", "left", 2),
        ("foreign_key", "right", 1),
    ]
    assert_same_rows(violations_df, expected)


@pytest.mark.parametrize(
    "ids", [[], [1, 2], [1, 2, 2], [1, 2, 4], [1, 2, None], [1, 2, 3, 3]]
)
def test_missing_duplicate_and_out_of_range_ids_are_rejected(spark, ids):
    with pytest.raises(constraints.ConstraintError):
        constraints.enforce_ids(numbers(spark, zip(ids), "id"), "id", range(1, 4))


@pytest.mark.parametrize(
    "position", [quantiles.with_positions, quantiles.with_positions_unsplit]
)
def test_quantiles_are_exact(spark, position):
    rng = random.Random(1)
    probabilities = ["0", "0.1", "0.25", "0.5", "0.7", "0.99", "1"]
    groups = {
        "hot": [7.0] * 900 + [rng.gauss(7, 0.01) for _ in range(900)],
        "wide": [rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-9, 9) for _ in range(300)],
        "ten": [float(value) for value in range(10)],
        "one": [-3.5],
    }
    rows = [(name, value) for name, group in groups.items() for value in group]
    counts_df = quantiles.value_counts(
        create_local_df(spark, rows, {"name": "string", "x": "double"}), ["name"], "x"
    )
    aggregates = [
        *(
            quantiles.discrete_quantile(float(p)).alias(f"discrete {p}")
            for p in probabilities
        ),
        *(
            quantiles.continuous_quantile(float(p)).alias(f"continuous {p}")
            for p in probabilities
        ),
    ]
    expected = [
        (
            name,
            *(
                sorted(group)[max(math.ceil(Fraction(p) * len(group)), 1) - 1]
                for p in probabilities
            ),
            *(float(np.quantile(group, float(p))) for p in probabilities),
        )
        for name, group in groups.items()
    ]
    assert_same_rows(
        position(counts_df, ["name"]).groupBy("name").agg(*aggregates), expected
    )


def test_peak_overlap_counts_active_intervals_at_each_start(spark):
    rng, interval_rows = random.Random(2), []
    for _ in range(400):
        start = MONDAY + timedelta(minutes=rng.randrange(300))
        interval_rows.append(
            (
                rng.choice("aaab"),
                start,
                start + timedelta(minutes=rng.choice([1, 5, 20, 61, 3000])),
            )
        )
    hourly_overlaps = {}
    for key, start, _ in interval_rows:
        active_count = sum(
            other_key == key and other_start <= start < other_end
            for other_key, other_start, other_end in interval_rows
        )
        hourly_overlaps.setdefault((key, start.replace(minute=0)), []).append(
            (-active_count, start)
        )
    expected = [
        (*group_key, len(overlaps), -min(overlaps)[0], min(overlaps)[1])
        for group_key, overlaps in hourly_overlaps.items()
    ]

    df = create_local_df(
        spark,
        interval_rows,
        {"key": "string", "first": "timestamp_ntz", "last": "timestamp_ntz"},
    )
    assert_same_rows(
        intervals.hourly_peak_overlap(df, ["key"], "first", "last"), expected
    )


def test_page_rank_matches_reference(spark):
    rng, nodes = random.Random(3), list(range(12))
    # Node 10 is dangling (no outgoing edges) and node 11 is isolated.
    edges = [
        (a, b, rng.randrange(1, 50))
        for a in range(10)
        for b in range(11)
        if rng.random() < 0.6
    ]
    scores_df = graphs.page_rank(
        numbers(spark, zip(nodes), "node"),
        numbers(spark, edges, "source", "target", "weight"),
    )
    assert_same_rows(scores_df, brute_force.page_rank(nodes, edges).items())


def test_shortest_paths_prefer_fewer_hops_and_follow_long_chains(spark):
    rng = random.Random(4)
    edges = [
        (a, b, rng.randrange(1, 5))
        for a in range(9)
        for b in range(9)
        if a != b and rng.random() < 0.4
    ]
    edges += [(node, node + 1, 7) for node in range(8, 22)]
    paths_df = graphs.shortest_paths(
        numbers(spark, edges, "source", "target", "length")
    )
    assert_same_rows(paths_df, brute_force.shortest_paths(edges))


def test_connected_components_handle_long_chains_and_cycles(spark):
    chain = [*((node, node + 1) for node in range(70)), (70, None)]
    cycle_with_tail = [
        *((node, 101 + (node - 100) % 20) for node in range(101, 121)),
        (100, 110),
    ]
    components_df = graphs.pointer_components(
        numbers(spark, [*chain, *cycle_with_tail, (200, None)], "node", "target")
    )
    expected = [
        *((node, 0, 71) for node in range(71)),
        *((node, 100, 21) for node in range(100, 121)),
        (200, 200, 1),
    ]
    assert_same_rows(components_df, expected)


def run_k_means(spark, points, partitions):
    schema = {"id": "bigint", "features": "array<double>", "confidence": "bigint"}
    df = create_local_df(
        spark, [(point_id, point, 1) for point_id, point in points.items()], schema
    ).repartition(partitions)
    return sorted(collect_rows(k_means(df, 4).select("id", "cluster", "distance")))


def test_k_means_converges_to_same_clusters_regardless_of_partitioning(spark):
    points = dict(
        enumerate(np.random.default_rng(5).random((40, 3)).tolist(), start=-5)
    )
    assignments = run_k_means(spark, points, partitions=1)
    brute_force.assert_clusters_converged(points, assignments, clusters=4)
    assert run_k_means(spark, points, partitions=5) == assignments


def test_k_means_creates_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    points = {1: [0.1, 0.9], 2: [0.1, 0.9], 3: [0.1, 0.9], 4: [1 / 3, 2 / 3]}
    brute_force.assert_clusters_converged(
        points, run_k_means(spark, points, partitions=2), clusters=2
    )


def test_k_means_does_not_create_singleton_clusters_for_outliers(spark):
    rng = np.random.default_rng(6)
    blobs = [
        rng.normal(centroid, 0.01, (40, 2))
        for centroid in ([0, 0], [0, 1], [1, 0], [1, 1])
    ]
    points = dict(enumerate(np.concatenate([*blobs, [[-1, -1], [2, 2]]]).tolist()))
    cluster_sizes = Counter(
        cluster for _, cluster, _ in run_k_means(spark, points, partitions=2)
    )
    assert sorted(cluster_sizes.values()) == [40, 40, 41, 41]


@pytest.mark.parametrize("broadcast_below", ["10m", "-1"])
def test_matching_is_exact_regardless_of_join_strategy(
    spark, configure, broadcast_below
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_below)
    duplicate_rows = [(1, None, 10), (1, None, 11), (2, 2, 12), (2, 2, 12)]
    unique_rows = [(None, 1, 13), (2, 3, 14), (1, 0, 15)]
    duplicates_df = matching.find_duplicate_rows(
        numbers(spark, duplicate_rows + unique_rows, "a", "b", "other"), ["a", "b"]
    )
    assert_same_rows(duplicates_df, duplicate_rows)

    schema = {"a": "double", "b": "double"}
    rows = [(0.0, 1.0), (2.0, None), (None, 2.0), (2.0, 0.0)]
    lookup_df = create_local_df(spark, [(-0.0, 1.0), (2.0, None), (2.0, None)], schema)
    matched_df, unmatched_df = matching.split_by_match(
        create_local_df(spark, rows, schema), lookup_df, ["a", "b"]
    )
    assert_same_rows(matched_df, rows[:2])
    assert_same_rows(unmatched_df, rows[2:])
