"""Single-process, dense-matrix reference implementations of the graph and clustering algorithms."""

from collections.abc import Mapping, Sequence

import numpy as np


def page_rank(
    nodes: Sequence[int], edges: Sequence[tuple], damping: float = 0.85
) -> dict[int, float]:
    """Compute PageRank by solving the linear system for the stationary distribution."""
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport_probs = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transition_matrix.T, teleport_probs
            ).tolist(),
        )
    )


def shortest_paths(edges: Sequence[tuple]) -> list[tuple]:
    """Return (source, target, length, hops) for every reachable pair, using the Floyd-Warshall algorithm."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    length, hops = np.full((2, len(nodes), len(nodes)), np.inf)
    for source, target, weight in edges:
        pair = nodes.index(source), nodes.index(target)
        length[pair], hops[pair] = weight, 1
    for via in range(len(nodes)):
        new_length = length[:, [via]] + length[via]
        new_hops = hops[:, [via]] + hops[via]
        is_shorter = (new_length < length) | (
            (new_length == length) & (new_hops < hops)
        )
        length, hops = np.where(is_shorter, new_length, length), np.where(
            is_shorter, new_hops, hops
        )
    reachable = np.argwhere(np.isfinite(length))
    return [
        (nodes[a], nodes[b], int(length[a, b]), int(hops[a, b]))
        for a, b in reachable
        if a != b
    ]


def assert_clusters_converged(
    points: Mapping[int, Sequence[float]], assignments: Sequence[tuple], clusters: int
) -> None:
    """Assert that each (id, cluster, distance) uses the nearest centroid and each cluster's label is its minimum ID."""
    ids, labels, distances = map(np.array, zip(*assignments))
    features = np.array([points[point_id] for point_id in ids])
    assert sorted(ids) == sorted(points)
    assert len(set(labels)) == clusters
    for label in set(labels):
        in_cluster = labels == label
        centroid_distances = np.linalg.norm(
            features - features[in_cluster].mean(axis=0), axis=1
        )
        assert label == ids[in_cluster].min()
        np.testing.assert_allclose(
            distances[in_cluster], centroid_distances[in_cluster], atol=1e-9
        )
        assert (distances <= centroid_distances + 1e-9).all()
