"""Tests for near-duplicate clustering against an all-pairs reference, plus unit tests for its individual steps."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hailhouse.llm.alignment import edit_distance
from hailhouse.llm.components import connected_components
from hailhouse.llm.near_dedup import find_near_duplicates
from hailhouse.llm.order_minhash import SimilarityConfig, shingles, sketch, word_hashes
from hailhouse.sources.frames import create_local_df
from tests.comparing import assert_same_rows
from tests.llm import brute_force, samples


def assert_duplicate_clusters(result_df, texts):
    roots = brute_force.cluster_near_duplicates(texts)
    cluster_sizes = Counter(roots.values())
    assert_same_rows(
        result_df,
        [
            (doc_id, root, cluster_sizes[root], doc_id == root)
            for doc_id, root in roots.items()
        ],
    )


def test_banded_edit_distance_is_exact_within_limit():
    rng = np.random.default_rng(7)
    for _ in range(400):
        source, target = (rng.integers(0, 3, rng.integers(0, 14)) for _ in range(2))
        distance = brute_force.edit_distance(source.tolist(), target.tolist())
        limit = int(rng.integers(0, 15))
        assert edit_distance(source, target, limit) == (
            distance if distance <= limit else None
        )


def test_sketches_are_sensitive_to_order_and_repetition():
    words = [f"w{n}" for n in range(400)]
    texts = [
        " ".join(variant)
        for variant in (words, words[:-1], words[200:] + words[:200], words * 3)
    ]
    signatures = sketch(
        *shingles(word_hashes(pa.array(texts)), 5), SimilarityConfig(sketches=200)
    )
    truncated_similarity, rotated_similarity, tripled_similarity = (
        signatures[1:] == signatures[0]
    ).mean(axis=1)
    assert (
        truncated_similarity > 0.95
        and rotated_similarity < 0.4
        and tripled_similarity < 0.15
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    rng = random.Random(8)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 300)),
        (400, 400),
        (401, 402),
        (402, 401),
    ]
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        create_local_df(spark, edges, {"a": "bigint", "b": "bigint"})
    )
    assert_same_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize(
    "cell_words", [250_000, 1500], ids=["whole buckets", "split buckets"]
)
def test_clusters_match_brute_force_regardless_of_bucket_splitting(spark, cell_words):
    rng = random.Random(9)
    frequent_text, shared_prefix, chained_text = (
        " ".join(samples.words(rng, count)) for count in (80, 70, 60)
    )
    texts = (
        [frequent_text] * 10
        + [frequent_text.upper()]
        + [
            samples.apply_random_edits(rng, frequent_text, rng.randint(1, 3))
            for _ in range(50)
        ]
    )
    texts += [
        f"{shared_prefix} {samples.prose(rng, rng.randint(6, 30))}" for _ in range(25)
    ]
    for _ in range(12):
        texts.append(chained_text := samples.apply_random_edits(rng, chained_text, 1))
    halves = samples.prose(rng, 100), samples.prose(rng, 100)
    texts += [
        " ".join(halves),
        " ".join(reversed(halves)),
        "too short",
        "too  short",
        "too short too",
    ]
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    assert_duplicate_clusters(
        find_near_duplicates(
            samples.documents(spark, texts.items()), cell_words=cell_words
        ),
        texts,
    )


def test_handles_edge_cases_and_empty_input(odd_docs, odd_texts, no_docs):
    assert_duplicate_clusters(find_near_duplicates(odd_docs), odd_texts)
    assert find_near_duplicates(no_docs).isEmpty()
