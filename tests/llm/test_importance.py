"""Tests that importance resampling samples in proportion to the weights and filters out unlabelled low-quality text."""

import math
import random

import pytest

from hailhouse.llm.importance import gumbel_top_k, select_by_importance
from tests.comparing import collect_rows
from tests.llm import samples


def test_selection_generalizes_to_unlabelled_documents(spark):
    rng = random.Random(12)

    def make_text(doc_id):
        if doc_id % 10 == 5:
            return " ".join(word for word in samples.words(rng, 6) for _ in range(20))
        return (samples.prose if doc_id % 10 else samples.junk)(
            rng, rng.randint(40, 300), rng.choice(["en", "de"])
        )

    docs_df = samples.documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(600)]
    )
    labels_df = samples.make_labels_df(
        spark, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(0, 600, 3)]
    )
    predictions = dict(
        collect_rows(
            select_by_importance(docs_df, labels_df)
            .where("doc_id % 3 > 0")
            .select("doc_id", "kept")
        )
    )
    assert (
        sum(
            is_selected == (doc_id % 5 > 0)
            for doc_id, is_selected in predictions.items()
        )
        >= 0.99 * 400
    )


def test_small_sample_follows_weights_and_is_independent_of_partitioning(spark):
    def draw_sample(num_partitions):
        df = spark.range(0, 40_000, numPartitions=num_partitions)
        weights_df = df.selectExpr(
            "id AS doc_id", f"id % 2 * {math.log(3)}D AS log_weight"
        )
        return sorted(
            collect_rows(
                gumbel_top_k(weights_df, 2000).where("kept").select("draw", "doc_id")
            )
        )

    sample = draw_sample(2)
    assert [rank for rank, _ in sample] == list(range(1, 2001))
    assert sum(doc_id % 2 for _, doc_id in sample) / 2000 == pytest.approx(
        0.75, abs=0.03
    )
    assert draw_sample(5) == sample


def test_handles_edge_cases_missing_labels_and_empty_input(
    spark, odd_docs, odd_texts, no_docs, no_labels
):
    labels_df = samples.make_labels_df(
        spark, [(4, 1), (6, 1), (9, 0), (5, None), (None, 1)]
    )
    rows_by_id = {
        row.doc_id: row
        for row in select_by_importance(odd_docs, labels_df, k=5).collect()
    }
    assert sorted(rows_by_id) == list(odd_texts)
    assert sum(row.kept for row in rows_by_id.values()) == 5
    assert [rows_by_id[doc_id].log_weight for doc_id in (1, 2, 3)] == [0, 0, 0]
    assert select_by_importance(odd_docs, no_labels).where("kept").count() == len(
        odd_texts
    )
    assert select_by_importance(no_docs, labels_df).isEmpty()
