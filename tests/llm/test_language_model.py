"""Tests for the Pitman-Yor sampler against naive Gibbs sampling, and for scores against counts, sums and held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hailhouse.llm import corpus, queries
from hailhouse.llm.language_model import LanguageModelConfig, score_documents
from hailhouse.llm.seating import PitmanYorParams
from tests.comparing import assert_same_rows
from tests.llm import brute_force, samples

FAST_SETTINGS = LanguageModelConfig(burn_in=1, samples=2)


def assert_base_columns(scores_df, texts, is_training_doc):
    doc_tokens = {
        doc_id: [*brute_force.tokenize_lowercase(text), ""]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in doc_tokens.items()
        if is_training_doc(doc_id)
        for token in tokens
    )
    total = counts.total()
    denominator = counts.total() + len(counts) + 1
    base_scores = {
        doc_id: math.fsum(
            math.log10((counts[token] + 1) / denominator) for token in tokens
        )
        for doc_id, tokens in doc_tokens.items()
    }
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            base_scores[doc_id],
        )
        for doc_id, tokens in doc_tokens.items()
    ]
    assert_same_rows(
        scores_df.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score"),
        expected,
    )


def test_sampled_table_counts_match_naive_gibbs_sampling():
    params = PitmanYorParams(0.6, 1.5)
    customer_counts = [9, 4, 1]
    base_probs = [0.1, 0.4, 0.2]
    rng = random.Random(13)
    seating = [[1] * count for count in customer_counts]
    gibbs_samples = []
    for _ in range(60_000):
        (dish,) = rng.choices(range(3), customer_counts)
        tables = seating[dish]
        tables[rng.choices(range(len(tables)), tables)[0]] -= 1
        tables[:] = filter(None, tables)
        new_table_weight = params.new_seats(sum(map(len, seating))) * base_probs[dish]
        (table_idx,) = rng.choices(
            range(len(tables) + 1),
            [*(size - params.discount for size in tables), new_table_weight],
        )
        tables[table_idx : table_idx + 1] = [sum(tables[table_idx : table_idx + 1]) + 1]
        gibbs_samples.append(list(map(len, seating)))

    np_rng, tables = np.random.default_rng(13), np.tile(customer_counts, (20_000, 1))
    for _ in range(15):
        table_weights = (
            params.openness(tables.sum(axis=1), np_rng)[:, None] * base_probs
        )
        tables = params.draw_tables(
            np.tile(customer_counts, 20_000), table_weights.ravel(), np_rng
        ).reshape(-1, 3)
    assert tables.mean(axis=0) == pytest.approx(
        np.mean(gibbs_samples, axis=0), rel=0.03
    )


@pytest.mark.parametrize("appeal", [0.01, 3.0, 200.0, 50_000.0])
def test_table_counts_are_consistent_across_precomputation_limit(appeal):
    customer_counts = np.repeat([1024, 1025], 3000)
    table_counts = PitmanYorParams(0.8, 1.0).draw_tables(
        customer_counts, np.full(6000, appeal), np.random.default_rng(14)
    )
    assert table_counts[3000:].mean() == pytest.approx(
        table_counts[:3000].mean(), rel=0.03
    )


def test_model_approaches_markov_chain_entropy(spark):
    rng = random.Random(15)
    transitions = {"": "aab", "a": "bbbc", "b": ["a", "c", "c", ""], "c": "aaab"}
    rows, true_log_probs = [], {}
    for doc_id in range(2000):
        words, true_log_probs[doc_id] = [""], 0.0
        while len(words) == 1 or words[-1]:
            choices = list(transitions[words[-1]])
            words.append(rng.choice(choices))
            true_log_probs[doc_id] += math.log10(
                choices.count(words[-1]) / len(choices)
            )
        rows.append((doc_id, " ".join(words)))
    # Use a small discount: a three-word vocabulary has no long tail to reserve probability mass for.
    config = FAST_SETTINGS._replace(contexts=PitmanYorParams(0.3, 1.0))
    held_out_df = score_documents(
        samples.documents(spark, rows), F.col("doc_id") < 1500, config
    ).where("NOT trains")
    true_log_likelihood = sum(true_log_probs[doc_id] for doc_id in range(1500, 2000))
    assert (
        1.03 * true_log_likelihood
        < held_out_df.agg(F.sum("score")).first()[0]
        < 0.998 * true_log_likelihood
    )


def test_scores_match_closed_form_without_repeated_bigrams(spark):
    docs_df = samples.documents(spark, [(1, "a B"), (2, "b A new")])
    config = FAST_SETTINGS._replace(
        contexts=PitmanYorParams(0.5, 1.0), parent=PitmanYorParams(0.25, 2.0)
    )
    scores_df = score_documents(docs_df, F.col("doc_id") == 1, config).select(
        "doc_id", "score"
    )
    oov_prob = (2 + 0.25 * 3) / (2 + 3) / 4
    unigram_prob = (1 - 0.25) / (2 + 3) + oov_prob
    backoff_weight = (1 + 0.5) / (1 + 1)
    bigram_prob = (1 - 0.5) / (1 + 1) + backoff_weight * unigram_prob
    assert_same_rows(
        scores_df,
        [
            (1, 3 * math.log10(bigram_prob)),
            (2, math.log10(backoff_weight**3 * unigram_prob**3 * oov_prob)),
        ],
    )


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, city_dir):
    scores_df = queries.language_model_scores(spark, city_dir)
    held_out_rows = scores_df.where("held_out").collect()
    held_out_ids = {row.doc_id for row in held_out_rows}
    assert_base_columns(
        scores_df,
        samples.collect_texts_by_id(corpus.documents(spark, city_dir)),
        lambda doc_id: doc_id not in held_out_ids,
    )
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.1 * sum(
        row.n_tokens for row in held_out_rows
    )


def test_handles_edge_cases_empty_training_set_and_empty_input(
    odd_docs, odd_texts, no_docs
):
    single_sample_config = LanguageModelConfig(burn_in=0, samples=1)
    scores_df = score_documents(odd_docs, F.col("doc_id") > 4, FAST_SETTINGS)
    assert_base_columns(scores_df, odd_texts, lambda doc_id: 4 < doc_id < 2**62)
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())
    assert {
        row.perplexity
        for row in score_documents(
            odd_docs, F.lit(False), single_sample_config
        ).collect()
    } == {1}
    assert score_documents(no_docs, F.lit(True), single_sample_config).isEmpty()
