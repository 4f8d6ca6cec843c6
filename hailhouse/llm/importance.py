"""Quality selection by importance resampling.

The trusted and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's importance
weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top k
samples k documents without replacement, in proportion to their weights, so the selection resembles the trusted corpus.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.llm import corpus
from hailhouse.llm.text import (
    Ragged,
    iter_blocks,
    is_letter,
    is_space,
    as_ragged,
    concat_ranges,
    mix64,
    split_words,
)
from hailhouse.operators.numbering import add_sequential_ids
from hailhouse.sources.scratch import materialize

# Per-bucket pseudocount that smooths the trusted model towards the raw model, keeping ratios near 1 for sparse buckets.
_PRIOR_COUNT = 300


def select_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    buckets: int = 2**15,
    max_trusted_docs: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` documents that resemble those with ``label`` 1 in ``labels``.

    The raw model is fitted on all documents and the trusted model on at most ``max_trusted_docs``. ``k`` defaults
    to the number of good documents estimated from the labels, so sampling acts as a quality filter. Returns one row
    per document with ``doc_id``, ``log_weight``, ``draw`` (its 1-based sampling rank) and ``kept``.

    A null or empty text has log weight 0. Null and duplicate ids are handled by ``corpus.ensure_unique_ids``, and
    ties are broken by smallest id. If there are no labels, ``k`` defaults to the document count. Empty input
    produces an empty result.
    """
    docs = corpus.ensure_unique_ids(corpus.select_texts(docs))
    labels = corpus.get_consistent_labels(labels)
    trusted_docs = corpus.sample_labelled_docs(
        docs, labels.where("label = 1"), max_trusted_docs
    )
    ratios = log_ratios(
        _bucket_counts(trusted_docs, buckets), _bucket_counts(docs, buckets)
    )
    weights = materialize(
        docs.mapInArrow(
            partial(_compute_log_weights, ratios), "doc_id bigint, log_weight double"
        )
    )
    return gumbel_top_k(
        weights, _estimate_good_count(weights, labels) if k is None else k, seed
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Rank (``doc_id``, ``log_weight``) rows by Gumbel-perturbed log weight, adding ``draw`` and ``kept``.

    Ranking is distributed: each task processes only its own range of sort keys.
    """
    keyed = weights.withColumn(
        "key", F.log(-F.log(corpus.uniform("resampling", seed))) - F.col("log_weight")
    )
    ranked = add_sequential_ids(keyed, "draw", ["key", "doc_id"])
    return ranked.select(
        "doc_id", "log_weight", "draw", (F.col("draw") <= k).alias("kept")
    )


def log_ratios(trusted_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the smoothed log ratio of trusted to raw probability for each bucket."""
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    ratios = (trusted_counts + _PRIOR_COUNT) / (
        raw_probs * trusted_counts.sum() + _PRIOR_COUNT
    )
    return np.log(ratios / (ratios @ raw_probs))


def _estimate_good_count(weights: DataFrame, labels: DataFrame) -> int:
    """Estimate the number of good documents as positive rate times document count, summed over four weight strata."""
    stratum = F.expr(
        "CASE WHEN log_weight >= 10 THEN 3 WHEN log_weight >= -10 THEN 2 ELSE int(log_weight >= -50) END"
    )
    stratum_counts = (
        weights.join(labels, "doc_id", "left")
        .groupBy(stratum)
        .agg(
            F.expr("count(*) AS docs"),
            F.expr("count(label) AS judged"),
            F.expr("count_if(label = 1) AS good"),
        )
    )
    good_count, positive_rate = 0.0, 1.0
    for row in sorted(stratum_counts.collect(), reverse=True):
        # A stratum without labels inherits the positive rate of the one above it.
        positive_rate = row.good / row.judged if row.judged else positive_rate
        good_count += positive_rate * row.docs
    return round(good_count)


def _bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_ngrams, buckets), "bucket bigint, ngrams bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["ngrams"].to_numpy(), buckets
    )


def _count_ngrams(
    buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for block in iter_blocks(batches):
        counts += np.bincount(
            _ngram_buckets(as_ragged(block["text"]), buckets).values, minlength=buckets
        )
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "ngrams": counts[counts > 0]}
    )


def _compute_log_weights(
    ratios: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        ngrams = _ngram_buckets(as_ragged(block["text"]), len(ratios))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "log_weight": ngrams.sums(ratios[ngrams.values]),
            }
        )


def _ngram_buckets(text: Ragged, buckets: int) -> Ragged:
    """Return two hash buckets per token: one for its unigram and one for its bigram with the previous token.

    A token is a run of letters or of punctuation. A token equal to either of the previous two is replaced with a
    repeat marker; otherwise keyword stuffing would be indistinguishable from rare words.
    """
    tokens = split_words(
        text, is_letter(text.values).view(np.uint8) + ~is_space(text.values)
    ).hashes()
    hashes = tokens.values.copy()
    positions = concat_ranges(0, tokens.lengths)
    for lag in (2, 1):
        hashes[(positions >= lag) & (tokens.values == np.roll(tokens.values, lag))] = (
            lag
        )
    bigram_hashes = hashes + mix64(np.roll(hashes, 1) * (positions > 0))
    return Ragged(
        (np.column_stack([hashes, bigram_hashes]).ravel() % np.uint64(buckets)).view(
            np.int64
        ),
        2 * tokens.offsets,
    )
