"""Toxicity classification using multiple-instance learning.

A document is toxic if any of its sentences is. A logistic model predicts a probability per sentence, and
noisy-OR combines these into a document probability that is fitted to document-level labels. The sentence
probabilities then locate the toxic content without any sentence-level labels.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailhouse.llm import corpus
from hailhouse.llm.text import (
    Ragged,
    iter_blocks,
    hash_strings,
    is_letter,
    is_space,
    lower_case,
    as_ragged,
    mix64,
    split_words,
)
from hailhouse.sources.scratch import materialize

# A word's features are the word itself and its proper prefixes of these lengths, which its inflections share.
_STEM_BYTES = range(3, 9)
# Number of hash buckets for counting features. The model stores each feature's full hash.
_COUNT_SLOTS = 2**22
# Prior on the bias, expressed as a pseudo-count of non-toxic sentences with no features.
_PRIOR_SENTENCES = 10**6
_STEPS, _STEP_SIZE = 300, 0.3


class ToxicityModel(NamedTuple):
    """A sentence-level logistic model: the logit is ``bias`` plus the ``weights`` of the words' features.

    ``features`` holds the sorted feature hashes. ``leak`` is the noisy-OR leak term: the hazard that a document
    is toxic independently of its sentences. It absorbs label noise, which would otherwise be spread across all
    sentences and make every very long text score as toxic.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


class _Sentences(NamedTuple):
    """Sentence byte offsets per text (``starts``), ``words`` per sentence, and ``features`` per distinct word."""

    starts: Ragged
    words: Ragged
    features: np.ndarray


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 10_000,
    max_bytes: int = 24 * 2**20,
    max_features: int = 2000,
    penalty: float = 15.0,
) -> ToxicityModel:
    """Train the model on documents whose ``label`` in ``labels`` is 1 (toxic) or 0 (non-toxic).

    Uses a deterministic random sample of at most ``max_docs`` documents and ``max_bytes`` of text in total.
    Each weight's L1 penalty is ``penalty`` divided by its feature's squared log-likelihood ratio (adaptive lasso).
    Null labels are ignored. Without toxic examples, the model classifies nothing as toxic.
    """
    sample = corpus.sample_labelled_docs(
        docs, labels.where("label IN (0, 1)"), max_docs
    )
    sample = materialize(
        sample.withColumn("bytes", F.octet_length("text")).where(
            F.col("bytes") <= max_bytes
        )
    )
    sample = corpus.ensure_unique_ids(sample)
    cumulative_bytes = F.sum("bytes").over(
        Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    within_budget = sample.select("doc_id", cumulative_bytes.alias("running")).where(
        F.col("running") <= max_bytes
    )
    examples = (
        sample.join(F.broadcast(within_budget), "doc_id", "semi")
        .toArrow()
        .sort_by("doc_id")
    )
    return fit(examples, max_features, penalty)


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (toxicity probability) and ``offending`` sentences.

    Offending sentences are those whose probability reaches ``threshold``, or the highest-scoring ones if only
    the document as a whole reaches it. Each has a byte range (``start``, ``end``), a ``score`` and its ``text``.
    For null, empty or wordless texts, the score is just the model's leak. Rows with null or duplicate ids
    are scored independently. Empty input returns no rows.
    """
    sentence_type = "struct<start: bigint, end: bigint, score: double, text: string>"
    schema = f"doc_id bigint, score double, offending array<{sentence_type}>"
    return corpus.select_texts(docs).mapInArrow(
        partial(_score_batches, model, threshold), schema
    )


def fit(examples: pa.Table, max_features: int, penalty: float) -> ToxicityModel:
    """Maximize the noisy-OR likelihood of the examples' ``label`` with Adam, keeping weights non-negative.

    The constraint stops benign words from offsetting toxic ones, and the penalty stops their weights from
    accumulating over a long text.
    """
    features, llr = _select_features(examples, max_features)
    if not len(features):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), -np.inf, 0.0)
    is_toxic = examples["label"].to_numpy() == 1
    match_sentence, match_feature, sentence_doc, unmatched_counts = _build_instances(
        examples, features
    )

    params = np.append(np.zeros(len(features)), [-8.0, -4.0])
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _STEPS + 1):
        weights = params[:-2]
        bias = params[-2]
        leak = np.exp(params[-1])
        hazards = np.logaddexp(
            0,
            bias
            + np.bincount(match_sentence, weights[match_feature], len(sentence_doc)),
        )
        doc_hazards = (
            np.bincount(sentence_doc, hazards, len(is_toxic))
            + unmatched_counts * np.logaddexp(0, bias)
            + leak
        )
        grad_doc_hazards = np.where(
            is_toxic, 1 / np.expm1(doc_hazards.clip(1e-12, 50)), -1
        )
        grad_logits = grad_doc_hazards[sentence_doc] * -np.expm1(-hazards)
        grad_weights = (
            np.bincount(match_feature, grad_logits[match_sentence], len(features))
            - penalty / llr**2
        )
        grad_bias = grad_logits.sum() + (
            grad_doc_hazards @ unmatched_counts - _PRIOR_SENTENCES
        ) / (1 + np.exp(-bias))
        gradient = np.append(grad_weights, [grad_bias, grad_doc_hazards.sum() * leak])
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        params += _STEP_SIZE * (1 - step / _STEPS) * direction
        params[:-2] = params[:-2].clip(0)
    return ToxicityModel(
        features, params[:-2], float(params[-2]), float(np.exp(params[-1]))
    )


def _select_features(
    examples: pa.Table, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most significantly overrepresented in toxic documents and their log-likelihood ratios.

    Each word is counted once per document.
    """
    total_counts = np.zeros(_COUNT_SLOTS, np.int32)
    toxic_counts = np.zeros(_COUNT_SLOTS, np.int32)
    features = np.empty(0, np.uint64)
    for block in iter_blocks(examples.to_batches()):
        sentences = _split_sentences(as_ragged(block["text"]))
        words = Ragged(
            sentences.words.values, sentences.words.offsets[sentences.starts.offsets]
        )
        doc_indices, codes = np.divmod(
            np.unique(words.owners() * 2**32 + words.values), 2**32
        )
        block_features = sentences.features[codes]
        toxic_features = block_features[
            block["label"].to_numpy()[doc_indices] == 1
        ].ravel()
        np.add.at(total_counts, block_features.ravel() % _COUNT_SLOTS, np.int32(1))
        np.add.at(toxic_counts, toxic_features % _COUNT_SLOTS, np.int32(1))
        features = np.union1d(
            features, toxic_features[toxic_counts[toxic_features % _COUNT_SLOTS] > 1]
        )
    positives = toxic_counts[features % _COUNT_SLOTS]
    trials = total_counts[features % _COUNT_SLOTS]
    base_rate = (toxic_counts.sum() + 1) / (total_counts.sum() + 2)
    rate = positives / (trials + 1e-6)
    llr = positives * np.log(rate / base_rate) + (trials - positives) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    # A feature that indicates a toxic sentence can't occur in many more non-toxic documents than toxic ones.
    candidates = np.flatnonzero(rate > (1 + base_rate) / 2)
    selected = np.sort(
        candidates[np.argsort(-llr[candidates], kind="stable")[:max_features]]
    )
    return features[selected], llr[selected]


def _build_instances(
    examples: pa.Table, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build sparse sentence-level training instances.

    Returns the sentence index and feature index of each feature match, the document index of each matched
    sentence, and each document's count of sentences that have words but no matches.
    """
    parts, doc_offset, sentence_offset = [], 0, 0
    for block in iter_blocks(examples.to_batches()):
        sentences = _split_sentences(as_ragged(block["text"]))
        feature_indices = _lookup_feature_indices(features, sentences.features)[
            sentences.words.values
        ]
        word_indices, feature_types = np.nonzero(feature_indices >= 0)
        matched_sentences, match_sentence = np.unique(
            sentences.words.owners()[word_indices], return_inverse=True
        )
        doc_indices = sentences.starts.owners()[matched_sentences]
        unmatched_counts = sentences.starts.sums(
            sentences.words.lengths > 0
        ) - np.bincount(doc_indices, minlength=len(block))
        parts.append(
            (
                match_sentence + sentence_offset,
                feature_indices[word_indices, feature_types],
                doc_indices + doc_offset,
                unmatched_counts,
            )
        )
        doc_offset = doc_offset + len(block)
        sentence_offset = sentence_offset + len(matched_sentences)
    return tuple(map(np.concatenate, zip(*parts)))


def _score_batches(
    model: ToxicityModel, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weights = np.append(model.weights, 0)
    for block in iter_blocks(batches):
        text = as_ragged(block["text"])
        starts, words, features = _split_sentences(text)
        word_logits = weights[_lookup_feature_indices(model.features, features)].sum(
            axis=1
        )
        hazards = np.logaddexp(
            0, model.bias + words.sums(word_logits[words.values])
        ) * (words.lengths > 0)
        sentence_scores = -np.expm1(-hazards)
        doc_scores = -np.expm1(-starts.sums(hazards))

        doc_indices = starts.owners()
        max_scores = np.zeros(len(block))
        np.maximum.at(max_scores, doc_indices, sentence_scores)
        is_offending = (doc_scores[doc_indices] >= threshold) & (
            sentence_scores >= np.minimum(max_scores, threshold)[doc_indices]
        )
        offending_starts = starts.where(is_offending)
        lengths = np.diff(starts.values, append=len(text.values))[is_offending]
        relative_starts = (
            offending_starts.values - text.offsets[doc_indices[is_offending]]
        )
        snippets = (
            text.slices(offending_starts.values, lengths).to_binary().view(pa.string())
        )
        fields = {
            "start": relative_starts,
            "end": relative_starts + lengths,
            "score": sentence_scores[is_offending],
            "text": snippets,
        }
        offending = pa.ListArray.from_arrays(
            offending_starts.offsets, pa.record_batch(fields).to_struct_array()
        )
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "score": doc_scores, "offending": offending}
        )


def _split_sentences(text: Ragged) -> _Sentences:
    """Split texts into sentences at newlines and at whitespace following ``.``, ``?`` or ``!``."""
    data = text.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    is_boundary[2:] |= is_space(data[1:]) & (
        (data[:-1] == ord(".")) | (data[:-1] == ord("?")) | (data[:-1] == ord("!"))
    )
    is_boundary[text.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = split_words(lower_case(text), is_letter(data))
    return _Sentences(
        Ragged(boundaries[:-1], np.searchsorted(boundaries, text.offsets)),
        Ragged(words.codes.values, np.searchsorted(words.starts, boundaries)),
        _word_features(words.vocabulary),
    )


def _word_features(vocabulary: pa.BinaryArray) -> np.ndarray:
    words = as_ragged(vocabulary)
    prefixes = np.zeros(len(vocabulary), np.uint64)
    features = [hash_strings(vocabulary)]
    for position in range(max(_STEM_BYTES)):
        next_bytes = words.values.take(words.offsets[:-1] + position, mode="clip") * (
            position < words.lengths
        )
        prefixes = prefixes << np.uint64(8) | next_bytes
        if position + 1 in _STEM_BYTES:
            features.append(mix64(prefixes) * (words.lengths > position + 1))
    return np.column_stack(features)


def _lookup_feature_indices(
    model_features: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return each feature's index in the sorted ``model_features``, or -1 if it is absent."""
    indices = np.searchsorted(model_features, features).clip(
        max=len(model_features) - 1
    )
    return np.where(model_features[indices] == features, indices, -1)
