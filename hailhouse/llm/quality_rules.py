"""Quality rules with cutoffs calibrated to bound the false rejection rate.

A third of the labelled documents is used to fit a sequence of increasingly strict candidate cutoff sets. The rest
form the holdout: each stratum advances through the candidates while an exact binomial test shows that the
combined false rejection rate of the rules is within the limit. Fixed-sequence testing needs no correction across
candidates, and the significance level is split equally across strata (Bonferroni correction).
"""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailhouse.llm import corpus
from hailhouse.llm.text import (
    Ragged,
    between,
    iter_blocks,
    is_space,
    factorize_columns,
    as_ragged,
    split_words,
    starts_character,
)
from hailhouse.sources.scratch import materialize, materialize_with_metrics

# Rejects documents that are too short or too repetitive to be worth evaluating.
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Non-negative signals over the ``compute_text_stats`` columns. A rule fails if its signal exceeds the cutoff.
RULES = {
    "symbols": "try_divide(n_symbols, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "long_words": "try_divide(word_chars, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
}

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
_SYMBOLS = b"#*$%&|<>"
# Number of bad documents a cutoff must reject to offset one false rejection, for each candidate set.
_FALSE_REJECTION_COSTS = (1024, 256, 64, 32, 16, 8, 4, 2, 1)
# Cutoffs lie on a logarithmic grid, which has fewer than 3,100 steps for signals below 2^63.
_GRID_DENSITY, _GRID_UNIT = 64, 0.01


class ScreeningResult(NamedTuple):
    """Per-document ``verdicts`` and per-stratum ``cutoffs`` with their holdout statistics."""

    verdicts: DataFrame
    cutoffs: DataFrame


def screen_documents(
    docs: DataFrame,
    labels: DataFrame,
    stratum: Column | str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, str] = RULES,
) -> ScreeningResult:
    """Apply the base rule and calibrated cutoffs to every row. ``labels`` has ``doc_id`` and ``label`` (1 = good).

    With the given ``confidence``, simultaneously across all strata, the cutoffs reject at most
    ``max_false_rejection`` of the good documents that pass the base rule. A stratum with too few labels to
    establish this bound gets no cutoffs. The verdicts contain the ``compute_text_stats`` columns plus
    ``base_failed``, ``broken_rules`` and ``kept``.

    Null and empty texts fail the base rule. Null is treated as its own stratum. Rows with null or duplicate
    ids are evaluated independently. A signal equal to its cutoff passes. Empty input returns no rows.
    """
    stratum = F.col(stratum) if isinstance(stratum, str) else stratum
    stats = compute_text_stats(
        docs, stratum.cast("string").alias("stratum")
    ).withColumn("base_failed", F.expr(BASE_RULE))
    signals = F.array(*(F.expr(signal).cast("double") for signal in rules.values()))
    stats = materialize(stats).withColumn("signals", signals)

    examples = stats.where("NOT base_failed").select("doc_id", "stratum", "signals")
    examples = materialize(
        examples.join(corpus.get_consistent_labels(labels), "doc_id").distinct()
    )
    is_train = corpus.uniform("cutoff proposal", 0) < 1 / 3
    candidates = _propose_cutoffs(examples.where(is_train), len(rules))
    holdout = examples.where(~is_train).where("label = 1")
    cutoffs = materialize(
        _certify_cutoffs(holdout, candidates, max_false_rejection, confidence)
    )

    stratum_cutoffs = cutoffs.selectExpr("stratum AS judged_as", "cutoffs")
    failed_rules = F.filter(
        F.lit(list(rules)),
        lambda _, index: F.col("signals")[index] > F.col("cutoffs")[index],
    )
    verdicts = (
        stats.join(stratum_cutoffs, F.expr("stratum <=> judged_as"), "left")
        .withColumn("broken_rules", failed_rules)
        .withColumn("kept", F.expr("NOT base_failed AND size(broken_rules) = 0"))
    )
    return ScreeningResult(verdicts.drop("signals", "judged_as", "cutoffs"), cutoffs)


def compute_text_stats(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return ``doc_id``, ``extra_cols`` and the following counts over each document's full text.

    - ``n_words``: whitespace-delimited words.
    - ``word_chars``: characters in those words.
    - ``n_symbols``: symbol characters.
    - ``n_capitals``: uppercase letters A to Z.
    - ``n_lines``: non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in trigrams that occur more than once in the text.
    """
    texts = corpus.select_texts(docs, *extra_cols)
    return texts.mapInArrow(
        _compute_batch_stats,
        ", ".join(
            [
                texts.drop("text").schema.toDDL(),
                *(f"{n} bigint" for n in _COUNT_COLUMNS),
            ]
        ),
    )


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the exact (Clopper-Pearson) upper bound on the failure rate at significance level ``alpha``."""
    if failures >= trials:
        return 1.0
    counts = np.arange(failures + 1)
    log_binom = np.concatenate(
        [[0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))]
    )
    low, high = failures / trials, 1.0
    for _ in range(40):
        rate = (low + high) / 2
        cdf = np.exp(
            log_binom + counts * np.log(rate) + (trials - counts) * np.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high


def _propose_cutoffs(examples: DataFrame, rule_count: int) -> list[list[float]]:
    """Return each rule's highest-gain cutoff for every false rejection cost, taking the middle cutoff on ties."""
    signals = examples.selectExpr(
        "label = 1 AS good", "posexplode(signals) AS (rule, signal)"
    ).where("signal >= 0")
    step = F.ceil(
        _GRID_DENSITY * F.log1p(F.least("signal", F.lit(2.0**63)) / _GRID_UNIT)
    )
    histogram = signals.groupBy("rule", "good", step.alias("step")).count().collect()
    counts = np.zeros(
        (rule_count, 2, max((row.step for row in histogram), default=0) + 1)
    )
    for rule, good, step, count in histogram:
        counts[rule, int(good), step] = count
    rejected = counts.sum(axis=2, keepdims=True) - counts.cumsum(axis=2)

    candidates = np.full((len(_FALSE_REJECTION_COSTS), rule_count), np.inf)
    for level, cost in enumerate(_FALSE_REJECTION_COSTS):
        for rule, (bad, good) in enumerate(rejected):
            gain = bad - cost * good
            if gain.max() > 0:
                best = np.flatnonzero(gain == gain.max())
                candidates[level, rule] = _GRID_UNIT * np.expm1(
                    best[len(best) // 2] / _GRID_DENSITY
                )
    return np.minimum.accumulate(candidates).tolist()


def _certify_cutoffs(
    good_docs: DataFrame,
    candidates: list[list[float]],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    def count_rejections(cutoffs: list[float]) -> Column:
        return F.count_if(
            F.array_contains(
                F.zip_with("signals", F.lit(cutoffs), lambda a, b: a > b), True
            )
        )

    stratum_counts = good_docs.groupBy("stratum").agg(
        F.count("*").alias("trials"),
        F.array(*map(count_rejections, candidates)).alias("failures"),
    )
    stratum_counts, metrics = materialize_with_metrics(
        stratum_counts, strata="count(*)"
    )
    alpha = (1 - confidence) / max(metrics["strata"], 1)
    select_cutoffs = F.udf(
        lambda failures, trials: _run_fixed_sequence_test(
            candidates, max_false_rejection, alpha, failures, trials
        ),
        "cutoffs array<double>, rejected bigint, bound double",
    )
    return stratum_counts.withColumn(
        "rung", select_cutoffs("failures", "trials")
    ).selectExpr(
        "stratum",
        "rung.cutoffs",
        "trials AS good_in_holdout",
        "rung.rejected",
        "rung.bound AS false_rejection_bound",
    )


def _run_fixed_sequence_test(
    candidates: list[list[float]],
    max_rate: float,
    alpha: float,
    failures: list[int],
    trials: int,
) -> tuple:
    selected = (None, 0, 0.0)
    for cutoffs, count in zip(candidates, failures):
        bound = binomial_upper_bound(count, trials, alpha)
        if bound > max_rate:
            break
        selected = (cutoffs, count, bound)
    return selected


def _compute_batch_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))
    for block in iter_blocks(batches):
        text = as_ragged(block["text"])
        words = split_words(text).codes
        lines = _lines_with_words(text)
        first_seen = np.unique(
            factorize_columns(lines.owners(), lines.values), return_index=True
        )[1]
        counts = {
            "n_words": words.lengths,
            "word_chars": text.sums(
                starts_character(text.values) & ~is_space(text.values)
            ),
            "n_symbols": text.sums(is_symbol.take(text.values)),
            "n_dup_lines": lines.lengths
            - np.bincount(lines.owners()[first_seen], minlength=len(block)),
            "n_repeat_words": words.sums(_in_repeated_trigram(words)),
            "n_lines": lines.lengths,
            "n_capitals": text.sums(between(text.values, "A", "Z")),
        }
        yield pa.record_batch(
            {name: block[name] for name in block.schema.names if name != "text"}
            | counts
        )


def _lines_with_words(text: Ragged) -> Ragged:
    lines = split_words(text, text.values != ord("\n"))
    distinct = as_ragged(lines.vocabulary)
    return lines.codes.where(
        (distinct.sums(~is_space(distinct.values)) > 0)[lines.codes.values]
    )


def _in_repeated_trigram(words: Ragged) -> np.ndarray:
    row_ids, codes = words.owners(), words.values
    starts = np.flatnonzero(row_ids[:-2] == row_ids[2:])
    trigrams = factorize_columns(
        row_ids[starts], codes[starts], codes[starts + 1], codes[starts + 2]
    )
    repeated = starts[np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(len(codes), bool)
    mask[repeated] = mask[repeated + 1] = mask[repeated + 2] = True
    return mask
