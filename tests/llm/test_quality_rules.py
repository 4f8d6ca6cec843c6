"""Check quality counts against a brute-force reference and the false rejection bound of calibrated cutoffs."""

import math
import random

import pytest

from hailhouse.llm.quality_rules import binomial_upper_bound, screen_documents
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force, samples

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@pytest.mark.parametrize(
    ("failures", "trials"), [(0, 1), (0, 300), (3, 40), (39, 40), (25, 1000)]
)
def test_binomial_cdf_at_upper_bound_equals_significance_level(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.02)
    cdf = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert cdf == pytest.approx(0.02, rel=1e-6)


def test_cutoffs_reject_junk_only_in_strata_with_enough_labels(spark):
    rng = random.Random(2)
    strata = ["en"] * 700 + [None] * 700 + ["de"] * 100
    rows = [
        (n, (samples.prose if n % 5 else samples.junk)(rng, 80), lang)
        for n, lang in enumerate(strata)
    ]
    labels_df = samples.make_labels_df(
        spark, [(n, int(n % 5 > 0)) for n in range(0, len(rows), 2)]
    )
    verdicts_df, cutoffs_df = screen_documents(
        samples.documents(spark, rows), labels_df
    )

    calibration_by_stratum = {row.stratum: row for row in cutoffs_df.collect()}
    assert calibration_by_stratum["de"].cutoffs is None
    for row in (calibration_by_stratum["en"], calibration_by_stratum[None]):
        assert row.false_rejection_bound <= 0.05
        assert row.false_rejection_bound == pytest.approx(
            binomial_upper_bound(row.rejected, row[2], 0.05 / 3)
        )
    held_out_df = verdicts_df.where("doc_id % 2 = 1 AND NOT base_failed")
    held_out_df = held_out_df.selectExpr(
        "stratum", "doc_id % 5 > 0 AS good", "int(kept) AS kept"
    )
    pass_rates = {
        (stratum, is_good): rate
        for stratum, is_good, rate in collect_rows(
            held_out_df.groupBy("stratum", "good").avg("kept")
        )
    }
    assert min(pass_rates["en", True], pass_rates[None, True]) >= 0.95
    assert max(pass_rates["en", False], pass_rates[None, False]) == 0
    assert pass_rates["de", False] == 1


def test_quality_counts_at_boundary_values(spark, no_labels):
    words = [f"w{n}" for n in range(50)]
    texts = {
        1: "a a a a",
        2: "x y z\n \nx y z\n \nx y z \n<é>",
        3: " ".join(words),
        4: " ".join(words[:49]),
        5: " ".join(words[:45] + words[:15]),
        6: " ".join(words[:44] + words[:15]),
    }
    actual_df = screen_documents(
        samples.documents(spark, texts.items()), no_labels
    ).verdicts.select("doc_id", *COUNT_COLUMNS, "kept")
    assert_same_rows(
        actual_df,
        [(n, *brute_force.counts(text), n in (3, 5)) for n, text in texts.items()],
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    labels_df = samples.make_labels_df(spark, [(4, 1), (5, None), (6, 0), (None, 1)])
    verdicts_df = screen_documents(odd_docs, labels_df).verdicts.selectExpr(
        "doc_id", *COUNT_COLUMNS, "kept != base_failed"
    )
    assert_same_rows(
        verdicts_df,
        [
            (row[0], *brute_force.counts(row[1] or ""), True)
            for row in samples.make_edge_case_rows()
        ],
    )
    assert screen_documents(no_docs, labels_df).verdicts.isEmpty()
