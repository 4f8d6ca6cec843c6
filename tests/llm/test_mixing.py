"""Tests that data mixing meets its targets for sources and for domains inferred from the text."""

import random
from collections import Counter

import pytest

from hailhouse.llm import corpus
from hailhouse.llm.mixing import fit_rates, compute_mixture, resample
from hailhouse.llm.recipes import build_balanced_mixture
from tests.comparing import collect_rows
from tests.llm import samples


def test_expected_and_sampled_token_counts_match_targets(spark):
    rng = random.Random(16)
    lang_source_pairs = zip(
        rng.choices(["en", "de"], [3, 1], k=1500),
        rng.choices(["web", "books", None], [7, 2, 1], k=1500),
    )
    rows = [
        (n, samples.prose(rng, rng.randint(5, 60), lang), lang, source)
        for n, (lang, source) in enumerate(lang_source_pairs)
    ]
    labels_df = samples.make_labels_df(
        spark, [(n, lang) for n, _, lang, _ in rows[:150]], "string"
    )
    docs_df = samples.documents(spark, rows).drop("lang")
    mixture_rows = compute_mixture(
        docs_df,
        labels_df,
        {"en": 1, "de": 1},
        {"web": 2, "books": 1, "absent": 5},
        budget=0.8,
    ).collect()

    input_tokens = Counter()
    expected_tokens = Counter()
    sampled_tokens = Counter()
    for row in mixture_rows:
        assert (
            0 <= row.rate <= 4
            and abs(row.copies - row.rate) < 1
            and sum(row.posteriors) == pytest.approx(1)
        )
        for group in (*rows[row.doc_id][2:], "all"):
            input_tokens[group] += row.n_tokens
            expected_tokens[group] += row.n_tokens * row.rate
            sampled_tokens[group] += row.n_tokens * row.copies
    total = 0.8 * input_tokens["all"]
    known_source_total = 0.8 * (input_tokens["all"] - input_tokens[None])
    targets = {
        "all": total,
        "en": total / 2,
        "de": total / 2,
        "web": known_source_total * 2 / 3,
        "books": known_source_total / 3,
    }
    assert input_tokens["all"] == sum(len(row[1].split()) for row in rows)
    assert {group: expected_tokens[group] for group in targets} == pytest.approx(
        targets, rel=0.02
    )
    assert {group: sampled_tokens[group] for group in targets} == pytest.approx(
        targets, rel=0.1
    )


def test_soft_assignments_get_exact_or_nearest_feasible_rates(spark):
    posteriors_df = spark.range(2).selectExpr(
        "id AS doc_id",
        "'web' AS source",
        "100L AS n_tokens",
        "array(0.9D - 0.8D * id, 0.1D + 0.8D * id) AS posteriors",
    )

    def collect_rates(weights):
        return [
            rate
            for (rate,) in collect_rows(
                fit_rates(posteriors_df, weights, {}, 1.0, 1.8)
                .orderBy("doc_id")
                .select("rate")
            )
        ]

    assert collect_rates([7, 3]) == pytest.approx([1.5, 0.5], abs=0.01)
    assert collect_rates([1, 0]) == pytest.approx([1.8, 0.0], abs=0.01)


def test_meets_per_source_targets_with_many_sources(spark):
    sources = ["large"] * 199 + [f"small-{n}" for n in range(199)] * 2
    docs_df = samples.documents(
        spark,
        [(n, "three equal words", "en", source) for n, source in enumerate(sources)],
    )
    mixture_df = build_balanced_mixture(
        docs_df, samples.make_labels_df(spark, [(0, 1)]), budget=1.0, max_rate=4.0
    )
    scale_factor = len(sources) / (199**0.5 + 199 * 2**0.5)
    expected_rates = {
        source: scale_factor / count**0.5 for source, count in Counter(sources).items()
    }
    assert dict(collect_rows(mixture_df.select("source", "rate"))) == pytest.approx(
        expected_rates, rel=0.01
    )


def test_meets_per_language_targets_with_many_languages(spark):
    # The languages are synthetic, with disjoint five-word vocabularies.
    doc_counts = {f"lang-{n:02d}": 4 if n < 35 else 1 for n in range(70)}
    languages = list(Counter(doc_counts).elements())
    texts = {
        lang: " ".join(f"{lang}-{n % 5}" for n in range(100)) for lang in doc_counts
    }
    docs_df = samples.documents(
        spark, [(n, texts[lang], lang, "web") for n, lang in enumerate(languages)]
    )
    mixture_rows = build_balanced_mixture(
        docs_df, docs_df, budget=1.0, max_rate=4.0
    ).collect()
    assert len(mixture_rows) == len(languages)
    for row in mixture_rows:
        assert row.posteriors == pytest.approx(
            [float(lang == languages[row.doc_id]) for lang in doc_counts], abs=1e-6
        )
        assert row.rate == pytest.approx(
            175 / 105 / doc_counts[languages[row.doc_id]] ** 0.5, rel=0.01
        )


@pytest.mark.parametrize(
    "scarce", [("en", "books"), ("de", "web")], ids=["source", "language"]
)
def test_smallest_non_empty_group_is_fully_sampled_without_budget(spark, scarce):
    lang_source_pairs = [scarce] * 20 + [("en", "web")] * 80
    rows = [
        (n, f"{lang} " * 100, lang, source)
        for n, (lang, source) in enumerate(lang_source_pairs)
    ]
    docs_df = samples.documents(spark, [*rows, (100, "", None, "wordless")])
    rates = dict(
        collect_rows(
            build_balanced_mixture(docs_df, docs_df, budget=None, max_rate=1.0).select(
                "doc_id", "rate"
            )
        )
    )
    assert [rates[n] for n in range(100)] == pytest.approx(
        [1.0] * 20 + [0.5] * 80, abs=0.01
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, odd_texts, no_docs):
    labels_df = samples.make_labels_df(spark, [(4, 1), (6, None), (7, 0), (None, 1)])
    docs_df = corpus.ensure_unique_ids(odd_docs)
    mixture_df = build_balanced_mixture(docs_df, labels_df, budget=1.0, max_rate=3.0)
    rows_by_id = {row.doc_id: row for row in mixture_df.collect()}
    assert len(rows_by_id) == len(odd_texts)
    assert (rows_by_id[1].n_tokens, rows_by_id[1].posteriors) == (0, [0.5, 0.5])
    resampled_df = resample(docs_df, mixture_df)
    assert resampled_df.columns == odd_docs.columns
    assert Counter(collect_rows(resampled_df.select("doc_id"))) == Counter(
        {(doc_id,): row.copies for doc_id, row in rows_by_id.items()}
    )
    assert build_balanced_mixture(
        no_docs, labels_df, budget=1.0, max_rate=3.0
    ).isEmpty()
