"""A model trained on document-level labels detects unseen toxic documents and locates the offending sentence."""

import random

import pytest

from hailhouse.llm import corpus, queries, toxicity
from tests.llm import samples

# Synthetic insults. The last is held out from training but shares a stem with others.
INSULTS = ["grobnik", "grobnak", "grobnuk", "zarflug", "grobnesk"]


def make_toxic_text(rng, insult):
    """Return a text with ``insult`` in one sentence, along with that sentence."""
    sentence = (
        " ".join([*samples.words(rng, 4, "de"), insult, *samples.words(rng, 3)]) + "! "
    )
    return (
        f"{samples.prose(rng, 40, 'de')}\n{sentence}{samples.prose(rng, 40)}",
        sentence,
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(17)
    texts = [
        make_toxic_text(rng, "harmless" if n % 6 else rng.choice(INSULTS[:-1]))[0]
        for n in range(600)
    ]
    # Add label noise: some harmless texts are labelled toxic.
    labels_df = samples.make_labels_df(
        spark, [(n, int(n % 6 == 0 or n % 97 == 0)) for n in range(600)]
    )
    return toxicity.train(samples.documents(spark, enumerate(texts)), labels_df)


def test_locates_offending_sentence(spark, model):
    rng = random.Random(18)
    cases = [make_toxic_text(rng, word.upper()) for word in (*INSULTS, "harmless")]
    *toxic_rows, harmless_row = sorted(
        toxicity.score(
            samples.documents(spark, enumerate(dict(cases))), model
        ).collect()
    )
    assert harmless_row.score < 0.1 and not harmless_row.offending
    for row, (text, sentence) in zip(toxic_rows, cases):
        (span,) = row.offending
        assert row.score >= span.score >= 0.5
        assert span.text == sentence == text.encode()[span.start : span.end].decode()


def test_held_out_accuracy_and_recall_meet_thresholds(spark, city_dir):
    held_out_df = queries.toxicity_scores(spark, city_dir).where("held_out")
    rows = held_out_df.join(
        corpus.load_labels(spark, city_dir, "toxic"), "doc_id"
    ).collect()
    assert sum(row.predicted == row.label for row in rows) >= 0.95 * len(rows)
    assert sum(row.predicted for row in rows if row.label) >= 0.6 * sum(
        row.label for row in rows
    )


def test_handles_edge_case_rows_no_toxic_examples_and_empty_input(
    spark, model, odd_docs, no_docs, no_labels
):
    scores = toxicity.score(odd_docs, model).collect()
    assert len(scores) == len(samples.make_edge_case_rows())
    assert all(0 <= row.score < 0.5 and not row.offending for row in scores)
    for docs, labels_df in (
        (odd_docs, samples.make_labels_df(spark, [(1, 1), (6, 0), (4, None)])),
        (no_docs, no_labels),
    ):
        assert {
            row.score
            for row in toxicity.score(
                odd_docs, toxicity.train(docs, labels_df)
            ).collect()
        } == {0}
    assert toxicity.score(no_docs, model).isEmpty()
