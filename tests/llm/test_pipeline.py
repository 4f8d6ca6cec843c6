"""Each corpus pipeline stage applies its filtering, including on edge-case rows and after task failures."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from hailhouse.sources.scratch import materialize
from tests.comparing import collect_rows
from tests.llm import samples


@pytest.fixture
def corpus_folder(spark, tmp_path):
    """Return a function that writes documents and quality labels to a temporary directory."""

    def write_corpus(docs, labels):
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        samples.make_labels_df(spark, labels).toDF("doc_id", "quality").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write_corpus


def collect_ids_by_stage(spark, docs, data_dir, transform_input=lambda df: df):
    ids_by_stage, expected_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, transform_input(docs), data_dir))
        ids_by_stage.append(
            {doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))}
        )
    return ids_by_stage


def test_each_stage_drops_expected_documents_despite_task_failures(
    spark, corpus_folder
):
    rng = random.Random(19)
    lang_source_pairs = [
        (rng.choice(["en", "en", "de"]), "web" if n % 5 else "books")
        for n in range(200)
    ]
    rows = [
        (n, samples.prose(rng, 150, lang), lang, source)
        for n, (lang, source) in enumerate(lang_source_pairs)
    ]
    rows += [(200 + n, samples.junk(rng, 150)) for n in range(30)]
    rows += [(300 + n, *rows[n][1:]) for n in range(10)]
    rows += [
        (400 + n, samples.apply_random_edits(rng, rows[n][1], 1)) for n in range(10)
    ]
    docs = samples.documents(spark, rows)
    data_dir = corpus_folder(docs, [(n, int(n < 200)) for n in range(0, 230, 2)])

    @F.udf("boolean")
    def inject_task_failure(doc_id):
        if doc_id == 77 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this task's executor is lost")
        return True

    ids_by_stage = collect_ids_by_stage(
        spark, docs, data_dir, lambda df: df.where(inject_task_failure("doc_id"))
    )
    selected, exact_deduped, near_deduped, mixed, packed = ids_by_stage
    assert selected == {*range(200), *range(300, 310), *range(400, 410)}
    assert exact_deduped == {*range(200), *range(400, 410)}
    assert near_deduped == set(range(200))
    assert (
        mixed < near_deduped
        and 80 <= len(mixed) <= 120
        and sum(n % 5 == 0 for n in mixed) > 0.27 * len(mixed)
    )
    assert packed == mixed


def test_mixing_keeps_all_documents_when_sources_match_targets(spark, corpus_folder):
    docs = samples.documents(
        spark,
        [
            (n, "three equal words", "en", "web" if n % 2 else "books")
            for n in range(100)
        ],
    )
    mixed_df = corpus_pipeline.mix_sources(spark, docs, corpus_folder(docs, [(0, 1)]))
    assert sorted(collect_rows(mixed_df.select("doc_id"))) == list(zip(range(100)))


def test_stages_handle_edge_case_rows_and_preserve_schema(
    spark, odd_docs, odd_texts, corpus_folder
):
    data_dir = corpus_folder(odd_docs, [(4, 1), (6, 1), (7, None), (None, 0)])
    selected, exact_deduped, near_deduped, mixed, packed = collect_ids_by_stage(
        spark, odd_docs, data_dir
    )
    assert len(selected) == len(odd_texts)
    assert {doc_id for doc_id in exact_deduped if doc_id < 2**62} == {
        -8,
        3,
        4,
        6,
        7,
        9,
        2**40,
    }
    assert packed == mixed <= near_deduped == exact_deduped


def test_empty_corpus_produces_no_sequences(spark, no_docs, corpus_folder):
    packed_df = corpus_pipeline.run(spark, corpus_folder(no_docs, []))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    ]
    assert packed_df.isEmpty()
