"""Tests for exact deduplication against a brute-force reference, including disk spills and hash collisions."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from hailhouse.crosscheck import get_duckdb_sql
from hailhouse.llm import exact_dedup, queries
from hailhouse.llm.exact_dedup import (
    find_exact_duplicates,
    grace_hash_group,
    find_slot_owners,
)
from hailhouse.llm.spill import SpillStore
from tests.comparing import assert_same_rows
from tests.llm import brute_force, samples


def test_query_matches_reference_sql(spark, small_city_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{small_city_dir}/documents.parquet'"
    )
    expected = connection.execute(get_duckdb_sql(queries.exact_copies)).fetchall()
    assert_same_rows(queries.exact_copies(spark, small_city_dir), expected)


def test_duplicate_groups_match_brute_force_with_small_memory_budget(spark):
    rng = random.Random(1)
    originals = [samples.prose(rng, 30) for _ in range(150)]
    sampled_texts = rng.choices(originals, [75] + [1] * 149, k=600)
    texts = {
        doc_id: text.replace(" ", rng.choice([" ", "", "\t\n"]))
        for doc_id, text in enumerate(sampled_texts)
    }
    result_df = find_exact_duplicates(
        samples.documents(spark, texts.items()), memory_bytes=1500
    )
    assert_same_rows(
        result_df.select("doc_id", "keep_id", "group_size"), brute_force.copies(texts)
    )


def test_hash_table_resolves_collisions_by_content():
    content = pa.array([b"a", b"b", b"a", b"", b"b", b"ab"])
    owners = find_slot_owners(np.full(6, 2**64 - 1, np.uint64), content)
    assert content.take(owners) == content
    assert len(set(owners)) == 4


@pytest.mark.parametrize("digest_bytes", [0, 1, 32])
def test_buckets_are_split_to_fit_memory_despite_digest_collisions(
    tmp_path, digest_bytes
):
    texts = {
        doc_id: f"text {0 if doc_id % 3 == 0 else doc_id % 200}"
        for doc_id in range(600)
    }
    records = exact_dedup.text_records(
        pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    )
    truncated_digests = [
        digest[:digest_bytes].ljust(32) for digest in records["digest"].to_pylist()
    ]
    records = records.set_column(
        records.schema.get_field_index("digest"), "digest", pa.array(truncated_digests)
    )
    with SpillStore(f"file:{tmp_path}", memory_bytes=1000) as store:
        groups = pa.Table.from_batches(
            grace_hash_group(
                (records[start : start + 10] for start in range(0, 600, 10)), store
            )
        )
        assert store.spilled_bytes > records.nbytes
    actual = zip(*groups.select(["doc_id", "winner", "copies"]).to_pydict().values())
    assert_same_rows(actual, brute_force.copies(texts))


def test_handles_edge_cases_and_empty_input(odd_docs, odd_texts, no_docs):
    assert_same_rows(
        find_exact_duplicates(odd_docs).select("doc_id", "keep_id", "group_size"),
        brute_force.copies(odd_texts),
    )
    assert find_exact_duplicates(no_docs).isEmpty()
