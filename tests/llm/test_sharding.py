"""Sharding balances shard sizes, co-locates duplicates and keeps most links within a shard."""

import random
from collections import Counter, defaultdict

from pyspark.sql import Row

from hailhouse.llm.sharding import assign_shards, approve_moves, shared_line_links
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import samples


def validate_and_collect_shards(assignments_df):
    """Assert that slots are contiguous, then return each document's shard and each shard's size in bytes."""
    shard_by_doc = {}
    shard_bytes = Counter()
    slots_by_shard = defaultdict(list)
    for doc_id, size, shard, slot in collect_rows(assignments_df):
        assert doc_id not in shard_by_doc
        shard_by_doc[doc_id] = shard
        shard_bytes[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_by_doc, shard_bytes


def test_colocates_linked_documents_and_splits_oversized_duplicate_group(spark):
    rng = random.Random(3)
    footers = [" ".join(samples.words(rng, 20)) for _ in range(60)]
    texts = {
        n: " ".join(samples.words(rng, rng.randint(5, 60))) + "\n" + footers[n % 60]
        for n in range(600)
    }
    texts |= {600 + n: texts[n % 20] for n in range(60)} | {
        1000 + n: "hot\n" * 60 for n in range(400)
    }
    docs = samples.documents(spark, texts.items())
    shard_by_doc, shard_bytes = validate_and_collect_shards(
        assign_shards(docs, shared_line_links(docs), shards=4)
    )

    assert sum(shard_bytes.values()) == sum(
        len(text.encode()) + 1 for text in texts.values()
    )
    assert sorted(shard_bytes) == [0, 1, 2, 3] and max(
        shard_bytes.values()
    ) < 1.04 * min(shard_bytes.values())
    assert all(shard_by_doc[600 + n] == shard_by_doc[n % 20] for n in range(60))
    # With random assignment, 75% of links would cross shards.
    assert (
        sum(shard_by_doc[n] != shard_by_doc[n % 60] for n in range(60, 600)) < 0.1 * 540
    )


def test_full_shards_can_swap_but_not_overflow():
    MoveRequest = Row("shard", "wanted", "priority", "size")
    requests = [
        MoveRequest(0, 1, 9, 30),
        MoveRequest(0, 1, 2, 30),
        MoveRequest(1, 2, 5, 30),
        MoveRequest(2, 0, 4, 28),
    ]
    min_priorities, shard_bytes = approve_moves(requests, [100, 100, 100], (95, 105))
    assert shard_bytes == [98, 100, 102]
    assert min_priorities == [0, 3, 0, 0, 0, 0, 0, 0, 0]


def test_shared_line_links_only_to_lowest_doc_id(spark):
    line = "a line that is long enough to say something about its text"
    docs = samples.documents(
        spark, [(3, f"short\n{line}"), (1, line), (2, f"{line}\nshort"), (4, None)]
    )
    assert_same_rows(shared_line_links(docs), [(2, 1, len(line)), (3, 1, len(line))])


def test_handles_edge_case_rows_and_empty_input(odd_docs, odd_texts, no_docs):
    assignments_df = assign_shards(odd_docs, shared_line_links(odd_docs))
    shard_by_doc, shard_bytes = validate_and_collect_shards(assignments_df)
    assert sorted(shard_by_doc) == list(odd_texts) and set(shard_bytes) <= set(
        range(16)
    )
    assert sum(shard_bytes.values()) == sum(
        len(text.encode()) + 1 for text in odd_texts.values()
    )
    assert shard_by_doc[4] == shard_by_doc[5] and shard_by_doc[1] == shard_by_doc[2]
    assert assign_shards(no_docs, shared_line_links(no_docs)).isEmpty()
