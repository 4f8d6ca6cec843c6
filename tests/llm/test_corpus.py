"""Tests for the shared operator helpers: document IDs, labels, spill queues, message passing and running totals."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hailhouse.llm import corpus
from hailhouse.llm.lookup import LookupSpec, look_up
from hailhouse.llm.parcels import Inbox, Topic, send
from hailhouse.llm.running import with_exclusive_running_total
from hailhouse.llm.spill import SpillQueue, SpillStore
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import samples


def test_ensure_unique_ids_fills_null_ids_and_deduplicates(odd_docs, odd_texts):
    assert [doc_id for doc_id in odd_texts if doc_id < 2**62] == [
        -8,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        9,
        2**40,
    ]
    assert len(odd_texts) == 12
    assert odd_texts[7] != "an earlier version"
    assert corpus.ensure_unique_ids(odd_docs).columns == odd_docs.columns


def test_filtering_preserves_columns_with_conflicting_names(spark, odd_docs):
    docs_df = corpus.ensure_unique_ids(odd_docs)
    filtered_df = corpus.kept(
        docs_df, docs_df.selectExpr("doc_id", "doc_id IN (4, 6) AS kept")
    )
    assert filtered_df.columns == odd_docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "kept", "`odd.name`"),
        [(n, "untouched", "untouched") for n in (4, 6)],
    )


def test_conflicting_and_null_labels_are_dropped(spark):
    labels_df = samples.make_labels_df(
        spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 0), (4, None)]
    )
    assert_same_rows(corpus.get_consistent_labels(labels_df), [(1, 1), (4, 0)])


def test_spill_queue_preserves_order_and_cleans_up_files(tmp_path):
    keys = np.random.default_rng(0).integers(0, 5, 3000)
    with SpillStore(f"file:{tmp_path}/with blank", memory_bytes=2000) as store:
        queue = SpillQueue(store)
        for indices in np.split(np.arange(3000), 30):
            queue.push(keys[indices], pa.record_batch({"number": indices}))
        assert store.spilled_bytes > 10 * store.memory_bytes
        for key in queue.keys():
            drained = np.concatenate(
                [batch["number"] for batch in queue.drain(key, 64, backwards=key == 3)]
            )
            assert (
                drained.tolist()
                == np.flatnonzero(keys == key).tolist()[:: -1 if key == 3 else 1]
            )
    assert not list((tmp_path / "with blank").iterdir())


def test_responses_are_returned_in_request_order():
    request_topic = Topic("question", np.dtype("i8"))
    response_topic = Topic("answer", np.dtype("f8"))
    values = np.random.default_rng(1).integers(-(2**40), 2**40, 500)
    requests = pa.table(send(request_topic, 77, values, values % 4))
    inboxes = [
        Inbox(partition_id, requests.slice(partition_id, 1))
        for partition_id in (2, 0, 3, 1)
    ]
    responses = pa.Table.from_batches(
        inbox.reply(request_topic, response_topic, inbox.read(request_topic) / 2)
        for inbox in inboxes
    )
    assert set(responses["part"].to_pylist()) == {77}
    assert (
        Inbox(77, responses).answers(response_topic, values % 4).tolist()
        == (values / 2).tolist()
    )


@pytest.mark.parametrize("parts", [1, 8, 513])
def test_lookup_returns_key_counts_for_any_partition_count(spark, parts):
    def build_requests(block):
        keys, inverse_indices, counts = np.unique(
            block["key"].to_numpy(), return_inverse=True, return_counts=True
        )
        return np.rec.fromarrays([keys, counts], names="key,count"), (
            block["doc_id"],
            inverse_indices,
        )

    def attach_counts(context, counts):
        return pa.table({"doc_id": context[0], "count": counts[context[1]]})

    df = spark.range(600).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id * id % 101) AS key"
    )
    lookup_spec = LookupSpec(
        "key bigint, count bigint", build_requests, "sum(count)", attach_counts
    )
    result_df = look_up(df, parts, lookup_spec, "doc_id bigint, count bigint")
    assert_same_rows(
        result_df, df.join(df.groupBy("key").count(), "key").select("doc_id", "count")
    )


def test_running_totals_are_contiguous_per_group_with_duplicate_sort_keys(spark):
    df = spark.range(400).selectExpr(
        "id % 300 AS key", "int(id % 10 = 0) AS group", "id % 7 + 1 AS amount"
    )
    expected_totals = [0, 0]
    result_df = with_exclusive_running_total(
        df, "before", F.col("amount"), ["group"], ["key"], 400
    )
    for running_total, group, amount in sorted(
        collect_rows(result_df.select("before", "group", "amount"))
    ):
        assert running_total == expected_totals[group]
        expected_totals[group] += amount
    assert sum(expected_totals) == sum(row_id % 7 + 1 for row_id in range(400))
