"""Exact substring deduplication using suffix arrays.

The corpus is sharded so that identical byte windows always land in the same shard. In a shard's suffix array,
adjacent suffixes with a long enough common prefix are occurrences of the same window. Only the first is kept.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.llm import corpus
from hailhouse.llm.induced_sort import sort_suffixes, encode_with_terminators
from hailhouse.llm.parcels import partition_count
from hailhouse.llm.passages import SegmentationConfig, find_shared_passages
from hailhouse.llm.spill import SpillQueue, SpillStore
from hailhouse.llm.text import (
    iter_blocks,
    as_ragged,
    concat_ranges,
    find_runs,
    iter_sorted_groups,
)
from hailhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_dir,
)

_CHUNK_BYTES = 2**18


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 2**20,
    memory_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by document id, then start offset. Substrings are matched against the original input
    and never span documents. Returns one row per document with ``doc_id``, ``n_bytes``, the removed ``spans``
    (``start`` and ``end``, merged and sorted) and the remaining ``text``, which is binary because a span can
    split a character. Shards average ``shard_bytes``, and sorting them spills to disk beyond ``memory_bytes``.

    Null and empty texts yield empty text. Null and duplicate ids are handled by ``corpus.ensure_unique_ids``.
    Empty input returns no rows.
    """
    docs = corpus.ensure_unique_ids(corpus.select_texts(docs)).selectExpr(
        "doc_id", "CAST(text AS BINARY) AS text"
    )
    spans = _repeated_spans(docs, min_bytes, shard_bytes, memory_bytes)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, text binary"
    return docs.join(
        corpus.hint_shuffle_hash(materialize(spans_by_doc)), "doc_id", "left"
    ).mapInArrow(_remove_spans, schema)


def _repeated_spans(
    docs: DataFrame, width: int, shard_bytes: int, memory_bytes: int
) -> DataFrame:
    spark = docs.sparkSession
    total_bytes = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    coarse_config = SegmentationConfig(
        width, gram=max(width * 8 // 25, 1), place=10 * width
    )
    passages, total_bytes, duplicate_spans = _deduplicate_passages(
        find_shared_passages(
            docs.withColumn("start", F.expr("0L")), total_bytes, coarse_config
        )
    )

    # Common phrases and heavily edited texts cause skew: one partition key (home) can get unboundedly many passages.
    # Re-segment those with each window as its own anchor, so that a key only gets distinct passages built from
    # the windows of one short region.
    key_sizes = passages.groupBy("home").agg(
        F.sum(F.octet_length("text")).alias("bytes")
    )
    skewed_keys, metrics = materialize_with_metrics(
        key_sizes.where(F.col("bytes") > shard_bytes // 2), bytes="sum(bytes)"
    )
    if metrics["bytes"]:
        fine_config = SegmentationConfig(width, gram=width, place=width)
        resegmented, _, extra_spans = _deduplicate_passages(
            find_shared_passages(
                passages.join(skewed_keys, "home", "semi"),
                metrics["bytes"],
                fine_config,
            )
        )
        passages = passages.join(skewed_keys, "home", "anti").unionByName(resegmented)
        duplicate_spans = duplicate_spans.union(extra_spans)

    shards = passages.withColumn(
        "shard",
        F.pmod(
            F.xxhash64("home"), F.lit(partition_count(spark, total_bytes, shard_bytes))
        ),
    )
    shards = (
        shards.drop("home")
        .repartition("shard")
        .sortWithinPartitions("shard", "doc_id", "start")
    )
    search = partial(
        _search_shards, width, create_scratch_dir(spark, "spill"), memory_bytes
    )
    # Materialize separately so the expensive suffix sort isn't recomputed if an executor is lost later.
    return materialize(
        shards.mapInArrow(search, "doc_id bigint, start bigint, end bigint")
    ).union(duplicate_spans)


def _deduplicate_passages(passages: DataFrame) -> tuple[DataFrame, int, DataFrame]:
    """Return the first occurrence of each distinct passage, their total bytes, and the spans of the duplicates."""
    passages = materialize(passages)
    unique_passages = passages.groupBy("text").agg(
        F.min(F.struct("doc_id", "start", "home")).alias("first")
    )
    unique_passages, metrics = materialize_with_metrics(
        unique_passages.select("first.*", "text"), bytes="sum(octet_length(text))"
    )
    spans = passages.selectExpr("doc_id", "start", "start + octet_length(text) AS end")
    return (
        unique_passages,
        metrics["bytes"] or 0,
        spans.join(unique_passages, ["doc_id", "start"], "anti"),
    )


def _search_shards(
    width: int, folder: str, memory_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with SpillStore(folder, memory_bytes) as store:
        for shard in iter_sorted_groups(batches, "shard"):
            # Arrow's allocator would otherwise retain the peak memory of every earlier shard and step.
            pa.default_memory_pool().release_unused()
            yield from _search_shard(shard, width, store)


def _search_shard(
    passages: Iterable[pa.RecordBatch], width: int, store: SpillStore
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows. ``passages`` must be sorted in corpus order."""
    passage_index = SpillQueue(store)
    duplicates = SpillQueue(store)
    chunk_offsets = [0]

    def encode_chunks() -> Iterator[np.ndarray]:
        for block in iter_blocks(passages, size=_CHUNK_BYTES):
            text = as_ragged(block["text"])
            positions = chunk_offsets[-1] + text.offsets + np.arange(len(block) + 1)
            entries = {
                "doc_id": np.array(block["doc_id"]),
                "start": np.array(block["start"]),
                "at": positions[:-1],
            }
            passage_index.push(0, pa.record_batch(entries))
            chunk_offsets.append(positions[-1])
            yield encode_with_terminators(text)

    for duplicate_positions in _later_occurrences(
        sort_suffixes(encode_chunks(), width, store, shortest=width), width
    ):
        duplicates.push(
            np.searchsorted(chunk_offsets, duplicate_positions, "right") - 1,
            pa.record_batch({"at": duplicate_positions}),
        )
    for chunk_id, entries in enumerate(passage_index.drain(0)):
        for matches in duplicates.drain(chunk_id, np.inf):
            windows = np.sort(matches["at"])
            run_starts, run_ends = find_runs(windows - np.arange(len(windows)))
            source_passages = entries.take(
                np.searchsorted(entries["at"], windows[run_starts], "right") - 1
            )
            start = (
                source_passages["start"].to_numpy()
                + windows[run_starts]
                - source_passages["at"].to_numpy()
            )
            end = start + (run_ends - run_starts) + width - 1
            yield pa.record_batch(
                {"doc_id": source_passages["doc_id"], "start": start, "end": end}
            )


def _later_occurrences(
    suffixes: Iterable[tuple[np.ndarray, np.ndarray]], width: int
) -> Iterator[np.ndarray]:
    """Yield all but the minimum position of each run of suffixes sharing ``width`` bytes. Runs may span batches."""
    carried_min = 0
    for positions, lcp in suffixes:
        positions = np.append(carried_min, positions)
        run_starts = np.flatnonzero(np.append(True, lcp < width))
        run_mins = np.minimum.reduceat(positions, run_starts)
        carried_min = run_mins[-1]
        if len(run_starts) < len(positions):
            yield positions[
                positions
                != np.repeat(run_mins, np.diff(run_starts, append=len(positions)))
            ]


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        text, spans = as_ragged(block["text"]), block["spans"].flatten()
        doc_indices = np.repeat(
            np.arange(len(block)), block["spans"].value_lengths().fill_null(0)
        )
        start, end = (
            spans.field(name).to_numpy() + text.offsets[doc_indices]
            for name in ("start", "end")
        )
        order = np.argsort(start)
        start = start[order]
        max_end = np.maximum.accumulate(end[order])
        run_starts, run_ends = find_runs(
            doc_indices, np.cumsum(start > np.roll(max_end, 1))
        )
        doc_indices, start, end = (
            doc_indices[run_starts],
            start[run_starts],
            max_end[run_ends - 1],
        )

        keep_mask = np.ones(len(text.values), bool)
        keep_mask[concat_ranges(start, end - start)] = False
        merged = pa.record_batch(
            {
                "start": start - text.offsets[doc_indices],
                "end": end - text.offsets[doc_indices],
            }
        )
        span_offsets = np.searchsorted(doc_indices, np.arange(len(block) + 1))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": text.lengths,
                "spans": pa.ListArray.from_arrays(
                    span_offsets, merged.to_struct_array()
                ),
                "text": text.where(keep_mask).to_binary(),
            }
        )
