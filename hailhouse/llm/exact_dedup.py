"""Exact deduplication using Grace hash partitioning.

Spark's shuffle is the first partitioning pass. If a partition still exceeds the memory budget, its task
recursively partitions it into spill files until every bucket fits in an open-addressing hash table. Digests only
determine placement; two records are duplicates only if their full content is equal.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.llm import corpus
from hailhouse.llm.spill import SpillQueue, SpillStore
from hailhouse.llm.text import (
    iter_blocks,
    is_space,
    as_ragged,
    find_runs,
    starts_character,
)
from hailhouse.sources.scratch import materialize, create_scratch_dir

# A record represents ``copies`` documents with the same content, and ``doc_id`` is their representative. Duplicates
# removed before the shuffle become pointer rows, which have no content and reference the representative in ``winner``.
_RECORD_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "winner": pa.int64(),
        "characters": pa.int64(),
        "copies": pa.int64(),
        "digest": pa.binary(),
        "content": pa.binary(),
    }
)
_RECORD_DDL = "doc_id bigint, winner bigint, characters bigint, copies bigint, digest binary, content binary"
_DIGEST_BYTES = 32
_FAN_OUT = 16


def find_exact_duplicates(docs: DataFrame, memory_bytes: int = 32 * 2**20) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` (the SHA-256
    of the text without whitespace). Each group keeps the text with the most characters, breaking ties by smallest id.
    ``memory_bytes`` limits the content held in one hash table, unless a single text exceeds it.

    Null, empty and blank texts form one group. Null and duplicate ids are handled by ``corpus.ensure_unique_ids``.
    Empty input produces an empty result.
    """
    folder = create_scratch_dir(docs.sparkSession, "spill")
    # Sort so that a retried task produces the same records and pointers as the original attempt.
    texts = corpus.ensure_unique_ids(corpus.select_texts(docs)).sortWithinPartitions(
        "doc_id"
    )
    rows = texts.mapInArrow(partial(_map_side_combine, memory_bytes), _RECORD_DDL)
    # Partition pointers by doc_id to avoid skew: a large group sends only one record per hash table to the same task.
    rows = rows.repartition(
        F.coalesce(F.col("digest"), F.col("doc_id").cast("string").cast("binary"))
    )
    rows = materialize(
        rows.mapInArrow(
            partial(_resolve_duplicates, folder, memory_bytes), _RECORD_DDL
        ).drop("content", "characters")
    )

    resolved = rows.where("digest IS NOT NULL").withColumnsRenamed(
        {"winner": "keep_id", "copies": "group_size"}
    )
    pointers = rows.where("digest IS NULL").select("doc_id", "winner")
    resolved_pointers = pointers.join(
        resolved.withColumnRenamed("doc_id", "winner"), "winner"
    ).drop("winner")
    groups = resolved.unionByName(resolved_pointers)
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
    )


def find_slot_owners(slot_hashes: np.ndarray, content: pa.Array) -> np.ndarray:
    """Insert records into a linear-probing hash table and return the index of each record's slot owner."""
    capacity = 2 << len(content).bit_length()
    table = np.full(capacity, -1)
    owners = np.empty(len(content), np.int64)
    pending = np.arange(len(content))
    slots = (slot_hashes % capacity).astype(np.int64)
    while len(pending):
        is_free = table[slots] < 0
        table[slots[is_free]] = pending[is_free]
        occupants = table[slots]
        is_placed = occupants == pending
        hash_matches = np.flatnonzero(
            ~is_placed & (slot_hashes[occupants] == slot_hashes[pending])
        )
        is_placed[hash_matches] = pc.equal(
            content.take(occupants[hash_matches]), content.take(pending[hash_matches])
        )
        owners[pending[is_placed]] = occupants[is_placed]
        pending = pending[~is_placed]
        slots = (slots[~is_placed] + 1) % capacity
    return owners


def grace_hash_group(
    records: Iterable[pa.RecordBatch], store: SpillStore, depth: int = 0
) -> Iterator[pa.RecordBatch]:
    """Group records by content and yield each one, without content, with its group's ``winner`` and ``copies``."""
    batches = _coalesce_batches(records, store.memory_bytes)
    first = next(batches, None)
    second = next(batches, None)
    if second is None:
        if first is not None:
            yield _build_resolved_records(first, *_pick_representatives(first))
        return
    buckets = SpillQueue(store)
    for batch in chain([first, second], batches):
        buckets.push(
            as_ragged(batch["digest"]).values[depth::_DIGEST_BYTES] % _FAN_OUT, batch
        )
    del first, second, batch
    keys = buckets.keys()
    for key in keys:
        if len(keys) > 1 and depth + 1 < _DIGEST_BYTES:
            yield from grace_hash_group(buckets.drain(key), store, depth + 1)
        else:
            yield from _group_skewed_bucket(buckets.drain(key), store)


def _group_skewed_bucket(
    records: Iterable[pa.RecordBatch], store: SpillStore
) -> Iterator[pa.RecordBatch]:
    """Group a bucket that cannot be partitioned further because it holds many duplicates of a few texts.

    The first pass collects the representatives; the second resolves every record against them.
    """
    replay_queue = SpillQueue(store)
    representatives = pa.RecordBatch.from_pylist([], _RECORD_SCHEMA)
    for batch in records:
        replay_queue.push(0, batch)
        candidates = pa.concat_batches([representatives, batch])
        representatives = _keep_representatives(
            candidates, *_pick_representatives(candidates)
        )
    for batch in replay_queue.drain(0):
        keep_ids, group_sizes = _pick_representatives(
            pa.concat_batches(
                [
                    representatives,
                    _with_columns(batch, copies=np.zeros(len(batch), np.int64)),
                ]
            )
        )
        yield _build_resolved_records(
            batch, keep_ids[len(representatives) :], group_sizes[len(representatives) :]
        )


def _map_side_combine(
    memory_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each memory-bounded batch before the shuffle, replacing duplicates with pointer rows."""
    for batch in _coalesce_batches(
        map(text_records, iter_blocks(batches)), memory_bytes
    ):
        keep_ids, group_sizes = _pick_representatives(batch)
        yield from iter_blocks(
            [_keep_representatives(batch, keep_ids, group_sizes)], "content"
        )
        is_duplicate = keep_ids != batch["doc_id"].to_numpy()
        yield _rows(
            doc_id=batch["doc_id"].filter(is_duplicate), winner=keep_ids[is_duplicate]
        )


def _resolve_duplicates(
    folder: str, memory_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with SpillStore(folder, memory_bytes) as store:
        pointers = SpillQueue(store)

        def iter_content_records() -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches, "content"):
                pointers.push(0, block.filter(block["digest"].is_null()))
                yield block.filter(block["digest"].is_valid()).cast(_RECORD_SCHEMA)

        yield from grace_hash_group(iter_content_records(), store)
        yield from pointers.drain(0)


def text_records(block: pa.RecordBatch) -> pa.RecordBatch:
    """Build one deduplication record for each (``doc_id``, ``text``) row."""
    text = as_ragged(block["text"])
    content = text.where(~is_space(text.values))
    return _rows(
        doc_id=block["doc_id"],
        characters=text.sums(starts_character(text.values)),
        copies=np.ones(len(block), np.int64),
        digest=[
            hashlib.sha256(content.row(index)).digest() for index in range(len(block))
        ],
        content=content.to_binary(),
    )


def _pick_representatives(records: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the representative id and total document count of each record's duplicate group."""
    slot_hashes = as_ragged(records["digest"], np.uint64).values.reshape(
        len(records), -1
    )[:, -1]
    owners = find_slot_owners(slot_hashes, records["content"])
    ids = records["doc_id"].to_numpy()
    order = np.lexsort((ids, -records["characters"].to_numpy(), owners))
    starts, ends = find_runs(owners[order])
    keep_ids = np.empty_like(ids)
    group_sizes = np.empty_like(ids)
    keep_ids[order] = np.repeat(ids[order[starts]], ends - starts)
    group_sizes[order] = np.repeat(
        np.add.reduceat(records["copies"].to_numpy()[order], starts), ends - starts
    )
    return keep_ids, group_sizes


def _coalesce_batches(
    records: Iterable[pa.RecordBatch], memory_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches up to ``memory_bytes``, the budget for one hash table."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, records):
        if buffer and buffered_bytes + batch.nbytes > memory_bytes:
            buffer, buffered_bytes, combined = [], 0, pa.concat_batches(buffer)
            yield combined
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        buffer, combined = [], pa.concat_batches(buffer)
        yield combined


def _keep_representatives(
    records: pa.RecordBatch, keep_ids: np.ndarray, group_sizes: np.ndarray
) -> pa.RecordBatch:
    return _with_columns(records, copies=group_sizes).filter(
        keep_ids == records["doc_id"].to_numpy()
    )


def _build_resolved_records(
    records: pa.RecordBatch, keep_ids: np.ndarray, group_sizes: np.ndarray
) -> pa.RecordBatch:
    return _rows(
        doc_id=records["doc_id"],
        winner=keep_ids,
        copies=group_sizes,
        digest=records["digest"],
    )


def _with_columns(records: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return _rows(**dict(zip(records.schema.names, records.columns)) | columns)


def _rows(**columns) -> pa.RecordBatch:
    num_rows = len(columns["doc_id"])
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _RECORD_SCHEMA
        ],
        _RECORD_SCHEMA,
    )
