"""Split a corpus into shards that can be searched independently for duplicate byte windows.

A window's *anchor* is its minimizer, the smallest hash among its n-grams, so identical windows have the same
anchor. A window whose anchor occurs only once cannot be a duplicate. Every other anchor is assigned a partition
key, ``home``: one of the location buckets in which it occurs. The anchors of a duplicated span mostly resolve
to the same bucket, so their windows are shuffled as a single passage.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hailhouse.llm.lookup import LookupSpec, look_up
from hailhouse.llm.parcels import partition_count
from hailhouse.llm.text import as_ragged, concat_ranges, find_runs, mix64

_ANCHOR_DDL = "key bigint, place bigint, repeated boolean"
_GROUP_KEY_EXPR = "if(count(*) > 1 OR any(repeated), min(place), 0L)"
_SEGMENTS_PER_BLOCK = 125_000
_WINDOWS_PER_BATCH = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SegmentationConfig(NamedTuple):
    """Sizes in bytes of a window (``width``), an anchor n-gram (``gram``) and a location bucket (``place``)."""

    width: int
    gram: int
    place: int


class _Segments(NamedTuple):
    """Runs of windows sharing an anchor. ``row`` indexes ``block``; window start offsets lie in ``[start, end)``."""

    block: pa.Table
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor_index: np.ndarray


def find_shared_passages(
    chunks: DataFrame, total_bytes: int, cutting: SegmentationConfig
) -> DataFrame:
    """Return passages of ``chunks`` that cover every duplicate window, with identical windows sharing a ``home``.

    Chunks and passages both have ``doc_id``, a ``start`` offset within the document and binary ``text``. No window
    belongs to two passages, and a passage contains at most ``2 * cutting.place`` windows.
    """
    windows_per_segment = 1 + (cutting.width - cutting.gram) / 2
    return look_up(
        chunks.select("doc_id", "start", "text"),
        partition_count(
            chunks.sparkSession, total_bytes / windows_per_segment, _SEGMENTS_PER_BLOCK
        ),
        LookupSpec(
            _ANCHOR_DDL,
            partial(_build_anchor_requests, cutting),
            _GROUP_KEY_EXPR,
            partial(_extract_passages, cutting),
        ),
        "doc_id bigint, start bigint, home bigint, text binary",
    )


def _build_anchor_requests(
    cutting: SegmentationConfig, block: pa.Table
) -> tuple[np.ndarray, _Segments]:
    block = block.combine_chunks()
    data, offsets = as_ragged(block["text"])
    changes, anchors = _anchor_changes(data, cutting)
    start = np.union1d(changes, offsets[offsets < len(data)])
    row = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(
        np.append(start[1:], len(data)), offsets[row + 1] - cutting.width + 1
    )
    row, start, end = row[start < end], start[start < end], end[start < end]

    # Buckets sort by document first, so the anchors of a duplicated span resolve to the same document.
    doc_offset = block["start"].to_numpy()[row] + start - offsets[row]
    first_bucket = (mix64(block["doc_id"].to_numpy()) >> np.uint64(2)).view(
        np.int64
    ) + 1
    bucket = first_bucket[row] + doc_offset // cutting.place
    keys = anchors[np.searchsorted(changes, start, "right") - 1]
    requests, index = _merge_anchors(keys.view(np.int64), bucket)
    return requests, _Segments(block, row, start, end, index)


def _anchor_changes(
    data: np.ndarray, cutting: SegmentationConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor n-gram changes position, and the anchors at those offsets.

    Ties go to the leftmost n-gram, so two identical windows never share the same n-gram occurrence.
    """
    padded = np.pad(data, (0, cutting.width + 8))
    results = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    last_offset = -1
    positions = np.arange(_WINDOWS_PER_BATCH + cutting.width, dtype=np.uint64)
    position_mask = np.uint64(2 ** len(positions).bit_length() - 1)
    for batch_start in range(0, len(data), _WINDOWS_PER_BATCH):
        hashes = _gram_hashes(
            padded[batch_start : batch_start + len(positions) + 7], cutting.gram
        )
        minima = hashes & ~position_mask | positions[: len(hashes)]
        span = cutting.gram
        while span < cutting.width:
            step = min(span - cutting.gram + 1, cutting.width - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        changes, _ = find_runs(
            minima[: min(_WINDOWS_PER_BATCH, len(data) - batch_start)]
        )
        gram_offsets = (minima[changes] & position_mask).view(np.int64)
        is_new = batch_start + gram_offsets != last_offset
        last_offset = batch_start + gram_offsets[-1]
        results.append((batch_start + changes[is_new], hashes[gram_offsets[is_new]]))
    return tuple(map(np.concatenate, zip(*results)))


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    span = min(gram_size, 8)
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1) << np.uint64(
        64 - 8 * span
    )
    while True:
        hashes ^= hashes >> np.uint64(32)
        hashes *= _HASH_MULTIPLIER
        if span == gram_size:
            return hashes
        step = min(span, gram_size - span)
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
        span = span + step


def _merge_anchors(
    anchors: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate anchors, returning each with its lowest bucket and a ``repeated`` flag, plus the inverse index."""
    keys, index, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    min_buckets = np.full(len(keys), 2**63 - 1)
    np.minimum.at(min_buckets, index, buckets)
    return (
        np.rec.fromarrays([keys, min_buckets, counts > 1], names="key,place,repeated"),
        index,
    )


def _extract_passages(
    cutting: SegmentationConfig, segments: _Segments, homes: np.ndarray
) -> pa.Table:
    homes = homes[segments.anchor_index]
    run_starts, run_ends = find_runs(segments.row, homes)
    run_starts, run_ends = (
        run_starts[homes[run_starts] > 0],
        run_ends[homes[run_starts] > 0],
    )
    max_windows = 2 * cutting.place
    window_counts = segments.end[run_ends - 1] - segments.start[run_starts]
    passage_counts = -(-window_counts // max_windows)
    offset_in_run = max_windows * concat_ranges(0, passage_counts)
    run_starts = np.repeat(run_starts, passage_counts)
    row = segments.row[run_starts]
    start = segments.start[run_starts] + offset_in_run
    end = (
        start
        + np.minimum(
            np.repeat(window_counts, passage_counts) - offset_in_run, max_windows
        )
        + cutting.width
        - 1
    )

    block = segments.block
    text = as_ragged(segments.block["text"])
    # Copy to bytes: Arrow never releases a memoryview it has read, which would leak every block in the worker.
    data = text.values.tobytes()
    return pa.table(
        {
            "doc_id": block["doc_id"].take(row),
            "start": block["start"].to_numpy()[row] + start - text.offsets[row],
            "home": homes[run_starts],
            "text": pa.array(
                [data[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary()
            ),
        }
    )
