"""Order MinHash text sketches and exact verification of the resulting candidate pairs."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hailhouse.llm.alignment import edit_distance
from hailhouse.llm.text import (
    Ragged,
    lower_case,
    lengths_to_offsets,
    as_ragged,
    concat_ranges,
    find_runs,
    mix64,
    split_words,
)

_POSITION_MASK = np.uint64(2**32 - 1)
# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-9


class SimilarityConfig(NamedTuple):
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    Two texts are near-duplicates if both their word-level edit similarity and the Jaccard similarity of their
    ``shingle_words``-word shingles are at least ``threshold``. They are compared if any of their ``sketches``
    sketches, each of ``minima`` shingles, match. With the defaults, the false negative rate is about 1 in 5,000
    for a pair exactly at the threshold whose shingles are in the same order.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    minima: int = 3
    sketches: int = 12


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Hash the whitespace-separated, ASCII-lowercased words of each text."""
    return split_words(lower_case(as_ragged(texts))).hashes()


def shingles(words: Ragged, width: int) -> tuple[Ragged, np.ndarray]:
    """Return each ``width``-word shingle's hash and occurrence index in its text. Shorter texts yield one shingle."""
    starts = words.offsets[:-1] + width * np.arange(len(words.lengths))
    padded = np.zeros(len(words.values) + width * (len(starts) + 1), np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.values
    hashes = np.zeros(len(padded) - width, np.uint64)
    for position, multiplier in enumerate(_odd_multipliers(width)):
        hashes += padded[position : position + len(hashes)] * multiplier
    counts = np.maximum(words.lengths - width + 1, 1)
    shingle_hashes = Ragged(
        hashes[concat_ranges(starts, counts)], lengths_to_offsets(counts)
    )

    salted_hashes = shingle_hashes.values + np.repeat(
        mix64(np.arange(len(counts))), counts
    )
    codes = pa.array(salted_hashes).dictionary_encode().indices.to_numpy()
    repeated = np.flatnonzero(np.bincount(codes)[codes] > 1)
    repeated = repeated[np.argsort(codes[repeated], kind="stable")]
    run_starts, run_ends = find_runs(codes[repeated])
    occurrences = np.zeros(len(codes), np.uint64)
    occurrences[repeated] = concat_ranges(0, run_ends - run_starts)
    return shingle_hashes, occurrences


def sketch(
    shingle_hashes: Ragged, occurrences: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return one key per text and hash function, combining the smallest occurrence-labelled shingles in text order."""
    labelled = mix64(shingle_hashes.values + occurrences)
    positions = np.arange(len(labelled), dtype=np.uint64)
    keys = np.empty((len(shingle_hashes.lengths), config.sketches), np.uint64)
    for sketch_index, multiplier in enumerate(_odd_multipliers(config.sketches)):
        # Pack the position into the low bits so that the minimum also gives the argmin.
        ranks = labelled * multiplier & ~_POSITION_MASK | positions
        min_positions = []
        for _ in range(config.minima):
            min_positions.append(
                np.minimum.reduceat(ranks, shingle_hashes.offsets[:-1]) & _POSITION_MASK
            )
            ranks[min_positions[-1]] |= ~_POSITION_MASK
        key = np.full(len(keys), multiplier)
        for position in np.sort(min_positions, axis=0):
            key = mix64(key + labelled[position])
        keys[:, sketch_index] = key
    return keys.view(np.int64)


def shingle_sets(words: Ragged, width: int) -> Ragged:
    shingle_hashes, occurrences = shingles(words, width)
    return shingle_hashes.where(occurrences == 0)


def spanning_links(
    words: Ragged, cluster_ids: np.ndarray, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges between existing ``cluster_ids`` that give the same components as an all-pairs comparison.

    Each cluster is expanded breadth-first from its first member, and assigned texts are not tested again. A large
    set of near-duplicates therefore needs only about one alignment per text.
    """
    sets = shingle_sets(words, config.shingle_words)
    codes = pa.array(sets.values).dictionary_encode().indices.to_numpy()
    shared = Ragged(codes, sets.offsets).where(np.bincount(codes)[codes] > 1)
    sizes = sets.lengths
    shared_sizes = shared.lengths
    shingle_mask = np.zeros(len(codes), bool)
    unassigned = shared_sizes >= config.threshold * sizes - TOLERANCE

    def find_jaccard_matches(text_index: int) -> np.ndarray:
        min_overlaps = (
            config.threshold / (1 + config.threshold) * (sizes[text_index] + sizes)
            - TOLERANCE
        )
        candidates = np.flatnonzero(
            unassigned
            & (np.minimum(shared_sizes[text_index], shared_sizes) >= min_overlaps)
        )
        if not len(candidates):
            return candidates
        candidate_shingles = shared.slices(
            shared.offsets[candidates], shared_sizes[candidates]
        )
        shingle_mask[shared.row(text_index)] = True
        overlaps = candidate_shingles.sums(shingle_mask[candidate_shingles.values])
        shingle_mask[shared.row(text_index)] = False
        return candidates[overlaps >= min_overlaps[candidates]]

    def is_within_edit_distance(first: np.ndarray, second: np.ndarray) -> bool:
        max_distance = int(
            (1 - config.threshold) * max(len(first), len(second)) + TOLERANCE
        )
        return edit_distance(first, second, max_distance) is not None

    def assign_cluster_members(text_index: int) -> list[int]:
        members = np.flatnonzero(unassigned & (cluster_ids == cluster_ids[text_index]))
        unassigned[members] = False
        return members.tolist()

    for root in np.argsort(cluster_ids, kind="stable"):
        members = assign_cluster_members(root)
        for member in members:
            for candidate in find_jaccard_matches(member) if unassigned.any() else ():
                if unassigned[candidate] and is_within_edit_distance(
                    words.row(member), words.row(candidate)
                ):
                    members += assign_cluster_members(candidate)
                    yield int(cluster_ids[root]), int(cluster_ids[candidate])


def _odd_multipliers(count: int) -> np.ndarray:
    return mix64(np.arange(count)) | np.uint64(1)
