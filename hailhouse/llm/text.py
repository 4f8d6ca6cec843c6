"""Vectorized helpers that split, compare and hash batches of text as flat arrays, avoiding per-word loops."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash


class Ragged(NamedTuple):
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``amounts``, which has one entry per value."""
        totals = np.zeros(
            len(self.offsets) - 1, np.float64 if amounts.dtype.kind == "f" else np.int64
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            amounts, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], lengths_to_offsets(self.sums(mask)))

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build new rows from slices of the values. Slices may overlap."""
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def to_binary(self) -> pa.BinaryArray:
        """Return each row's bytes as an element of an Arrow binary array."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: per-text ``codes`` into ``vocabulary``, with each word's byte offset in ``starts``."""

    codes: Ragged
    vocabulary: pa.BinaryArray
    starts: np.ndarray

    def hashes(self) -> Ragged:
        return Ragged(
            hash_strings(self.vocabulary)[self.codes.values], self.codes.offsets
        )


def as_ragged(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike = np.uint8
) -> Ragged:
    """Return a ragged view of a string or binary column's bytes as ``dtype``. The column must not contain nulls."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return Ragged(np.empty(0, dtype), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    is_large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(
        column.type
    )
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, column.offset + len(column) + 1
    )
    offsets = offsets[column.offset :].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return Ragged(values, (offsets - offsets[0]) // values.itemsize)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks of about ``size`` bytes of ``column`` to bound task memory."""
    for batch in batches:
        for start, end in zip(
            *find_runs(as_ragged(batch[column]).offsets[:-1] // size)
        ):
            yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield one batch iterator per distinct value of ``column``. The input must be sorted by that column."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in zip(*find_runs(batch[column].to_numpy()))
    )
    return (group for _, group in groupby(runs, lambda run: run[column][0].as_py()))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | between(data, "\t", "\r")


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII alphanumeric or part of a non-ASCII character."""
    return between(data | 32, "a", "z") | between(data, "0", "9") | (data >= 128)


def starts_character(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def lower_case(text: Ragged) -> Ragged:
    """Convert ASCII letters to lowercase."""
    return Ragged(
        text.values + between(text.values, "A", "Z") * np.uint8(32), text.offsets
    )


def split_words(text: Ragged, byte_classes: np.ndarray | None = None) -> TokenizedTexts:
    """Tokenize texts into runs of bytes with the same nonzero class. Splits on whitespace by default."""
    byte_classes = ~is_space(text.values) if byte_classes is None else byte_classes
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries[:-1]])
    encoded = (
        Ragged(text.values, boundaries)
        .to_binary()
        .take(word_indices)
        .dictionary_encode()
    )
    starts = boundaries[word_indices]
    return TokenizedTexts(
        Ragged(encoded.indices.to_numpy(), np.searchsorted(starts, text.offsets)),
        encoded.dictionary,
        starts,
    )


def hash_strings(strings: pa.BinaryArray) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def factorize_columns(*columns: np.ndarray) -> np.ndarray:
    """Assign a zero-based code to each distinct combination of column values. Values must be from 0 to 2^31."""
    composite_key = columns[0].astype(np.int64)
    for column in columns[1:]:
        base = int(column.max(initial=0)) + 1
        if (int(composite_key.max(initial=0)) + 1) * base >= 2**63:
            composite_key = factorize_columns(composite_key)
        composite_key = composite_key * base + column
    return (
        pa.array(composite_key).dictionary_encode().indices.to_numpy().astype(np.int64)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable argsort of non-negative integers, using radix sort when the keys are small enough."""
    return np.argsort(
        keys.astype(np.min_scalar_type(int(keys.max(initial=0)))), kind="stable"
    )
