"""External-memory suffix sorting by induced sorting (SA-IS), for text that does not fit in memory.

A suffix is *S-type* if it sorts before the next shorter suffix and *L-type* otherwise. An S-type suffix that follows
an L-type suffix is a leftmost S-type (LMS) suffix, or *seed*. Once the seeds are sorted, an ascending sweep over the
alphabet induces the order of the L-type suffixes and a descending sweep that of the S-type suffixes. The seeds are
sorted by assigning integer names to the LMS substrings between them and recursively sorting the suffixes of the
resulting reduced text, which is at most half as long.

The algorithm needs no random access to the text. Each suffix is a tuple that carries its LMS substring and, in the
final sweeps, the length of its longest common prefix (LCP) with its neighbour. Tuples are buffered in disk-backed
priority queues and processed in batches.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from hailhouse.llm.spill import SpillQueue, SpillStore
from hailhouse.llm.text import (
    Ragged,
    lengths_to_offsets,
    as_ragged,
    find_runs,
    stable_argsort,
)

_UP, _DOWN = 1, -1
_UNLIMITED = np.iinfo(np.int16).max


def encode_with_terminators(strings: Ragged) -> np.ndarray:
    """Encode byte strings as a chunk of symbols by adding 1 to each byte and terminating each string with 0."""
    return np.insert(strings.values.astype(np.uint16) + 1, strings.offsets[1:], 0)


def sort_suffixes(
    chunks: Iterable[np.ndarray],
    depth: int,
    store: SpillStore,
    batch_rows: int = 2**15,
    shortest: int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort the suffixes of chunks from ``encode_with_terminators`` in descending order and yield them in batches.

    Each batch holds the suffix positions in the concatenated chunks and each suffix's LCP length with the previous
    one, capped at ``depth`` bytes. Matches stop at the end of a string. Suffixes shorter than ``shortest`` bytes may
    be omitted. Memory use is bounded by the store's budget plus one chunk and a few batches.
    """
    if not 0 < depth < _UNLIMITED:
        raise ValueError(f"the depth must be from 1 to {_UNLIMITED - 1}")
    for suffixes in _RecursionLevel(store, np.arange(258), batch_rows).sort(
        chunks, depth, shortest
    ):
        yield _suffix_positions(suffixes), suffixes["common"].to_numpy()


class _RecursionLevel:
    """One level of the SA-IS recursion.

    Queues are keyed by bucket (see ``_lanes``), which covers either one symbol or a range of infrequent symbols.
    A tuple represents the suffix at offset ``left`` in the substring ``stretch``, which starts at position ``origin``.
    """

    def __init__(self, store: SpillStore, bucket_bounds: np.ndarray, batch_rows: int):
        self._store = store
        self._bounds = bucket_bounds
        self._batch_rows = batch_rows
        self.symbol_type = np.min_scalar_type(bucket_bounds[-1])

    def sort(
        self, text: Iterable[np.ndarray], depth: int = 0, shortest: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Yield suffix tuples in descending order, with LCP lengths in ``common`` if ``depth`` is nonzero."""
        chunks = SpillQueue(self._store)
        encoded_chunks = SpillQueue(self._store)
        substrings = SpillQueue(self._store)
        seed_offsets, substring_offsets = [0], [0]
        for symbols in text:
            substring_ids, distinct, last_symbols = _deduplicate_seed_substrings(
                symbols, substring_offsets[-1]
            )
            substrings.push(self._lanes(last_symbols), distinct)
            encoded_chunks.push(0, pa.record_batch({"kind": substring_ids}))
            chunks.push(0, pa.record_batch({"symbol": symbols}))
            seed_offsets.append(seed_offsets[-1] + len(substring_ids))
            substring_offsets.append(substring_offsets[-1] + len(distinct) + 1)
        ranks, num_distinct, pivots = self._number_stretches(
            substrings, np.array(substring_offsets)
        )
        substring_ranks = (
            rank_by_id[seeds["kind"].to_numpy()]
            for rank_by_id, seeds in zip(ranks.by_chunk(), encoded_chunks.drain(0))
        )
        seed_ranks = self._seed_ranks(
            substring_ranks, num_distinct, pivots, np.array(seed_offsets)
        )
        for suffixes, _ in self._induce(
            self._ordered_seeds(chunks, seed_ranks, depth, shortest), depth
        ):
            yield suffixes

    def _seed_ranks(
        self,
        substring_ranks: Iterator[np.ndarray],
        num_distinct: int,
        pivots: np.ndarray,
        chunk_offsets: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Return the global ranks of each chunk's seeds, given the ranks of the LMS substrings they start."""
        if not num_distinct:
            return (
                offset + np.arange(len(chunk_ranks))
                for offset, chunk_ranks in zip(chunk_offsets, substring_ranks)
            )
        bounds = np.unique(
            [
                0,
                1,
                *(num_distinct + 1 - pivots),
                *(num_distinct + 2 - pivots),
                num_distinct + 1,
            ]
        )
        next_level = _RecursionLevel(self._store, bounds, self._batch_rows)
        reduced_text = (
            np.where(r > 0, num_distinct + 1 - r, 0).astype(next_level.symbol_type)
            for r in substring_ranks
        )
        ranks = _ChunkValues(self._store, chunk_offsets)
        remaining = chunk_offsets[-1]
        for suffixes in next_level.sort(reduced_text):
            ranks.set(
                _suffix_positions(suffixes), remaining - 1 - np.arange(len(suffixes))
            )
            remaining -= len(suffixes)
        return ranks.by_chunk()

    def _number_stretches(
        self, substrings: SpillQueue, chunk_offsets: np.ndarray
    ) -> tuple["_ChunkValues", int, np.ndarray]:
        """Sort LMS substrings by inducing from unsorted seeds, and assign 1-based dense ranks in descending order.

        Returns the ranks, the distinct count and the pivots: ranks sampled once per ``batch_rows`` seeds, which
        define the next level's bucket boundaries.
        """
        ranks = _ChunkValues(self._store, chunk_offsets)
        pivots = []
        num_distinct = 0
        last_seed = -1
        previous = pa.array([b""])
        for suffixes, is_s_type in self._induce(substrings, 0):
            seed_rows = np.flatnonzero(is_s_type & (suffixes["left"].to_numpy() == 0))
            if len(seed_rows):
                sorted_substrings = pa.concat_arrays(
                    [previous, suffixes["stretch"].take(seed_rows)]
                )
                batch_ranks = num_distinct + np.cumsum(
                    pc.not_equal(sorted_substrings[1:], sorted_substrings[:-1])
                )
                ranks.set(suffixes["origin"].to_numpy()[seed_rows], batch_ranks)
                last_seeds = last_seed + lengths_to_offsets(
                    suffixes["copies"].to_numpy()[seed_rows]
                )
                pivots.extend(batch_ranks[np.diff(last_seeds // self._batch_rows) > 0])
                previous = sorted_substrings[-1:]
                num_distinct = int(batch_ranks[-1])
                last_seed = last_seeds[-1]
        return ranks, num_distinct, np.array(pivots)

    def _ordered_seeds(
        self, chunks: SpillQueue, ranks: Iterator[np.ndarray], depth: int, shortest: int
    ) -> SpillQueue:
        by_rank, position = SpillQueue(self._store), 0
        for chunk, rank in zip(chunks.drain(0), ranks):
            symbols = chunk["symbol"].to_numpy()
            starts, ends = _find_seed_substrings(symbols)
            if shortest:
                # A seed induces only the suffixes in its own substring, so dropping it does not affect the others.
                is_long_enough = _distance_to_end(symbols, starts) >= shortest
                starts = starts[is_long_enough]
                ends = ends[is_long_enough]
                rank = rank[is_long_enough]
            prefix_columns = _seed_prefixes(symbols, ends, depth) if depth else {}
            tuples = _build_suffix_tuples(
                symbols,
                starts,
                ends,
                position + starts,
                rank=rank,
                symbol=symbols[ends],
                **prefix_columns,
            )
            by_rank.push(rank // self._batch_rows, tuples)
            position += len(symbols)

        seeds, previous = SpillQueue(self._store), None
        for key in by_rank.keys():
            batch = by_rank.pop(key)
            batch = batch.take(
                stable_argsort(batch["rank"].to_numpy() % self._batch_rows)
            )
            tuples = batch.select(["origin", "left", "stretch"])
            if depth:
                tuples = _with_columns(
                    tuples,
                    run=batch["run"],
                    common=_seed_lcp_lengths(batch, previous, depth),
                )
            seeds.push(self._lanes(batch["symbol"].to_numpy()), tuples)
            previous = batch[-1:]
        return seeds

    def _induce(
        self, seeds: SpillQueue, depth: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Induce all suffixes from the seeds and yield batches in descending order, each with its S-type mask."""
        l_type_queue = SpillQueue(self._store)
        for bucket, suffixes, is_induced in self._sweep(seeds, _UP, depth):
            # String terminators (bucket 0) are never induced from another suffix, so pass them through unchanged.
            if bucket == 0 or is_induced.all():
                l_type_queue.push(bucket, suffixes)
            elif is_induced.any():
                l_type_queue.push(bucket, suffixes.filter(is_induced))
        for _, suffixes, is_induced in self._sweep(l_type_queue, _DOWN, depth):
            yield suffixes, is_induced

    def _sweep(
        self, input_queue: SpillQueue, direction: int, depth: int
    ) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
        """Scan the buckets in ``direction``, enqueuing each suffix's predecessor in the text if it is scanned later."""
        induced_queue = SpillQueue(self._store)
        lcp_tracker = _LcpTracker(len(self._bounds), depth) if depth else None
        for bucket in range(len(self._bounds) - 1)[::direction]:
            is_range = self._bounds[bucket + 1] - self._bounds[bucket] > 1
            scan = self._scan_range if is_range else self._scan_symbol
            for suffixes, is_induced in scan(
                induced_queue, input_queue, bucket, direction
            ):
                yield bucket, suffixes, is_induced
                substrings = as_ragged(suffixes["stretch"], self.symbol_type)
                suffix_offsets = suffixes["left"].to_numpy()
                inducing_rows, symbols = _find_inducible(
                    substrings.values,
                    substrings.offsets[:-1],
                    suffix_offsets,
                    is_induced,
                    direction,
                )
                target_buckets = self._lanes(symbols)
                if is_range:
                    inducing_rows = inducing_rows[target_buckets != bucket]
                    target_buckets = target_buckets[target_buckets != bucket]
                lcp_columns = (
                    lcp_tracker.extend(suffixes, inducing_rows, target_buckets, bucket)
                    if lcp_tracker
                    else {}
                )
                if len(inducing_rows):
                    induced_queue.push(
                        target_buckets,
                        _with_columns(suffixes, left=suffix_offsets - 1, **lcp_columns),
                        inducing_rows,
                    )

    def _scan_symbol(
        self,
        induced_queue: SpillQueue,
        input_queue: SpillQueue,
        bucket: int,
        direction: int,
    ) -> Iterator[tuple]:
        """Scan a single-symbol bucket, yielding its induced suffixes in FIFO order and then its input suffixes."""
        last_run_length, carried_lcp = 0, None
        for suffixes in induced_queue.drain(bucket, self._batch_rows):
            last_run_length = (
                suffixes["run"][-1].as_py() if "run" in suffixes.schema.names else 0
            )
            yield suffixes, np.ones(len(suffixes), bool)
        for suffixes in input_queue.drain(
            bucket, self._batch_rows, backwards=direction == _DOWN
        ):
            if "common" in suffixes.schema.names:
                # When reading backwards, each stored LCP belongs to the following suffix.
                lcp = np.roll(suffixes["common"].to_numpy(), int(direction == _DOWN))
                next_lcp = lcp[0]
                if carried_lcp is None:
                    # The LCP of an L-type and an S-type suffix is the shorter of their leading symbol runs.
                    lcp[0] = min(last_run_length, suffixes["run"][0].as_py())
                elif direction == _DOWN:
                    lcp[0] = carried_lcp
                suffixes = _with_columns(suffixes, common=lcp)
                carried_lcp = next_lcp
            yield suffixes, np.zeros(len(suffixes), bool)

    def _scan_range(
        self,
        induced_queue: SpillQueue,
        input_queue: SpillQueue,
        bucket: int,
        direction: int,
    ) -> Iterator[tuple]:
        """Yield the suffixes in a bucket of infrequent symbols as one sorted batch, including those induced within it."""
        induced_batches = list(induced_queue.drain(bucket, np.inf))
        batches = [
            *induced_batches,
            *input_queue.drain(bucket, np.inf, backwards=direction == _DOWN),
        ]
        if not batches:
            return
        tuples = pa.concat_batches(batches)
        (values, offsets), (low, high) = (
            as_ragged(tuples["stretch"], self.symbol_type),
            self._bounds[bucket : bucket + 2],
        )
        rows = np.arange(len(tuples))
        suffix_offsets = tuples["left"].to_numpy()
        is_induced = rows < sum(map(len, induced_batches))
        rounds = [(rows, suffix_offsets, is_induced, rows)]
        count = 0
        while len(rows):
            inducing_rows, symbols = _find_inducible(
                values, offsets[rows], suffix_offsets, is_induced, direction
            )
            inducing_rows = inducing_rows[(low <= symbols) & (symbols < high)]
            sources = count + inducing_rows
            count = count + len(rows)
            rows = rows[inducing_rows]
            suffix_offsets = suffix_offsets[inducing_rows] - 1
            is_induced = np.ones(len(inducing_rows), bool)
            rounds.append((rows, suffix_offsets, is_induced, sources))
        rows, suffix_offsets, is_induced, sources = map(np.concatenate, zip(*rounds))

        symbols = values[offsets[rows] + suffix_offsets].astype(np.int64)
        new_rows = np.arange(len(tuples), len(rows))
        keys = (
            3 * (symbols - low if direction == _UP else high - symbols)
            + 2 * ~is_induced
        )
        keys[new_rows] += 1
        order = _order_by_sources(keys, sources, new_rows)
        yield _with_columns(
            tuples.take(rows[order]), left=suffix_offsets[order]
        ), is_induced[order]

    def _lanes(self, symbols: np.ndarray) -> np.ndarray:
        if self._bounds[-1] == len(self._bounds) - 1:
            return symbols
        return np.searchsorted(self._bounds, symbols, "right") - 1


class _LcpTracker:
    """Track LCP lengths during a sweep.

    The LCP of two suffixes induced consecutively into a bucket is 1 plus the minimum LCP between their sources.
    """

    def __init__(self, num_buckets: int, depth: int):
        self._least_since_push = np.full(num_buckets, -1, np.int16)
        self._depth = depth

    def extend(
        self,
        suffixes: pa.RecordBatch,
        inducing_rows: np.ndarray,
        target_buckets: np.ndarray,
        bucket: int,
    ) -> dict:
        """Return the LCP (``common``) and run length (``run``) columns for suffixes induced into ``target_buckets``."""
        source_lcp = np.append(suffixes["common"].to_numpy(), np.int16(_UNLIMITED))
        previous_min, self._least_since_push = self._least_since_push, np.minimum(
            self._least_since_push, source_lcp.min()
        )
        if not len(inducing_rows):
            return {}
        order = stable_argsort(target_buckets)
        sources = inducing_rows[order]
        target_buckets = target_buckets[order]
        starts, ends = find_runs(target_buckets)
        min_lcp = np.roll(np.minimum.reduceat(source_lcp, sources + 1), 1)
        min_lcp[starts] = np.minimum(
            np.minimum.accumulate(source_lcp)[sources[starts]],
            previous_min[target_buckets[starts]],
        )
        self._least_since_push[target_buckets[starts]] = np.minimum.accumulate(
            source_lcp[::-1]
        )[::-1][sources[ends - 1] + 1]

        lcp = np.zeros(len(suffixes), np.int16)
        run_lengths = np.ones(len(suffixes), np.int16)
        lcp[sources] = np.minimum(min_lcp + 1, self._depth)
        same_bucket_rows = sources[target_buckets == bucket]
        run_lengths[same_bucket_rows] = np.minimum(
            suffixes["run"].to_numpy()[same_bucket_rows] + 1, self._depth
        )
        return {"common": lcp, "run": run_lengths}


class _ChunkValues:
    """A disk-backed integer array, written in any order and read chunk by chunk. Unset entries default to 0."""

    def __init__(self, store: SpillStore, chunk_offsets: np.ndarray):
        self._queue = SpillQueue(store)
        self._firsts = chunk_offsets

    def set(self, indices: np.ndarray, values: np.ndarray) -> None:
        chunks = np.searchsorted(self._firsts, indices, "right") - 1
        self._queue.push(chunks, pa.record_batch({"item": indices, "value": values}))

    def by_chunk(self) -> Iterator[np.ndarray]:
        for chunk, size in enumerate(np.diff(self._firsts)):
            values = np.zeros(size, np.int64)
            for batch in self._queue.drain(chunk, np.inf):
                values[batch["item"].to_numpy() - self._firsts[chunk]] = batch[
                    "value"
                ].to_numpy()
            yield values


def _find_seed_substrings(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and inclusive end of the substring ending at each seed.

    Each substring starts at the previous seed or at the start of its string. Every string terminator is a seed.
    """
    starts, _ = find_runs(symbols)
    is_s_type = np.append(symbols[starts[:-1]] < symbols[starts[1:]], True)
    is_seed = symbols == 0
    is_seed[starts[1:][is_s_type[1:] & ~is_s_type[:-1]]] = True
    seeds = np.flatnonzero(is_seed)
    return np.append(0, seeds[:-1] + (symbols[seeds[:-1]] == 0)), seeds


def _deduplicate_seed_substrings(
    symbols: np.ndarray, id_offset: int
) -> tuple[np.ndarray, pa.RecordBatch, np.ndarray]:
    """Dictionary-encode a chunk's LMS substrings. Equal substrings share a rank, so each is sorted only once.

    Returns the 1-based id of the substring starting at each seed (0 for a terminator); one tuple per distinct
    substring, with its count in ``copies`` and ``id_offset`` plus its id in ``origin``; and the last symbol of each.
    """
    _, seeds = _find_seed_substrings(symbols)
    non_terminators = np.flatnonzero(symbols[seeds])
    encoded = _slice_symbols(
        symbols, seeds[non_terminators], seeds[non_terminators + 1]
    ).dictionary_encode()
    distinct = as_ragged(encoded.dictionary, symbols.dtype)
    substring_ids = np.zeros(len(seeds), np.int32)
    substring_ids[non_terminators] = encoded.indices.to_numpy() + 1
    tuples = {
        "origin": id_offset + 1 + np.arange(len(encoded.dictionary)),
        "left": (distinct.lengths - 1).astype(np.int32),
        "stretch": encoded.dictionary,
        "copies": np.bincount(substring_ids)[1:].astype(np.int32),
    }
    return (
        substring_ids,
        pa.record_batch(tuples),
        distinct.values[distinct.offsets[1:] - 1],
    )


def _find_inducible(
    values: np.ndarray,
    offsets: np.ndarray,
    suffix_offsets: np.ndarray,
    is_induced: np.ndarray,
    direction: int,
) -> tuple:
    """Return the rows whose predecessor suffix has the type this sweep induces, and each predecessor's first symbol."""
    positions = offsets + suffix_offsets
    current = values.take(positions)
    previous = values.take(positions - 1)
    is_ahead = previous > current if direction == _UP else previous < current
    inducing_rows = np.flatnonzero(
        (suffix_offsets > 0) & (is_ahead | (is_induced & (previous == current)))
    )
    return inducing_rows, previous.take(inducing_rows)


def _order_by_sources(
    keys: np.ndarray, sources: np.ndarray, tied: np.ndarray
) -> np.ndarray:
    """Return a stable argsort of ``keys``, except that ``tied`` rows with equal keys follow their sources' order."""
    order = stable_argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.arange(len(keys))
    ranks[tied] = _run_starts(keys[order])[ranks[tied]]
    while len(tied):
        rank_pairs = ranks[tied] * len(keys) + ranks[sources[tied]]
        pair_order = np.argsort(rank_pairs)
        tied = tied[pair_order]
        starts = _run_starts(rank_pairs[pair_order])
        ranks[tied] += starts - _run_starts(ranks[tied])
        sources[tied] = sources[sources[tied]]
        tied = tied[np.bincount(starts)[starts] > 1]
    order[ranks] = np.arange(len(keys))
    return order


def _run_starts(values: np.ndarray) -> np.ndarray:
    starts, ends = find_runs(values)
    return np.repeat(starts, ends - starts)


def _seed_prefixes(symbols: np.ndarray, seeds: np.ndarray, depth: int) -> dict:
    """Return each seed's ``depth``-byte prefix, the prefix length within its string, and its leading run length."""
    windows = sliding_window_view(np.pad(symbols.astype(np.uint8), (0, depth)), depth)[
        seeds
    ]
    prefix_lengths, (starts, ends) = np.minimum(
        _distance_to_end(symbols, seeds), depth
    ), find_runs(symbols)
    run_lengths = np.minimum(
        np.repeat(ends, ends - starts)[seeds] - seeds, prefix_lengths
    )
    prefixes = Ragged(windows.ravel(), depth * np.arange(len(seeds) + 1)).to_binary()
    return {
        "head": prefixes,
        "room": prefix_lengths.astype(np.int16),
        "run": run_lengths.astype(np.int16),
    }


def _distance_to_end(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the distance from each position to the end of its string. ``positions`` must be in ascending order."""
    string_ends = np.flatnonzero(symbols == 0)
    return (
        np.repeat(
            string_ends,
            np.diff(np.searchsorted(positions, string_ends, "right"), prepend=0),
        )
        - positions
    )


def _seed_lcp_lengths(
    seeds: pa.RecordBatch, previous: pa.RecordBatch | None, depth: int
) -> np.ndarray:
    # The first seed is compared with itself. This is safe because the sweep overwrites the first LCP of every bucket.
    previous = seeds[:1] if previous is None else previous
    prefixes = as_ragged(seeds["head"]).values.reshape(-1, depth)
    prefix_lengths = np.append(previous["room"], seeds["room"])
    mismatches = np.ones((len(prefixes), depth + 1), bool)
    mismatches[0, :depth] = prefixes[0] != as_ragged(previous["head"]).values
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return np.minimum(
        mismatches.argmax(axis=1), np.minimum(prefix_lengths[1:], prefix_lengths[:-1])
    ).astype(np.int16)


def _build_suffix_tuples(
    symbols: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    origins: np.ndarray,
    **extra_columns,
) -> pa.RecordBatch:
    substrings = _slice_symbols(symbols, starts, ends)
    return pa.record_batch(
        {
            "origin": origins,
            "left": (ends - starts).astype(np.int32),
            "stretch": substrings,
            **extra_columns,
        }
    )


def _slice_symbols(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    return (
        Ragged(symbols, np.array([0, len(symbols)]))
        .slices(starts, ends - starts + 1)
        .to_binary()
    )


def _suffix_positions(suffixes: pa.RecordBatch) -> np.ndarray:
    return suffixes["origin"].to_numpy() + suffixes["left"].to_numpy()


def _with_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)
