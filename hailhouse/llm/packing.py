"""Bin packing of document pieces into as few training sequences as possible.

Only the length histogram is collected to the driver. The resulting plan assigns a slot to the n-th piece of
each length, so the corpus is packed globally, regardless of how it is partitioned.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.llm.configurations import Configuration, plan_sequences
from hailhouse.llm.running import with_exclusive_running_total
from hailhouse.sources.frames import create_local_df
from hailhouse.sources.scratch import materialize

_SLOT_SCHEMA = dict.fromkeys(
    (
        "length",
        "first_rank",
        "end_rank",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ),
    "bigint",
)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, with no gaps between pieces.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``, as returned by
    ``tokens.tokenize_into_pieces``. Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns
    are replaced. Every row gets its own slot, including duplicates and rows with null ids. Pieces of equal length
    are ordered by id. Empty input returns no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    length_counts = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        length_counts[length] = count
    slots = create_local_df(
        pieces.sparkSession,
        _generate_slots(plan_sequences(length_counts)),
        _SLOT_SCHEMA,
    )

    rows = pieces.select("doc_id", "piece", "length", F.struct("*").alias("given"))
    ranked = with_exclusive_running_total(
        rows,
        "rank",
        F.lit(1),
        ["length"],
        ["doc_id", "piece"],
        int(length_counts.sum()),
    )
    # Safe to broadcast: the slot count is bounded by the capacity and solver steps, regardless of the piece count.
    assigned = ranked.join(F.broadcast(slots), "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "given.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the pieces' token ``ids`` per ``sequence_id``, keeping ``doc_ids`` and ``offsets`` for masking."""
    grouped = packed.groupBy("sequence_id").agg(
        F.expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    concat_ids_expr = (
        "aggregate(parts.ids, X'', (head, tail) -> concat(head, tail)) AS ids"
    )
    return grouped.selectExpr(
        "sequence_id",
        concat_ids_expr,
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _generate_slots(plan: dict[Configuration, int]) -> Iterator[tuple[int, ...]]:
    next_rank, sequence_id = Counter(), 0
    for configuration, count in plan.items():
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * count, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * count
            offset += per_sequence * length
        sequence_id += count
