"""Corpus-wide key lookups for blocks of documents, implemented as a group-by aggregation joined back to each block."""

from collections.abc import Callable
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailhouse.llm import corpus
from hailhouse.sources.scratch import ScratchTable, materialize


class LookupSpec(NamedTuple):
    """Defines the keys each block looks up and how their values are aggregated across the corpus.

    ``ask`` maps a block to its request records (one per distinct ``key``, sorted ascending, with the schema
    ``question``) and any context that ``finish`` needs. ``answer`` is an integer-valued SQL aggregate over all
    records for a key. ``finish`` builds the block's result from the context and the aggregate for each record.
    """

    question: str
    ask: Callable[[pa.Table], tuple[np.ndarray, Any]]
    answer: str
    finish: Callable[[Any, np.ndarray], pa.Table]


def look_up(df: DataFrame, num_blocks: int, spec: LookupSpec, schema: str) -> DataFrame:
    """Hash-partition rows by ``doc_id`` into ``num_blocks`` blocks and return the lookup result for each block."""

    def build_requests(key, block):
        records, _ = spec.ask(block)
        columns = {
            name: np.ascontiguousarray(records[name]) for name in records.dtype.names
        }
        return pa.table({"block": np.full(len(records), key[0].as_py()), **columns})

    def build_result(block, responses):
        records, context = spec.ask(block)
        values = np.zeros(len(records), np.int64)
        values[np.searchsorted(records["key"], responses["key"].to_numpy())] = (
            responses["answer"].to_numpy()
        )
        return spec.finish(context, values)

    blocks = df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks))
    ).groupBy("block")
    requests = ScratchTable(
        blocks.applyInArrow(build_requests, f"block bigint, {spec.question}")
    )
    # Most aggregates are 0, so filter those out. Blocks default missing keys to 0.
    aggregates = ScratchTable(
        requests.rows.groupBy("key")
        .agg(F.expr(f"{spec.answer} answer"))
        .where("answer != 0")
    )
    responses = materialize(
        requests.rows.select("block", "key").join(
            corpus.hint_shuffle_hash(aggregates.rows), "key"
        )
    )
    for table in (requests, aggregates):
        table.discard()
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(build_result, schema)
