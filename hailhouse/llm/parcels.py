"""Shuffle large numbers of small records as compressed arrays.

One Spark row per word or n-gram would be many times larger than the text itself. Instead, a message is a single
row holding all records sent from one logical partition to another. Spark partitions, shuffles and retries
messages like any other rows.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailhouse.llm.text import lengths_to_offsets, find_runs, mix64, stable_argsort
from hailhouse.sources.scratch import ScratchTable

MESSAGE_DDL = "topic string, part bigint, sender bigint, records bigint, data binary"
_MESSAGE_SCHEMA = pa.schema(
    {
        "topic": pa.string(),
        "part": pa.int64(),
        "sender": pa.int64(),
        "records": pa.int64(),
        "data": pa.binary(),
    }
)


class Topic(NamedTuple):
    """A named record type and its NumPy dtype."""

    name: str
    dtype: np.dtype

    def records(self, *columns: np.ndarray) -> np.ndarray:
        return np.rec.fromarrays(columns, self.dtype).view(np.ndarray)


class Inbox:
    """The messages for one partition. Records are ordered by sender so that task retries are deterministic."""

    def __init__(self, part: int, messages: pa.Table):
        self.part = part
        self._parcels = defaultdict(list)
        for message in sorted(
            messages.to_pylist(), key=lambda message: message["sender"]
        ):
            self._parcels[message["topic"]].append(message)

    def read(self, topic: Topic) -> np.ndarray:
        messages = self._parcels[topic.name]
        codec = pa.Codec("zstd")
        itemsize = topic.dtype.itemsize
        offsets = lengths_to_offsets([message["records"] for message in messages])
        raw = np.empty((offsets[-1], itemsize), np.uint8)
        for message, start, end in zip(messages, offsets, offsets[1:]):
            byte_planes = codec.decompress(message["data"], (end - start) * itemsize)
            raw[start:end] = (
                np.frombuffer(byte_planes, np.uint8).reshape(itemsize, -1).T
            )
        return raw.reshape(-1).view(topic.dtype)

    def answers(self, topic: Topic, request_partitions: np.ndarray) -> np.ndarray:
        """Return the responses to the records sent to ``request_partitions``, in request order."""
        inverse_order = np.empty(len(request_partitions), np.int64)
        inverse_order[stable_argsort(request_partitions)] = np.arange(
            len(request_partitions)
        )
        return self.read(topic).take(inverse_order)

    def reply(
        self, request_topic: Topic, topic: Topic, responses: np.ndarray
    ) -> pa.RecordBatch:
        """Build messages that return one response per ``request_topic`` record to its sender."""
        messages = self._parcels[request_topic.name]
        offsets = lengths_to_offsets([message["records"] for message in messages])
        return _parcels(
            topic,
            self.part,
            [message["sender"] for message in messages],
            offsets[:-1],
            offsets[1:],
            responses,
        )

    def tally(self, *counts: int) -> pa.RecordBatch:
        """Build rows with this partition's counter values, which ``MessageStore`` sums across partitions."""
        rows = [
            ("tally", index, self.part, int(count), b"")
            for index, count in enumerate(counts)
        ]
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_MESSAGE_SCHEMA))
        )


class MessageStore:
    """Messages persisted by topic on shared storage to survive executor loss, with counter totals in ``tallies``."""

    def __init__(self, messages: DataFrame, tallies: int = 0):
        metrics = {
            f"tally_{n}": f"sum(if(topic = 'tally' AND part = {n}, records, 0))"
            for n in range(tallies)
        }
        self._table = ScratchTable(messages, "topic", **metrics)
        self.tallies = [self._table.totals[name] or 0 for name in metrics]

    def parcels(self, *topics: Topic) -> DataFrame:
        return self._table.rows.where(
            F.col("topic").isin([topic.name for topic in topics])
        )

    def discard(self, topic: Topic | None = None) -> None:
        """Delete the stored messages for ``topic``, or for all topics if none is given."""
        self._table.discard(topic and topic.name)


def route_to_senders(messages: DataFrame) -> DataFrame:
    """Route messages back to their senders by swapping ``part`` and ``sender``."""
    return messages.selectExpr(
        "topic", "sender AS part", "part AS sender", "records", "data"
    )


def send(
    topic: Topic, sender: int, records: np.ndarray, partitions: np.ndarray | None = None
) -> pa.RecordBatch:
    """Build messages that route each record to its partition, defaulting to the sender's own for its next stage."""
    if partitions is None:
        return _parcels(
            topic,
            sender,
            [sender] if len(records) else [],
            [0],
            [len(records)],
            records,
        )
    order = stable_argsort(partitions)
    starts, ends = find_runs(partitions[order])
    return _parcels(
        topic,
        sender,
        partitions[order[starts]].tolist(),
        starts,
        ends,
        records.take(order),
    )


def process_messages(
    messages: DataFrame,
    handler: Callable[[Inbox], Iterable[pa.RecordBatch]],
    schema: str = MESSAGE_DDL,
) -> DataFrame:
    """Group messages by destination partition and return the rows that ``handler`` produces for each group."""

    def process_partition(key, table):
        return pa.Table.from_batches(handler(Inbox(key[0].as_py(), table)))

    return messages.groupBy("part").applyInArrow(process_partition, schema)


def partition_count(
    spark: SparkSession, total_size: float, partition_size: float
) -> int:
    """Return the number of partitions needed to stay within ``partition_size`` and keep every core busy."""
    return max(
        math.ceil(total_size / partition_size), spark.sparkContext.defaultParallelism
    )


def hash_partition(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(num_partitions)).view(np.int64)


def _parcels(
    topic: Topic,
    sender: int,
    partitions: list[int],
    starts: Iterable[int],
    ends: Iterable[int],
    records: np.ndarray,
) -> pa.RecordBatch:
    # Transpose into byte planes: small integers compress much better with their bytes grouped by position.
    raw = (
        np.ascontiguousarray(records, topic.dtype)
        .view(np.uint8)
        .reshape(-1, topic.dtype.itemsize)
    )
    codec = pa.Codec("zstd", 1)
    rows = [
        (
            topic.name,
            part,
            sender,
            end - start,
            codec.compress(raw[start:end].T.copy(), asbytes=True),
        )
        for part, start, end in zip(partitions, starts, ends)
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_MESSAGE_SCHEMA)))
