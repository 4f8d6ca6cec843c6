"""Task-local row queues that spill to files when they exceed a memory budget.

Spill files live in a per-task directory on shared scratch storage. They are written once and deleted after
they have been read or when the task ends. No other task reads them, so losing an executor only costs a retry.
"""

import re
import uuid
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from hailhouse.llm.text import find_runs, stable_argsort


@dataclass
class _BackingStorage:
    """A reference-counted buffer or spill file shared by chunks, released when the last chunk is consumed."""

    pieces: int
    size: int = 0
    path: str | None = None


@dataclass
class _QueueChunk:
    """Rows enqueued together under one key, held in memory (``rows``) or at a spill file location (``place``)."""

    count: int
    backing: _BackingStorage
    rows: pa.RecordBatch | None
    place: tuple[pa.Schema, int, int] | None = None


class SpillStore:
    """Context manager for the memory budget and spill files shared by a task's queues."""

    def __init__(self, spill_dir: str, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self.spilled_bytes = 0
        self._address = f"{spill_dir}/{uuid.uuid4().hex}"
        self._files = self._folder = None
        self._resident: dict[int, _QueueChunk] = {}
        self._resident_bytes = 0

    def __enter__(self) -> "SpillStore":
        return self

    def __exit__(self, *_) -> None:
        if self._files:
            self._files.delete_dir(self._folder)

    def put(
        self, batch: pa.RecordBatch, starts: list[int], ends: list[int]
    ) -> list[_QueueChunk]:
        backing = _BackingStorage(len(starts), batch.get_total_buffer_size())
        chunks = [
            _QueueChunk(end - start, backing, batch.slice(start, end - start))
            for start, end in zip(starts, ends)
        ]
        self._resident.update((id(chunk), chunk) for chunk in chunks)
        self._resident_bytes += backing.size
        if self._resident_bytes > self.memory_bytes:
            self._spill()
        return chunks

    def take(self, chunk: _QueueChunk) -> pa.RecordBatch:
        batch, backing = chunk.rows, chunk.backing
        backing.pieces -= 1
        if backing.path is None:
            del self._resident[id(chunk)]
            self._resident_bytes -= 0 if backing.pieces else backing.size
            return batch
        schema, offset, length = chunk.place
        with self._files.open_input_file(backing.path) as file:
            file.seek(offset)
            batch = pa.ipc.read_record_batch(file.read_buffer(length), schema)
        if not backing.pieces:
            self._files.delete_file(backing.path)
        return batch

    def _spill(self) -> None:
        if not self._files:
            self._files, self._folder = _open_folder(self._address)
        backing = _BackingStorage(
            len(self._resident), path=f"{self._folder}/{self.spilled_bytes}.spill"
        )
        with self._files.open_output_stream(backing.path, buffer_size=2**20) as file:
            for chunk in self._resident.values():
                chunk.place = (
                    chunk.rows.schema,
                    file.tell(),
                    file.write(chunk.rows.serialize()),
                )
                chunk.rows, chunk.backing = None, backing
            self.spilled_bytes += file.tell()
        self._resident, self._resident_bytes = {}, 0


class SpillQueue:
    """A priority queue with non-negative integer keys. Rows with the same key keep their insertion order."""

    def __init__(self, store: SpillStore):
        self._store = store
        self._buckets: dict[int, deque[_QueueChunk]] = {}

    def keys(self) -> list[int]:
        """Return the keys of non-empty buckets in ascending order."""
        return sorted(key for key, chunks in self._buckets.items() if chunks)

    def push(
        self,
        keys: np.ndarray | int,
        batch: pa.RecordBatch,
        row_indices: np.ndarray | None = None,
    ) -> None:
        """Enqueue rows under a single key or one key per row.

        With per-row keys, ``row_indices`` optionally selects the rows to enqueue, and ``keys`` must align with it.
        """
        if isinstance(keys, int):
            bucket_keys = [keys]
            starts = [0]
            ends = [batch.num_rows]
        else:
            order = stable_argsort(keys)
            starts, ends = find_runs(keys[order])
            batch = batch.take(order if row_indices is None else row_indices[order])
            bucket_keys = keys[order[starts]].tolist()
            starts = starts.tolist()
            ends = ends.tolist()
        if batch.num_rows:
            for key, chunk in zip(bucket_keys, self._store.put(batch, starts, ends)):
                self._buckets.setdefault(key, deque()).append(chunk)

    def drain(
        self, key: int, batch_rows: float = 1, backwards: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Dequeue a key's rows in batches of about ``batch_rows``, including rows pushed during iteration."""
        chunks = self._buckets.get(key)
        while chunks:
            batches, num_rows = [], 0
            while chunks and num_rows < batch_rows:
                chunk = chunks.pop() if backwards else chunks.popleft()
                batches.append(self._store.take(chunk))
                num_rows += chunk.count
            batch = (
                pa.concat_batches(batches[::-1] if backwards else batches)
                if len(batches) > 1
                else batches[0]
            )
            batches.clear()
            yield batch.take(np.arange(num_rows - 1, -1, -1)) if backwards else batch

    def pop(self, key: int) -> pa.RecordBatch | None:
        """Dequeue all of a key's rows as one batch. Use only for keys known to have few rows."""
        return next(self.drain(key, np.inf), None)


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    """Create the directory at a Hadoop URI and return its filesystem and path.

    Arrow supports the same stores, but expects the ``s3`` scheme instead of ``s3a`` or ``s3n``.
    """
    fs, path = FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
    fs.create_dir(path)
    return fs, path
