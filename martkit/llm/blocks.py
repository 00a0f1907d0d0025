"""Corpora as blocks of texts whose entries are counted across all blocks.

A block is one row that stands for several megabytes of text.  It lists what
occurs in it (words, phrases, token pairs) once each and refers to that list by
position, so what Spark shuffles is one row for each block and entry, however
often the entry occurs there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

BLOCK_BYTES = 16 << 20
_TASK_BLOCKS = 1 << 13
ENTRY_BITS = 30


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers below 2 ** 32 as compressed bytes, low bytes first."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(blob: bytes) -> np.ndarray:
    n = int.from_bytes(blob[:8], "little")
    planes = pa.decompress(blob[8:], 4 * n, codec="zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, n).T).view("<u4").ravel().astype(np.int64)


def numbered(items: Iterator) -> Iterator[tuple[int, object]]:
    """Items of this task with numbers that no other task gives."""
    first = TaskContext.get().partitionId() * _TASK_BLOCKS
    for n, item in enumerate(items):
        if n == _TASK_BLOCKS:
            raise ValueError(f"a partition holds more than {_TASK_BLOCKS} blocks of text; read smaller ones")
        yield first + n, item


def text_blocks(batches: Iterator[pa.RecordBatch], most_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in blocks of about ``most_bytes``; a longer text is a block of its own."""
    held: list[pa.RecordBatch] = []
    size = 0

    def joined() -> pa.RecordBatch:
        return pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("text").cast(pa.large_string())
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", text)
        ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        first = 0
        while first < len(text):
            last = int(np.searchsorted(ends, ends[first] + most_bytes - size, "right")) - 1
            last = min(max(last, first + (not held)), len(text))
            if last > first:
                held.append(batch.slice(first, last - first))
                size += int(ends[last] - ends[first])
            if last < len(text):
                yield joined()
                held, size = [], 0
            first = last
    if held:
        yield joined()
