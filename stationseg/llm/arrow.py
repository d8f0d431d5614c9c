"""Small helpers for Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once inside a task; longer single texts go alone.
BLOCK_BYTES = 4 << 20


def byte_blocks(batches: Iterator[pa.RecordBatch], most: int | None = None) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into blocks of about ``most`` (by default BLOCK_BYTES) bytes of text.

    The last column is binary (a text cast to binary). Yields each block with its
    texts; a null is an empty text.
    """
    for batch in batches:
        for part in _cut(batch, pc.binary_length(batch.columns[-1]), most or BLOCK_BYTES):
            yield part, [v or b"" for v in part.columns[-1].to_pylist()]


def text_blocks(batches: Iterator[pa.RecordBatch], most: int | None = None) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The same with decoded texts; bytes that are not UTF-8 become U+FFFD."""
    for part, texts in byte_blocks(batches, most):
        yield part, [t.decode("utf-8", "replace") for t in texts]


def list_blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks with about ``most`` elements in the lists of the last column."""
    for batch in batches:
        yield from _cut(batch, pc.list_value_length(batch.columns[-1]), most)


def _cut(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows:
        block = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)) // most
        starts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(starts, starts[1:]):
            yield batch.slice(start, stop - start)


def replace_last(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """The batch with new columns in place of its last one."""
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns.values()], [*batch.schema.names[:-1], *columns])


def int_lists(packed: list[bytes]) -> pa.Array:
    """A list<int32> array from each row's packed little-endian int32 values."""
    offsets = np.zeros(len(packed) + 1, np.int32)
    np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
