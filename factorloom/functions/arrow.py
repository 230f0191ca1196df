"""Conversions between Arrow columns and NumPy arrays, for code that runs inside tasks."""

from __future__ import annotations

import gc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def prepare_worker() -> None:
    """Exclude already loaded modules from garbage collection, once per Python worker.

    Workers run garbage collection after every task, and traversing pandas and PyArrow objects
    each time takes longer than the short tasks of a training loop.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def elements(lists: ArrowColumn) -> pa.Array:
    """Flatten a list column into a single array."""
    flat = pc.list_flatten(lists)
    return flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat


def to_matrix(lists: ArrowColumn, width: int) -> np.ndarray:
    """Convert a list column to a float64 matrix with ``width`` columns."""
    return elements(lists).to_numpy().astype(np.float64, copy=False).reshape(-1, width)


def to_lists(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = pa.array(
        np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, values)


def to_single_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Wrap ``values`` in a single-row list column."""
    return to_lists(values, [len(values)])


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to a list column with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_blobs(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.BinaryArray:
    """Split ``values`` like :func:`to_lists`, but into binary blobs that the JVM copies in bulk."""
    end_offsets = np.cumsum(lengths, dtype=np.int64) * values.itemsize
    offsets = pa.array(np.concatenate([[0], end_offsets]), pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(end_offsets), [None, offsets, data])


def to_single_blob(values: np.ndarray, dtype: type) -> pa.BinaryArray:
    """Serialize ``values`` as ``dtype`` into a single-row binary column."""
    return to_blobs(values.astype(dtype, copy=False), [len(values)])


def from_blobs(blobs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a binary column into one flat array of ``dtype``."""
    combined = blobs.cast(pa.binary()).combine_chunks()
    if not combined.total_values_length:
        return np.empty(0, dtype)
    _, offsets, data = combined.buffers()
    start = int(np.frombuffer(offsets, np.int32, count=combined.offset + 1)[-1])
    return np.frombuffer(data.slice(start, combined.total_values_length), dtype)


def find_indices(values: ArrowColumn, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()
