"""Walking Arrow batches of long texts in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``max_bytes`` of ``column``, at least one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size.astype(np.int64)) // max_bytes
        cuts = np.flatnonzero(np.diff(group)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(lo, hi - lo)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's texts, null as the empty text."""
    return [x or "" for x in batch.column(column).to_pylist()]


def bytes_of(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """All texts of the slice as one UTF-8 byte array, and the n + 1 bounds of its rows."""
    data = pc.fill_null(batch.column(column).cast(pa.binary()), b"")
    bounds = np.zeros(len(data) + 1, np.int64)
    np.cumsum(pc.binary_length(data).to_numpy(zero_copy_only=False), out=bounds[1:])
    return np.frombuffer(b"".join(data.to_pylist()), np.uint8), bounds


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` as an Arrow list column."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` as raw little-endian bytes, one binary value per run."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths * values.itemsize, out=offsets[1:])
    data = np.ascontiguousarray(values)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
