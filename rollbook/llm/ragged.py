"""Ragged array utilities. Variable-length rows are stored as flat values plus row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row using a 64-bit accumulator. An empty row sums to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values and the new offsets. Sorts ``values`` in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def row_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Split rows into balanced slices, each of at most ``size`` values excluding its last row."""
    n_rows = len(offsets) - 1
    n_values = int(offsets[-1])
    n_slices = max(1, -(-n_values // size))
    starts = np.searchsorted(offsets, np.arange(n_slices) * n_values // n_slices)
    return (slice(*bounds) for bounds in pairwise(sorted({*starts.tolist(), n_rows})))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array with no nulls."""
    _, offset_buffer, data = texts.buffers()
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offset_buffer, "i8" if is_large else "i4", texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flat_values(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array with no nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each row."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
