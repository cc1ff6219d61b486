"""NumPy helpers for ragged arrays: many short sequences stored as flat values plus offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert the sequences to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert the sequences to an Arrow binary array of their raw bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_binary_array(
    column: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a non-null binary column to values and offsets; the inverse of ``to_binary_array``."""
    column = column.cast(pa.large_binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
