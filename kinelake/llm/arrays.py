"""NumPy helpers for ragged arrays, stored as flat values plus row offsets (``bounds``)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def element_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each row. Empty rows sum to 0."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the consecutive runs in which every column is constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def row_slices(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split rows into contiguous ranges, each exceeding ``size`` elements by at most its last row."""
    return pairwise(run_bounds(bounds[:-1] // size).tolist())


def value_counts_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each row's distinct values in ascending order, their counts, and the new bounds."""
    sorted_values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        sorted_values[start:end].sort()
    runs = run_bounds(sorted_values, element_row_indices(np.diff(bounds)))
    return sorted_values[runs[:-1]], np.diff(runs), np.searchsorted(runs, bounds)


def find_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up hashes in ``sorted_keys`` and return the match indices as (value, key) arrays."""
    mask = np.uint64((64 << len(sorted_keys).bit_length()) - 1 & 0xFFFFFF)
    prefilter = np.zeros(int(mask) + 1, bool)
    prefilter[(sorted_keys & mask).view(np.int64)] = True
    candidates = np.flatnonzero(prefilter[(values & mask).view(np.int64)])
    key_indices = np.searchsorted(sorted_keys, values[candidates]).clip(
        max=len(sorted_keys) - 1
    )
    is_match = sorted_keys[key_indices] == values[candidates]
    return candidates[is_match], key_indices[is_match]


def flatten_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of a string or binary column that contains no nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_list(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the elements and bounds of a list column that contains no nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(), sizes_to_bounds(
        column.value_lengths().to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and row bounds."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    words = sliding_uint64(data)
    hashes = words[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    long_spans = np.flatnonzero(sizes > 8)
    n_tail_words = (sizes[long_spans] - 1) // 8
    spans = np.repeat(long_spans, n_tail_words)
    offsets = 8 * concat_ranges(1, n_tail_words)
    tail = (
        words[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[spans] - offsets, 8)]
    )
    tail += offsets.astype(np.uint64) * GOLDEN_RATIO_64
    hashes[long_spans] += row_sums(
        mix64(tail), sizes_to_bounds(n_tail_words), np.uint64
    )
    return mix64(hashes)


def hash_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit hash of each full sliding window of ``size`` bytes."""
    words = sliding_uint64(data).copy()
    hashes = np.zeros(max(len(data) - size + 1, 0), np.uint64)
    for offset in range(0, size, 8):
        hashes ^= hashes >> 32
        hashes += (
            words[offset : offset + len(hashes)]
            & _LOW_BYTE_MASKS[min(size - offset, 8)]
        )
        hashes *= _MIX_MULTIPLIER_1
    return hashes
