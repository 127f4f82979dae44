"""NumPy helpers for hashing and ragged arrays (variable-length segments stored contiguously in one flat array)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The shifts and multipliers of the SplitMix64 finaliser (Steele, Lea and Flood, 2014).
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
ODD_MULTIPLIER = 0x2545F4914F6CDD1D


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    state = values.astype(np.uint64)
    for shift, multiplier in _MIXING_STEPS:
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    state ^= state >> np.uint64(31)
    return state.view(np.int64)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return an order-sensitive hash for each sliding window of ``ngram_size`` hashes."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, ngram_size):
        ngrams *= ODD_MULTIPLIER
        ngrams += hashes[offset : offset + count]
    return mix(ngrams)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[bounds])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def ranks_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of consecutive equal values."""
    bounds = run_bounds(values)
    return np.arange(len(values)) - np.repeat(bounds[:-1], np.diff(bounds))


def unique_per_segment(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate each segment, returning the sorted distinct values, their counts and the new segment offsets."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[bounds] = True
    run_offsets = np.flatnonzero(is_boundary)
    return (
        values[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, bounds),
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert segments to an Arrow list array."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Convert segments of an array's rows to an Arrow binary array (zero-copy for contiguous input)."""
    data = np.ascontiguousarray(data)
    offsets = (bounds * data.itemsize * int(np.prod(data.shape[1:]))).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
