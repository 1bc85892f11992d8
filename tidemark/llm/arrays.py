"""NumPy helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit values."""
    hashes = left * GOLDEN_GAMMA + right + GOLDEN_GAMMA
    for multiplier in MULTIPLIERS:
        hashes ^= hashes >> np.uint64(30)
        hashes *= multiplier
    return hashes ^ (hashes >> np.uint64(31))


def composite_keys(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine small group ids with hashes or integers into keys. Cheaper than ``hash_pairs``."""
    keys = group_ids.view(np.uint64) * GOLDEN_GAMMA
    keys += values
    return keys


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is within ``limit``."""
    bounds = run_bounds(offsets(sizes)[:-1] // limit)
    return (slice(start, stop) for start, stop in pairwise(bounds.tolist()))


def covered(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any range ``[start, stop)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def stretches(mask: np.ndarray) -> np.ndarray:
    """Return one ``(start, stop)`` row for each run of consecutive true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative keys in ascending order.

    ``np.sort`` is several times faster than ``np.argsort``, so the indices are packed into the low
    bits of the keys when they fit.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits >= 64:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1


def ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and zero-based dense ranks of non-negative keys."""
    order = stable_argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    is_run_start = changes(sorted_keys := keys[order])
    ranks[order] = np.cumsum(is_run_start) - 1
    return sorted_keys.compress(is_run_start), ranks


def find_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_array``, or -1 if it is missing."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)
