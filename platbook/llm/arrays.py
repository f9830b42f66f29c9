"""NumPy helpers shared by the text operators."""

import numpy as np

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_WINDOWS_PER_BLOCK = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer in which every output bit depends on all input bits."""
    values = values ^ (values >> 32)
    for _ in range(2):
        values *= _MIX_MULTIPLIER
        values ^= values >> 32
    return values


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the ranges ``[start, start + count)`` and the range index of each value."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
        range_indices,
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def run_starts(is_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run containing each position."""
    return np.maximum.accumulate(np.arange(len(is_start)) * is_start)


def is_singleton(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur exactly once in a sorted array."""
    is_start = is_run_start(sorted_values)
    return is_start & np.roll(is_start, -1)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers.

    Each index is packed into the low bits of its sort key, which is several times faster than ``argsort``.
    """
    index_bits = len(values).bit_length()
    truncated_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = values.astype(np.uint64)
    packed >>= truncated_bits
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    if truncated_bits and ((reordered := values[order])[1:] < reordered[:-1]).any():
        return order[np.argsort(reordered, kind="stable")]
    return order


def find_minimizers(
    values: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the minimizer (the leftmost value with the lowest hash) of each sliding window of ``window_size`` values.

    Identical windows select the same minimizer, and adjacent windows usually share one. Returns the minimizer
    positions in ascending order, and the start of the first window that selects each.
    """
    positions = [np.empty(0, np.int64)]
    window_starts = [np.empty(0, np.int64)]
    for start in range(0, len(values) - window_size + 1, _WINDOWS_PER_BLOCK):
        block = (
            values[start : start + _WINDOWS_PER_BLOCK + window_size - 1]
            * GOLDEN_RATIO_64
        )
        block &= ~_LOW_32_MASK
        block |= np.arange(start, start + len(block), dtype=np.uint64)
        covered = 1
        while step := min(covered, window_size - covered):
            block = np.minimum(block[:-step], block[step:])
            covered += step
        change_indices = np.flatnonzero(is_run_start(block))
        positions.append((block[change_indices] & _LOW_32_MASK).astype(np.int64))
        window_starts.append(change_indices + start)
    positions = np.concatenate(positions)
    window_starts = np.concatenate(window_starts)
    is_new = is_run_start(positions)
    return positions[is_new], window_starts[is_new]
