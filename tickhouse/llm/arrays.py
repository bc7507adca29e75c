"""NumPy helpers for hashing and for ragged arrays stored as a single flat array."""

from collections.abc import Iterator

import numpy as np

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. Sorting hashes is several times faster than ``unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_runs(sorted_values)[0]]


def coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of ``size`` positions marking spans of ``length`` at distinct ``starts``."""
    deltas = np.zeros(size + length, np.int32)
    deltas[starts] = 1
    deltas[starts + length] -= 1
    return np.cumsum(deltas[:size], dtype=np.int32) > 0


def split_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into slices whose total cost exceeds ``budget`` by at most one item."""
    starts, sizes = find_runs(sizes_to_offsets(costs)[:-1] // budget)
    return map(slice, starts.tolist(), (starts + sizes).tolist())


def share(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return ``counts / totals``, treating 0 / 0 as 0."""
    return counts / np.maximum(totals, 1)
