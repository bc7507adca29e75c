"""T-occurrence search: find the sets that appear in enough of a query's inverted lists.

The algorithms are from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches" (2008). Near-duplicates share hundreds of shingles with identical lists, so the
lists are deduplicated and weighted by their multiplicity.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np

from tickhouse.llm.arrays import mix64, find_runs

# Cost of a binary search probe relative to a merge step, as measured in the paper.
PROBE_COST = 0.0085

# The sorted ids of the sets containing a shingle, and the number of shingles sharing that list.
WeightedList = tuple[list[int], int]
# Returns the first remaining candidate set id at or after the given id, or None.
NextCandidateFn = Callable[[int], int | None]


def inverted_lists(shingles: np.ndarray, sizes: np.ndarray) -> list[list[WeightedList]]:
    """Return the shared inverted lists, longest first, of each set concatenated in ``shingles``."""
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    starts, lengths = find_runs(shingles[order])
    list_hashes = np.add.reduceat(mix64(set_ids + 1), starts)
    _, unique_idx, weights = np.unique(
        list_hashes, return_index=True, return_counts=True
    )

    lists_by_set: list[list[WeightedList]] = [[] for _ in sizes]
    list_metadata = zip(
        lengths[unique_idx].tolist(), starts[unique_idx].tolist(), weights.tolist()
    )
    for length, start, weight in sorted(list_metadata, reverse=True):
        if length > 1:
            entry = set_ids[start : start + length].tolist(), weight
            for set_id in entry[0]:
                lists_by_set[set_id].append(entry)
    return lists_by_set


def divide_skip(
    lists: list[WeightedList], threshold: int, next_candidate: NextCandidateFn
) -> Iterator[tuple[int, int]]:
    """Yield (set id, weight) for candidates whose total weight in ``lists`` reaches ``threshold``.

    ``lists`` must be sorted longest first. The long lists' combined weight is below the threshold,
    so every result also appears in enough short lists. Only the short lists are merged, and the
    long ones are probed by binary search for the resulting candidates.
    """
    if not lists:
        return
    prefix_weights = [0, *accumulate(weight for _, weight in lists)]
    long_weight_limit = threshold / (PROBE_COST * math.log2(len(lists[0][0])) + 1)
    num_long = bisect_left(prefix_weights, long_weight_limit) - 1
    long_weight = prefix_weights[num_long]

    for candidate, short_weight in merge_skip(
        lists[num_long:], threshold - long_weight, next_candidate
    ):
        upper_bound = short_weight + long_weight
        for set_ids, weight in reversed(lists[:num_long]):
            pos = bisect_left(set_ids, candidate)
            if pos == len(set_ids) or set_ids[pos] != candidate:
                upper_bound -= weight
                if upper_bound < threshold:
                    break
        else:
            yield candidate, upper_bound


def merge_skip(
    lists: list[WeightedList], threshold: int, next_candidate: NextCandidateFn
) -> Iterator[tuple[int, int]]:
    """Like :func:`divide_skip`, but heap-merge all ``lists``, skipping sets that cannot qualify."""
    heap = sorted((set_ids[0], list_idx) for list_idx, (set_ids, _) in enumerate(lists))
    while heap:
        min_id = pivot = heap[0][0]
        popped, weight = [], 0
        while heap and (weight < threshold or heap[0][0] == pivot):
            pivot, list_idx = heapq.heappop(heap)
            popped.append(list_idx)
            weight += lists[list_idx][1]
        if weight < threshold:
            return
        # No set before the pivot can reach the threshold.
        target = next_candidate(pivot)
        if min_id == pivot == target:
            yield pivot, weight
            target = next_candidate(pivot + 1)
        if target is None:
            return
        for list_idx in popped:
            set_ids = lists[list_idx][0]
            pos = bisect_left(set_ids, target)
            if pos < len(set_ids):
                heapq.heappush(heap, (set_ids[pos], list_idx))
