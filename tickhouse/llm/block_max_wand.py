"""Batched retrieval of all entries that meet a score threshold from an inverted index.

Implements block-max WAND from Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max
Indexes" (2011), with blocks aligned to the same entry ID ranges in every posting list. Since the
threshold is fixed, queries and blocks are independent, so cursor updates are vectorised with NumPy.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from tickhouse.llm.arrays import (
    sizes_to_offsets,
    distinct,
    split_by_cost,
    expand_ranges,
    find_runs,
)

BLOCK_ENTRIES = 8
# Approximate number of cursors per query batch, which bounds memory usage.
_CURSOR_BATCH_SIZE = 1 << 18
_NO_ENTRY = np.iinfo(np.int64).max


class BlockMaxIndex:
    """Posting lists of distinct (term, entry) pairs, each with an integer impact score."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        self._vocabulary = pd.Index(vocabulary)
        self._spans = int(entries.max(initial=0)) // BLOCK_ENTRIES + 1
        order = np.lexsort((entries, term_ids))
        self._entries = entries[order]
        self._impacts = impacts[order]
        self._keys = term_ids[order] * self._spans * BLOCK_ENTRIES + self._entries

        self._block_starts, block_sizes = find_runs(self._keys // BLOCK_ENTRIES)
        self._block_ends = self._block_starts + block_sizes
        self._block_span = self._entries[self._block_starts] // BLOCK_ENTRIES
        self._block_max = np.maximum.reduceat(self._impacts, self._block_starts)
        self._first_block, self._block_counts = find_runs(
            term_ids[order][self._block_starts]
        )

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list index, or -1 if it is not in the vocabulary."""
        return self._vocabulary.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return (query, entry, score) hits, summing impacts over each query's distinct terms."""
        vocab_size = max(len(self._vocabulary), 1)
        query_ids, term_ids = np.divmod(
            distinct(query_ids * vocab_size + term_ids), vocab_size
        )
        starts, lengths = find_runs(query_ids)
        offsets = sizes_to_offsets(lengths)
        costs = (
            np.diff(sizes_to_offsets(self._block_counts[term_ids])[offsets])
            + self._spans
        )

        results = [np.zeros((0, 3), np.int64)]
        for batch in split_by_cost(costs, _CURSOR_BATCH_SIZE):
            terms = term_ids[offsets[batch.start] : offsets[batch.stop]]
            cell_base = np.repeat(
                np.arange(batch.stop - batch.start) * self._spans, lengths[batch]
            )
            term_idx, block = expand_ranges(
                self._first_block[terms], self._block_counts[terms]
            )
            # A cell is a (query, entry range) pair. Most are pruned by their block-max upper bound.
            cell = cell_base[term_idx] + self._block_span[block]
            mask = (np.bincount(cell, self._block_max[block]) >= threshold)[cell]
            for cells, entries, scores in self._wand(
                cell[mask], block[mask], threshold
            ):
                queries = query_ids[starts[batch][cells // self._spans]]
                results.append(np.column_stack([queries, entries, scores]))
        return np.concatenate(results)

    def _wand(
        self, cell: np.ndarray, block: np.ndarray, threshold: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        cursor = self._block_starts[block]
        while len(cell):
            span_offset = self._entries[cursor] % BLOCK_ENTRIES
            order = np.argsort(cell * BLOCK_ENTRIES + span_offset, kind="stable")
            cell = cell[order]
            block = block[order]
            cursor = cursor[order]
            entry, (starts, sizes) = self._entries[cursor], find_runs(cell)

            # The pivot is the first entry where the cumulative block maxima reach the threshold.
            upper_bounds = sizes_to_offsets(self._block_max[block])
            meets_threshold = (
                upper_bounds[1:] - np.repeat(upper_bounds[starts], sizes) >= threshold
            )
            pivot = np.minimum.reduceat(
                np.where(meets_threshold, entry, _NO_ENTRY), starts
            )
            cursor_pivot = np.repeat(pivot, sizes)
            is_aligned = entry[starts] == pivot
            score = np.add.reduceat(
                self._impacts[cursor] * (entry == cursor_pivot), starts
            )
            is_hit = is_aligned & (score >= threshold)
            yield cell[starts[is_hit]], pivot[is_hit], score[is_hit]

            # Advance cursors to the pivot, or past it once it has been scored.
            is_active = cursor_pivot != _NO_ENTRY
            lag = cursor_pivot + np.repeat(is_aligned, sizes) - entry
            behind = is_active & (lag > 0)
            cursor[behind] = np.searchsorted(
                self._keys, self._keys[cursor[behind]] + lag[behind]
            )
            is_active &= cursor < self._block_ends[block]
            cell = cell[is_active]
            block = block[is_active]
            cursor = cursor[is_active]
