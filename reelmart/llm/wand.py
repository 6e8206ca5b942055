"""Threshold retrieval using block-max WAND (Ding and Suel, SIGIR 2011).

Blocks cover the same entry range in every posting list. This lets block maxima be summed for
thousands of queries at once, so cursors only scan the few blocks that remain after pruning.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np

from reelmart.llm.arrays import Ragged, mark_run_starts, sizes_to_offsets, concat_ranges

BLOCK_ENTRIES = 4
# These limits bound per-task memory regardless of index size.
MAXIMA_PER_STEP = 2**20
CACHED_BLOCKS = 2**9
_EPSILON = 1e-9


class BlockMaxIndex:
    """Inverted index over entries, each defined by its distinct ``terms`` and their score ``weights``."""

    def __init__(self, terms: Ragged, weights: np.ndarray, threshold: float):
        self.threshold = threshold - _EPSILON
        self.vocabulary, term_ids, doc_freqs = np.unique(
            terms.values, return_inverse=True, return_counts=True
        )
        self.entries = Ragged(term_ids, terms.offsets)
        self.weights = Ragged(weights, terms.offsets)
        entry_ids = terms.owners
        self.blocks = -(-len(terms.sizes) // BLOCK_ENTRIES)
        self._lists = lru_cache(CACHED_BLOCKS)(self._block_lists)

        # The most frequent terms have low weights. Assuming they match gives a tighter upper bound than
        # summing their maxima, and defers reading their postings until a block becomes a candidate.
        order = np.lexsort((-doc_freqs[term_ids], entry_ids))
        cum_weights = np.cumsum(weights[order])
        cum_weights -= np.append(0, cum_weights)[terms.offsets[entry_ids]]
        assumed_match = cum_weights <= threshold / 4
        self.granted = np.zeros(self.blocks)
        np.maximum.at(
            self.granted,
            entry_ids[assumed_match] // BLOCK_ENTRIES,
            cum_weights[assumed_match],
        )

        essential = order[~assumed_match]
        keys, key_indices = np.unique(
            term_ids[essential] * self.blocks + entry_ids[essential] // BLOCK_ENTRIES,
            return_inverse=True,
        )
        self.maxima = np.zeros(len(keys))
        np.maximum.at(self.maxima, key_indices, weights[essential])
        self.block_counts = np.bincount(keys // self.blocks, minlength=len(doc_freqs))
        self.term_blocks = Ragged(
            keys % self.blocks, sizes_to_offsets(self.block_counts)
        )

    def encode(self, words: np.ndarray) -> np.ndarray:
        """Return the term id of each word, or -1 if it is out of vocabulary."""
        term_ids = np.minimum(
            np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1
        )
        return np.where(self.vocabulary[term_ids] == words, term_ids, -1)

    def _live_blocks(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (query, block) pairs whose score upper bound meets the threshold."""
        block_counts = self.block_counts[term_ids]
        query_starts = np.flatnonzero(mark_run_starts(query_ids))
        batch_starts = query_starts[
            mark_run_starts(
                sizes_to_offsets(block_counts)[query_starts] // MAXIMA_PER_STEP
            )
        ]
        for batch in (
            slice(*bounds) for bounds in pairwise([*batch_starts, len(query_ids)])
        ):
            positions = concat_ranges(
                self.term_blocks.offsets[term_ids[batch]], block_counts[batch]
            )
            keys = (
                np.repeat(query_ids[batch], block_counts[batch]) * self.blocks
                + self.term_blocks.values[positions]
            )
            pairs, pair_indices = np.unique(keys, return_inverse=True)
            upper_bounds = (
                np.bincount(pair_indices, self.maxima[positions])
                + self.granted[pairs % self.blocks]
            )
            yield from (
                divmod(pair, self.blocks)
                for pair in pairs[upper_bounds >= self.threshold].tolist()
            )

    def _block_lists(
        self, block: int
    ) -> dict[int, tuple[float, list[tuple[int, float]]]]:
        """Map each term in a block to its maximum weight and its postings in descending entry order."""
        postings = defaultdict(list)
        for entry in reversed(
            range(len(self.entries.offsets) - 1)[block * BLOCK_ENTRIES :][
                :BLOCK_ENTRIES
            ]
        ):
            for term, weight in zip(
                self.entries.row(entry).tolist(), self.weights.row(entry).tolist()
            ):
                postings[term].append((entry, weight))
        return {
            term: (max(weight for _, weight in term_postings), term_postings)
            for term, term_postings in postings.items()
        }

    def _wand(self, query_terms: set[int], block: int) -> Iterator[tuple[int, float]]:
        posting_lists = self._lists(block)
        cursors = [
            (posting_lists[term][0], posting_lists[term][1].copy())
            for term in posting_lists.keys() & query_terms
        ]
        while True:
            cursors = sorted(
                (cursor for cursor in cursors if cursor[1]),
                key=lambda cursor: cursor[1][-1],
            )
            upper_bound = 0.0
            for max_weight, postings in cursors:
                upper_bound += max_weight
                if upper_bound >= self.threshold:
                    break
            else:
                return
            # No entry before the pivot can reach the threshold, so all cursors skip to it.
            pivot, score = postings[-1][0], 0.0
            for _, postings in cursors:
                while postings and postings[-1][0] <= pivot:
                    entry, weight = postings.pop()
                    score += weight * (entry == pivot)
            if score >= self.threshold:
                yield pivot, score

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) that meets the threshold, given parallel arrays of query and term ids.

        Duplicate terms within a query are counted once.
        """
        pairs = np.sort(query_ids << 32 | term_ids)
        pairs = pairs[mark_run_starts(pairs)]
        query_ids = pairs >> 32
        term_ids = pairs & 0xFFFFFFFF
        for query_id, candidates in groupby(
            self._live_blocks(query_ids, term_ids), lambda pair: pair[0]
        ):
            query_terms = set(
                term_ids[
                    query_ids.searchsorted(query_id) : query_ids.searchsorted(
                        query_id, "right"
                    )
                ].tolist()
            )
            for _, block in candidates:
                for entry, score in self._wand(query_terms, block):
                    yield query_id, entry, score
