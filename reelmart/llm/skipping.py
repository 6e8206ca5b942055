"""Exact Jaccard self-join of the sets in one tile, using relations between sets to skip work.

Implements the two skipping techniques of Wang, Qin, Lin, Zhang and Chang (VLDB 2017):

* Index-level: each inverted list is split into blocks by set size, each sorted by the element's position
  in its set. Once a position fails the positional filter, the rest of the block is skipped.
* Answer-level: a set very similar to an already processed one does not probe the index. Its overlaps are
  derived incrementally from that set's, using the inverted lists of the few elements that differ.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from reelmart.llm.arrays import Ragged, mark_run_starts, sizes_to_offsets, concat_ranges

# Tolerance so that floating-point filters never drop a true match; final verification uses integer arithmetic.
_EPSILON = 1e-6


class SkipIndex:
    """Inverted index over sets whose elements are renumbered by ascending frequency."""

    def __init__(self, sets: Ragged):
        self.sizes, set_ids = sets.sizes, sets.owners
        _, codes, counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        ranks = np.argsort(np.argsort(counts, kind="stable"))
        self.sets = Ragged(
            np.sort(set_ids * len(counts) + ranks[codes]) % len(counts), sets.offsets
        )

        self.span = int(self.sizes.max()) + 1
        block_keys = self.sets.values * self.span + self.sizes[set_ids]
        positions = concat_ranges(0, self.sizes)
        order = np.lexsort((positions, block_keys))
        is_block_start = mark_run_starts(block_keys[order])
        self.lists = Ragged(set_ids[order], sizes_to_offsets(np.sort(counts)))
        self.blocks = block_keys[order][is_block_start]
        self.block_starts = np.flatnonzero(is_block_start)
        self.positions = (np.cumsum(is_block_start) - 1) * self.span + positions[order]

    def _members(self, set_id: int) -> np.ndarray:
        is_member = np.zeros(len(self.lists.offsets), bool)
        is_member[self.sets.row(set_id)] = True
        return is_member

    def _holders(self, elements: np.ndarray) -> np.ndarray:
        return np.bincount(self.lists.take(elements).values, minlength=len(self.sizes))

    def probe(self, set_id: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that may meet the threshold with this set, including itself, and their overlaps."""
        size = self.sizes[set_id]
        min_size = math.ceil(size * threshold - _EPSILON)
        max_size = min(int(size / threshold + _EPSILON), self.span - 1)
        prefix = self.sets.row(set_id)[: size - min_size + 1] * self.span
        first_blocks = np.searchsorted(self.blocks, prefix + min_size)
        counts = np.searchsorted(self.blocks, prefix + max_size, "right") - first_blocks
        blocks = concat_ranges(first_blocks, counts)
        remaining = size - np.repeat(np.arange(len(prefix)), counts)

        other_sizes = self.blocks[blocks] % self.span
        min_overlap = np.ceil(
            (size + other_sizes) * (threshold / (1 + threshold)) - _EPSILON
        ).astype(np.int64)
        starts = self.block_starts[blocks]
        scan_lengths = (
            np.searchsorted(
                self.positions, blocks * self.span + other_sizes - min_overlap, "right"
            )
            - starts
        )
        candidates = np.unique(
            self.lists.values[
                concat_ranges(
                    starts, np.maximum(scan_lengths, 0) * (remaining >= min_overlap)
                )
            ]
        )
        candidate_sets = self.sets.take(candidates)
        return candidates, candidate_sets.totals(
            self._members(set_id)[candidate_sets.values]
        )

    def overlap_changes(self, old_id: int, new_id: int) -> np.ndarray:
        """Return each set's overlap with set ``new_id`` minus its overlap with set ``old_id``."""
        old_set = self.sets.row(old_id)
        new_set = self.sets.row(new_id)
        return self._holders(new_set[~self._members(old_id)[new_set]]) - self._holders(
            old_set[~self._members(new_id)[old_set]]
        )


def self_join(
    sets: Ragged, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each set's index, its matches at or above the threshold, and their similarities. Sets must be non-empty."""
    index = SkipIndex(sets)
    is_pending = np.ones(len(index.sizes), bool)
    min_similarity = float(threshold)

    def verify_candidates(
        set_id: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray]:
        is_pending[set_id] = False
        union_sizes = index.sizes[set_id] + index.sizes[candidates] - overlaps
        is_match = overlaps * threshold.denominator >= union_sizes * threshold.numerator
        return set_id, candidates[is_match], overlaps[is_match] / union_sizes[is_match]

    for pivot in range(len(is_pending)):
        if not is_pending[pivot]:
            continue
        candidates, overlaps = index.probe(pivot, min_similarity)
        yield verify_candidates(pivot, candidates, overlaps)
        distances = 1 - overlaps / (
            index.sizes[pivot] + index.sizes[candidates] - overlaps
        )
        is_neighbor = is_pending[candidates] & (distances <= min_similarity / 4)
        if is_neighbor.any():
            # Jaccard distance obeys the triangle inequality, so the relaxed probe covers every neighbor's matches.
            candidate_pool, overlaps = index.probe(
                pivot, min_similarity - distances[is_neighbor].max()
            )
            for neighbor in candidates[is_neighbor].tolist():
                yield verify_candidates(
                    neighbor,
                    candidate_pool,
                    overlaps + index.overlap_changes(pivot, neighbor)[candidate_pool],
                )


def find_local_components(sets: Ragged, threshold: Fraction) -> np.ndarray:
    """Label each set with the smallest set index in its connected component."""
    labels = np.arange(len(sets.offsets) - 1)
    for _, matches, _ in self_join(sets, threshold):
        match_labels = labels[matches]
        if match_labels.min() < match_labels.max():
            labels[np.isin(labels, match_labels)] = match_labels.min()
    return labels
