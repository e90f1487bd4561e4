"""Signature tree used by each :mod:`tillcast.llm.jaccard` task to self-join its few hundred sets.

Each leaf is a set. Every node stores the bitwise OR of its descendants' shingle bitmaps and the range of their set
sizes, so the bits two nodes share give an upper bound on the overlap of any two sets below them. Each shingle gets its
own bit within the task, which makes the bound exact at the leaves.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tillcast.llm.arrays import counts_to_offsets, concat_ranges, iter_slices

FANOUT = 4
_WORDS_PER_COMPARISON_BATCH = 1 << 18


class Level(NamedTuple):
    """The nodes at one depth of the tree. Node ``i`` is the parent of the ``FANOUT`` nodes starting at ``i * FANOUT``."""

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    min_label: np.ndarray
    max_label: np.ndarray

    def parents(self) -> "Level":
        group_starts = np.arange(0, len(self.bitmaps), FANOUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.minimum, np.maximum)
        return self._make(
            reducer.reduceat(values, group_starts)
            for reducer, values in zip(reducers, self)
        )


def build_shingle_bitmaps(
    n_sets: int, rows: np.ndarray, runs: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build one bitmap per set from its runs. Runs that occur in only one of these sets are not assigned any bits."""
    _, first_indices, run_indices, set_counts = np.unique(
        runs, return_index=True, return_inverse=True, return_counts=True
    )
    widths = np.where(set_counts > 1, lengths[first_indices], 0)
    offsets = counts_to_offsets(widths)
    bitmaps = np.zeros((n_sets, offsets[-1] // 64 + 1), np.uint64)
    bit_positions = concat_ranges(
        rows * bitmaps.shape[1] * 64 + offsets[run_indices], widths[run_indices]
    )
    np.add.at(
        bitmaps.ravel(),
        bit_positions >> 6,
        np.uint64(1) << (bit_positions & 63).astype(np.uint64),
    )
    return bitmaps


def find_similar_leaves(
    bitmaps: np.ndarray, sizes: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all set pairs with different labels and Jaccard similarity of at least ``threshold``, with their overlaps.

    Uses a dual-tree traversal that expands only the node pairs that have not been pruned.
    """
    levels = [Level(bitmaps, sizes, sizes, labels, labels)]
    while len(levels[-1].bitmaps) > FANOUT:
        levels.append(levels[-1].parents())
    left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
    left = right = overlap = np.zeros(1, np.int64)
    for level in reversed(levels):
        left = (left[:, None] * FANOUT + left_child).ravel()
        right = (right[:, None] * FANOUT + right_child).ravel()
        is_valid = (left <= right) & (right < len(level.bitmaps))
        left, right, overlap = _prune_node_pairs(
            level, left[is_valid], right[is_valid], threshold
        )
    return left, right, overlap


def _prune_node_pairs(
    level: Level, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Keep the node pairs whose overlap upper bound would meet ``threshold`` for their smallest sets."""
    numerator, denominator = threshold.as_integer_ratio()
    same_label = (level.min_label[left] == level.max_label[right]) & (
        level.max_label[left] == level.min_label[right]
    )
    size_bound = np.minimum(level.max_size[left], level.max_size[right])
    is_candidate = ~same_label & (
        size_bound * denominator
        >= np.maximum(level.min_size[left], level.min_size[right]) * numerator
    )
    left = left[is_candidate]
    right = right[is_candidate]
    overlap = size_bound[is_candidate]
    for batch in iter_slices(
        len(left), max(1, _WORDS_PER_COMPARISON_BATCH // level.bitmaps.shape[1])
    ):
        shared_bits = np.bitwise_count(
            level.bitmaps[left[batch]] & level.bitmaps[right[batch]]
        ).sum(axis=1, dtype=np.int64)
        overlap[batch] = np.minimum(overlap[batch], shared_bits)
    meets_threshold = (
        overlap * denominator
        >= (level.min_size[left] + level.min_size[right] - overlap) * numerator
    )
    return left[meets_threshold], right[meets_threshold], overlap[meets_threshold]
