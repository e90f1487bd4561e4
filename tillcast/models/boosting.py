"""Histogram-based gradient boosting with squared-error loss (Friedman 2001) for one pool of series.

The trees are symmetric (oblivious): all nodes at a level share the same split (Prokhorenkova et al. 2018). A tree is
therefore just a list of splits and a table of leaf values, which NumPy can grow and evaluate one level at a time.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Default number of equal-frequency bins per feature. Trees split only at bin edges.
NUM_BINS = 32
# L2 regularisation term added to a leaf's row count, which shrinks the values of small leaves towards 0.
LEAF_L2_PENALTY = 1.0
# Rows per prediction chunk, chosen to fit in the CPU cache.
PREDICTION_ROWS = 120


class Ensemble(NamedTuple):
    """Tree t sends a row right at level d if its feature ``features[t, d]`` exceeds ``thresholds[t, d]``.

    These decisions form the bits, least significant first, of the row's index into ``leaves[t]``.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return self.predictor()(rows)

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a reusable :meth:`predict` function that evaluates each distinct split only once per row."""
        features, thresholds, split_ids = self.questions()

        def predict(rows: np.ndarray) -> np.ndarray:
            chunks = np.split(rows, range(PREDICTION_ROWS, len(rows), PREDICTION_ROWS))
            decisions = (
                np.ascontiguousarray(chunk.T)[features] > thresholds[:, None]
                for chunk in chunks
            )
            return np.concatenate(
                [
                    self._add_up_leaves(mask.view(np.uint8), split_ids)
                    for mask in decisions
                ]
            )

        return predict

    def questions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature and threshold of each distinct split, and the split index for each tree and level."""
        values, ranks = np.unique(self.thresholds.ravel(), return_inverse=True)
        distinct, split_ids = np.unique(
            ranks + len(values) * self.features.ravel().astype(int), return_inverse=True
        )
        return (
            distinct // len(values),
            values[distinct % len(values)],
            split_ids.reshape(self.features.shape),
        )

    def _add_up_leaves(
        self, decisions: np.ndarray, split_ids: np.ndarray
    ) -> np.ndarray:
        leaf_ids = np.zeros(
            (len(self.leaves), decisions.shape[1]),
            np.min_scalar_type(self.leaves.shape[1] - 1),
        )
        for level_splits in split_ids.T[::-1]:
            leaf_ids += leaf_ids
            leaf_ids += decisions.take(level_splits, axis=0)
        flat_indices = leaf_ids.T.astype(np.intp, order="C")
        flat_indices += np.arange(0, self.leaves.size, self.leaves.shape[1])
        return self.base + self.leaves.take(flat_indices, mode="wrap").sum(axis=1)


def compute_bin_edges(rows: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the inclusive upper edge of each quantile bin, by feature."""
    return np.quantile(
        rows, np.arange(1, n_bins + 1) / n_bins, axis=0, method="lower"
    ).T


def boost(
    rows: np.ndarray,
    target: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
    n_bins: int = NUM_BINS,
) -> Ensemble:
    """Train an ensemble by fitting each tree to the residuals of the previous trees."""
    edges = compute_bin_edges(rows, n_bins)
    bins = np.array(
        [np.searchsorted(edge, column) for edge, column in zip(edges, rows.T)], np.uint8
    )
    # Index into a node's flattened histogram for each row and feature.
    cells = np.ascontiguousarray(
        bins.T + n_bins * np.arange(len(bins)), np.min_scalar_type(edges.size << depth)
    )
    shape = (trees, depth)
    model = Ensemble(
        target.mean(),
        np.zeros(shape, int),
        np.zeros(shape),
        np.zeros((trees, 2**depth)),
    )
    residuals = target - model.base
    # Cumulative histograms of residual sums and row counts, by node, feature and bin. Node 0 initially holds all rows.
    sums, counts = histograms = np.zeros((2, 2**depth, len(bins), n_bins))
    cumsum_matrix = np.triu(np.ones((n_bins, n_bins)))
    histograms[:, :1] = _build_histograms(cells, residuals, 1, cumsum_matrix)
    for tree in range(trees):
        node_ids = np.zeros(len(rows), cells.dtype)
        for level in range(depth):
            n_nodes = 1 << level
            feature, edge = _find_best_split(sums[:n_nodes], counts[:n_nodes])
            model.features[tree, level], model.thresholds[tree, level] = (
                feature,
                edges[feature, edge],
            )
            goes_right = bins[feature] > edge
            _split_histograms(
                histograms[:, :n_nodes],
                histograms[:, n_nodes : 2 * n_nodes],
                cells,
                residuals,
                node_ids,
                goes_right,
                cumsum_matrix,
            )
            node_ids += goes_right * node_ids.dtype.type(n_nodes)
        leaves = model.leaves[tree] = (
            learning_rate * sums[:, 0, -1] / (counts[:, 0, -1] + LEAF_L2_PENALTY)
        )
        residuals -= leaves.take(node_ids)
        sums[0], counts[0] = sums.sum(axis=0) - np.tensordot(
            leaves, counts, 1
        ), counts.sum(axis=0)
    return model


def _build_histograms(
    cells: np.ndarray, residuals: np.ndarray, n_nodes: int, cumsum_matrix: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute cumulative sums and counts in one pass by adding to each row an offset much larger than any residual sum."""
    n_features = cells.shape[1]
    n_bins = len(cumsum_matrix)
    offset = 4 * np.abs(residuals).sum() + 1
    packed = np.bincount(
        cells.ravel(),
        (residuals + offset).repeat(n_features),
        n_nodes * n_features * n_bins,
    )
    packed = (packed.reshape(-1, n_bins) @ cumsum_matrix).reshape(
        n_nodes, n_features, n_bins
    )
    counts = np.rint(packed * (1 / offset))
    return packed - counts * offset, counts


def _split_histograms(
    left: np.ndarray,
    right: np.ndarray,
    cells: np.ndarray,
    residuals: np.ndarray,
    node_ids: np.ndarray,
    goes_right: np.ndarray,
    cumsum_matrix: np.ndarray,
) -> None:
    """Split the parent histograms in ``left`` in place, building the smaller side and subtracting to get the other."""
    right_is_smaller = 2 * np.count_nonzero(goes_right) < len(node_ids)
    (side_rows,) = (goes_right == right_is_smaller).nonzero()
    side_cells = cells.take(side_rows, axis=0)
    side_cells += node_ids.take(side_rows)[:, None] * (
        len(cumsum_matrix) * cells.shape[1]
    )
    right[0], right[1] = _build_histograms(
        side_cells, residuals.take(side_rows), left.shape[1], cumsum_matrix
    )
    if not right_is_smaller:
        np.subtract(left, right, out=right)
    left -= right


def _find_best_split(sums: np.ndarray, counts: np.ndarray) -> tuple[int, int]:
    """Return the feature and bin edge that most reduce the squared error, summed over the level's nodes."""
    gains = sums**2 / (counts + LEAF_L2_PENALTY)
    gains += (sums[:, :1, -1:] - sums) ** 2 / (
        counts[:, :1, -1:] + LEAF_L2_PENALTY - counts
    )
    return divmod(int(gains.sum(axis=0).argmax()), sums.shape[-1])
