"""Optimised training of :func:`tillcast.models.boosting.boost` models for all pools in one Spark task.

Small pools are dominated by NumPy call overhead and nearly empty nodes. They are therefore trained in vectorised
batches that skip empty nodes, bundle low-cardinality features, and build no histograms for the last level.

Large pools are dominated by histogram construction, so each update accumulates a row for two features at once.
Their trees reuse the same few splits, so the row indices on the smaller side of each split are cached.

When two splits tie, floating-point rounding would pick the winner, and rounding depends on the batch and the summation
method. Such a pool falls back to the reference implementation on its own, so no pool's trees depend on either.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np

from tillcast.models.boosting import (
    NUM_BINS,
    LEAF_L2_PENALTY,
    Ensemble,
    compute_bin_edges,
    boost,
)

# A pool's feature matrix and target vector.
Pool = tuple[np.ndarray, np.ndarray]

# Limits on rows and histogram cells (leaves times bins) per batch, chosen to fit in the CPU cache.
BATCH_ROWS, BATCH_CELLS = 20_000, 32_768
# Nodes per chunk when computing split gains, also chosen to fit in the CPU cache.
JUDGED_NODES = 48
# Maximum cells (leaves times bin pairs) for a large pool to use joint histograms. Above this most cells would be empty.
PAIRED_CELLS = 1 << 16
# Two splits tie if their gains differ by less than this fraction of the pool's squared error.
TIE = 1e-10


def boost_all(
    pools: Sequence[Pool],
    trees: int,
    depth: int,
    learning_rate: float,
    n_bins: int = NUM_BINS,
) -> list[Ensemble]:
    """Train one independent model per pool, using all of that pool's rows."""
    params, models = (trees, depth, learning_rate, n_bins), {}
    for batch in _batch_by_size(
        [len(target) for _, target in pools], BATCH_CELLS // (n_bins << depth)
    ):
        models.update(
            zip(batch, _fit_batch([pools[index] for index in batch], *params))
        )
    if n_bins**2 << depth <= PAIRED_CELLS:
        models |= {
            index: _fit_large_pool(pool, *params)
            for index, pool in enumerate(pools)
            if index not in models
        }
    return [
        models.get(index) or boost(*pool, *params) for index, pool in enumerate(pools)
    ]


def _batch_by_size(sizes: Sequence[int], max_batch_size: int) -> Iterator[list[int]]:
    """Yield batches of small-pool indices, grouping pools of similar size to minimise padding."""
    small_pools = (index for index, size in enumerate(sizes) if 2 * size <= BATCH_ROWS)
    pending = sorted(small_pools, key=lambda index: -sizes[index])
    while pending:
        batch_size = max(1, min(max_batch_size, BATCH_ROWS // sizes[pending[0]]))
        yield pending[:batch_size]
        pending = pending[batch_size:]


class _BinnedRows:
    """Binned pools, padded to equal length. Split s sends a row right if its bin of ``feature[s]`` exceeds ``bin[s]``."""

    def __init__(self, pools: Sequence[Pool], n_bins: int):
        sizes = np.array([len(target) for _, target in pools])
        self.n_bins = n_bins
        self.edges = np.zeros((len(pools), pools[0][0].shape[1], n_bins))
        self.bins = np.zeros((*self.edges.shape[:2], sizes.max()), np.uint8)
        for pool, (rows, _) in enumerate(pools):
            for feature, edges in enumerate(
                map(np.unique, compute_bin_edges(rows, n_bins))
            ):
                self.edges[pool, feature, : len(edges)] = edges
                self.bins[pool, feature, : len(rows)] = np.searchsorted(
                    edges, rows[:, feature]
                )
        self._encode()
        # Assign padding rows to a dummy pool whose histograms are discarded.
        self.pool = np.where(
            np.arange(sizes.max()) < sizes[:, None],
            np.arange(len(pools))[:, None],
            len(pools),
        )
        self.root_cells = [self.pool.ravel() * n_bins + column for column in self.codes]

    def _encode(self) -> None:
        """Build the split lookup tables for each feature bundle. A bundle's last split sends all rows left."""
        bundles = list(self._bundles())
        shape = len(bundles), self.n_bins
        features = np.zeros(shape, int)
        bins = np.full(shape, self.n_bins - 1, np.uint8)
        self.codes = np.array([code for code, _ in bundles], np.uint16)
        self.goes_left = np.ones((*shape, self.n_bins))
        for column, (code, splits) in enumerate(bundles):
            row_by_code = np.zeros(self.n_bins, int)
            row_by_code[code] = np.arange(len(code))
            pool, row = np.divmod(row_by_code, self.bins.shape[2])
            for split, (feature, edge) in enumerate(splits):
                self.goes_left[column, :, split] = self.bins[pool, feature, row] <= edge
                features[column, split], bins[column, split] = feature, edge
        self.feature, self.bin = features.ravel(), bins.ravel()

    def _bundles(self) -> Iterator[tuple[np.ndarray, list[tuple[int, int]]]]:
        """Yield each bundle's codes and splits. Adjacent features are bundled while their joint cardinality is low."""
        code = np.zeros(self.bins[:, 0].size, int)
        splits = []
        for feature, max_bin in enumerate(self.bins.max(axis=(0, 2))):
            column = self.bins[:, feature].ravel().astype(int)
            new_splits = [(feature, edge) for edge in range(max_bin)]
            combined = column * self.n_bins + code
            ranks = np.cumsum(np.bincount(combined) > 0) - 1
            if max(ranks[-1], len(splits) + len(new_splits)) < self.n_bins:
                code = ranks[combined]
                splits = splits + new_splits
            else:
                yield code, splits
                code, splits = column, new_splits
        yield code, splits

    def tally_roots(self, weights: np.ndarray) -> np.ndarray:
        """Return the total weight of the rows that go left, by pool and split."""
        return self._add_up(self.root_cells, weights, len(self.bins))

    def tally(
        self, rows: np.ndarray, node_ids: np.ndarray, weights: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Return the left-side weight of ``rows`` by node and split, ignoring rows whose node id is ``n_nodes``."""
        cell_offsets = (node_ids * self.n_bins).astype(
            np.min_scalar_type((n_nodes + 1) * self.n_bins)
        )
        return self._add_up(
            self.codes.take(rows, axis=1) + cell_offsets, weights, n_nodes
        )

    def _add_up(
        self, cells: Iterable[np.ndarray], weights: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        histograms = np.empty((n_nodes, len(self.codes), self.n_bins))
        size = n_nodes * self.n_bins
        for column, goes_left, hist in zip(
            cells, self.goes_left, histograms.swapaxes(0, 1)
        ):
            np.matmul(
                np.bincount(column, weights, size)[:size].reshape(n_nodes, self.n_bins),
                goes_left,
                out=hist,
            )
        return histograms.reshape(n_nodes, len(self.feature))


def _fit_batch(
    pools: Sequence[Pool], trees: int, depth: int, learning_rate: float, n_bins: int
) -> list[Ensemble | None]:
    """Train a batch of small pools. Return each pool's model, or None if the pool had tied splits."""
    binned = _BinnedRows(pools, n_bins)
    bases = [target.mean() for _, target in pools]
    residuals = np.zeros(binned.pool.shape)
    residuals[binned.pool < len(pools)] = np.concatenate(
        [target - base for (_, target), base in zip(pools, bases)]
    )
    splits = np.zeros((len(pools), trees, depth), int)
    leaves = np.zeros((len(pools), trees, 2**depth))
    tie_free = np.ones(len(pools), bool)
    for tree in range(trees):
        splits[:, tree], leaf, counts, has_no_tie = _grow_trees(
            binned, residuals, depth
        )
        tie_free &= has_no_tie
        if not tie_free.any():
            break
        values = (
            learning_rate
            * np.bincount(leaf.ravel(), residuals.ravel(), len(counts))
            / (counts + LEAF_L2_PENALTY)
        )
        leaves[:, tree] = values[:-1].reshape(len(pools), -1)
        residuals -= values[leaf]
    features = binned.feature[splits]
    thresholds = binned.edges[
        np.arange(len(pools))[:, None, None], features, binned.bin[splits]
    ]
    return [
        Ensemble(*model) if ok else None
        for ok, *model in zip(tie_free, bases, features, thresholds, leaves)
    ]


def _grow_trees(
    binned: _BinnedRows, residuals: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree per pool. Return the splits, each row's leaf, each leaf's row count, and a tie-free flag per pool."""
    (n_pools, n_rows), pool_ids = residuals.shape, np.arange(len(residuals))
    # Each weight is 1 plus the residual, scaled so no residual sum exceeds 0.25. One total then encodes count and sum.
    scale = 4 * np.sqrt(n_rows * np.einsum("pr,pr->p", residuals, residuals))
    weights = (residuals * (1 / np.where(scale > 0, scale, 1))[:, None] + 1).ravel()
    # A node id encodes the pool and the decision path so far. Only non-empty nodes are ``active`` and have histograms.
    n_nodes = (n_pools << depth) + 1
    active = pool_ids << depth
    node_ids = binned.pool.astype(np.min_scalar_type(n_nodes)) * (1 << depth)
    histograms = np.empty((n_nodes // 2, len(binned.feature)))
    histograms[:n_pools] = binned.tally_roots(weights)
    splits = np.zeros((depth, n_pools), int)
    margins = np.zeros((depth, n_pools))
    for level in range(depth):
        node_pool, level_bit = active >> depth, 1 << level
        split, margins[level] = _find_best_splits(
            _compute_split_gains(
                histograms[: len(active)], node_pool == pool_ids[:, None]
            )
        )
        splits[level] = split
        goes_right = (
            binned.bins[pool_ids, binned.feature[split]] > binned.bin[split][:, None]
        )
        n_left = np.rint(histograms[np.arange(len(active)), split[node_pool]])
        n_right = np.rint(histograms[: len(active), -1]) - n_left
        if level < depth - 1:
            # Histogram subtraction: build only the pool's smaller side, and derive each sibling from its parent.
            right_is_smaller = np.bincount(node_pool, n_right - n_left) < 0
            (split_nodes,), (rows,) = (n_left * n_right).nonzero(), (
                goes_right == right_is_smaller[:, None]
            ).ravel().nonzero()
            slot_by_node = np.full(n_nodes, len(split_nodes))
            slot_by_node[active[split_nodes]] = np.arange(len(split_nodes))
            child_histograms = binned.tally(
                rows,
                slot_by_node.take(node_ids.take(rows)),
                weights[rows],
                len(split_nodes),
            )
            histograms[len(active) : len(active) + len(split_nodes)] = child_histograms
            histograms[split_nodes] -= child_histograms
            keeps_right = np.where(
                right_is_smaller[node_pool], n_left == 0, n_right > 0
            )
            active = np.concatenate(
                [
                    active + keeps_right * level_bit,
                    (active + ~keeps_right * level_bit)[split_nodes],
                ]
            )
        node_ids += goes_right.view(np.uint8) * np.array([level_bit], node_ids.dtype)
    counts = np.zeros(n_nodes)
    counts[active], counts[active + level_bit] = n_left, n_right
    return (
        splits.T,
        node_ids.astype(np.intp),
        counts,
        (margins > TIE / (16 * n_rows)).all(axis=0),
    )


def _compute_split_gains(
    histograms: np.ndarray, pool_mask: np.ndarray | bool
) -> np.ndarray:
    """Return the reduction in squared error by pool and split, summed over each pool's nodes.

    With regularised row counts l and r on the two sides, a node's gain is (l + r) / (l * r) times the squared deviation
    of the left residual sum from its proportional share, plus a term that is constant across splits.
    """
    counts = np.rint(histograms[:, -1:])
    sizes = counts + 2 * LEAF_L2_PENALTY
    means = (histograms[:, -1:] - counts) / sizes
    factors = pool_mask * sizes.T
    gains = 0
    for start in range(0, len(histograms), JUDGED_NODES):
        chunk = slice(start, start + JUDGED_NODES)
        left = np.rint(histograms[chunk])
        deviation = histograms[chunk] - left
        left += LEAF_L2_PENALTY
        deviation -= left * means[chunk]
        deviation *= deviation
        left *= sizes[chunk] - left
        deviation /= left
        gains += factors[:, chunk] @ deviation
    return gains


def _find_best_splits(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split in each row of ``gains`` and its margin over the runner-up, including not splitting."""
    best_index = np.arange(len(gains)), gains[:, :-1].argmax(axis=1)
    best_gains = gains[best_index]
    gains[best_index] = -np.inf
    return best_index[1], best_gains - gains.max(axis=1)


class _PairedRows(_BinnedRows):
    """One pool's binned rows, packed as two codes per 16-bit cell and four cells per 64-bit word.

    The first code is unpaired. The rest are paired from opposite ends, because adjacent features tend to be correlated
    and repeated updates to the same histogram cell are slow.
    """

    def __init__(self, pool: Pool, n_bins: int):
        super().__init__([pool], n_bins)
        self.n_pairs = len(self.codes) // 2
        n_rows = len(pool[1])
        pairs = (
            self.codes[1 : self.n_pairs + 1] * np.uint16(n_bins)
            + self.codes[::-1][: self.n_pairs]
        )
        cells = np.pad(
            np.vstack([self.codes[:1], pairs]), ((0, -(self.n_pairs + 1) % 4), (0, 0))
        )
        self.words = np.ascontiguousarray(
            cells.reshape(-1, 4, n_rows).swapaxes(1, 2)
        ).view(np.uint64)[..., 0]
        self.node_steps = np.array(
            [n_bins, *[n_bins**2] * (len(cells) - 1)], np.uint16
        ).view(np.uint64)[:, None]
        self.ones, self._sides = np.ones(n_bins), {}

    def side(self, split: int, goes_right: np.ndarray, right: bool) -> np.ndarray:
        """Return the row indices on one side of a split, cached in the smallest dtype for reuse by later trees."""
        if (split, right) not in self._sides:
            self._sides[split, right] = np.flatnonzero(goes_right == right).astype(
                np.min_scalar_type(len(goes_right))
            )
        return self._sides[split, right].astype(np.intp)

    def by_node(
        self, rows: np.ndarray, weights: np.ndarray, node_ids: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Return the total weight per node as a column vector. ``weights`` and ``node_ids`` align with ``rows``."""
        by_code = _weighted_bincount(
            self.codes[0].take(rows) + node_ids * self.n_bins,
            weights,
            n_nodes * self.n_bins,
        )
        return by_code.reshape(n_nodes, -1).cumsum(axis=1)[:, -1:]

    def by_split(
        self,
        rows: np.ndarray,
        weights: np.ndarray,
        node_ids: np.ndarray,
        n_nodes: int = 1,
    ) -> np.ndarray:
        """Return the left-side weight by node and split. The first code's last split equals :meth:`by_node` exactly.

        If ``n_nodes`` is 1, all rows belong to that node and ``node_ids`` is ignored.
        """
        n_bins = self.n_bins
        words = self.words.take(rows, axis=1, mode="wrap")
        if n_nodes > 1:
            words += node_ids.astype(np.uint64) * self.node_steps
        cells = words.view(np.uint16).reshape(*words.shape, 4)
        histograms = np.empty((len(self.codes), n_nodes, n_bins))
        histograms[0] = _weighted_bincount(
            cells[0, :, 0], weights, n_nodes * n_bins
        ).reshape(n_nodes, n_bins)
        for pair in range(1, self.n_pairs + 1):
            joint = _weighted_bincount(
                cells[pair // 4, :, pair % 4], weights, n_nodes * n_bins**2
            )
            np.dot(joint.reshape(-1, n_bins), self.ones, out=histograms[pair].ravel())
            np.matmul(
                self.ones, joint.reshape(n_nodes, n_bins, n_bins), out=histograms[-pair]
            )
        left = np.empty((n_nodes, len(histograms), n_bins))
        np.matmul(histograms, self.goes_left, out=left.swapaxes(0, 1))
        left[:, 0, -1] = histograms[0].cumsum(axis=1)[:, -1]
        return left.reshape(n_nodes, -1)


def _weighted_bincount(
    indices: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    """Compute a weighted ``np.bincount`` without its scan for the maximum index."""
    totals = np.zeros(size)
    np.add.at(totals, indices.astype(np.intp), weights)
    return totals


def _fit_large_pool(
    pool: Pool, trees: int, depth: int, learning_rate: float, n_bins: int
) -> Ensemble | None:
    """Train one large pool, or return None on tied splits. Histograms are built only for each split's smaller side.

    Leaf totals are summed over the first feature's bins in the same order as in :func:`boost`, so that rounding matches.
    """
    binned = _PairedRows(pool, n_bins)
    base = pool[1].mean()
    n_rows = len(pool[1])
    all_left = n_bins - 1
    # Allocate a new array to get NumPy's canonical dtype object. ``np.add.at`` is much slower with an unpickled copy.
    residuals = np.subtract(pool[1], base, out=np.empty(n_rows))
    splits = np.zeros((trees, depth), int)
    leaves = np.zeros((trees, 2**depth))
    node_ids, all_rows, gains = (
        np.zeros(n_rows, np.uint16),
        np.arange(n_rows),
        np.empty((depth, len(binned.feature))),
    )
    # Left-side residual sums and row counts by node and split. Split ``all_left`` holds the totals of the entire node.
    sums, counts = histograms = np.empty((2, 2**depth, len(binned.feature)))
    root_sums, root_counts = (
        binned.by_split(all_rows, weights, node_ids)[0]
        for weights in (residuals, np.ones(n_rows))
    )
    node_totals = histograms[..., all_left:n_bins]
    counts_by_bin = np.zeros((2**depth, binned.edges.size))
    _build_histograms(binned.by_node, all_rows, residuals, node_ids, node_totals[:, :1])
    root_sums[all_left] = sums[0, all_left]
    for tree in range(trees):
        sums[0], counts[0], node_ids[:] = root_sums, root_counts, 0
        for level in range(depth):
            n_nodes = 1 << level
            gains[level] = _compute_pool_gains(sums[:n_nodes], counts[:n_nodes])
            gains[level, all_left] = gains[level, -1]
            split = splits[tree, level] = int(gains[level, :-1].argmax())
            goes_right = binned.bins[0, binned.feature[split]] > binned.bin[split]
            right_is_smaller = bool(2 * root_counts[split] > n_rows)
            side_rows = binned.side(split, goes_right, right_is_smaller)
            aggregate, buffer = (
                (binned.by_split, histograms)
                if level < depth - 1
                else (binned.by_node, node_totals)
            )
            left = buffer[:, :n_nodes]
            right = buffer[:, n_nodes : 2 * n_nodes]
            side_node_ids = _build_histograms(
                aggregate, side_rows, residuals, node_ids, right
            )
            if not right_is_smaller:
                np.subtract(left, right, out=right)
            left -= right
            node_ids += goes_right.view(np.uint8).astype(np.uint16) * n_nodes
        if not (
            _find_best_splits(gains)[1] > TIE * np.einsum("r,r", residuals, residuals)
        ).all():
            return None
        values = leaves[tree] = (
            learning_rate * sums[:, all_left] / (counts[:, all_left] + LEAF_L2_PENALTY)
        )
        residuals -= values.take(node_ids.astype(np.intp))
        # Update the root sums as if all rows took the last split's larger side, then correct for the smaller side.
        majority_values, minority_values = values.reshape(2, -1)[
            :: 1 if right_is_smaller else -1
        ]
        root_sums -= majority_values @ counts[:n_nodes]
        root_sums -= binned.by_split(
            side_rows,
            (minority_values - majority_values).take(side_node_ids),
            side_node_ids,
        )[0]
        counts_by_bin[:, all_left] = counts[:, all_left]
        root_sums[all_left] = (
            sums[:, all_left].cumsum()[-1]
            - np.dot(values[None], counts_by_bin)[0, all_left]
        )
    features = binned.feature[splits]
    return Ensemble(
        base, features, binned.edges[0, features, binned.bin[splits]], leaves
    )


def _build_histograms(
    aggregate: Callable,
    rows: np.ndarray,
    residuals: np.ndarray,
    node_ids: np.ndarray,
    out: np.ndarray,
) -> np.ndarray:
    """Write the residual sums and counts of ``rows`` to ``out``, and return those rows' node ids.

    Both are computed in one pass by adding to each row an offset much larger than any residual sum.
    """
    weights = residuals.take(rows)
    row_node_ids = node_ids.take(rows)
    offset, (sums, counts) = 4 * np.abs(weights).sum() + 1, out
    weights += offset
    packed = aggregate(rows, weights, row_node_ids, len(sums))
    np.rint(packed * (1 / offset), out=counts)
    np.subtract(packed, counts * offset, out=sums)
    return row_node_ids


def _compute_pool_gains(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the gains of :func:`_compute_split_gains` for one pool with separate sum and count arrays."""
    left = counts + LEAF_L2_PENALTY
    sizes = counts[:, -1:] + 2 * LEAF_L2_PENALTY
    deviation = left * (sums[:, -1:] / sizes)
    deviation -= sums
    deviation *= deviation
    left *= sizes - left
    deviation /= left
    return np.dot(sizes[:, 0], deviation)
