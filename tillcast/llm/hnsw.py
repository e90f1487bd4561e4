"""Per-shard HNSW (hierarchical navigable small world) index for inner-product search (Malkov and Yashunin, 2018).

Nodes arrive in random order, so each layer is simply a prefix of the nodes. All layers are stored in one flat array of
neighbour slots, bottom layer first, with -1 marking an empty slot. Inserts and queries are processed in batches.
"""

from collections.abc import Iterator

import numpy as np

from tillcast.llm.arrays import (
    changes,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    iter_slices,
)

# Number of searches per batch, and number of nodes each search expands per step.
_SEARCHES, _STRIDE = 256, 4


class Graph:
    """HNSW graph over ``vectors``. A node gets ``degree`` neighbours on insertion and can hold up to twice as many."""

    def __init__(
        self, vectors: np.ndarray, degree: int, slots: np.ndarray | None = None
    ):
        self.vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
        self.degree = degree
        self.sizes = [len(vectors)]
        while self.sizes[-1] > 1:
            self.sizes.append(max(1, self.sizes[-1] // degree))
        self.slots = (
            np.full(sum(self.sizes) * (2 * degree + 1), -1, np.int32)
            if slots is None
            else slots
        )
        self.layers = np.split(
            self.slots.reshape(-1, 2 * degree + 1), counts_to_offsets(self.sizes)[1:-1]
        )

    def build(self, beam_width: int) -> "Graph":
        """Insert all nodes, selecting each node's neighbours from its top ``beam_width`` search results."""
        for batch in self._waves():
            nodes = np.arange(batch.start, batch.stop)
            nearest = np.zeros((len(nodes), 1), np.int32)
            for layer in reversed(self.layers):
                in_layer = batch.start < len(layer)
                nearest = self._search_layer(
                    layer,
                    self.vectors[batch],
                    nearest,
                    min(beam_width, batch.start) if in_layer else 1,
                )
                if in_layer:
                    self._link(layer[:, :-1], nodes, nearest)
        # Use the last slot to connect all nodes in a ring, so that every node stays reachable after pruning.
        self.layers[0][:, -1] = np.roll(np.arange(len(self.vectors)), -1)
        return self

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes found for each query, best first, or all nodes if there are fewer."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        results = []
        for batch in iter_slices(len(queries), _SEARCHES):
            entry_points = np.zeros((len(queries[batch]), 1), np.int32)
            for layer in self.layers[:0:-1]:
                entry_points = self._search_layer(
                    layer, queries[batch], entry_points, 1
                )
            results.append(
                self._search_layer(
                    self.layers[0],
                    queries[batch],
                    entry_points,
                    min(beam_width, len(self.vectors)),
                )
            )
        return np.concatenate(results)

    def _waves(self) -> Iterator[slice]:
        """Yield insertion batches of nodes that share the same top layer.

        Nodes in a batch cannot find each other during insertion, so batches are kept small relative to the graph.
        """
        start = 1
        for size in reversed(self.sizes):
            while start < size:
                stop = min(size, start + min(_SEARCHES, max(1, start // 4)))
                yield slice(start, stop)
                start = stop

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        return np.where(nodes >= 0, products, -np.inf)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a beam search on one layer, expanding the best unexpanded nodes until none remain in any query's beam."""
        rows = np.arange(len(queries))[:, None]
        # Both arrays have an extra sentinel column, which is where the -1 of an empty slot indexes.
        visited, expanded = (
            np.zeros((len(queries), len(layer) + 1), dtype)
            for dtype in (np.uint16, bool)
        )
        visited[rows, entry_points], expanded[:, -1] = 1, True
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, max(0, beam_width - entry_points.shape[1]))),
            constant_values=-1,
        )
        nodes, scores = _top_k(nodes, self._scores(queries, nodes), beam_width)
        while len(rows := rows[~expanded[rows, nodes[rows[:, 0]]].all(axis=1)]):
            active = rows[:, 0]
            frontier = nodes[
                rows,
                np.argsort(expanded[rows, nodes[active]], axis=1, kind="stable")[
                    :, :_STRIDE
                ],
            ]
            candidates = np.where(
                expanded[rows, frontier][:, :, None], -1, layer[frontier]
            ).reshape(len(rows), -1)
            expanded[rows, frontier] = True
            # Deduplicate within a step: each occurrence of a node writes its own tag, and only the last write counts.
            is_new = visited[rows, candidates] == 0
            tags = np.arange(1, candidates.shape[1] + 1, dtype=np.uint16)
            visited[rows, candidates] = tags
            candidates = np.sort(
                np.where(is_new & (visited[rows, candidates] == tags), candidates, -1),
                axis=1,
            )
            candidates = candidates[:, (candidates >= 0).any(axis=0)]
            merged_scores = np.hstack(
                [scores[active], self._scores(queries[active], candidates)]
            )
            nodes[active], scores[active] = _top_k(
                np.hstack([nodes[active], candidates]), merged_scores, beam_width
            )
        return nodes

    def _link(
        self, layer: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Add bidirectional edges between new nodes and their neighbours, pruning neighbour lists that overflow."""
        selected = self._diverse(nodes, candidates, self.degree)
        layer[nodes, : selected.shape[1]] = selected
        sources = np.broadcast_to(nodes[:, None], selected.shape)[selected >= 0]
        targets = selected[selected >= 0]
        order = np.lexsort(
            (-(self.vectors[sources] * self.vectors[targets]).sum(axis=1), targets)
        )
        starts, counts = find_runs(changes(targets[order]))
        targets = targets[order[starts]]
        counts = np.minimum(counts, self.degree)
        reverse_edges = np.full((len(targets), counts.max()), -1, np.int32)
        reverse_edges[parent_indices(counts), concat_ranges(0, counts)] = sources[
            order[concat_ranges(starts, counts)]
        ]
        edges = np.sort(np.hstack([layer[targets], reverse_edges]), axis=1)[:, ::-1]
        needs_pruning = edges[:, layer.shape[1]] >= 0
        layer[targets] = edges[:, : layer.shape[1]]
        layer[targets[needs_pruning]] = self._diverse(
            targets[needs_pruning], edges[needs_pruning], layer.shape[1]
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours with the HNSW diversity heuristic.

        Prefer candidates that are closer to the node than to any candidate already selected, then fill the remaining
        slots with the highest-scoring pruned candidates.
        """
        candidates, scores = _top_k(
            candidates,
            self._scores(self.vectors[nodes], candidates),
            candidates.shape[1],
        )
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1).copy() > scores[:, None, :]
        is_selected = candidates >= 0
        for rank in range(candidates.shape[1] - 1):
            is_selected[:, rank + 1 :] &= ~(
                dominates[:, rank, rank + 1 :] & is_selected[:, rank, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(~is_selected, axis=1, kind="stable")[:, :max_neighbours],
            axis=1,
        )


def _top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = (
        np.argsort(-scores, axis=1)[:, :k]
        + np.arange(len(nodes))[:, None] * nodes.shape[1]
    )
    return nodes.take(order), scores.take(order)
