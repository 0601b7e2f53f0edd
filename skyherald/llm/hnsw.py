"""Hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) for one shard of unit vectors.

Nodes are numbered in random order, so that each layer is a prefix of the one below and node 0 is the
entry point. Graph traversal is vectorised over a batch of queries or nodes to insert.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from skyherald.llm.blocks import positions_within_runs

NO_NODE = -1

# Maximum number of elements in the largest array allocated for a batch.
_BATCH_CELLS = 4_000_000
# Nodes in the same batch cannot find each other, so each batch grows the graph by at most this fraction.
_BATCH_GROWTH_RATE = 0.125


@dataclass(frozen=True)
class Graph:
    """HNSW graph where `layers[l][n]` lists the neighbours of node n on layer l, padded with `NO_NODE`."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Self:
        """Build a graph with up to `degree` neighbours per node and layer, or twice that on the bottom layer."""
        graph = cls(
            vectors,
            [
                np.full(shape, NO_NODE, np.int32)
                for shape in _layer_shapes(len(vectors), degree)
            ],
        )
        start = 1
        while start < len(vectors):
            stop = min(
                len(vectors),
                start
                + min(graph._batch_rows(beam), 1 + int(start * _BATCH_GROWTH_RATE)),
            )
            graph._insert(np.arange(start, stop), degree, beam)
            start = stop
        graph._adopt_orphans(degree)
        return graph

    @classmethod
    def from_flat(
        cls,
        vectors: np.ndarray,
        neighbours: np.ndarray,
        offsets: np.ndarray,
        degree: int,
    ) -> Self:
        shapes = _layer_shapes(len(vectors), degree)
        return cls(
            vectors,
            [neighbours[indices] for indices in _iter_flat_indices(offsets, shapes)],
        )

    def to_flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat neighbour array, ordered by node and then layer (bottom first), and per-node offsets."""
        lengths = np.zeros(len(self.vectors) + 1, np.int32)
        for layer in self.layers:
            lengths[1 : len(layer) + 1] += layer.shape[1]
        offsets = np.cumsum(lengths, dtype=np.int32)
        neighbours = np.empty(offsets[-1], np.int32)
        for indices, layer in zip(
            _iter_flat_indices(offsets, [layer.shape for layer in self.layers]),
            self.layers,
        ):
            neighbours[indices] = layer
        return neighbours, offsets

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` nearest nodes found for each query, nearest first and padded with `NO_NODE`."""
        results, batch_size = [], self._batch_rows(beam)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            nodes = np.zeros((len(batch), 1), np.int32)
            for layer in reversed(self.layers[1:]):
                nodes, _ = self._walk(layer, batch, nodes, 1)
            results.append(self._walk(self.layers[0], batch, nodes, beam)[0])
        return np.concatenate(results)

    def _batch_rows(self, beam: int) -> int:
        n_nodes, dimensions = self.vectors.shape
        return max(1, _BATCH_CELLS // max(beam * max(beam, dimensions), n_nodes // 8))

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        entry_points = np.zeros((len(new_nodes), 1), np.int32)
        for layer in reversed(self.layers):
            in_layer = new_nodes < len(layer)
            entry_points[~in_layer] = self._walk(
                layer, self.vectors[new_nodes[~in_layer]], entry_points[~in_layer], 1
            )[0]
            if in_layer.any():
                nodes, similarities = self._walk(
                    layer,
                    self.vectors[new_nodes[in_layer]],
                    entry_points[in_layer],
                    beam,
                )
                entry_points[in_layer] = nodes[:, :1]
                layer[new_nodes[in_layer], :degree] = self._diverse(
                    nodes, similarities, degree
                )
                self._link_back(layer, new_nodes[in_layer], beam)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search one layer best-first until each query's `beam` nearest candidates have all been expanded."""
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        nodes[:, :1] = entry_points
        similarities = self._nearness(queries, nodes)
        is_unexpanded = nodes != NO_NODE
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        np.put_along_axis(visited, entry_points, True, axis=1)
        while len(active := np.flatnonzero(is_unexpanded.any(axis=1))):
            nearest = is_unexpanded[active].argmax(axis=1)
            is_unexpanded[active, nearest] = False
            neighbours = layer[nodes[active, nearest]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True
            merged = np.hstack(
                [similarities[active], self._nearness(queries[active], neighbours)]
            )
            top_idx = np.argsort(-merged, axis=1, kind="stable")[:, :beam]
            top_idx += np.arange(len(active))[:, None] * merged.shape[1]
            similarities[active] = merged.take(top_idx)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_idx)
            is_unexpanded[active] = np.hstack(
                [is_unexpanded[active], neighbours != NO_NODE]
            ).take(top_idx)
        return nodes, similarities

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, cosines)

    def _diverse(
        self, nodes: np.ndarray, similarities: np.ndarray, count: int
    ) -> np.ndarray:
        """Select `count` neighbours from candidates sorted by similarity, using the HNSW diversity heuristic.

        Candidates closer to an already selected neighbour than to the query only fill leftover slots.
        """
        vectors = self.vectors.take(nodes, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :]
        is_selected = nodes != NO_NODE
        for rank in range(nodes.shape[1] - 1):
            is_selected[:, rank + 1 :] &= ~(
                dominates[:, rank, rank + 1 :] & is_selected[:, rank, None]
            )
        return np.take_along_axis(
            nodes, np.argsort(~is_selected, axis=1, kind="stable")[:, :count], axis=1
        )

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray, beam: int) -> None:
        """Add reverse edges to the new nodes in chunks, pruning each neighbour list with the diversity heuristic."""
        width, (rows, cols) = layer.shape[1], np.nonzero(layer[new_nodes] != NO_NODE)
        order = np.argsort(layer[new_nodes[rows], cols], kind="stable")
        sources = new_nodes[rows][order]
        targets = layer[new_nodes[rows], cols][order]
        chunk_ids, slots = np.divmod(
            positions_within_runs(np.unique(targets, return_counts=True)[1]), width // 2
        )
        for chunk_id in range(chunk_ids.max() + 1):
            unique_targets, target_rows = np.unique(
                targets[chunk_ids == chunk_id], return_inverse=True
            )
            candidates = np.full((len(unique_targets), width // 2), NO_NODE, np.int32)
            candidates[target_rows, slots[chunk_ids == chunk_id]] = sources[
                chunk_ids == chunk_id
            ]
            for start in range(
                0, len(unique_targets), batch_size := self._batch_rows(beam)
            ):
                batch = unique_targets[start : start + batch_size]
                nodes = np.hstack(
                    [layer[batch], candidates[start : start + batch_size]]
                )
                similarities = self._nearness(self.vectors[batch], nodes)
                order = np.argsort(-similarities, axis=1, kind="stable")
                ordered = (
                    np.take_along_axis(values, order, axis=1)
                    for values in (nodes, similarities)
                )
                layer[batch] = self._diverse(*ordered, width)

    def _adopt_orphans(self, beam: int) -> None:
        """Reconnect outliers that pruning has left unreachable.

        A node missing from the search results for its own vector is linked from the nearest node found.
        """
        layer = self.layers[0]
        results = self.search(self.vectors, beam)
        for orphan in np.flatnonzero(
            (results != np.arange(len(layer))[:, None]).all(axis=1)
        ):
            nearest = results[orphan, 0]
            if layer[nearest, -1] not in layer[orphan]:
                layer[orphan, -1] = layer[nearest, -1]
            layer[nearest, -1] = orphan


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(n_nodes, 2 * degree)]
    while (n_nodes := n_nodes // degree) > 1:
        shapes.append((n_nodes, degree))
    return shapes


def _iter_flat_indices(offsets: np.ndarray, shapes: list[tuple[int, int]]):
    layer_offset = 0
    for n_nodes, width in shapes:
        yield offsets[:n_nodes, None] + layer_offset + np.arange(width)
        layer_offset += width
