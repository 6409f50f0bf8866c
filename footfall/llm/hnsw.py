"""A hierarchical navigable small-world (HNSW) graph over one shard (Malkov and Yashunin, 2018).

Searches are vectorised across a batch of queries, so each step takes only a few array operations.
"""

from __future__ import annotations

import numpy as np

NO_NODE = -1

_DEGREE = 16
_EF_CONSTRUCTION = 40
_BATCH_SIZE = 256
# A beam entry packs a distance, a node ID and a low bit that is set once the node is expanded.
_EMPTY_ENTRY = np.iinfo(np.int64).max


class Graph:
    """An HNSW index of randomly ordered unit vectors, with an adjacency array per layer.

    Layer 0 holds all nodes, and each higher layer holds the first sixteenth of the one below. Each
    node also has implicit links to the previous and next node. These links are effectively random:
    they let a search escape dense clusters, and make it exhaustive when the beam is as wide as the
    graph.
    """

    def __init__(self, points: np.ndarray, layers: list[np.ndarray]):
        self.points, self.layers = points, layers

    @classmethod
    def build(cls, points: np.ndarray) -> Graph:
        """Build a graph by inserting the points in batches."""
        shapes = layer_shapes(len(points))
        graph = cls(points, [np.full(shape, NO_NODE, np.int32) for shape in shapes])
        for start in range(0, len(points), _BATCH_SIZE):
            graph._insert(np.arange(start, min(start + _BATCH_SIZE, len(points))))
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` approximate nearest neighbours of each query, padded with NO_NODE."""
        nearest = np.zeros((len(queries), 1), np.int64)
        for links in reversed(self.layers):
            width = beam if links is self.layers[0] else 1
            nearest = self._search_layer(queries, nearest[:, 0], links, width)
        return nearest

    def _search_layer(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        links: np.ndarray,
        width: int,
    ) -> np.ndarray:
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, NO_NODE] = visited[active, entry_points] = True
        results = np.full((len(queries), width), _EMPTY_ENTRY)
        results[:, :1] = self._entries(queries, entry_points[:, None])
        beams = results.copy()
        while len(active):
            rows = np.arange(len(active))
            best = (beams & 1).argmin(axis=1)
            nodes = (beams[rows, best] & 0xFFFFFFFF) >> 1
            beams[rows, best] |= 1
            neighbours = np.hstack(
                [links[nodes], (nodes[:, None] + [-1, 1]) % len(links)]
            )
            neighbours.sort(axis=1)
            unvisited = ~visited[active[:, None], neighbours]
            unvisited[:, 1:] &= neighbours[:, 1:] != neighbours[:, :-1]
            visited[active[:, None], neighbours] = True
            candidates = np.where(
                unvisited, self._entries(queries[active], neighbours), _EMPTY_ENTRY
            )
            beams = np.sort(np.hstack([beams, candidates]), axis=1)[:, :width]
            done = (beams & 1).all(axis=1)
            results[active[done]] = beams[done]
            active, beams = active[~done], beams[~done]
        return np.where(results == _EMPTY_ENTRY, NO_NODE, (results & 0xFFFFFFFF) >> 1)

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Pack distances and node IDs into int64 beam entries.

        Positive floats sort like their bit patterns, so one integer sort orders a beam by distance.
        """
        distances = np.float32(2) - self._closeness(queries, nodes)
        return distances.view(np.int32).astype(np.int64) << 32 | nodes << 1

    def _closeness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _insert(self, batch: np.ndarray) -> None:
        """Link new nodes to their nearest neighbours among existing nodes and within the batch."""
        num_existing = batch[0]
        nearest = np.zeros((len(batch), 1), np.int64)
        for links in reversed(self.layers):
            new_nodes = batch[batch < len(links)]
            if num_existing:
                width = _EF_CONSTRUCTION if len(new_nodes) else 1
                nearest = self._search_layer(
                    self.points[batch], nearest[:, 0], links[:num_existing], width
                )
            if len(new_nodes):
                similarities = self.points[new_nodes] @ self.points[new_nodes].T
                candidates = new_nodes[
                    np.argsort(-similarities, axis=1)[:, : _DEGREE + 1]
                ]
                if num_existing:
                    candidates = np.hstack([candidates, nearest[: len(new_nodes)]])
                neighbours = self._diverse(new_nodes, candidates)[:, :_DEGREE]
                links[new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(links, new_nodes, neighbours)

    def _link_back(
        self, links: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse links, pruning the neighbours of any node that exceeds the maximum degree."""
        sources = np.repeat(new_nodes, neighbours.shape[1])
        targets = neighbours.ravel()
        missing = (targets != NO_NODE) & (links[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.flatnonzero(missing)[np.argsort(targets[missing], kind="stable")]
        nodes, group_starts, rows = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        ranks = np.arange(len(order)) - group_starts[rows]
        max_degree = links.shape[1]
        for first_rank in range(0, ranks.max(initial=-1) + 1, _DEGREE):
            in_chunk = (first_rank <= ranks) & (ranks < first_rank + _DEGREE)
            candidates = np.full(
                (len(nodes), ranks[in_chunk].max() + 1 - first_rank), NO_NODE
            )
            candidates[rows[in_chunk], ranks[in_chunk] - first_rank] = sources[
                order[in_chunk]
            ]
            merged = np.sort(np.hstack([links[nodes], candidates]), axis=1)[:, ::-1]
            overflow_rows = np.flatnonzero(merged[:, max_degree] != NO_NODE)
            for start in range(0, len(overflow_rows), _BATCH_SIZE):
                batch = overflow_rows[start : start + _BATCH_SIZE]
                merged[batch] = self._diverse(nodes[batch], merged[batch])
            links[nodes] = merged[:, :max_degree]

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Rank candidates nearest first, applying the HNSW neighbour selection heuristic.

        A candidate closer to an already selected neighbour than to the node is moved to the end.
        """
        is_valid = (candidates != NO_NODE) & (candidates != nodes[:, None])
        similarities = np.where(
            is_valid, self._closeness(self.points[nodes], candidates), -np.inf
        )
        rows = np.arange(len(nodes))[:, None]
        order = np.argsort(-similarities, axis=1)
        candidates = np.where(is_valid, candidates, NO_NODE)[rows, order]
        selected = is_valid[rows, order]
        vectors = self.points.take(candidates, axis=0)
        is_diverse = (
            vectors @ vectors.transpose(0, 2, 1)
            <= similarities[rows, order][:, None, :]
        )
        for rank in range(candidates.shape[1] - 1):
            selected[:, rank + 1 :] &= (
                is_diverse[:, rank, rank + 1 :] | ~selected[:, rank, None]
            )
        return candidates[rows, np.argsort(~selected, axis=1, kind="stable")]


def layer_shapes(size: int) -> list[tuple[int, int]]:
    """Return (node count, maximum degree) for each layer of a graph of `size` points."""
    shapes = [(size, 2 * _DEGREE)]
    while (size := size // _DEGREE) > 1:
        shapes.append((size, _DEGREE))
    return shapes
