"""Cluster near-duplicates by finding the connected components of their similarity graph."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.operators.graphs import connected_components
from footfall.scratch import materialize

LINKS = "low long, high long"
LINKS_PER_TASK = 500_000


def spanning_edges(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Reduce node pairs to about one edge per node, preserving connected components.

    Tasks apply this to their matches to avoid emitting a row for every pair within a component.
    """
    buffer, edge_count = [], 0
    for left, right in pairs:
        buffer.append(np.stack([left, right]))
        edge_count += len(left)
        if edge_count > LINKS_PER_TASK:
            buffer = [_to_star_edges(np.hstack(buffer))]
            edge_count = buffer[0].shape[1]
            if edge_count > LINKS_PER_TASK // 2:
                yield pa.record_batch(list(buffer.pop()), names=["low", "high"])
                edge_count = 0
    if edge_count:
        yield pa.record_batch(
            list(_to_star_edges(np.hstack(buffer))), names=["low", "high"]
        )


def component_roots(links: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's smallest node."""
    roots = connected_components(materialize(links, "links"))
    return materialize(roots.filter("node != root"), "roots")


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Link each node directly to its component's smallest node via hooking and pointer jumping."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    node_indices = np.arange(len(nodes))
    roots = node_indices.copy()
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes[roots], nodes])[:, roots != node_indices]
