"""A hierarchical navigable small world (HNSW) index for inner product search (Malkov and Yashunin, 2020).

Nodes are numbered in random order, and layer ``l`` holds the first ``n / degree**l`` of them. Each layer is a single
adjacency array with a fixed number of neighbours per node, padded with -1. Queries are processed in batches, so each
search step is vectorized with NumPy across the batch.
"""

from typing import NamedTuple

import numpy as np

_INSERT_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4
_DESCENT_BEAM_WIDTH = 4
# Number of vector elements gathered per chunk, small enough for the copies to stay in the CPU cache.
_GATHERED = 2**15


class HnswGraph(NamedTuple):
    """An HNSW index. ``layers[0]`` contains every node, and node 0 is the entry point of the top (last) layer."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours for each query, unordered and padded with -1."""
        results = []
        for batch in np.array_split(queries, -(-len(queries) // _INSERT_BATCH_SIZE)):
            nodes = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                nodes, _ = _search_layer(
                    self.vectors, layer, batch, nodes, min(beam, _DESCENT_BEAM_WIDTH)
                )
            results.append(
                _search_layer(self.vectors, self.layers[0], batch, nodes, beam)[0]
            )
        return np.concatenate(results)


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
    """Build an index in batches from ``vectors``, which must be shuffled. The bottom layer has twice the degree."""
    sizes = [len(vectors)]
    while sizes[-1] > degree:
        sizes.append(-(-sizes[-1] // degree))
    layers = [
        np.full((size, degree if level else 2 * degree), -1, np.int32)
        for level, size in enumerate(sizes)
    ]

    inserted = 1
    while inserted < len(vectors):
        end = min(
            2 * inserted,
            inserted + _INSERT_BATCH_SIZE,
            *(size for size in sizes if size > inserted)
        )
        new_nodes = np.arange(inserted, end, dtype=np.int32)
        # Nodes in the same batch are not reachable through the graph yet, so compare them by brute force.
        peers = np.where(new_nodes[:, None] == new_nodes, -1, new_nodes)
        peer_scores = np.where(
            peers < 0, -np.inf, vectors[new_nodes] @ vectors[new_nodes].T
        )
        nodes = np.zeros((len(new_nodes), 1), np.int32)
        for layer in layers[::-1]:
            in_layer = inserted < len(layer)
            nodes, scores = _search_layer(
                vectors,
                layer,
                vectors[new_nodes],
                nodes,
                beam if in_layer else _DESCENT_BEAM_WIDTH,
            )
            if in_layer:
                candidates, _ = _top_k(
                    beam, np.hstack([scores, peer_scores]), np.hstack([nodes, peers])
                )
                _link_nodes(vectors, layer, new_nodes, candidates)
        inserted = end
    return HnswGraph(vectors, layers)


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a best-first search on one layer until every node in each query's beam has been expanded."""
    nodes = np.full((len(queries), beam), -1, np.int32)
    scores = np.full(nodes.shape, -np.inf)
    pending = np.zeros(nodes.shape, bool)
    # Each query has one flag for the -1 padding, pre-marked as visited, followed by one flag per node.
    visited = np.zeros(len(queries) * (len(layer) + 1), bool)
    query_offsets = np.arange(1, len(visited), len(layer) + 1)
    visited[query_offsets - 1] = True
    active, frontier = np.arange(len(queries)), [entry_points]
    while len(active):
        is_new = []
        for neighbours in frontier:
            flag_indices = query_offsets[active, None] + neighbours
            is_new.append(~visited.take(flag_indices))
            visited[flag_indices] = True
        is_new = np.hstack(is_new)
        candidates = np.where(is_new, np.hstack(frontier), -1)
        candidate_scores = np.full(candidates.shape, -np.inf)
        pairs = np.flatnonzero(is_new)
        candidate_scores.put(
            pairs,
            _inner_products(
                vectors,
                candidates.take(pairs),
                queries,
                active[pairs // is_new.shape[1]],
            ),
        )
        nodes[active], pending[active], scores[active] = _top_k(
            beam,
            np.hstack([scores[active], candidate_scores]),
            np.hstack([nodes[active], candidates]),
            np.hstack([pending[active], is_new]),
        )

        active = active[pending[active].any(axis=1)]
        indices = np.broadcast_to(np.arange(beam), (len(active), beam))
        indices, _ = _top_k(
            _EXPANDED_PER_STEP,
            np.where(pending[active], scores[active], -np.inf),
            indices,
        )
        frontier = [
            np.where(pending[active, idx, None], layer[nodes[active, idx]], -1)
            for idx in indices.T
        ]
        pending[active[:, None], indices] = False
    return nodes, scores


def _inner_products(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray, query_ids: np.ndarray
) -> np.ndarray:
    """Compute the inner product of ``vectors[nodes[i]]`` and ``queries[query_ids[i]]`` for each ``i``."""
    products = np.empty(len(nodes))
    chunk_size = max(1, _GATHERED // vectors.shape[1])
    for start in range(0, len(nodes), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i",
            vectors.take(nodes[chunk], axis=0),
            queries.take(query_ids[chunk], axis=0),
        )
    return products


def _top_k(k: int, scores: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Select the ``k`` highest scores per row. Return the matching entries of ``arrays``, followed by the scores."""
    indices = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
    return _take_along_rows(indices, *arrays, scores)


def _take_along_rows(indices: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Apply a row-wise ``take_along_axis`` to several arrays of the same shape, reusing one flat index."""
    flat_indices = indices + np.arange(len(indices))[:, None] * arrays[0].shape[1]
    return [array.take(flat_indices) for array in arrays]


def _link_nodes(
    vectors: np.ndarray,
    layer: np.ndarray,
    new_nodes: np.ndarray,
    candidates: np.ndarray,
) -> None:
    """Add bidirectional edges between new nodes and selected candidates, pruning adjacency lists that overflow."""
    max_degree = layer.shape[1]
    selected = _select_neighbours(
        vectors, new_nodes, candidates, max(1, max_degree * 3 // 4)
    )
    sources = np.repeat(new_nodes, selected.shape[1])[selected.ravel() >= 0]
    targets = selected[selected >= 0]
    affected = np.union1d(new_nodes, targets)
    nodes = np.concatenate([sources, targets, np.repeat(affected, max_degree)]).astype(
        np.int64
    )
    neighbours = np.concatenate([targets, sources, layer[affected].ravel()])
    # Deduplicating edges by sorting is many times faster than the hash table used by ``np.unique``.
    edge_keys = np.sort((nodes * len(layer) + neighbours)[neighbours >= 0])
    nodes, neighbours = np.divmod(
        edge_keys[np.diff(edge_keys, prepend=-1) > 0], len(layer)
    )

    rows = np.searchsorted(affected, nodes)
    degrees = np.bincount(rows, minlength=len(affected))
    adjacency = np.full((len(affected), max(max_degree, degrees.max())), -1, np.int32)
    adjacency[rows, np.arange(len(rows)) - (np.cumsum(degrees) - degrees)[rows]] = (
        neighbours
    )
    layer[affected] = adjacency[:, :max_degree]
    overflowing = np.argsort(-degrees, kind="stable")[
        : np.count_nonzero(degrees > max_degree)
    ]
    for start in range(0, len(overflowing), _INSERT_BATCH_SIZE // 4):
        chunk = overflowing[start : start + _INSERT_BATCH_SIZE // 4]
        layer[affected[chunk]] = _select_neighbours(
            vectors, affected[chunk], adjacency[chunk, : degrees[chunk[0]]], max_degree
        )


def _select_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Select up to ``k`` neighbours per node using the HNSW diversity heuristic.

    Prefer candidates closer to the node than to any neighbour already selected, then backfill with the nearest.
    This spreads edges in different directions, which keeps dense clusters connected to the rest of the graph.
    """
    width = candidates.shape[1]
    scores = _inner_products(
        vectors, candidates.ravel(), vectors, np.repeat(nodes, width)
    ).reshape(-1, width)
    scores[candidates < 0] = -np.inf
    candidates, scores = _take_along_rows(
        np.argsort(-scores, axis=1, kind="stable"), candidates, scores
    )
    # Put nodes on the last axis so that each iteration of the second loop reads contiguous memory.
    dominates = np.empty((width, width, len(nodes)), bool)
    chunk_size = max(1, _GATHERED // (width * vectors.shape[1]))
    for start in range(0, len(nodes), chunk_size):
        chunk = slice(start, start + chunk_size)
        points = vectors.take(candidates[chunk], axis=0)
        dominates[..., chunk] = (
            points @ points.transpose(0, 2, 1) > scores[chunk, None, :]
        ).transpose(1, 2, 0)
    pruned = np.ascontiguousarray(candidates.T < 0)
    for rank in range(width - 1):
        pruned[rank + 1 :] |= dominates[rank, rank + 1 :] & ~pruned[rank]
    return np.take_along_axis(
        candidates, np.argsort(pruned.T, axis=1, kind="stable")[:, :k], axis=1
    )
