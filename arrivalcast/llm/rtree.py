"""An R-tree over count vectors for set similarity joins (Zhang, Li, Wang, Zhang, Xing and Yuan, 2017).

Tokens are hashed into buckets, and each set is represented as a point whose coordinates are its token counts per
bucket. The overlap of two sets is at most the sum of their element-wise minima. The upper corner of a bounding box
dominates every point inside it, so the same sum is an upper bound on the overlap with any set in a subtree.
"""

from collections.abc import Iterator

import numpy as np

from arrivalcast.llm.shingles import SimilarityConfig
from arrivalcast.llm.text import lengths_to_offsets, ranges

_FANOUT = 8


def build_count_vectors(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one count vector per set. The overlap bound is tight when the bucket count is close to the set size."""
    n_buckets = max(16, len(tokens) // len(sizes))
    flat_indices = (
        np.repeat(np.arange(len(sizes)) * n_buckets, sizes) + tokens % n_buckets
    )
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_buckets).reshape(
        -1, n_buckets
    )
    return counts.astype(np.min_scalar_type(counts.max()))


class CountTree:
    """A bulk-loaded R-tree. Each level stores its nodes' upper corners and the minimum set size in each subtree."""

    def __init__(self, points: np.ndarray):
        self._order = _order_for_bulk_load(points, np.arange(len(points)))
        corners = points[self._order]
        min_sizes = corners.sum(axis=1, dtype=np.int64)
        self._levels = [(corners, min_sizes)]
        while len(corners) > _FANOUT:
            child_offsets = np.arange(0, len(corners), _FANOUT)
            corners = np.maximum.reduceat(corners, child_offsets)
            min_sizes = np.minimum.reduceat(min_sizes, child_offsets)
            self._levels.insert(0, (corners, min_sizes))

    def search(self, point: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
        """Return the indices of candidates whose overlap bound with ``point`` meets the similarity threshold."""
        size = point.sum(dtype=np.int64)
        nodes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            max_overlaps = np.minimum(corners[nodes], point).sum(axis=1, dtype=np.int64)
            nodes = nodes[similarity.reached(max_overlaps, size, min_sizes[nodes])]
        return self._order[nodes]


def find_similar_sets(
    tokens: np.ndarray,
    sizes: np.ndarray,
    is_indexed: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(probe, matches, overlaps)`` for a similarity join of the non-indexed sets against the indexed sets.

    Runs a self-join if all sets are indexed. ``tokens`` holds the concatenated sets. Each pair is emitted once.
    """
    points = build_count_vectors(tokens, sizes)
    indexed = np.flatnonzero(is_indexed)
    tree = CountTree(points[indexed])
    is_self_join = is_indexed.all()
    unique_tokens, dense_ids = np.unique(tokens, return_inverse=True)
    in_probe = np.zeros(len(unique_tokens), bool)
    offsets = lengths_to_offsets(sizes)
    for probe in indexed[1:] if is_self_join else np.flatnonzero(~is_indexed):
        candidates = indexed[tree.search(points[probe], similarity)]
        if is_self_join:
            candidates = candidates[candidates < probe]
        if len(candidates):
            probe_tokens = dense_ids[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_tokens] = True
            is_shared = in_probe[
                dense_ids[ranges(offsets[candidates], sizes[candidates])]
            ]
            in_probe[probe_tokens] = False
            overlaps = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            is_match = similarity.reached(overlaps, sizes[probe], sizes[candidates])
            yield probe, candidates[is_match], overlaps[is_match]


def _order_for_bulk_load(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for spatial locality by recursively splitting the highest-variance axis at subtree boundaries."""
    if len(indices) <= _FANOUT:
        return indices
    split_axis = points[indices].var(axis=0, dtype=np.float32).argmax()
    indices = indices[np.argsort(points[indices, split_axis], kind="stable")]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _order_for_bulk_load(points, indices[:split]),
            _order_for_bulk_load(points, indices[split:]),
        ]
    )
