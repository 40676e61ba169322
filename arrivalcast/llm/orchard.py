"""Exact nearest neighbour search in a codebook, pruned using the triangle inequality (Orchard, 1991).

If the current best entry is at distance ``d`` from a point, any entry at least as close must lie within ``2 * d`` of
that entry. Each entry therefore stores all others in a neighbour list, sorted by ascending distance. A search scans the
current best entry's list, switches lists whenever it finds a better entry, skips visited entries, and stops once the
listed distance exceeds ``2 * d``. Searches run in batches, so that each step is vectorised with NumPy.
"""

from typing import NamedTuple

import numpy as np

# Limits the size of the visited mask (points x codebook entries) for each batch.
_MAX_MARKS_PER_BATCH = 2**22


class NearestEntries(NamedTuple):
    """Per-point search results: the nearest entry, its squared distance, and the number of distances computed."""

    entries: np.ndarray
    errors: np.ndarray
    measured: np.ndarray


class NeighbourLists:
    """Sorted neighbour lists for a codebook of integer vectors. All distances are squared and exact."""

    def __init__(self, codebook: np.ndarray):
        self._codebook = codebook
        pairwise_distances = np.stack(
            [_squared_norms(codebook - entry) for entry in codebook]
        )
        # Each entry sorts last in its own list, with a sentinel distance that terminates any scan.
        np.fill_diagonal(pairwise_distances, np.iinfo(pairwise_distances.dtype).max)
        self._neighbours = np.argsort(pairwise_distances, axis=1, kind="stable")
        self._gaps = np.take_along_axis(pairwise_distances, self._neighbours, axis=1)
        self._central = _squared_norms(
            codebook - codebook.sum(axis=0) // len(codebook)
        ).argmin()

    def search(self, points: np.ndarray) -> NearestEntries:
        """Find the nearest codebook entry for each point, breaking ties by lowest index."""
        batches = np.array_split(
            points, 1 + len(points) * len(self._codebook) // _MAX_MARKS_PER_BATCH
        )
        return NearestEntries(
            *map(np.concatenate, zip(*map(self._search_together, batches)))
        )

    def _search_together(self, points: np.ndarray) -> NearestEntries:
        best_entries = np.full(len(points), self._central)
        best_distances = _squared_norms(points - self._codebook[self._central])
        visited = np.zeros((len(points), len(self._codebook)), bool)
        visited[:, self._central] = True
        # Each active search has a cursor into the flattened neighbour lists.
        active_indices = np.arange(len(points))
        cursors = best_entries * len(self._codebook)
        while len(active_indices):
            # Distances are squared, so the 2x bound becomes 4x. It is inclusive because an entry on the bound may tie.
            within_bound = (
                self._gaps.take(cursors) <= 4 * best_distances[active_indices]
            )
            active_indices = active_indices[within_bound]
            cursors = cursors[within_bound]
            candidates = self._neighbours.take(cursors)
            cursors += 1

            unvisited = np.flatnonzero(~visited[active_indices, candidates])
            point_indices = active_indices[unvisited]
            candidates = candidates[unvisited]
            visited[point_indices, candidates] = True
            distances = _squared_norms(
                points.take(point_indices, axis=0)
                - self._codebook.take(candidates, axis=0)
            )
            is_better = (distances < best_distances[point_indices]) | (
                distances == best_distances[point_indices]
            ) & (candidates < best_entries[point_indices])
            (
                best_entries[point_indices[is_better]],
                best_distances[point_indices[is_better]],
            ) = (candidates[is_better], distances[is_better])
            cursors[unvisited[is_better]] = candidates[is_better] * len(self._codebook)
        return NearestEntries(best_entries, best_distances, visited.sum(axis=1))


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)
