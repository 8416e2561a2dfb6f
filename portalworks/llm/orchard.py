"""Vectorized nearest-centroid search using Orchard's algorithm (1991).

By the triangle inequality, a centroid can be pruned if it is more than twice as far from the current best
centroid as the query vector is. Each centroid stores a list of the others sorted by distance. The search
scans the current best centroid's list, switches lists whenever it finds a closer one, and stops at that bound.
"""

from typing import NamedTuple

import numpy as np

from portalworks.llm.vectors import squared_norms


class NearestCentroids(NamedTuple):
    """The nearest centroid and squared distance for each vector, and the total number of distance computations."""

    centroids: np.ndarray
    distances: np.ndarray
    measured: int


class NeighbourLists:
    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        pairwise_distances = np.stack(
            [squared_norms(centroids - centroid) for centroid in centroids]
        )
        self._neighbours = np.argsort(pairwise_distances, axis=1, kind="stable")
        # Check a neighbour only if the vector's squared distance is at least 1/4 of that between the two centroids.
        self._needed_from = -(
            -np.take_along_axis(pairwise_distances, self._neighbours, axis=1) // 4
        )
        self._axis = centroids.var(axis=0).argmax()
        self._along_axis = np.argsort(centroids[:, self._axis], kind="stable")

    def nearest(self, vectors: np.ndarray) -> NearestCentroids:
        """Find the nearest centroid for each vector.

        Ties go to the lowest index, so a search stops only when the bound is strictly exceeded.
        """
        best = self._first_guess(vectors)
        distances = squared_norms(vectors - self.centroids[best])
        active_rows = np.arange(len(vectors))
        cursors = np.zeros(len(vectors), np.int64)
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        visited[active_rows, best] = True
        while len(active_rows):
            active_rows = active_rows[
                self._needed_from[best[active_rows], cursors[active_rows]]
                <= distances[active_rows]
            ]
            candidates = self._neighbours[best[active_rows], cursors[active_rows]]
            cursors[active_rows] += 1
            is_new = ~visited[active_rows, candidates]
            rows = active_rows[is_new]
            candidates = candidates[is_new]
            visited[rows, candidates] = True
            new_distances = squared_norms(vectors[rows] - self.centroids[candidates])
            is_better = (new_distances < distances[rows]) | (
                (new_distances == distances[rows]) & (candidates < best[rows])
            )
            improved_rows = rows[is_better]
            best[improved_rows], distances[improved_rows], cursors[improved_rows] = (
                candidates[is_better],
                new_distances[is_better],
                0,
            )
            active_rows = active_rows[cursors[active_rows] < len(self.centroids)]
        return NearestCentroids(best, distances, int(visited.sum()))

    def _first_guess(self, vectors: np.ndarray) -> np.ndarray:
        """Return the centroid closest to each vector along the axis of highest centroid variance."""
        sorted_coords = self.centroids[self._along_axis, self._axis]
        return self._along_axis[
            np.searchsorted(
                (sorted_coords[1:] + sorted_coords[:-1]) / 2, vectors[:, self._axis]
            )
        ]
