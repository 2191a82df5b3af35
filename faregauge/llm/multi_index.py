"""The grid of an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, and each pair of centroids defines a cell. Two
small codebooks thus produce a fine grid, whose cells can be traversed in order of distance from a
query without computing the distance to every cell.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_ASSIGNMENT_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Grid:
    """Two codebooks, where cell ``i * len(second) + j`` pairs ``first[i]`` with ``second[j]``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int, seed: int = 0) -> "Grid":
        """Train a k-means codebook of up to ``centroids`` entries for each subvector."""
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _k_means(subvectors, centroids, rng)
                for subvectors in _split_subvectors(sample)
            )
        )

    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def size(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_codes, second_codes = map(
            _nearest_centroids, _split_subvectors(vectors), (self.first, self.second)
        )
        return first_codes * len(self.second) + second_codes

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells in order of increasing distance from the query.

        With both codebooks sorted by distance, a cell becomes a candidate only after the cell to
        its left (or above it, in the first column) is visited. A heap holds just that frontier.
        """
        first_dists, second_dists = self._distances(query)
        row_offsets = (np.argsort(first_dists) * len(second_dists)).tolist()
        row_dists = sorted(first_dists.tolist())
        column_ids = np.argsort(second_dists).tolist()
        column_dists = sorted(second_dists.tolist())
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield row_offsets[row] + column_ids[column]
            if column + 1 < len(column_dists):
                heapq.heappush(
                    frontier,
                    (row_dists[row] + column_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < len(row_dists):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0)
                )

    def visits_to_reach(self, query: np.ndarray, cell: int) -> int:
        """Return an upper bound on the number of cells :meth:`traverse` yields to reach ``cell``."""
        distances = np.add.outer(*self._distances(query)).ravel()
        return int(np.count_nonzero(distances <= distances[cell]))

    def _distances(self, query: np.ndarray) -> list[np.ndarray]:
        pairs = zip(_split_subvectors(query), (self.first, self.second))
        return [
            np.square(centroids - subvector).sum(axis=1)
            for subvector, centroids in pairs
        ]


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _ASSIGNMENT_BATCH_SIZE + 1)
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = points[rng.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
