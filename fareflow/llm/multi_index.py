"""Product quantizer for an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

Each half of a vector is quantized with its own codebook, so ``K`` centroids per half give ``K * K``
cells. A query ranks the centroids of each half once, then uses a heap to yield cells lazily in
order of summed distance, without scoring every cell.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

KMEANS_ITERATIONS = 15


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm from the first ``k`` points. Empty clusters keep their centroids."""
    centroids = points[:k].copy()
    for _ in range(KMEANS_ITERATIONS):
        labels = _nearest(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids


@dataclass(frozen=True)
class Quantiser:
    """Two-codebook quantizer. Centroids ``i`` and ``j`` map to cell ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Quantiser":
        """Train both codebooks on the distinct rows of a sample."""
        points = np.random.default_rng(0).permutation(np.unique(sample, axis=0))
        return cls(
            *(
                _kmeans(half, num_centroids)
                for half in np.array_split(points, 2, axis=1)
            )
        )

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell ID for each row of ``vectors``."""
        left, right = np.array_split(vectors, 2, axis=1)
        return _nearest(left, self.first) * len(self.second) + _nearest(
            right, self.second
        )

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell IDs, nearest first, using negative inner product as per-half distance."""
        split = self.first.shape[1]
        width = len(self.second)
        left, right = -(self.first @ query[:split]), -(self.second @ query[split:])
        rows, columns = (
            np.argsort(half, kind="stable").tolist() for half in (left, right)
        )
        left, right = left[rows].tolist(), right[columns].tolist()
        heap = [(left[0] + right[0], 0, 0)]
        while heap:
            _, i, j = heappop(heap)
            yield rows[i] * width + columns[j]
            if j + 1 < width:
                heappush(heap, (left[i] + right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heappush(heap, (left[i + 1] + right[0], i + 1, 0))
