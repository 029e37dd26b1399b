"""A hierarchical k-means tree with best-bin-first search.

Based on Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KMeansTree:
    """A tree with nodes numbered depth-first from the root, 0. Leaves use their node ids, so nearby ones have close ids.

    Attributes:
        children: For each node, the ids of its children; empty for a leaf.
        centres: For each node, the centroids of its children, one per row.
    """

    children: list[list[int]]
    centres: list[np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> "KMeansTree":
        """Split the sample by k-means until each cluster has at most ``leaf_size`` rows or cannot be split."""
        tree = cls([], [])
        rng = np.random.default_rng(seed)
        stack: list[tuple[int | None, np.ndarray]] = [(None, sample)]
        while stack:
            parent, points = stack.pop()
            node = len(tree.children)
            if parent is not None:
                tree.children[parent].append(node)
            n_clusters = min(branching, -(-len(points) // leaf_size))
            centroids, labels = (
                _fit_kmeans(points, n_clusters, rng)
                if n_clusters > 1
                else (points[:0], None)
            )
            tree.children.append([])
            tree.centres.append(centroids)
            if len(centroids) > 1:
                stack.extend(
                    (node, points[labels == child])
                    for child in reversed(range(len(centroids)))
                )
        return tree

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by descending to the nearest child at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if not self.children[node]:
                leaves[indices] = node
            elif len(indices):
                labels = _find_nearest_centroids(vectors[indices], self.centres[node])
                stack.extend(
                    (child, indices[labels == i])
                    for i, child in enumerate(self.children[node])
                )
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, starting with the leaf that the query falls in.

        Each descent follows the nearest child and pushes the others onto a priority queue, keyed by centroid
        distance. The next descent starts from the nearest branch in that queue.
        """
        branches = [(0.0, 0)]
        while branches:
            _, node = heapq.heappop(branches)
            while self.children[node]:
                distances = np.square(self.centres[node] - query).sum(axis=1)
                (_, nearest), *siblings = sorted(
                    zip(distances.tolist(), self.children[node])
                )
                for branch in siblings:
                    heapq.heappush(branches, branch)
                node = nearest
            yield node


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    # Shift the origin to one of the centroids to preserve precision when all points are far from zero.
    points = points - centroids[0]
    centroids = centroids - centroids[0]
    return (np.square(centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means++ until the error improves by under 0.1%. Return up to ``n_clusters`` centroids and point labels."""
    seeds = [points[rng.integers(len(points))]]
    sq_distances = np.square(points - seeds[0]).sum(axis=1)
    while len(seeds) < n_clusters and 0 < sq_distances.sum() < np.inf:
        seeds.append(
            points[rng.choice(len(points), p=sq_distances / sq_distances.sum())]
        )
        sq_distances = np.minimum(
            sq_distances, np.square(points - seeds[-1]).sum(axis=1)
        )

    centroids, error = np.array(seeds), np.inf
    while True:
        _, labels = np.unique(
            _find_nearest_centroids(points, centroids), return_inverse=True
        )
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
        )
        previous_error = error
        error = np.square(points - centroids[labels]).sum()
        if not error < 0.999 * previous_error:
            return centroids, labels
