"""A hierarchical k-means tree over unit vectors (Muja and Lowe, 2014)."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from typing import Self

import numpy as np

_ITERATIONS = 15


@dataclass(frozen=True)
class KMeansTree:
    """Unit centroids and child ranges, indexed by node. Node 0 is the root; leaves have no children."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: float, branching_factor: int) -> Self:
        """Split by spherical k-means until a node has about ``leaf_size`` points or all are equal."""
        rng = np.random.default_rng(0)
        centroids = [np.zeros(points.shape[1])]
        members = [np.arange(len(points))]
        children = []
        while len(children) < len(members):
            rows = members[len(children)]
            first_child = len(members)
            num_clusters = min(branching_factor, int(len(rows) / leaf_size))
            if num_clusters > 1:
                child_centroids, labels = _kmeans(points[rows], num_clusters, rng)
                if len(nonempty_clusters := np.unique(labels)) > 1:
                    centroids.extend(child_centroids[nonempty_clusters])
                    members.extend(
                        rows[labels == cluster] for cluster in nonempty_clusters
                    )
            children.append(range(first_child, len(members)))
        return cls(np.array(centroids), children)

    @property
    def dimensions(self) -> int:
        return self.centres.shape[1]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                nearest = (
                    points[rows] @ self.centres[children.start : children.stop].T
                ).argmax(axis=1)
                stack.extend(
                    (children[i], rows[nearest == i]) for i in np.unique(nearest)
                )
            else:
                leaves[rows] = node
        return leaves

    def best_bins(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, always expanding the nearest unvisited branch."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            if children := self.children[node]:
                distances = 1 - self.centres[children.start : children.stop] @ point
                for branch in zip(distances.tolist(), children):
                    heappush(queue, branch)
            else:
                yield node


def _kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return the unit centroids and each point's cluster label."""
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_ITERATIONS):
        sums = np.eye(k)[(points @ centroids.T).argmax(axis=1)].T @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids, (points @ centroids.T).argmax(axis=1)
