"""A hierarchical k-means tree that assigns vectors to leaves and ranks the leaves for a query."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 12


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    origin = centroids.mean(axis=0)
    centroids = centroids - origin
    return np.argmin(
        (centroids**2).sum(axis=1) - 2 * (points - origin) @ centroids.T, axis=1
    )


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Partition the points into at most ``k`` non-empty clusters."""
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centroids(points, centroids)
        clusters = [points[labels == label] for label in np.unique(labels)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


@dataclass(frozen=True)
class KMeansTree:
    """A tree of centroids. The root is node 0, and nodes in the same subtree have nearby ids."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, leaf_points: int, branching: int, seed: int
    ) -> "KMeansTree":
        """Split the distinct vectors of a sample until no leaf has more than ``leaf_points``."""
        rng = np.random.default_rng(seed)
        centroids = [sample.mean(axis=0)]
        children = [range(0)]
        stack = [(0, np.unique(sample, axis=0))]
        while stack:
            node, points = stack.pop()
            k = min(branching, math.ceil(len(points) / leaf_points))
            if k > 1 and len(clusters := _k_means(points, k, rng)) > 1:
                children[node] = range(len(centroids), len(centroids) + len(clusters))
                centroids += [cluster.mean(axis=0) for cluster in clusters]
                children += [range(0)] * len(clusters)
                stack += reversed(list(zip(children[node], clusters)))
        return cls(np.array(centroids), children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by descending to the nearest child at every level."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if child_ids := self.children[node]:
                nearest = _nearest_centroids(
                    points[indices], self.centres[child_ids.start : child_ids.stop]
                )
                stack += [
                    (child_ids[child], indices[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue of unvisited branches."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if child_ids := self.children[node]:
                deltas = self.centres[child_ids.start : child_ids.stop] - query
                for branch in zip(
                    np.einsum("ij,ij->i", deltas, deltas).tolist(), child_ids
                ):
                    heapq.heappush(queue, branch)
            else:
                yield node
