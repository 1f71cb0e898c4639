"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

_LLOYD_STEPS = 8
_POINTS_AT_ONCE = 1 << 10
_NODES_AT_ONCE = 1 << 8
_EPSILON = sys.float_info.epsilon
_TINY = sys.float_info.min


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree numbered depth-first from root 0, so nodes with close ids are close in space."""

    centres: np.ndarray
    children: list[list[int]]

    @classmethod
    def fit(
        cls, sample: np.ndarray, leaf_size: int, branching: int, seed: int = 0
    ) -> Self:
        """Split ``sample`` until each leaf has at most ``leaf_size`` vectors, or only duplicates."""
        rng = np.random.default_rng(seed)
        centroids = []
        children = []
        stack = [([], sample)]
        while stack:
            siblings, points = stack.pop()
            siblings.append(len(centroids))
            centroids.append(points.sum(axis=0) / max(len(points), 1))
            children.append([])
            if len(points) > leaf_size:
                clusters = _k_means(
                    points, min(branching, -(-len(points) // leaf_size)), rng
                )
                if len(clusters) > 1:
                    stack += [(children[-1], cluster) for cluster in clusters]
        return cls(np.array(centroids), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest child at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if len(rows) and (children := self.children[node]):
                labels = _nearest_centroids(vectors[rows], self.centres[children])
                stack += [
                    (child, rows[labels == i]) for i, child in enumerate(children)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent takes the nearest child and queues the others by their distance from the
        query; the next descent starts from the head of that priority queue.
        """
        queue, distances = [(0.0, 0)], {}
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                if children[0] not in distances:
                    distances.update(self._measure(children, query))
                (_, node), *siblings = sorted(
                    [(distances[child], child) for child in children]
                )
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node

    def _measure(
        self, siblings: list[int], query: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        """Return (node, squared distance) for ``siblings``, or for their whole id range if small.

        NumPy call overhead outweighs the cost of a few distances, so small subtrees are batched.
        """
        id_range = range(siblings[0], siblings[-1] + 1)
        nodes = id_range if len(id_range) <= _NODES_AT_ONCE else siblings
        return zip(
            nodes, squared_distances(self.centres[nodes], query).tolist(), strict=True
        )


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return squared_norms(vectors - point)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def nearest_candidate_mask(
    squared_norm_sums: np.ndarray, products: np.ndarray, dim: int, k: int
) -> np.ndarray:
    """Return a mask of pairs that may be among the ``k`` nearest along axis 0, including ties.

    Squared distances are estimated as ``squared_norm_sums - 2 * products``. This is far cheaper
    than ``squared_distances`` but rounds differently, so a pair is pruned only if the margin exceeds
    the rounding error of both methods over ``dim`` components, and never if the sum overflows.
    """
    if len(products) <= k:
        return np.ones(products.shape, bool)
    estimates = squared_norm_sums - 2 * products
    error_bounds = 4 * (dim + 4) * _EPSILON * squared_norm_sums + _TINY
    upper_bounds = estimates + error_bounds
    threshold = (
        upper_bounds.min(axis=0)
        if k == 1
        else np.partition(upper_bounds, k - 1, axis=0)[k - 1]
    )
    return ~(estimates - error_bounds > threshold)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each point's nearest centroid index, computing exact distances only for near ties."""
    label_batches = []
    for start in range(0, len(points), _POINTS_AT_ONCE):
        batch = points[start : start + _POINTS_AT_ONCE]
        squared_norm_sums = squared_norms(centroids)[:, None] + squared_norms(batch)
        candidate_mask = nearest_candidate_mask(
            squared_norm_sums, centroids @ batch.T, batch.shape[1], 1
        )
        labels = candidate_mask.argmax(axis=0)
        is_ambiguous = candidate_mask.sum(axis=0) > 1
        if len(ambiguous_points := batch[is_ambiguous]):
            distances = [
                squared_distances(ambiguous_points, centroid) for centroid in centroids
            ]
            labels[is_ambiguous] = np.argmin(distances, axis=0)
        label_batches.append(labels)
    return np.concatenate(label_batches)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Split ``points`` into at most ``k`` non-empty clusters, using k-means++ initialisation."""
    centroids = [points[rng.integers(len(points))]]
    min_sq_distances = squared_distances(points, centroids[0])
    while len(centroids) < k and min_sq_distances.any():
        centroids.append(
            points[np.argmax(min_sq_distances / rng.exponential(size=len(points)))]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, squared_distances(points, centroids[-1])
        )
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centroids(points, np.array(centroids))
        clusters = [points[labels == label] for label in np.unique(labels)]
        centroids = [cluster.mean(axis=0) for cluster in clusters]
    return clusters
