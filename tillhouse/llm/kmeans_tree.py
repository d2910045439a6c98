"""A hierarchical k-means tree over unit vectors, with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """An array-backed tree rooted at node 0. A node's children have consecutive ids, and leaves have no children."""

    centres: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    @property
    def dimension(self) -> int:
        return self.centres.shape[1]

    def leaves_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the leaf that each vector reaches by greedily descending to the nearest child."""
        leaves = np.zeros(len(unit_vectors), np.int64)
        stack = [(0, np.arange(len(unit_vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if children := self._children(node):
                nearest = (
                    unit_vectors[rows] @ self.centres[children.start : children.stop].T
                ).argmax(axis=1)
                stack += [
                    (children[index], rows[nearest == index])
                    for index in np.unique(nearest)
                ]
        return leaves

    def best_bins(self, query_vector: np.ndarray) -> Iterator[int]:
        """Yield every leaf in best-bin-first order for a unit query vector.

        Each descent ends at a leaf and pushes the unexplored branches onto a priority queue. The next descent
        starts from the nearest queued branch.
        """
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            while children := self._children(node):
                distances = -(
                    self.centres[children.start : children.stop] @ query_vector
                )
                (_, node), *unexplored = sorted(zip(distances.tolist(), children))
                for branch in unexplored:
                    heapq.heappush(heap, branch)
            yield node

    def _children(self, node: int) -> range:
        return range(
            self.first_child[node], self.first_child[node] + self.child_count[node]
        )


def build_kmeans_tree(
    unit_vectors: np.ndarray, leaf_size: float, branching: int, seed: int
) -> KMeansTree:
    """Recursively split the vectors by k-means until each leaf has at most `leaf_size` or only identical vectors."""
    rng = np.random.default_rng(seed)
    centres = [np.zeros(unit_vectors.shape[1])]
    members = [np.arange(len(unit_vectors))]
    first_child = []
    child_count = []
    while len(first_child) < len(members):
        rows = members[len(first_child)]
        first_child.append(len(members))
        if len(rows) > leaf_size:
            cluster_centres, labels = _spherical_kmeans(
                unit_vectors[rows],
                min(branching, int(np.ceil(len(rows) / leaf_size))),
                rng,
            )
            if len(nonempty_clusters := np.unique(labels)) > 1:
                centres += list(cluster_centres[nonempty_clusters])
                members += [rows[labels == cluster] for cluster in nonempty_clusters]
        child_count.append(len(members) - first_child[-1])
    return KMeansTree(np.array(centres), np.array(first_child), np.array(child_count))


def _spherical_kmeans(
    unit_vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm with k-means++ initialization. Return the centres and each vector's cluster label."""
    initial_centres = []
    distances = np.full(len(unit_vectors), 2.0)
    while len(initial_centres) < n_clusters and distances.max() > 1e-12:
        initial_centres.append(
            unit_vectors[rng.choice(len(unit_vectors), p=distances / distances.sum())]
        )
        distances = np.minimum(
            distances, np.maximum(1 - unit_vectors @ initial_centres[-1], 0)
        )
    centres = np.array(initial_centres)
    for _ in range(_KMEANS_ITERATIONS):
        labels = (unit_vectors @ centres.T).argmax(axis=1)
        sums = (labels == np.arange(len(centres))[:, None]) @ unit_vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.divide(sums, norms, out=centres, where=norms > 0)
    return centres, (unit_vectors @ centres.T).argmax(axis=1)
