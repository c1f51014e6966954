"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 8
# Internal nodes are ranked as if their best member scored this many standard deviations above the mean.
_OPTIMISM = 1.0


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree in breadth-first order. Node 0 is the root; ``children[n]`` holds node ``n``'s children."""

    centres: np.ndarray
    deviations: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_rows: int, seed: int = 0
    ) -> "KMeansTree":
        """Recursively cluster the sample until each leaf has at most ``leaf_rows`` distinct vectors."""
        rng = np.random.default_rng(seed)
        sample = np.unique(sample, axis=0)
        centroids = [sample.mean(axis=0)]
        deviations = []
        children = []
        queue = deque([sample])
        while queue:
            members = queue.popleft()
            n_clusters = min(branching, -(-len(members) // leaf_rows))
            clusters = _run_lloyd(members, n_clusters, rng) if n_clusters > 1 else []
            clusters = clusters if len(clusters) > 1 else []
            children.append(range(len(centroids), len(centroids) + len(clusters)))
            deviations.append(np.sqrt(members.var(axis=0).mean()) if clusters else 0.0)
            centroids += [cluster.mean(axis=0) for cluster in clusters]
            queue += clusters
        return cls(np.array(centroids), np.array(deviations), children)

    @property
    def n_leaves(self) -> int:
        """The number of leaf nodes."""
        return sum(not child_ids for child_ids in self.children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at each level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if (child_ids := self.children[node]) and len(rows):
                nearest = _find_nearest_centroids(
                    vectors[rows], self.centres[child_ids.start : child_ids.stop]
                )
                stack += [
                    (child, rows[nearest == i]) for i, child in enumerate(child_ids)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, prioritising branches by estimated inner product."""
        # Tree size is bounded by the sample, and one product over all nodes is cheaper than a call per node.
        priorities = (
            -(
                self.centres @ query
                + _OPTIMISM * np.linalg.norm(query) * self.deviations
            )
        ).tolist()
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if child_ids := self.children[node]:
                for child in child_ids:
                    heapq.heappush(queue, (priorities[child], child))
            else:
                yield node


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def _run_lloyd(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    centroids = vectors[rng.choice(len(vectors), n_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        nearest = _find_nearest_centroids(vectors, centroids)
        cluster_masks = np.unique(nearest)[:, None] == nearest
        centroids = (
            cluster_masks.astype(float)
            @ vectors
            / cluster_masks.sum(axis=1, keepdims=True)
        )
    return [vectors[mask] for mask in cluster_masks]
