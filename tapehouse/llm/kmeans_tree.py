"""Hierarchical k-means tree with best-bin-first traversal for maximum inner product search.

See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

_LLOYD_ITERATIONS = 12
_MAX_DEPTH = 12


@dataclass(frozen=True)
class Node:
    """Internal tree node with one centroid per child. Each child is a `Node` or a leaf id.

    `margins` estimates how far each child's best row scores above its centroid for a unit query.
    """

    centroids: np.ndarray
    margins: np.ndarray
    children: list["Node | int"]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, max_leaf_size: int, seed: int
    ) -> "Node":
        """Split a non-empty sample until no leaf has more than `max_leaf_size` distinct rows.

        Leaf ids are assigned depth-first, so the ids within a subtree are consecutive.
        """
        rng = np.random.default_rng(seed)
        leaf_ids = count()

        def build_subtree(rows: np.ndarray, depth: int) -> Node:
            clusters = _kmeans(
                rows, min(branching, math.ceil(2 * len(rows) / max_leaf_size)), rng
            )
            can_split = len(clusters) > 1 and depth < _MAX_DEPTH
            # The expected max of n normal scores is sqrt(2 ln n) standard deviations above the mean.
            margins = [
                math.sqrt(2 * math.log(len(c) + 1) * c.var(axis=0).mean())
                for c in clusters
            ]
            children = [
                (
                    build_subtree(cluster, depth + 1)
                    if can_split and len(cluster) > max_leaf_size
                    else next(leaf_ids)
                )
                for cluster in clusters
            ]
            return cls(
                np.stack([c.mean(axis=0) for c in clusters]),
                np.array(margins),
                children,
            )

        return build_subtree(sample, 1)

    def leaf_count(self) -> int:
        """Return the number of leaves below this node."""
        return sum(
            child.leaf_count() if isinstance(child, Node) else 1
            for child in self.children
        )

    def leaves_of(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's leaf id, found by descending to the nearest centroid at every level."""
        leaf_ids = np.empty(len(rows), np.int32)
        labels = _nearest_centroids(rows, self.centroids)
        for label in np.unique(labels):
            child = self.children[label]
            mask = labels == label
            leaf_ids[mask] = (
                child.leaves_of(rows[mask]) if isinstance(child, Node) else child
            )
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids, always expanding the branch with the best expected inner product."""
        query_norm = np.linalg.norm(query)
        tiebreaker = count()
        heap = [(0.0, next(tiebreaker), self)]
        while heap:
            node = heapq.heappop(heap)[-1]
            if isinstance(node, Node):
                priorities = -(node.centroids @ query + query_norm * node.margins)
                for entry in zip(
                    priorities.tolist(), tiebreaker, node.children, strict=False
                ):
                    heapq.heappush(heap, entry)
            else:
                yield node


def _nearest_centroids(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _kmeans(
    rows: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm and return the non-empty clusters."""
    centroids = rows[rng.permutation(len(rows))[:num_clusters]]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _nearest_centroids(rows, centroids)
        clusters = [rows[labels == label] for label in np.unique(labels)]
        centroids = np.stack([cluster.mean(axis=0) for cluster in clusters])
    return clusters
