"""A hierarchical k-means tree of unit vectors with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise, starmap

import numpy as np

from strandgate.llm.vectors import l2_normalise

_LLOYD_STEPS = 12


@dataclass(frozen=True)
class KMeansTree:
    """Nodes in breadth-first order with the root at 0; a leaf has an empty range of children."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Split the sample until each leaf has at most ``leaf_size`` points or only duplicates."""
        rng = np.random.default_rng(0)
        centres = [np.zeros(sample.shape[1])]
        children = []
        queue = deque([sample])
        while queue:
            points = queue.popleft()
            clusters = _split_cluster(
                points, min(branching, -(-len(points) // leaf_size)), rng
            )
            children.append(range(len(centres), len(centres) + len(clusters)))
            for centre, members in clusters:
                centres.append(centre)
                queue.append(members)
        return cls(np.array(centres), children)

    @classmethod
    def of_nodes(cls, centres: np.ndarray, child_counts: list[int]) -> "KMeansTree":
        """Rebuild a stored tree from each node's centre and child count."""
        return cls(
            centres, list(starmap(range, pairwise(accumulate(child_counts, initial=1))))
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if children := self.children[node]:
                nearest = (
                    vectors[rows] @ self.centres[children.start : children.stop].T
                ).argmax(axis=1)
                stack += [
                    (children[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield the query's own leaf, then the rest by expanding the nearest unvisited branch."""
        heap, is_first = [(0.0, 0)], True
        while heap:
            _, node = heapq.heappop(heap)
            while children := self.children[node]:
                distances = -(self.centres[children.start : children.stop] @ query)
                nearest, *other_branches = sorted(zip(distances.tolist(), children))
                for branch in other_branches:
                    heapq.heappush(heap, branch)
                _, node = nearest if is_first else heapq.heappushpop(heap, nearest)
            yield node
            is_first = False


def _split_cluster(
    points: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return up to ``max_clusters`` (centre, members) pairs, or none if only one cluster forms."""
    if max_clusters < 2:
        return []
    centres = points[rng.integers(len(points), size=1)]
    while len(centres) < max_clusters:
        distances = np.maximum(1 - (points @ centres.T).max(axis=1), 0)
        if distances.max() < 1e-12:
            break
        centres = np.vstack(
            [centres, points[rng.choice(len(points), p=distances / distances.sum())]]
        )
    for _ in range(_LLOYD_STEPS):
        labels = (points @ centres.T).argmax(axis=1)
        centres = l2_normalise((np.unique(labels)[:, None] == labels) @ points)
    labels = (points @ centres.T).argmax(axis=1)
    clusters = [
        (centres[label], points[labels == label]) for label in np.unique(labels)
    ]
    return clusters if len(clusters) > 1 else []
