"""Vectorised union-find (disjoint sets) backed by a parent array."""

import numpy as np


def union(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place, keeping parent indices smaller than their children."""
    while len(left):
        left = find_roots(parent, left)
        right = find_roots(parent, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))


def find_roots(parent: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Return the root of each member's set, applying path compression to the members in place."""
    while not np.array_equal(ancestors := parent[parent[members]], parent[members]):
        parent[members] = ancestors
    return ancestors
