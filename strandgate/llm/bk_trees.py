"""Vectorised construction and search of Burkhard-Keller trees over 64-bit fingerprints.

A tree is stored as two parallel arrays: its fingerprints in breadth-first order, and each node's
incoming edge, encoded as ``parent * 65 + distance`` (-1 for the root). This order keeps the edges
sorted, so a node's children within a distance range can be found by binary search. Multiple trees
are concatenated and delimited by offsets.
"""

import numpy as np

from strandgate.llm.batches import offsets_to_parent_indices, ranges

_NUM_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits in each pair of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(
    fingerprints: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build one tree per non-empty group of fingerprints and return the nodes and edges.

    All trees are built together, one level per iteration. Among the pending fingerprints at the
    same distance from a parent, the first becomes its child and the rest descend to that child.
    """
    tree_ids = offsets_to_parent_indices(offsets)
    nodes = fingerprints.copy()
    edges = np.full(len(fingerprints), -1)
    next_free = offsets[:-1] + 1
    pending = np.delete(np.arange(len(fingerprints)), offsets[:-1])
    parent = offsets[tree_ids[pending]]
    while len(pending):
        edge_keys = parent * _NUM_DISTANCES + hamming_distance(
            fingerprints[pending], nodes[parent]
        )
        new_edges, first_idx, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        edge_trees = tree_ids[pending[first_idx]]
        child = (
            next_free[edge_trees]
            + np.arange(len(edge_trees))
            - np.searchsorted(edge_trees, edge_trees)
        )
        nodes[child] = fingerprints[pending[first_idx]]
        edges[child] = new_edges - offsets[edge_trees] * _NUM_DISTANCES
        next_free += np.bincount(edge_trees, minlength=len(next_free))
        pending = np.delete(pending, first_idx)
        parent = np.delete(child[inverse], first_idx)
    return nodes, edges


class BKForest:
    """A search index over the trees returned by ``build_trees``."""

    def __init__(self, nodes: np.ndarray, edges: np.ndarray, offsets: np.ndarray):
        self._nodes = nodes
        self._roots = offsets[:-1]
        # Double the keys so that a root's odd key sorts between the edges of adjacent trees.
        self._keys = 2 * (
            edges + offsets[offsets_to_parent_indices(offsets)] * _NUM_DISTANCES
        ) + (edges < 0)

    def within(
        self, radius: int, probes: np.ndarray, tree_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each probe with every node in its tree within Hamming distance ``radius``.

        By the triangle inequality, matches can only occur below edges whose distance differs by
        at most ``radius`` from the probe's distance to the parent.
        """
        matched_probes = [probes[:0]]
        matched_nodes = [probes[:0]]
        node = self._roots[tree_ids]
        while len(node):
            distance = hamming_distance(probes, self._nodes[node])
            matched_probes.append(probes[distance <= radius])
            matched_nodes.append(self._nodes[node[distance <= radius]])
            min_edge = node * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            max_edge = node * _NUM_DISTANCES + np.minimum(
                distance + radius, _NUM_DISTANCES - 1
            )
            first_child = np.searchsorted(self._keys, 2 * min_edge)
            child_counts = (
                np.searchsorted(self._keys, 2 * max_edge, "right") - first_child
            )
            probes = np.repeat(probes, child_counts)
            node = ranges(first_child, child_counts)
        return np.concatenate(matched_probes), np.concatenate(matched_nodes)
