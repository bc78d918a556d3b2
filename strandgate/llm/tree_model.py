"""A binary tree-structured conditional random field (CRF) with exact sum-product inference.

Each node has two potentials, both linear in its features: a unary potential for state 1, and a
pairwise potential for both the node and its parent being in state 1. A root's parent is always
treated as 1. Trees are processed in batches, one depth level at a time.
"""

from collections.abc import Sequence

import numpy as np

from strandgate.llm.batches import sizes_to_offsets


class Forest:
    """Concatenated trees, each given as per-node features, parents and depths, root first."""

    def __init__(self, trees: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        features, parents, depths = zip(*trees)
        self.offsets = sizes_to_offsets([len(parent_idx) for parent_idx in parents])
        self.features = np.concatenate(features)
        self._parents = np.concatenate(
            [parent_idx + offset for parent_idx, offset in zip(parents, self.offsets)]
        )
        depths = np.concatenate(depths)
        by_depth = np.argsort(depths, kind="stable")
        self._levels = np.split(by_depth, np.cumsum(np.bincount(depths))[:-1])[1:]

    def marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return P(node = 1) and P(node = 1, parent = 1) for each node."""
        belief, pairwise = (
            self.features @ weights.astype(self.features.dtype)
        ).T.astype(float)
        for level in reversed(self._levels):
            child_belief = belief[level]
            message = np.logaddexp(0, child_belief + pairwise[level]) - np.logaddexp(
                0, child_belief
            )
            np.add.at(belief, self._parents[level], message)

        p_given_parent_0 = _sigmoid(belief)
        p_given_parent_1 = _sigmoid(belief + pairwise)
        p_node = p_given_parent_1.copy()
        p_parent = np.ones(len(belief))
        for level in self._levels:
            p_parent[level] = p_node[self._parents[level]]
            p_node[level] -= (1 - p_parent[level]) * (
                p_given_parent_1[level] - p_given_parent_0[level]
            )
        return np.column_stack([p_node, p_parent * p_given_parent_1])

    def fit(
        self, labels: np.ndarray, steps: int = 200, l2_penalty: float = 1e-5
    ) -> np.ndarray:
        """Fit and return weights that maximise the L2-regularised log-likelihood, using Adam."""
        parent_labels = np.ones(len(labels))
        for level in self._levels:
            parent_labels[level] = labels[self._parents[level]]
        observed = np.column_stack([labels, labels * parent_labels])
        weights, first_moment, second_moment = np.zeros((3, self.features.shape[1], 2))
        for step in range(1, steps + 1):
            residuals = (self.marginals(weights) - observed).astype(self.features.dtype)
            gradient = self.features.T @ residuals / len(labels) + l2_penalty * weights
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            step_size = 0.3 * min(1, 3 * (1 - step / (steps + 1))) / (1 - 0.9**step)
            weights -= (
                step_size
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
            )
        return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))
