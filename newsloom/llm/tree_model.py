"""A tree-structured conditional random field with exact marginals via sum-product message passing.

Every node has a state, and its features define one potential per (parent state, node state) pair.
Trees are batched into a forest and processed one depth level at a time.
"""

from __future__ import annotations

import numpy as np

from newsloom.llm.fitting import optimize_with_adam

# Log-potentials are clipped to this magnitude to prevent message underflow.
_LOG_LIMIT = 50


class Forest:
    """Trees stored as arrays of each node's ``parent`` and depth. A root is its own parent."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray):
        self.parent = parent
        by_depth = np.argsort(depth, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, np.cumsum(np.bincount(depth))[:-1]
        )
        self.root = self.roots[np.cumsum(depth == 0) - 1]

    def below(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` over each node's subtree using ``combine``."""
        totals = values.astype(float)
        for level in reversed(self.levels):
            combine.at(totals, self.parent[level], totals[level])
        return totals

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` along each node's path to the root."""
        totals = values.astype(float)
        for level in self.levels:
            totals[level] += totals[self.parent[level]]
        return totals


def edge_marginals(
    forest: Forest, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the joint distribution over (parent state, node state) for each node.

    ``weights`` is indexed by feature, parent state and node state. Roots use parent state 0.
    """
    potentials = np.exp(
        np.tensordot(features, weights, 1).clip(-_LOG_LIMIT, _LOG_LIMIT)
    )

    # Upward pass: marginalize out each node's state and normalize to get P(state | parent state).
    child_log_messages = np.zeros(potentials.shape[:2])
    for level in [*reversed(forest.levels), forest.roots]:
        log_messages = child_log_messages[level]
        joint = (
            potentials[level]
            * np.exp(log_messages - log_messages.max(axis=1, keepdims=True))[:, None, :]
        )
        messages = np.einsum("npc->np", joint)
        potentials[level] = joint / messages[:, :, None]
        for incoming, log_message in zip(child_log_messages.T, np.log(messages).T):
            np.add.at(incoming, forest.parent[level], log_message)

    # Downward pass: propagate each parent's marginal to its children.
    potentials[forest.roots, 1:] = 0
    for level in forest.levels:
        potentials[level] *= np.einsum("npc->nc", potentials[forest.parent[level]])[
            :, :, None
        ]
    return potentials


def fit_weights(
    batches: list[tuple[Forest, np.ndarray, np.ndarray]],
    num_states: int,
    num_steps: int,
    weight_decay: float,
) -> np.ndarray:
    """Fit weights by L2-regularized maximum likelihood on (forest, features, labels) batches."""
    weights = np.zeros((batches[0][1].shape[1], num_states, num_states))
    batch_iter = (batches[step % len(batches)] for step in range(num_steps))

    def compute_gradients() -> list[np.ndarray]:
        forest, features, labels = next(batch_iter)
        parent_states = labels[forest.parent]
        parent_states[forest.roots] = 0
        residuals = edge_marginals(forest, features, weights)
        residuals[np.arange(len(labels)), parent_states, labels] -= 1
        return [
            np.tensordot(features.T, residuals, 1) / len(forest.roots)
            + weight_decay * weights
        ]

    optimize_with_adam([weights], compute_gradients, num_steps, rate=0.15)
    return weights
