"""A tree-structured conditional random field (CRF) with exact sum-product inference.

Node features give a unary score for each state, and the edge from the parent gives a pairwise
score for each pair of states. All trees in a batch are processed together, one level at a time.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from scoopflow.llm.fitting import minimize

# Wide tree levels are processed in batches of this many nodes.
NODES_PER_BATCH = 2**16


class Forest:
    """Trees stored contiguously in flat arrays. Each starts at its root, whose ``parent`` is -1."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray):
        self.parent = parent
        by_depth = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )
        self.roots, self.levels = by_depth[0], []
        for level in by_depth[1:]:
            self.levels += np.split(
                level, range(NODES_PER_BATCH, len(level), NODES_PER_BATCH)
            )
        self.tree = np.cumsum(parent < 0) - 1

    def sum_up(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def sum_down(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = values.astype(float)
        for level in self.levels:
            sums[level] += sums[self.parent[level]]
        return sums

    def sum_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        return np.bincount(self.parent + 1, values, len(values) + 1)[1:]

    def at_root(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the value at the root of its tree."""
        return values[self.roots][self.tree]

    def best(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the argmax of ``values`` in its tree (first index on ties)."""
        return np.lexsort((-values, self.tree))[self.roots][self.tree]


def sum_product(
    forest: Forest, node_scores: np.ndarray, edge_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the node marginals, the (parent, child) marginals and the log partition function.

    Scores are in log space. ``node_scores`` is indexed by (node, state) and ``edge_scores`` by
    (node, parent state, node state).
    """
    edge_marginals = np.zeros(edge_scores.shape)
    marginals, log_z = _pass_messages(
        forest, node_scores, edge_scores.__getitem__, edge_marginals
    )
    return marginals, edge_marginals, log_z


@dataclass(frozen=True)
class TreeModel:
    """CRF weights, indexed by (feature, state) and by (edge type, parent state, child state).

    ``possible`` is a mask of the allowed transitions from parent state to child state.
    """

    node_weights: np.ndarray
    edge_weights: np.ndarray
    possible: np.ndarray

    def marginals(
        self,
        forest: Forest,
        feature_columns: Iterable[np.ndarray],
        edge_types: np.ndarray,
    ) -> np.ndarray:
        """Return each node's state probabilities, given the type of the edge to its parent."""
        scores = np.zeros((self.node_weights.shape[1], len(edge_types)))
        for column, weights in zip(feature_columns, self.node_weights, strict=True):
            for state_scores, weight in zip(scores, weights):
                state_scores += weight * column
        masked_weights = np.where(self.possible, self.edge_weights, -np.inf)
        return _pass_messages(
            forest, scores.T, lambda level: masked_weights[edge_types[level]]
        )[0]

    def fitted(
        self,
        forest: Forest,
        features: np.ndarray,
        edge_types: np.ndarray,
        states: np.ndarray,
        l2_penalty: float = 1.0,
    ) -> Self:
        """Return a model of the same shape fit to ``states`` by L2-penalized maximum likelihood."""
        n_edge_types, n_states, _ = self.edge_weights.shape
        state_onehot = np.eye(n_states)[states]
        edge_onehot = np.eye(n_edge_types)[edge_types]
        pair_onehot = state_onehot[forest.parent, :, None] * state_onehot[:, None, :]
        pair_onehot[forest.roots] = 0

        def sufficient_stats(nodes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
            return np.append(
                features.T @ nodes, edge_onehot.T @ pairs.reshape(len(pairs), -1)
            )

        def unpack_weights(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            unary, pairwise = np.split(params, [self.node_weights.size])
            return unary.reshape(-1, n_states), pairwise.reshape(-1, n_states, n_states)

        observed = sufficient_stats(state_onehot, pair_onehot)

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            unary, pairwise = unpack_weights(params)
            edge_scores = np.where(self.possible, pairwise, -np.inf)[edge_types]
            *expected, log_z = sum_product(forest, features @ unary, edge_scores)
            loss = log_z - observed @ params + l2_penalty * params @ params / 2
            return loss, sufficient_stats(*expected) - observed + l2_penalty * params

        best_params = minimize(
            loss_and_gradient, np.append(self.node_weights, self.edge_weights)
        )
        return type(self)(*unpack_weights(best_params), self.possible)


def _pass_messages(
    forest: Forest,
    node_scores: np.ndarray,
    get_edge_scores: Callable[[np.ndarray], np.ndarray],
    edge_marginals: np.ndarray | None = None,
) -> tuple[np.ndarray, float]:
    """Run the upward and downward passes; return node marginals and the log partition function.

    ``edge_marginals`` is filled in place if given. Otherwise nothing is stored per edge between
    the passes.
    """
    beliefs = node_scores.astype(float, order="C")

    def condition_on_parent(level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _normalize(get_edge_scores(level) + beliefs[level, None, :])

    for level in reversed(forest.levels):
        cond_probs, messages = condition_on_parent(level)
        if edge_marginals is not None:
            edge_marginals[level] = cond_probs
        for state in range(beliefs.shape[1]):
            np.add.at(beliefs[:, state], forest.parent[level], messages[:, state])

    # The downward pass overwrites each node's beliefs with its marginals.
    beliefs[forest.roots], log_z_per_tree = _normalize(beliefs[forest.roots])
    for level in forest.levels:
        cond_probs = (
            condition_on_parent(level)[0]
            if edge_marginals is None
            else edge_marginals[level]
        )
        joint_probs = beliefs[forest.parent[level], :, None] * cond_probs
        if edge_marginals is not None:
            edge_marginals[level] = joint_probs
        beliefs[level] = np.einsum("npc->nc", joint_probs)
    return beliefs, log_z_per_tree.sum()


def _normalize(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and the log-sum-exp of ``scores`` along the last axis."""
    max_scores = np.maximum.reduce(np.moveaxis(scores, -1, 0).copy())
    exp_scores = np.exp(scores - max_scores[..., None])
    total = exp_scores @ np.ones(scores.shape[-1])
    return exp_scores / total[..., None], max_scores + np.log(total)
