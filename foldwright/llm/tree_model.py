"""A graphical model over page trees that classifies each node as main content or not.

An edge potential is the probability of the child's state, given the parent's state and the child's
features. A text leaf's potential weights its evidence by its share of the page's text, so that a
large number of comments cannot dominate the surrounding markup. Sum-product computes exact marginals
in one upward and one downward pass, vectorised by level across a batch of trees.
"""

from typing import NamedTuple

import numpy as np

from foldwright.llm.arrays import lengths_to_offsets
from foldwright.llm.optimizing import log_sigmoid, minimize, sigmoid

# Evidence accumulates over a subtree, so its weights get stronger L2 regularisation than the edge weights.
_PENALTIES = np.array([0.05, 0.05, 2.0])
_STEPS = 80


class Forest(NamedTuple):
    """Nodes of a batch of trees. Roots have parent -1; ``features`` has one row of weight indices per node."""

    parents: np.ndarray
    depths: np.ndarray
    text_shares: np.ndarray
    features: np.ndarray

    def levels(self) -> list[np.ndarray]:
        return np.split(
            np.argsort(self.depths, kind="stable"),
            lengths_to_offsets(np.bincount(self.depths))[1:-1],
        )


def log_potentials(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """Return log potentials indexed by node, parent state and node state. A root's parent is treated as content.

    ``scores`` has three columns: the log odds of content for each of the two parent states, and the evidence.
    """
    content_log_probs = log_sigmoid(scores[:, :2])
    evidence = (forest.text_shares * scores[:, 2])[:, None]
    return np.stack(
        [content_log_probs - scores[:, :2], content_log_probs + evidence], axis=2
    )


def edge_marginals(forest: Forest, potentials: np.ndarray) -> np.ndarray:
    """Return the joint state probabilities of each node and its parent, indexed like ``potentials``."""
    roots, *lower_levels = forest.levels()
    upward_messages = np.zeros((len(potentials), 2))
    for level in reversed(lower_levels):
        joint = potentials[level] + upward_messages[level, None, :]
        messages = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
        np.add.at(
            upward_messages[:, 1],
            forest.parents[level],
            messages[:, 1] - messages[:, 0],
        )

    content_given_parent = sigmoid(
        potentials[:, :, 1] - potentials[:, :, 0] + upward_messages[:, 1:]
    )
    parent_marginals = np.zeros((len(potentials), 2))
    parent_marginals[roots, 1] = 1
    for level in lower_levels:
        parents = forest.parents[level]
        content_probs = np.einsum(
            "ns,ns->n", parent_marginals[parents], content_given_parent[parents]
        )
        parent_marginals[level] = np.column_stack([1 - content_probs, content_probs])
    return np.stack(
        [
            parent_marginals * (1 - content_given_parent),
            parent_marginals * content_given_parent,
        ],
        axis=2,
    )


def content_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    potentials = log_potentials(forest, weights[forest.features].sum(axis=1))
    return edge_marginals(forest, potentials)[:, :, 1].sum(axis=1)


def fit_weights(forest: Forest, labels: np.ndarray, feature_count: int) -> np.ndarray:
    """Fit weights by maximising the L2-regularised conditional likelihood of the binary node labels."""
    observed = np.zeros((len(labels), 2, 2))
    observed[
        np.arange(len(labels)),
        np.where(forest.parents < 0, 1, labels[forest.parents]),
        labels,
    ] = 1
    feature_sets, set_ids = np.unique(forest.features, axis=0, return_inverse=True)

    def compute_gradients(weights: np.ndarray) -> list[np.ndarray]:
        scores = weights[feature_sets].sum(axis=1)
        residuals = (
            edge_marginals(forest, log_potentials(forest, scores[set_ids])) - observed
        )
        node_gradients = [
            *(
                residuals[:, :, 1]
                - sigmoid(scores[:, :2])[set_ids]
                * (residuals[:, :, 0] + residuals[:, :, 1])
            ).T,
            (residuals[:, 0, 1] + residuals[:, 1, 1]) * forest.text_shares,
        ]
        set_gradients = np.column_stack(
            [
                np.bincount(set_ids, values, len(feature_sets))
                for values in node_gradients
            ]
        )
        gradient = _PENALTIES * weights
        np.add.at(gradient, feature_sets, set_gradients[:, None, :])
        return [gradient]

    return minimize(
        compute_gradients,
        [np.zeros((feature_count, 3))],
        _STEPS if len(labels) else 0,
        rate=0.3,
    )[0]
