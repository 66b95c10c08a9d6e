"""A skip-chain conditional random field: a chain of words with skip edges between distant ones.

See Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in Information
Extraction" (2004). Skip edges introduce cycles, so marginals are approximated with loopy belief
propagation. Score arrays have one row per label and batch the words of many texts together.
"""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

EDGE_KINDS = CHAIN, SKIP = range(2)
# `fit` fixes this feature's weight at zero, for nodes whose label depends only on their neighbours.
NO_FEATURE = 0
# Convergence thresholds on the largest log-message change. Gradients need less precision.
TOLERANCE = 1e-4
FITTING_TOLERANCE = 0.05
# Loopy belief propagation may not converge, so apply increasing damping after this many sweeps.
UNDAMPED_SWEEPS = 30
DAMPING = 0.97


class Graph(NamedTuple):
    """Node features, plus arrays of head and tail node indices for each edge type.

    Within an edge type, a node is the tail of at most one edge but may be the head of many. A head
    receives the mean of its tails' messages, so repeating a word does not count as new evidence.
    """

    features: np.ndarray  # one row per feature template, one column per node
    edges: Sequence[tuple[np.ndarray, np.ndarray]]


class SkipChainCrf:
    """A skip-chain CRF whose unary and pairwise weights are views of one parameter vector.

    Unary weights are indexed by label and feature, pairwise weights by edge type and label pair.
    """

    def __init__(self, n_labels: int, n_features: int):
        n_unary = n_labels * n_features
        self.weights = np.zeros(n_unary + len(EDGE_KINDS) * n_labels**2, np.float32)
        self.unary = self.weights[:n_unary].reshape(n_labels, n_features)
        self.pairwise = self.weights[n_unary:].reshape(
            len(EDGE_KINDS), n_labels, n_labels
        )

    def potentials(self, features: np.ndarray) -> np.ndarray:
        """Return the unary log-potential of each label at each node."""
        return sum(self.unary.take(template, axis=1) for template in features)

    def marginals(self, graph: Graph, tolerance: float = TOLERANCE) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        return _softmax(self._propagate(graph, tolerance)[0])

    def fit(
        self,
        batches: Sequence[tuple[Graph, np.ndarray]],
        epochs: int = 12,
        learning_rate: float = 0.7,
        l2: float = 0.003,
    ) -> None:
        """Maximise the L2-regularised log-likelihood of labelled graphs with AdaGrad.

        Skip edges share a single weight that penalises mismatched labels. Rewarding matching entity
        labels instead would tag every repeated word as an entity. Chain weights for label 0 are
        fixed at zero, so such neighbours behave like the ordinary words omitted from the graph.
        """
        squared_grad_sum = np.full_like(self.weights, 0.01)
        for _ in range(epochs):
            for graph, labels in batches:
                gradient = (
                    self.gradient(graph, labels, FITTING_TOLERANCE) - l2 * self.weights
                )
                squared_grad_sum += gradient**2
                self.weights += learning_rate * gradient / np.sqrt(squared_grad_sum)
                self.unary[:, NO_FEATURE] = 0
                self.pairwise[CHAIN, 0] = self.pairwise[CHAIN, :, 0] = 0
                np.fill_diagonal(self.pairwise[SKIP], 0)
                self.pairwise[SKIP] = self.pairwise[SKIP].min() * (
                    1 - np.eye(len(self.unary))
                )

    def gradient(
        self, graph: Graph, labels: np.ndarray, tolerance: float = TOLERANCE
    ) -> np.ndarray:
        """Return the log-likelihood gradient: observed minus expected feature counts."""
        beliefs, messages = self._propagate(graph, tolerance)
        n_labels, n_features = self.unary.shape
        one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
        gradients = [
            np.bincount(
                graph.features.ravel(), np.tile(errors, len(graph.features)), n_features
            )
            for errors in one_hot - _softmax(beliefs)
        ]
        for (heads, tails), (forward, backward), potential in zip(
            graph.edges, messages, np.exp(self.pairwise)
        ):
            left = _softmax(beliefs[:, heads] - backward)
            right = _softmax(beliefs[:, tails] - forward)
            normaliser = (left * (potential @ right)).sum(axis=0)
            expected = potential * (left / normaliser @ right.T)
            gradients.append(
                (one_hot[:, heads] @ one_hot[:, tails].T - expected).ravel()
            )
        return np.concatenate(gradients)

    def _propagate(
        self, graph: Graph, tolerance: float
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run log-space sum-product; return beliefs and each edge's forward and backward messages.

        A node resends only after an incoming message changes by more than `tolerance`. Converged
        subgraphs are therefore skipped, and a text's result is independent of others in the batch.
        """
        beliefs = self.potentials(graph.features)
        messages = [
            np.zeros((2, len(beliefs), len(edges[0])), np.float32)
            for edges in graph.edges
        ]
        schedule = []
        for (heads, tails), (forward, backward), potential in zip(
            graph.edges, messages, np.exp(self.pairwise)
        ):
            scales = 1 / np.bincount(heads)[heads].astype(np.float32)
            schedule.append((tails, heads, backward, forward, potential, scales))
            schedule.append(
                (heads, tails, forward, backward, potential.T, np.ones_like(scales))
            )

        last_updated = np.zeros(beliefs.shape[1], np.int32)
        for sweep in itertools.count(1):
            step = DAMPING ** max(sweep - UNDAMPED_SWEEPS, 0)
            for senders, receivers, outgoing, incoming, matrix, scales in schedule:
                active = np.flatnonzero(last_updated.take(senders) >= sweep - 1)
                cavity = beliefs.take(senders[active], axis=1) - incoming.take(
                    active, axis=1
                )
                delta = step * (
                    np.log(matrix @ _softmax(cavity)) - outgoing.take(active, axis=1)
                )
                outgoing[:, active] += delta
                for row, update in zip(beliefs, delta * scales[active]):
                    np.add.at(row, receivers[active], update)
                last_updated[
                    receivers[active[np.abs(delta).max(axis=0) > tolerance]]
                ] = sweep
            if last_updated.max(initial=0) < sweep:
                return beliefs, messages


def _softmax(scores: np.ndarray) -> np.ndarray:
    # Clamp the exponent to avoid subnormal floats, which are very slow.
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), -50))
    return exp_scores / exp_scores.sum(axis=0)
