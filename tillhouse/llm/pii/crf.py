"""Skip-chain conditional random field (CRF), with loopy belief propagation vectorized over a batch of documents.

Based on Sutton and McCallum, "Collective segmentation and labeling of distant entities in information extraction"
(2004). In addition to chain edges between adjacent tokens, *skip edges* connect similar tokens anywhere in a document
and share a single potential table. The graph has cycles, so marginals are approximated by message passing.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.descent import minimize

INFERENCE_ITERATIONS = 5
_REGULARIZATION = 0.05
_MAX_WEIGHT = 15


class Graph(NamedTuple):
    """CRF input: feature indices (one row per template), and chain and skip edges as ``(2, n_edges)`` node indices."""

    features: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF log potentials: ``unary`` is indexed by label and feature, ``pairwise`` by edge type and label pair."""

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        true_labels: np.ndarray,
        num_labels: int,
        is_evidence: np.ndarray,
        steps: int = 50,
    ) -> "SkipChainCrf":
        """Maximize the L2-regularized likelihood of the true labels, approximating marginals with beliefs.

        Label 0 is the default. Only features flagged in ``is_evidence`` may have positive weights for other labels,
        and edges may only penalize disagreement. Otherwise, feedback in a densely connected text, such as a repeated
        headline, could reinforce an arbitrary label.
        """
        num_features = len(is_evidence)
        identity = np.eye(num_labels, dtype=np.float32)
        observed = identity[:, true_labels]
        is_entity = np.arange(num_labels)[:, None] > 0
        allow_negative = np.concatenate(
            [np.repeat(is_entity, num_features), np.tile(1 - identity.ravel(), 2)]
        )
        allow_positive = np.concatenate(
            [(is_entity & is_evidence).ravel(), np.zeros(2 * num_labels**2)]
        )

        def build_model(weights: np.ndarray) -> "SkipChainCrf":
            unary, pairwise = np.split(
                weights.astype(np.float32), [num_labels * num_features]
            )
            return cls(
                unary.reshape(num_labels, num_features),
                pairwise.reshape(2, num_labels, num_labels),
            )

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            crf = build_model(weights)
            beliefs, messages = crf._propagate(graph, INFERENCE_ITERATIONS)
            residuals = _softmax(beliefs) - observed
            gradients = [
                sum(
                    _scatter_sum(row, residuals, num_features) for row in graph.features
                )
            ]
            for (left, right), (forward, backward), potentials in zip(
                graph[1:], messages, np.exp(crf.pairwise)
            ):
                left_probs = _softmax(beliefs[:, left] - backward)
                right_probs = _softmax(beliefs[:, right] - forward)
                expected = potentials * (
                    left_probs
                    / (left_probs * (potentials @ right_probs)).sum(axis=0)
                    @ right_probs.T
                )
                gradients.append(expected - observed[:, left] @ observed[:, right].T)
            return (
                np.concatenate([gradient.ravel() for gradient in gradients])
                + _REGULARIZATION * weights
            )

        bounds = (-_MAX_WEIGHT * allow_negative, _MAX_WEIGHT * allow_positive)
        return build_model(
            minimize(
                compute_gradient,
                np.zeros(len(allow_negative)),
                steps,
                rate=0.6,
                bounds=bounds,
            )
        )

    def marginals(
        self, graph: Graph, iterations: int = INFERENCE_ITERATIONS
    ) -> np.ndarray:
        """Return ``(n_labels, n_nodes)`` marginal probabilities after ``iterations`` rounds of message passing."""
        return _softmax(self._propagate(graph, iterations)[0])

    def _propagate(
        self, graph: Graph, iterations: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run belief propagation. Return log beliefs and the forward and backward log messages per edge type."""
        beliefs = sum(self.unary.take(row, axis=1) for row in graph.features)
        messages = [
            np.zeros((2, len(self.unary), edges.shape[1]), np.float32)
            for edges in graph[1:]
        ]
        for _ in range(iterations):
            for edges, edge_messages, table in zip(
                graph[1:], messages, np.exp(self.pairwise)
            ):
                for direction, potentials in enumerate((table.T, table)):
                    new_messages = np.log(
                        potentials
                        @ _softmax(
                            beliefs.take(edges[direction], axis=1)
                            - edge_messages[1 - direction]
                        )
                    )
                    beliefs += _scatter_sum(
                        edges[1 - direction],
                        new_messages - edge_messages[direction],
                        beliefs.shape[1],
                    )
                    edge_messages[direction] = new_messages
        return beliefs, messages


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(np.maximum(scores - scores.max(axis=0), -25))
    return weights / weights.sum(axis=0)


def _scatter_sum(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.array([np.bincount(indices, row, size) for row in values], np.float32)
