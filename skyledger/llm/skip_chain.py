"""A skip-chain conditional random field (Sutton and McCallum, 2004), with loopy belief propagation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Use a fixed iteration count so that a text's labels do not depend on the other texts in its batch.
INFERENCE_ITERATIONS = 6

EPOCHS = 80
MIN_FEATURE_COUNT = 4

_LEARNING_RATE = 0.5
_DECAY = 0.8
_SHRINKAGE = 0.2


@dataclass(frozen=True)
class FeatureGraph:
    """A graph with hashed `features[slot, node]` (0 if absent) and one `edges[endpoint, edge]` array per edge type."""

    features: np.ndarray
    edges: tuple[np.ndarray, ...]


@dataclass(frozen=True)
class SkipChainCRF:
    """A CRF with `weights[label, feature]` for the `known` features and pairwise `potentials[edge type, label, label]`.

    Training ties the potentials of all unequal label pairs within each edge type and fixes equal pairs at 0. Edges
    therefore only propagate evidence, and repetition alone favours no label.
    """

    known: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    @classmethod
    def fit(
        cls, graph: FeatureGraph, labels: np.ndarray, n_labels: int
    ) -> SkipChainCRF:
        """Maximize the likelihood of the labels with Adam, using expected counts from belief propagation."""
        features, counts = np.unique(graph.features, return_counts=True)
        vocabulary = features[(counts >= MIN_FEATURE_COUNT) & (features != 0)]
        shapes = (n_labels, len(vocabulary) + 1), (len(graph.edges), n_labels, n_labels)
        model = cls(vocabulary, *(np.zeros(shape, np.float32) for shape in shapes))
        columns = model._columns(graph)
        one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
        true_pairs = np.array(
            [one_hot[:, src] @ one_hot[:, dst].T for src, dst in graph.edges]
        )
        off_diagonal = 1 - np.eye(n_labels)

        moments = [np.zeros((2, *shape)) for shape in shapes]
        for learning_rate in np.linspace(_LEARNING_RATE, 0, EPOCHS, endpoint=False):
            beliefs, cavities = model._propagate(columns, graph.edges)
            errors = np.tile(one_hot - beliefs, len(columns))
            weight_grad = np.array(
                [
                    np.bincount(columns.ravel(), error, len(vocabulary) + 1)
                    for error in errors
                ]
            )
            weight_grad[:, -1] = 0
            pair_grad = true_pairs - [
                _expected_pair_counts(*cavity, table)
                for cavity, table in zip(cavities, model.potentials)
            ]
            pair_grad = off_diagonal * (pair_grad * off_diagonal).sum(
                axis=(1, 2), keepdims=True
            )
            for params, gradient, moment in zip(
                (model.weights, model.potentials), (weight_grad, pair_grad), moments
            ):
                gradient = gradient - _SHRINKAGE * params
                moment += (1 - _DECAY) * ([gradient, gradient**2] - moment)
                params += learning_rate * moment[0] / (np.sqrt(moment[1]) + 0.1)
        return model

    def marginals(self, graph: FeatureGraph) -> np.ndarray:
        """Return the marginal probabilities, indexed by `[label, node]`."""
        return self._propagate(self._columns(graph), graph.edges)[0]

    def _columns(self, graph: FeatureGraph) -> np.ndarray:
        columns = pc.index_in(graph.features.ravel(), pa.array(self.known)).fill_null(
            len(self.known)
        )
        return columns.to_numpy().astype(np.intp).reshape(graph.features.shape)

    def _propagate(
        self, columns: np.ndarray, edges: tuple[np.ndarray, ...]
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return node beliefs and, per edge type, cavity distributions (endpoint beliefs without that edge's message)."""
        scores = sum(self.weights.take(slot, axis=1) for slot in columns)
        incoming = [
            np.zeros((2, len(scores), endpoints.shape[1]), np.float32)
            for endpoints in edges
        ]
        cavities = [np.empty_like(messages) for messages in incoming]
        for _ in range(INFERENCE_ITERATIONS):
            for endpoints, messages, cavity, factor in zip(
                edges, incoming, cavities, np.exp(self.potentials)
            ):
                for sender, receiver, transition in ((0, 1, factor.T), (1, 0, factor)):
                    cavity[sender] = _softmax(
                        scores.take(endpoints[sender], axis=1) - messages[sender]
                    )
                    message = np.log(transition @ cavity[sender])
                    for score, delta in zip(scores, message - messages[receiver]):
                        np.add.at(score, endpoints[receiver], delta)
                    messages[receiver] = message
        return _softmax(scores), cavities


def _expected_pair_counts(
    src_cavity: np.ndarray, dst_cavity: np.ndarray, potential: np.ndarray
) -> np.ndarray:
    factor = np.exp(potential)
    return factor * (
        (src_cavity / (src_cavity * (factor @ dst_cavity)).sum(axis=0)) @ dst_cavity.T
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
