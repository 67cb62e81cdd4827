"""A linear-chain conditional random field (CRF) with batched training and decoding in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shoptrail.llm.arrays import lengths_to_offsets, owners, ranges
from shoptrail.llm.descent import minimize

_FORBIDDEN_TRANSITION_SCORE = -1e4


class Lattice:
    """A packed, time-major layout of sequences, sorted longest first so each time step is one slice without padding.

    `tokens[i]` is the original index of the token at packed position `i`. `steps` holds one (previous, current) pair
    of slices per transition between time steps; both slices cover the same sequences.
    """

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = lengths_to_offsets(batch_sizes)
        self.tokens = offsets[np.argsort(-lengths, kind="stable")][
            ranges(0, batch_sizes)
        ] + owners(step_offsets)
        self.first = slice(0, np.count_nonzero(lengths))
        step_offsets = step_offsets.tolist()
        self.steps = [
            (slice(a, a + c - b), slice(b, c))
            for a, b, c in zip(step_offsets, step_offsets[1:], step_offsets[2:])
        ]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with parameters `weights[feature, label]` and `transitions[label, next label]`.

    Label 0 acts as the start state of every sequence. Feature arrays have shape (templates, tokens).
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of every label for each token."""
        scores = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.weights.take(template, axis=0)
        return scores

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence delimited by `offsets`, using Viterbi decoding."""
        lattice = Lattice(offsets)
        scores = np.ascontiguousarray(self.emissions(features[:, lattice.tokens]).T)
        transitions = self.transitions[:, :, None]
        scores[:, lattice.first] += transitions[0]
        for prev, curr in lattice.steps:
            # Keep scores relative to label 0 to avoid losing precision on long sequences.
            scores[:, curr] += (scores[:, None, prev] + transitions).max(
                axis=0
            ) - scores[0, prev]
        path = scores.argmax(axis=0)
        for prev, curr in reversed(lattice.steps):
            path[prev] = (
                scores[:, prev] + self.transitions.take(path[curr], axis=1)
            ).argmax(axis=0)
        labels = np.empty_like(path)
        labels[lattice.tokens] = path
        return labels

    def expectations(
        self, features: np.ndarray, lattice: Lattice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return label marginals per packed position and expected transition counts, using forward-backward."""
        scores = self.emissions(features)
        transition_potentials = np.exp(self.transitions)
        emission_potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        forward = emission_potentials * transition_potentials[0]
        backward = np.ones_like(emission_potentials)
        transition_counts = np.zeros_like(transition_potentials)
        for prev, curr in lattice.steps:
            forward[curr] = (
                _normalize_rows(forward[prev])
                @ transition_potentials
                * emission_potentials[curr]
            )
        for prev, curr in reversed(lattice.steps):
            weighted_backward = _normalize_rows(
                emission_potentials[curr] * backward[curr]
            )
            backward[prev] = weighted_backward @ transition_potentials.T
            transition_counts += (
                forward[prev]
                / (forward[prev] * backward[prev]).sum(axis=1, keepdims=True)
            ).T @ weighted_backward
        return (
            _normalize_rows(forward * backward),
            transition_counts * transition_potentials,
        )


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    allowed_transitions: np.ndarray,
    n_features: int,
    l2_penalty: float = 0.05,
    n_steps: int = 60,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional likelihood of `labels`, using only `allowed_transitions`."""
    lattice = Lattice(offsets)
    n_labels = len(allowed_transitions)
    seen_features, packed_features = np.unique(
        features[:, lattice.tokens], return_inverse=True
    )
    one_hot_labels = np.eye(n_labels)[labels[lattice.tokens]]
    observed_transitions = sum(
        (one_hot_labels[prev].T @ one_hot_labels[curr] for prev, curr in lattice.steps),
        np.zeros(allowed_transitions.shape),
    )

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            params[n_labels:],
            np.where(
                allowed_transitions, params[:n_labels], _FORBIDDEN_TRANSITION_SCORE
            ),
        )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        marginals, expected_transitions = build_model(params).expectations(
            packed_features, lattice
        )
        residuals = np.ascontiguousarray((marginals - one_hot_labels).T)
        weight_gradients = [
            sum(
                np.bincount(template, residual, len(seen_features))
                for template in packed_features
            )
            for residual in residuals
        ]
        return (
            np.vstack(
                [
                    expected_transitions - observed_transitions,
                    np.column_stack(weight_gradients),
                ]
            )
            + l2_penalty * params
        )

    fitted = build_model(
        minimize(
            compute_gradient,
            np.zeros((n_labels + len(seen_features), n_labels)),
            n_steps,
            0.3,
            -np.inf,
        )
    )
    weights = np.zeros((n_features, n_labels), np.float32)
    weights[seen_features] = fitted.weights
    return LinearChainCRF(weights, fitted.transitions.astype(np.float32))


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=1, keepdims=True)
