"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

The score of a label sequence is the sum of ``features @ weights`` at the positions labelled 1, plus a transition weight
for each pair of adjacent labels. With two labels, each forward or backward message is a single log-odds value.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from riskweave.llm.arrays import sigmoid


def _iter_step_indices(
    starts: np.ndarray, lengths: np.ndarray, direction: int
) -> Iterator[np.ndarray]:
    """For each time step after the first, yield its flat indices in all sequences long enough to have that step."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    active_counts = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0)))
    return (
        starts[:n_active] + direction * step
        for step, n_active in enumerate(active_counts.tolist(), 1)
    )


def _pass_messages(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray, direction: int
) -> np.ndarray:
    """Compute forward (``direction=1``) or backward (``-1``) log-odds messages, including each position's emission."""
    (trans_00, trans_01), (trans_10, trans_11) = (
        transitions if direction > 0 else transitions.T
    )
    log_odds = emissions.copy()
    for indices in _iter_step_indices(
        offsets[:-1] if direction > 0 else offsets[1:] - 1, np.diff(offsets), direction
    ):
        previous = log_odds[indices - direction]
        log_odds[indices] += np.logaddexp(trans_01, previous + trans_11) - np.logaddexp(
            trans_00, previous + trans_10
        )
    return log_odds


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with feature ``weights``, where ``transitions[a, b]`` scores label ``a`` followed by label ``b``."""

    weights: np.ndarray
    transitions: np.ndarray

    def _forward_backward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        emissions = np.einsum("ij,j->i", features, self.weights)
        forward, backward = (
            _pass_messages(emissions, self.transitions, offsets, direction)
            for direction in (1, -1)
        )
        return emissions, forward, backward

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its full sequence."""
        emissions, forward, backward = self._forward_backward(features, offsets)
        return sigmoid(forward + backward - emissions)

    def loss(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of non-empty sequences and its gradient w.r.t. weights and transitions."""
        emissions, forward, backward = self._forward_backward(features, offsets)
        left_idx = np.delete(np.arange(len(labels)), offsets[1:] - 1)
        log_scales = np.logaddexp(
            self.transitions[0, 0], forward[left_idx] + self.transitions[1, 0]
        )
        log_partition = (
            log_scales.sum() + np.logaddexp(0, forward[offsets[1:] - 1]).sum()
        )
        pair_scores = np.array(
            [
                np.zeros(len(left_idx)),
                backward[left_idx + 1],
                forward[left_idx],
                forward[left_idx] + backward[left_idx + 1],
            ]
        )
        pair_scores += self.transitions.reshape(4, 1)
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected_counts = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
        observed_counts = np.bincount(
            2 * labels[left_idx] + labels[left_idx + 1], minlength=4
        )
        weight_gradient = np.einsum(
            "i,ij->j", sigmoid(forward + backward - emissions) - labels, features
        )
        loss = (
            log_partition
            - (emissions * labels).sum()
            - observed_counts @ self.transitions.ravel()
        )
        return loss, np.concatenate(
            [weight_gradient, expected_counts - observed_counts]
        )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float = 1.0,
) -> LinearChainCrf:
    """Fit a CRF by L2-regularised maximum likelihood. With no training sequences, all weights are zero."""

    def build_crf(parameters: np.ndarray) -> LinearChainCrf:
        return LinearChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_crf(parameters).loss(features, labels, offsets)
        return (
            loss + l2_penalty / 2 * parameters @ parameters,
            gradient + l2_penalty * parameters,
        )

    return build_crf(_minimize_lbfgs(objective, np.zeros(features.shape[1] + 4)))


def _minimize_lbfgs(
    objective: Callable, x: np.ndarray, tolerance: float = 1e-5, history_size: int = 20
) -> np.ndarray:
    """Minimise a strictly convex function to within ``tolerance`` using L-BFGS with a backtracking line search."""
    value, gradient = objective(x)
    history = deque(maxlen=history_size)
    while np.linalg.norm(gradient) > tolerance:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / np.linalg.norm(direction)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(x + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        if value - trial[0] <= tolerance * value:
            return x + direction
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x
