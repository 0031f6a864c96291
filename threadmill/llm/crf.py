"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

A label sequence scores ``nodes[t] @ w`` for each position labelled 1, and ``edges[t] @ v`` for each position whose
label equals the previous one. With two labels, each forward-backward message reduces to a scalar log odds.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class SequenceFeatures:
    """Node and edge features of concatenated sequences. ``edges`` is zero at the first position of each sequence."""

    nodes: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @cached_property
    def steps(self) -> list[np.ndarray]:
        """Position indices across all sequences, grouped by time step and starting from the second step."""
        time_steps = np.arange(len(self.nodes)) - np.repeat(
            self.offsets[:-1], np.diff(self.offsets)
        )
        return np.split(
            np.argsort(time_steps, kind="stable"), np.cumsum(np.bincount(time_steps))
        )[1:-1]

    def marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position."""
        node_scores, _, forward, backward = self._messages(weights)
        return _sigmoid(forward + backward - node_scores)

    def loss(self, weights: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log likelihood of ``labels`` and its gradient."""
        node_scores, edge_scores, forward, backward = self._messages(weights)
        prev_forward = np.roll(forward, 1)
        prev_labels = np.roll(labels, 1)
        cond_logits = backward + edge_scores * (2 * prev_labels - 1)
        same_label_probs = _sigmoid(
            edge_scores
            + np.logaddexp(0, prev_forward + backward)
            - np.logaddexp(prev_forward, backward)
        )
        node_grad = (_sigmoid(forward + backward - node_scores) - labels) @ self.nodes
        edge_grad = (same_label_probs - (labels == prev_labels)) @ self.edges
        return np.sum(
            np.logaddexp(0, cond_logits) - labels * cond_logits
        ), np.concatenate([node_grad, edge_grad])

    def fit(self, labels: np.ndarray, l2: float) -> np.ndarray:
        """Fit weights by L2-regularized maximum likelihood. Returns zeros if ``labels`` is empty."""

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = self.loss(weights, labels)
            return loss + l2 / 2 * weights @ weights, gradient + l2 * weights

        # Ratio, log and flag features are correlated and differ in scale, so precondition with their second moments.
        features = np.hstack([self.nodes, self.edges])
        return _minimize(
            objective,
            np.linalg.inv(features.T @ features / 100 + l2 * np.eye(features.shape[1])),
        )

    def _messages(self, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return node scores, edge scores, and forward and backward log odds, which both include the node score."""
        node_scores = self.nodes @ weights[: self.nodes.shape[1]]
        edge_scores = self.edges @ weights[self.nodes.shape[1] :]
        forward = node_scores.copy()
        backward = node_scores.copy()
        for positions in self.steps:
            forward[positions] += _propagate_log_odds(
                forward[positions - 1], edge_scores[positions]
            )
        for positions in reversed(self.steps):
            backward[positions - 1] += _propagate_log_odds(
                backward[positions], edge_scores[positions]
            )
        return node_scores, edge_scores, forward, backward


def _propagate_log_odds(log_odds: np.ndarray, edge_scores: np.ndarray) -> np.ndarray:
    return np.logaddexp(log_odds + edge_scores, 0) - np.logaddexp(log_odds, edge_scores)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Minimize a positive convex function with L-BFGS, starting at zero, until the expected decrease is negligible."""
    point = np.zeros(len(preconditioner))
    history = deque(maxlen=20)
    value, gradient = objective(point)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = preconditioner @ direction
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while -gradient @ direction > 1e-6 * (1 + value):
            new_value, new_gradient = objective(point + direction)
            if new_value <= value + 1e-4 * gradient @ direction:
                break
            direction = direction / 2
        else:
            return point
        history.append((direction, new_gradient - gradient))
        point = point + direction
        value = new_value
        gradient = new_gradient
