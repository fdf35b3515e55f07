"""Exponential smoothing of level and slope as linear maps that compose.

One observation moves the state (level, slope, 1) by a 3 x 3 matrix, and its
squared error is a quadratic form of the state before it.  So any stretch of
a series has one matrix and one form, whatever came before, and neighbouring
stretches combine into one: a long series can be cut up among tasks.
"""

from __future__ import annotations

import numpy as np

#: Candidate weights: of a new error for the level, and of a level change for the slope.
WEIGHTS = [(a, b) for a in (0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9, 0.99) for b in (0.0, 0.01, 0.05, 0.1, 0.2)]


def stretch(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Matrices and quadratic forms of a run of observations, one pair for each of ``WEIGHTS``."""
    alpha, beta = np.array(WEIGHTS).T
    moves, forms = np.tile(np.eye(3), (len(alpha), 1, 1)), np.zeros((len(alpha), 3, 3))
    for value in values:
        error = value * moves[:, 2] - moves[:, 0] - moves[:, 1]
        forms += error[:, :, None] * error[:, None, :]
        moves[:, 0] += moves[:, 1] + alpha[:, None] * error
        moves[:, 1] += (alpha * beta)[:, None] * error
    return moves, forms


def combine(first: tuple[np.ndarray, np.ndarray], then: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The pair of two neighbouring stretches together."""
    turned = first[0].transpose(0, 2, 1) @ then[1] @ first[0]
    return then[0] @ first[0], first[1] + turned


def smoothed(whole: tuple[np.ndarray, np.ndarray], level: float, slope: float) -> tuple[float, float, float, float, float]:
    """Level, slope, sum of squared errors and weights of the best candidate from a first state on."""
    state = np.array([level, slope, 1.0])
    errors = np.einsum("i,nij,j->n", state, whole[1], state)
    best = int(errors.argmin())
    end = whole[0][best] @ state
    return end[0], end[1], max(errors[best], 0.0), *WEIGHTS[best]
