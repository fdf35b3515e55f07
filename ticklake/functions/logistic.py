"""The small dense step of penalised logistic regression, on Arrow batches of sums.

Spark adds up the loss, its gradient and its curvature over the rows of each
model; what is left per model is a system of a few equations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A step smaller than this in every coefficient is the last one.
_SMALLEST_STEP = 1e-6
#: Share of the loss that counts as no change.
_SAME = 1e-10

STATE = "coef array<double>, objective double, trial array<double>, done boolean"


def _with_absolute_penalty(curvature: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Minimise ``t @ curvature @ t / 2 - right @ t`` plus the sizes of all but the first coefficient, exactly.

    Coefficients enter one at a time, the most wanted first, and leave when
    they would change sign.
    """
    width = len(right)
    found, sign, free = np.zeros(width), np.zeros(width), np.zeros(width, bool)
    free[0] = True
    for _ in range(20 * width):
        solved = np.zeros(width)
        solved[free] = np.linalg.solve(curvature[np.ix_(free, free)], (right - sign)[free])
        crossing = np.flatnonzero(free & (sign * solved < 0))
        if len(crossing):
            reach = found[crossing] / (found[crossing] - solved[crossing])
            found = found + reach.min() * (solved - found)
            leaving = crossing[reach.argmin()]
            found[leaving], sign[leaving], free[leaving] = 0.0, 0.0, False
            continue
        found = solved
        pull = np.where(free, 0.0, right - curvature @ found)
        entering = np.abs(pull).argmax()
        if abs(pull[entering]) <= 1 + 1e-9:
            break
        sign[entering], free[entering] = np.sign(pull[entering]), True
    return found


def _minimum(curvature: np.ndarray, gradient: np.ndarray, at: np.ndarray, absolute: np.ndarray) -> np.ndarray:
    """Minimise each model's quadratic approximation around ``at`` plus its penalty."""
    width = at.shape[1]
    curvature = curvature + 1e-10 * np.eye(width)
    right = np.einsum("nij,nj->ni", curvature, at) - gradient
    ridge = np.diag([0.0] + [1.0] * (width - 1))
    found = np.linalg.solve(curvature + ridge, right[:, :, None])[:, :, 0]
    for k in np.flatnonzero(absolute):
        found[k] = _with_absolute_penalty(curvature[k], right[k])
    return found


def newton_step(sums: np.ndarray, trial: np.ndarray, coef: np.ndarray, objective: np.ndarray, absolute: np.ndarray,
                strength: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Judge each model's trial coefficients and propose the next ones.

    ``sums`` holds the loss at ``trial``, its gradient and the upper triangle
    of its curvature, row by row; ``strength`` multiplies all of them.  A
    trial that raises the objective is halved towards the best coefficients so
    far.  Returns those, their objective, the next trial, and whether to stop.
    """
    width = trial.shape[1]
    sums = sums * strength[:, None]
    gradient = sums[:, 1 : width + 1]
    curvature = np.empty((len(sums), width, width))
    i, j = np.triu_indices(width)
    curvature[:, i, j] = curvature[:, j, i] = sums[:, width + 1 :]
    slopes = trial[:, 1:]
    reached = sums[:, 0] + np.where(absolute, np.abs(slopes).sum(axis=1), 0.5 * (slopes**2).sum(axis=1))
    slack = _SAME * (1.0 + np.abs(reached))
    better = reached <= objective + slack
    following = np.where(better[:, None], _minimum(curvature, gradient, trial, absolute), (trial + coef) / 2)
    small = np.abs(following - trial).max(axis=1) < _SMALLEST_STEP
    done = small | (better & (objective - reached <= slack))
    coef = np.where(better[:, None], np.where(small[:, None], following, trial), coef)
    return coef, np.where(better, reached, objective), following, done


def _stepped(sums: pd.Series, trial: pd.Series, coef: pd.Series, objective: pd.Series, penalty: pd.Series,
             strength: pd.Series) -> pd.DataFrame:
    if not len(sums):
        return pd.DataFrame({"coef": [], "objective": [], "trial": [], "done": []})
    state = newton_step(*(np.stack(s.to_numpy()).astype(float) for s in (sums, trial, coef)), objective.to_numpy(float),
                        (penalty == "l1").to_numpy(), strength.to_numpy(float))
    return pd.DataFrame({"coef": list(state[0]), "objective": state[1], "trial": list(state[2]), "done": state[3]})


def next_step(*model: Column | str) -> Column:
    """``newton_step`` for columns ``sums, trial, coef, objective, penalty, strength``."""
    return F.pandas_udf(_stepped, STATE)(*model)
