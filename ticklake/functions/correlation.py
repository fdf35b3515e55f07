"""Correlations between two blocks of series, on matrices of their values by date."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def as_matrix(series: np.ndarray, at: np.ndarray, values: np.ndarray, dates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the series and a column of values for each, by ``dates``, with NaN where there is none."""
    names, column = np.unique(series, return_inverse=True)
    matrix = np.full((len(dates), len(names)), np.nan)
    matrix[np.searchsorted(dates, at), column] = values
    return names, matrix


def _centred(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distances from each column's mean (0 where there is no value), and which columns vary."""
    there = ~np.isnan(values)
    means = np.where(there, values, 0.0).sum(axis=0) / np.maximum(there.sum(axis=0), 1)
    highest = np.where(there, values, -np.inf).max(axis=0, initial=-np.inf)
    lowest = np.where(there, values, np.inf).min(axis=0, initial=np.inf)
    return np.where(there, values - means, 0.0), highest > lowest


def shared_correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared dates and correlation of each column of ``x`` with the values ``y``; NaN where either is constant on them."""
    there = ~np.isnan(y)
    x = x[there]
    shared = ~np.isnan(x)
    dx, x_varies = _centred(x)
    dy, y_varies = _centred(np.where(shared, y[there, None], np.nan))
    scale = np.sqrt((dx**2).sum(axis=0) * (dy**2).sum(axis=0))
    defined = x_varies & y_varies & (scale > 0)
    return shared.sum(axis=0), np.where(defined, (dx * dy).sum(axis=0) / np.where(defined, scale, 1.0), np.nan)


def block_correlations(left: pa.Table, right: pa.Table) -> pa.Table:
    """Every pair of a left and a right series with a shared date: both names, shared dates and correlation.

    Both tables have the columns ``series``, ``at`` (an integer date) and ``value``.
    """
    sides = [[t[c].to_numpy() for c in ("series", "at", "value")] for t in (left, right)]
    dates = np.intersect1d(sides[0][1], sides[1][1])
    (x_names, x), (y_names, y) = [as_matrix(*(c[np.isin(side[1], dates)] for c in side), dates) for side in sides]
    made = []
    for k, name in enumerate(y_names):
        n, corr = shared_correlations(x, y[:, k])
        found = np.flatnonzero(n)
        made.append(pa.table({"left": pa.array(x_names[found], pa.string()), "right": pa.array([name] * len(found), pa.string()),
                              "n": pa.array(n[found], pa.int64()), "corr": pa.array(corr[found], pa.float64(), from_pandas=True)}))
    return pa.concat_tables(made) if made else pa.table(
        {"left": pa.array([], pa.string()), "right": pa.array([], pa.string()), "n": pa.array([], pa.int64()),
         "corr": pa.array([], pa.float64())})
