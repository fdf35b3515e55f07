"""The small dense steps of linear time-series models, on Arrow batches of sums and states.

Spark adds up cross-products and lays out lags; what is left per model is a
system of a few equations, or a recursion over the steps ahead.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Directions that hold less than this share of a scaled system are taken as collinear.
_RANK_SHARE = 1e-10
#: A scaled system whose inverse has a smaller trace than this holds no direction near that share.
_SAFE_TRACE = 1e8
#: Products of a series held at once while its running sums are taken.
_PRODUCTS_AT_ONCE = 500_000


def solve_normal_equations(products: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Least squares from sums of products of ``(target, regressors...)``, upper triangles row by row.

    Returns coefficients, their variances per unit of error variance, sums of
    squared errors and ranks.  Collinear and absent regressors share the
    smallest coefficients that fit.
    """
    width = int((np.sqrt(8 * products.shape[1] + 1) - 1) / 2)
    full = np.empty((len(products), width, width))
    i, j = np.triu_indices(width)
    full[:, i, j] = full[:, j, i] = np.nan_to_num(products)
    system, right = full[:, 1:, 1:], full[:, 1:, 0]
    scale = np.sqrt(np.einsum("nii->ni", system))
    scale[scale == 0] = 1.0
    values, vectors = np.linalg.eigh(system / scale[:, :, None] / scale[:, None, :])
    kept = values > _RANK_SHARE * np.maximum(values[:, -1:], _RANK_SHARE)
    inverse = (vectors * (kept / np.where(kept, values, 1.0))[:, None, :]) @ vectors.transpose(0, 2, 1)
    coefficients = np.einsum("nij,nj->ni", inverse, right / scale) / scale
    explained = 2 * right - np.einsum("nij,nj->ni", system, coefficients)
    errors = np.maximum(full[:, 0, 0] - (coefficients * explained).sum(axis=1), 0.0)
    return coefficients, np.einsum("nii->ni", inverse) / scale**2, errors, kept.sum(axis=1)


def _solved(products: pd.Series) -> pd.DataFrame:
    if not len(products):
        return pd.DataFrame({"coef": [], "unit_variance": [], "sse": [], "rank": []})
    # Systems of one size are solved together.
    solved = []
    for _, same in products.groupby(products.map(len)):
        coef, variance, sse, rank = solve_normal_equations(np.stack(same.to_numpy()).astype(float))
        solved.append(pd.DataFrame({"coef": list(coef), "unit_variance": list(variance), "sse": sse, "rank": rank.astype("int32")}, index=same.index))
    return pd.concat(solved).loc[products.index]


def least_squares(products: Column | str) -> Column:
    """``solve_normal_equations`` for a column of such sums: ``coef``, ``unit_variance``, ``sse`` and ``rank``."""
    return F.pandas_udf(_solved, "coef array<double>, unit_variance array<double>, sse double, rank int")(products)


def padded(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix, zero beyond their ends; missing numbers are NaN."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < sizes[:, None]] = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return rows


def _starts(keys: list[pa.Array]) -> np.ndarray:
    """Where stretches of rows with equal keys begin."""
    changes = [pc.fill_null(pc.not_equal(key[1:], key[:-1]), True).to_numpy(zero_copy_only=False) for key in keys]
    return np.concatenate([[0], 1 + np.flatnonzero(np.any(changes, axis=0))])


def _exponential_sums(u: np.ndarray, most: int, scale: float) -> np.ndarray:
    """Sums of exp(i u / scale) - 1 and of its square, for i from 0 to ``most``.

    With i = m j + k the term is (1 + a) b + a, a and b being the terms of m j
    and k.  So two times m exponentials of each value serve all i, and matrix
    products add them up; a and b have one sign, so that nothing cancels.
    """
    m = math.isqrt(most) + 1
    a, b = (np.expm1(np.arange(m)[:, None] * (u * (step / scale))) for step in (m, 1))
    sums = (1 + a) @ b.T + a.sum(axis=1)[:, None]
    squares = (1 + a) ** 2 @ (b * b).T + 2 * ((1 + a) * a) @ b.T + (a * a).sum(axis=1)[:, None]
    return np.stack([sums.ravel(), squares.ravel()])[:, : most + 1]


def boxcox_sums(batches: Iterator[pa.RecordBatch], lo: int, hi: int, scale: float) -> Iterator[pa.RecordBatch]:
    """Sums and sums of squares of (exp(lambda u) - 1) / lambda for lambda = i / scale, i from lo to hi.

    u is the last column.  One row per stretch of equal values in the other columns; at lambda = 0 the term is u itself.
    """
    steps = np.arange(lo, hi + 1)
    lambdas = np.where(steps == 0, 1.0, steps / scale)
    for batch in batches:
        if not batch.num_rows:
            continue
        starts, u = _starts(batch.columns[:-1]), batch.columns[-1].to_numpy(zero_copy_only=False)
        sums = np.zeros((2, len(starts), len(steps)))
        for k, part in enumerate(np.split(u, starts[1:])):
            with np.errstate(over="ignore", invalid="ignore"):
                up, down = _exponential_sums(part, max(hi, 0), scale), _exponential_sums(part, max(-lo, 0), -scale)
            each = np.where(steps > 0, up[:, np.maximum(steps, 0)], down[:, np.maximum(-steps, 0)])
            each[:, steps == 0] = [[part.sum()], [part @ part]]
            # Infinity times zero: the sum is beyond the largest number.
            sums[:, k] = np.where(np.isnan(each), np.inf, each) / [lambdas, lambdas**2]
        offsets = np.arange(len(starts) + 1, dtype=np.int32) * len(steps)
        yield pa.RecordBatch.from_arrays(
            [*[key.take(pa.array(starts)) for key in batch.columns[:-1]], *[pa.ListArray.from_arrays(offsets, s.ravel()) for s in sums]],
            names=[*batch.schema.names[:-1], "_sums", "_squares"])


def solve_running(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coefficients, sums of squared errors and ranks of many small systems, given as full matrices of products.

    Systems far from collinear are solved together by sweeping one regressor
    after the other; the others go to ``solve_normal_equations``.
    """
    n, width = sums.shape[:2]
    scale = np.sqrt(np.einsum("nii->in", sums))
    scale[0] = 1.0
    with np.errstate(all="ignore"):
        swept = np.ascontiguousarray(sums.transpose(1, 2, 0)) / scale[:, None] / scale[None]
        for k in range(1, width):
            pivot, column = swept[k, k].copy(), swept[:, k].copy()
            row = swept[k] / pivot
            swept -= column[:, None] * row[None]
            swept[k], swept[:, k], swept[k, k] = row, -column / pivot, 1 / pivot
        trace = np.einsum("iin->n", swept[1:, 1:])
        coef = (swept[1:, 0] / scale[1:]).T
        sse = np.maximum(sums[:, 0, 0] - (coef * sums[:, 1:, 0]).sum(axis=1), 0.0)
        rank = np.full(n, width - 1)
        unsafe = np.flatnonzero(~((np.einsum("iin->in", swept[1:, 1:]) > 0).all(axis=0) & (trace < _SAFE_TRACE)))
    if len(unsafe) and width > 1:
        i, j = np.triu_indices(width)
        coef[unsafe], _, sse[unsafe], rank[unsafe] = solve_normal_equations(sums[unsafe][:, i, j])
    return coef, sse, rank


class RunningFit:
    """Least squares of a series on all rows before each row, fed part by part in order of time."""

    def __init__(self, more_than: int, lags: int):
        self.sums, self.pairs, self.more_than = np.zeros((1, 1)), 0, more_than
        self.errors = np.full(lags, np.nan)

    def feed(self, target: np.ndarray, x: np.ndarray, used: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """``expected`` value, ``sse``, ``rank`` and number of earlier ``pairs`` as columns, for each row.

        Only rows that are ``wanted`` and have ``more_than`` so many earlier
        pairs are solved for; only rows that are ``used`` count for later ones.
        """
        width = max(x.shape[1] + 1, len(self.sums))
        x = np.pad(x, ((0, 0), (0, width - 1 - x.shape[1])))
        self.sums = np.pad(self.sums, (0, width - len(self.sums)))
        found = np.full((len(x), 4), np.nan)
        # Rows before the first wanted one only add to the sums.
        first = int(wanted.argmax()) if wanted.any() else len(x)
        v = np.nan_to_num(np.column_stack([target[:first], x[:first]])[used[:first]])
        self.sums = self.sums + v.T @ v
        found[:first, 3] = self.pairs + np.cumsum(used[:first]) - used[:first]
        self.pairs += len(v)
        at_once = max(1, _PRODUCTS_AT_ONCE // width**2)
        for at in range(first, len(x), at_once):
            part = slice(at, at + at_once)
            v = np.nan_to_num(np.column_stack([target[part], x[part]])) * used[part, None]
            running = np.cumsum(np.concatenate([self.sums[None], v[:, :, None] * v[:, None, :]]), axis=0)
            pairs = self.pairs + np.concatenate([[0], np.cumsum(used[part])])
            self.sums, self.pairs = running[-1], pairs[-1]
            found[part, 3] = pairs[:-1]
            rows = np.flatnonzero(wanted[part] & (pairs[:-1] > self.more_than))
            if len(rows):
                coef, sse, rank = solve_running(running[rows])
                found[at + rows, :3] = np.column_stack([(coef * x[at + rows]).sum(axis=1), sse, rank])
        return found

    def past_errors(self, errors: np.ndarray) -> np.ndarray:
        """For each row the errors of the rows before it, newest first, NaN where there is none."""
        known, lags = np.concatenate([self.errors, errors]), len(self.errors)
        self.errors = known[len(errors):]
        return np.lib.stride_tricks.sliding_window_view(known, lags)[:-1, ::-1]


def running_fits(batches: Iterator[pa.RecordBatch], more_than: int = 0, lags: int = 0) -> Iterator[pa.RecordBatch]:
    """Fit a ``RunningFit`` at the rows of series that come one after the other, each in order of time.

    Rows have their number ``t`` in the series, from 1, a ``target``, regressors
    ``regressors``, and whether they are ``used`` and ``wanted``.  These four
    give way to ``expected, sse, rank, pairs``, and rows that are not wanted go.
    With ``lags`` all rows stay, and get ``error`` and the ``past_errors`` of so
    many rows before instead.  Only the sums and last errors of the present
    series are carried from batch to batch.
    """
    fit = RunningFit(more_than, lags)
    for batch in batches:
        if not batch.num_rows:
            continue
        t, target, used, wanted = (batch[name].to_numpy(zero_copy_only=False) for name in ("t", "target", "used", "wanted"))
        sizes = pc.fill_null(pc.list_value_length(batch["regressors"]), 0).to_numpy(zero_copy_only=False)
        x = padded(batch["regressors"], int(sizes.max()))
        found, past = [], []
        cuts = np.unique([0, *np.flatnonzero(t == 1), len(t)])
        for start, end in zip(cuts[:-1], cuts[1:]):
            if t[start] == 1:
                fit = RunningFit(more_than, lags)
            part = slice(start, end)
            found.append(fit.feed(target[part], x[part, : sizes[part].max()], used[part], wanted[part]))
            if lags:
                past.append(fit.past_errors(target[part] - found[-1][:, 0]))
        found = np.concatenate(found)
        kept = [name for name in batch.schema.names if name not in ("target", "regressors", "used", "wanted")]
        if lags:
            past = np.concatenate(past)
            known = ~np.isnan(past)
            offsets = np.concatenate([[0], np.cumsum(known.sum(axis=1))]).astype(np.int32)
            added = {"error": pa.array(target - found[:, 0], from_pandas=True),
                     "past_errors": pa.ListArray.from_arrays(offsets, past[known])}
        else:
            added = {name: pa.array(c, from_pandas=True) for name, c in zip(("expected", "sse", "rank", "pairs"), found.T)}
        whole = pa.RecordBatch.from_arrays([*[batch[name] for name in kept], *added.values()], names=[*kept, *added])
        yield whole if lags else whole.filter(batch["wanted"])


class _Spec:
    """A spec's choice among the regressors laid out for its series, and its sums so far."""

    def __init__(self, spec: dict, lags: int):
        self.key, self.p, self.q = spec["spec_key"], spec["p"], spec["q"]
        self.columns = np.array([*range(self.p), *range(lags, lags + self.q), *(2 * lags + k for k in spec["places"])], dtype=int)
        self.possible = max(self.p, self.q) <= lags
        self.fit, self.sums, self.pairs = RunningFit(0, 0), np.zeros((1, 1)), 0


def fixed_terms(t: np.ndarray, days: np.ndarray, dated: bool, waves: list[dict]) -> np.ndarray:
    """Constant, drift, calendar terms (if ``dated``) and waves of a series' rows, by their numbers and dates."""
    terms = [np.ones(len(t)), t]
    if dated:
        days = days.astype("datetime64[D]")
        weekday = (days.astype(int) + 3) % 7
        terms += [*(weekday == k for k in range(7)), (days - days.astype("datetime64[M]")).astype(int) + 1]
    for wave in waves:
        turn = 2 * math.pi * wave["harmonic"] * t / wave["period"]
        terms += [np.sin(turn), np.cos(turn)]
    return np.column_stack(terms).astype(float)


def _stretches(batches: Iterator[pa.RecordBatch], lags: int) -> Iterator[tuple]:
    """Series that come one after the other, in order of time, cut where batches end.

    Each comes as its batch, its place there, its specs, its ``target``, regressors
    (``lags`` past values, as many past errors, ``fixed_terms``, ``moved``), the column
    where ``moved`` begins, and the numbers of past values and errors known.
    """
    form: dict = {}
    specs: list[_Spec] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        t, target, days = (batch[name].to_numpy(zero_copy_only=False) for name in ("t", "target", "ts"))
        sizes = [pc.fill_null(pc.list_value_length(batch[c]), 0).to_numpy(zero_copy_only=False) for c in ("past", "past_errors", "moved")]
        past, errors, moved = (padded(batch[c], width) for c, width in (("past", lags), ("past_errors", lags), ("moved", int(sizes[2].max()))))
        cuts = np.unique([0, *np.flatnonzero(t == 1), len(t)])
        for start, end in zip(cuts[:-1], cuts[1:]):
            if t[start] == 1:
                form = json.loads(batch["form"][int(start)].as_py())
                specs = [_Spec(spec, lags) for spec in form["specs"]]
            part = slice(int(start), int(end))
            fixed = fixed_terms(t[part], days[part], form["dated"], form["all_waves"])
            x = np.column_stack([past[part], errors[part], fixed, moved[part]])
            yield batch, part, specs, target[part], x, 2 * lags + fixed.shape[1], sizes[0][part], sizes[1][part], sizes[2][part].max()


def _designs(stretch: tuple) -> Iterator[tuple[_Spec, np.ndarray, np.ndarray]]:
    """Each spec of a stretch with its regressors and the rows that have all of them."""
    batch, part, specs, _, x, outside, past, errors, moved = stretch
    ready = batch["ready"].to_numpy(zero_copy_only=False)[part]
    for spec in specs:
        if spec.possible:
            yield spec, x[:, np.r_[spec.columns, outside : outside + moved]], ready & (past >= spec.p) & (errors >= spec.q)


def sums_of_specs(batches: Iterator[pa.RecordBatch], lags: int) -> Iterator[pa.RecordBatch]:
    """Sums of products of target and regressors of every spec, and how many rows they cover, when its series is over."""
    def told(series: pa.Scalar, specs: list[_Spec]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([series.as_py()] * len(specs), pa.string()), pa.array([s.key for s in specs], pa.string()),
            pa.array([s.sums[np.triu_indices(len(s.sums))] for s in specs], pa.list_(pa.float64())),
            pa.array([s.pairs for s in specs], pa.int32())], names=["series_id", "spec_key", "products", "n_obs"])

    series, before = None, []
    for stretch in _stretches(batches, lags):
        batch, part, specs, target = stretch[:4]
        if specs is not before and before:
            yield told(series, before)
        series, before = batch["series_id"][part.start], specs
        for spec, x, whole in _designs(stretch):
            v = np.nan_to_num(np.column_stack([target, x])[whole])
            more = max(v.shape[1] - len(spec.sums), 0)
            spec.sums = np.pad(spec.sums, (0, more))
            spec.sums[: v.shape[1], : v.shape[1]] += v.T @ v
            spec.pairs += len(v)
    if before:
        yield told(series, before)


def fits_of_specs(batches: Iterator[pa.RecordBatch], lags: int) -> Iterator[pa.RecordBatch]:
    """A ``RunningFit`` of every spec: its ``expected, sse, rank, pairs`` at each row that is ``wanted``."""
    kept = ["series_id", "ts", "role", "y", "base"]
    for stretch in _stretches(batches, lags):
        batch, part, _, target = stretch[:4]
        wanted = batch["wanted"].to_numpy(zero_copy_only=False)[part]
        rows = batch.select(kept).slice(part.start, part.stop - part.start).filter(pa.array(wanted))
        for spec, x, whole in _designs(stretch):
            found = spec.fit.feed(target, x, whole, wanted)[wanted]
            if len(found):
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([spec.key] * len(found), pa.string()), *[pa.array(c, from_pandas=True) for c in found.T]],
                    names=[*kept, "spec_key", "expected", "sse", "rank", "pairs"])


def steps_ahead(ar, ma, recent, errors, known, levels, d: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and unit standard errors of the next steps of a model of ``d`` differences.

    ``recent`` differences and ``errors`` come newest first, ``known`` is what
    constants and regressors add at each step, and ``levels`` are the last
    value and its last difference.
    """
    p, q, h = len(ar), len(ma), len(known)
    path = np.concatenate([np.asarray(recent[:p], float)[::-1], np.zeros(h)])
    weights = np.concatenate([np.zeros(p), np.zeros(h)])
    backwards = np.asarray(ar, float)[::-1]
    for k in range(h):
        carried = sum(ma[j] * errors[j - k] for j in range(k, q))
        path[p + k] = known[k] + carried + backwards @ path[k : p + k]
        weights[p + k] = (1.0 if k == 0 else ma[k - 1] if k <= q else 0.0) + backwards @ weights[k : p + k]
    mean, weights = path[p:], weights[p:]
    for order in reversed(range(d)):
        mean, weights = levels[order] + np.cumsum(mean), np.cumsum(weights)
    return mean, np.sqrt(np.cumsum(weights**2))


def _paths(ar: pd.Series, ma: pd.Series, recent: pd.Series, errors: pd.Series, known: pd.Series, levels: pd.Series,
           d: pd.Series) -> pd.DataFrame:
    with np.errstate(over="ignore", invalid="ignore"):
        paths = [steps_ahead(*model) for model in zip(ar, ma, recent, errors, known, levels, d)]
    return pd.DataFrame({"mean": [m for m, _ in paths], "unit_se": [s for _, s in paths]})


def forecast_path(*model: Column) -> Column:
    """``steps_ahead`` for columns of its arguments: arrays ``mean`` and ``unit_se``."""
    return F.pandas_udf(_paths, "mean array<double>, unit_se array<double>")(*model)
