"""Unit-root tests, order choice, smoothing and stored models against plain loops on series the tests build."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from ticklake.functions.smoothing import WEIGHTS
from ticklake.operators import components
from ticklake.operators import stationarity as roots

KEYS = ["series", "diffs"]


def _rows(spark, series: dict[str, list[float]], more: str = ""):
    day = dt.date(2015, 1, 1)
    data = [(name, day + dt.timedelta(days=i), float(v)) for name, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(data, "series string, ts date, value double")


def _noise(n, seed, phi=0.0):
    rng, y = np.random.default_rng(seed), [0.0]
    for _ in range(n + 30):
        y.append(phi * y[-1] + rng.normal())
    return np.array(y[31:])


SERIES = {"noise": 5 + _noise(400, 1), "walk": 100 + np.cumsum(_noise(300, 2)), "twice": np.cumsum(np.cumsum(_noise(250, 3))),
          "short": [1.0, 2.0], "flat": [3.0] * 60, "seasonal": np.tile([0.0, 4.0, -3.0, 8.0, 1.0], 60) + np.cumsum(_noise(300, 4)) / 9}


def _ratio(y, x, at):
    coef, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    errors = y - x @ coef
    return coef[at] / math.sqrt(errors @ errors / (len(y) - rank) * np.linalg.pinv(x.T @ x)[at, at]), len(y) * math.log(errors @ errors / len(y)) + 2 * rank


def _long_run(e, lags):
    total = e.T @ e
    for j in range(1, lags + 1):
        g = e[j:].T @ e[:-j]
        total = total + (1 - j / (lags + 1)) * (g + g.T)
    return total / len(e)


def _kpss(y):
    e = (y - y.mean())[:, None]
    return float((np.cumsum(e) ** 2).sum() / len(y) ** 2 / _long_run(e, int(4 * (len(y) / 100) ** 0.25))[0, 0])


def _adf(y):
    k, d = int((len(y) - 1) ** (1 / 3)), np.diff(y)
    columns = [np.ones(len(d) - k), np.arange(len(d) - k), y[k:-1], *[d[k - j : len(d) - j] for j in range(1, k + 1)]]
    return _ratio(d[k:], np.column_stack(columns), 2)[0]


def _ocsb(y, m=5, most=3):
    rows = range(m + most + 1, len(y))
    s = lambda t: y[t] - y[t - m]
    fits = [_ratio(np.array([s(t) - s(t - 1) for t in rows]), np.array(
        [[1, s(t - 1), y[t - m + 1] - y[t - m], *[s(t - j) - s(t - j - 1) for j in range(1, p + 1)]] for t in rows]), 1) for p in range(most + 1)]
    return min(fits, key=lambda f: f[1])[0]


def _canova_hansen(y, m=5):
    t = np.arange(1, len(y) + 1)
    waves = np.column_stack([f(2 * np.pi * j * t / m) for j in (1, 2) for f in (np.cos, np.sin)])[1:]
    x = np.column_stack([np.ones(len(y) - 1), y[:-1], waves])
    scores = waves * (y[1:] - x @ np.linalg.lstsq(x, y[1:], rcond=None)[0])[:, None]
    total = np.cumsum(scores, axis=0)
    inverse = np.linalg.inv(_long_run(scores, round(m * (len(scores) / 100) ** 0.25)))
    return float(np.einsum("ti,ij,tj->", total, inverse, total) / len(scores) ** 2)


@pytest.mark.parametrize("test, plain, step", [
    (roots.kpss, _kpss, 1), (roots.adf_with_trend, _adf, 1),
    (lambda rows, keys: roots.ocsb(rows, keys, 5), _ocsb, 5), (lambda rows, keys: roots.canova_hansen(rows, keys, 5), _canova_hansen, 5)])
def test_statistics_equal_plain_loops(spark, test, plain, step):
    rows = roots.each_difference(_rows(spark, SERIES), ["series"], "ts", "value", 2, step).cache()
    found = {(r.series, r.diffs): r for r in test(rows, KEYS).collect()}
    for name in ("noise", "walk", "twice", "seasonal"):
        y = np.array(SERIES[name])
        for diffs in range(3):
            assert found[name, diffs].stat == pytest.approx(plain(y), rel=1e-5), (name, diffs)
            y = y[step:] - y[:-step]
    assert found["flat", 0].flat and found["flat", 0].stat is None
    if step == 1:
        assert found["short", 0].stat is None


def test_needed_differences(spark):
    rows = roots.each_difference(_rows(spark, SERIES), ["series"], "ts", "value", 3).cache()
    count = roots.needed(roots.kpss(rows, KEYS), ["series"], roots.F.col("stat") > roots.KPSS_LEVEL, 3)
    assert {r.series: r.needed for r in count.collect()} == {"noise": 0, "walk": 1, "twice": 2, "short": 0, "flat": 0, "seasonal": 1}


def test_smoothing_in_stretches_equals_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(components, "STRETCH", 37)
    series = {"walk": SERIES["walk"], "line": 3 + 2 * np.arange(50.0), "noise": SERIES["noise"]}
    rows = _rows(spark, series).withColumnsRenamed({"series": "series_id", "value": "rest"})
    rows = rows.selectExpr("*", "cast(datediff(ts, '2015-01-01') + 1 AS double) t")
    for row in components.smooth(rows).collect():
        y, results = series[row.series_id], []
        for a, b in WEIGHTS:
            level, slope, total = y[0], y[1] - y[0], 0.0
            for value in y[1:]:
                error = value - level - slope
                level, slope, total = level + slope + a * error, slope + a * b * error, total + error**2
            results.append((total, level, slope))
        total, level, slope = min(results)
        assert (row.sse, row.level) == (pytest.approx(total, abs=1e-6), pytest.approx(level))
        assert row.slope == pytest.approx(slope, abs=1e-6)


def test_component_forecasts(spark):
    t = np.arange(1, 321)
    series = {"line": 5 + 0.2 * t, "wave": 50 + 4 * np.sin(2 * np.pi * t / 5), "few": np.arange(12.0)}
    rows = _rows(spark, series).withColumnsRenamed({"series": "series_id", "value": "y"})
    last = {"line": 300, "wave": 300, "few": 10}
    rows = rows.selectExpr("series_id", "ts", "y truth", "datediff(ts, '2015-01-01') >= map('line', 300, 'wave', 300, 'few', 10)[series_id] ahead")
    truth = {(r.series_id, r.ts): r.truth for r in rows.collect()}
    rows = rows.selectExpr("series_id", "ts", "if(ahead, null, truth) y", "if(ahead, 'future', 'history') role")
    for result, count in ((components.additive(rows), 640), (components.multiseasonal(rows), 40)):
        found = result.collect()
        assert [(r.status, r.yhat) for r in found if r.series_id == "few"] == [("failed", None)]
        ok = [r for r in found if r.status == "ok"]
        assert len(ok) == count and last
        assert all(r.yhat == pytest.approx(truth[r.series_id, r.ts], abs=0.05) and r.lower <= r.upper for r in ok)
