"""Forecasting against plain least squares and loops on series the tests build."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest

from ticklake.functions.linear import boxcox_sums, fixed_terms, running_fits, solve_normal_equations, steps_ahead
from ticklake.operators import forecast as fc
from ticklake.operators.features import boxcox_lambda
from ticklake.operators.selection import spec_key_text


def _rows(spark, series: dict[str, np.ndarray], roles: dict[str, list[str]] | None = None):
    start = dt.date(2015, 1, 5)
    data = [(sid, start + dt.timedelta(days=i + 2 * (i // 5)), None if np.isnan(v) else float(v), (roles or {}).get(sid, ["train"] * len(y))[i])
            for sid, y in series.items() for i, v in enumerate(y)]
    return spark.createDataFrame(data, "series_id string, ts date, y double, role string")


def _key(p, d, q, trend="n", date=False, fourier=(), boxcox=False, log=False):
    return spec_key_text(p, d, q, trend, trend != "n", date, list(fourier), boxcox, log)


def _ar(n, phi, c=0.0, seed=0):
    rng, y = np.random.default_rng(seed), np.zeros(n + 50)
    for t in range(len(phi), n + 50):
        y[t] = c + sum(f * y[t - 1 - k] for k, f in enumerate(phi)) + rng.normal()
    return y[50:]


def _least_squares(w, p, extra):
    """Plain regression of each value on its p predecessors and other columns."""
    x = np.column_stack([*[w[p - k - 1 : len(w) - k - 1] for k in range(p)], extra[p:]])
    coef = np.linalg.lstsq(x, w[p:], rcond=None)[0]
    return coef, w[p:] - x @ coef, x


def test_fits_equal_plain_least_squares(spark):
    y, walk = 50 + _ar(400, [0.5, -0.3], c=1.0, seed=7), 80 + np.cumsum(_ar(300, [0.4], seed=3))
    specs = [_key(2, 0, 0, "c"), _key(1, 1, 0, "ct"), _key(3, 2, 0), _key(1, 0, 0, "c", fourier=[(21, 2)]), _key(1, 1, 0, "c", log=True)]
    models = {(r.series_id, r.spec_key): r for r in fc.Panel(fc.attach_specs(_rows(spark, {"y": y, "walk": walk}), specs)).models.collect()}
    for name, series in (("y", y), ("walk", walk)):
        t = np.arange(1.0, len(series) + 1)
        one = np.ones((len(t), 1))
        waves = np.column_stack([f(2 * np.pi * j * t / 21) for j in (1, 2) for f in (np.sin, np.cos)])
        wanted = [_least_squares(series, 2, one), _least_squares(np.diff(series), 1, np.column_stack([one, t])[1:]),
                  _least_squares(np.diff(series, 2), 3, np.zeros((len(t) - 2, 0))), _least_squares(series, 1, np.column_stack([one, waves])),
                  _least_squares(np.diff(np.log(series)), 1, one[1:])]
        for spec, (coef, errors, x) in zip(specs, wanted):
            model, n, k = models[(name, spec)], len(errors), x.shape[1]
            assert model.coef == pytest.approx(list(coef), rel=1e-5, abs=1e-7)
            assert (model.status, model.n_obs, len(model.terms)) == ("ok", n, k)
            assert model.sigma2 == pytest.approx(errors @ errors / (n - k), rel=1e-6)
            assert model.coef_se == pytest.approx(list(np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * model.sigma2)), rel=1e-4)
            assert model.aic == pytest.approx(n * (np.log(2 * np.pi * errors @ errors / n) + 1) + 2 * (k + 1), rel=1e-6)


def test_moving_average_coefficient_is_recovered(spark):
    e = np.random.default_rng(5).normal(size=4001)
    model = fc.Panel(fc.attach_specs(_rows(spark, {"ma": 10 + e[1:] + 0.6 * e[:-1]}), [_key(0, 0, 1, "c")])).models.first()
    assert model.terms == ["ma.L1", "intercept"]
    assert model.coef == pytest.approx([0.6, 10.0], abs=0.05)


def test_walk_forward_equals_refitting_at_every_row(spark):
    y = 50 + np.cumsum(_ar(160, [0.4], c=0.1, seed=11))
    roles = ["train"] * 120 + ["test"] * 40
    changed = np.r_[y[:150], y[150:] + 25]
    rows = fc.attach_specs(_rows(spark, {"a": y, "b": changed}, {"a": roles, "b": roles}), [_key(1, 1, 0, "c"), _key(1, 1, 1)])
    pred = fc.Panel(rows).walk_forward().toPandas().sort_values("ts")
    of = lambda sid, key: pred[(pred.series_id == sid) & (pred.spec_key == key)]
    got = of("a", _key(1, 1, 0, "c"))
    for t, yhat, se in zip(range(120, 160), got.yhat, got.se, strict=True):
        w = np.diff(y[:t])
        (phi, c), errors, _ = _least_squares(w, 1, np.ones((len(w), 1)))
        assert yhat == pytest.approx(y[t - 1] + c + phi * w[-1], rel=1e-9)
        assert se == pytest.approx(np.sqrt(errors @ errors / (len(errors) - 2)), rel=1e-6)
    for key in (_key(1, 1, 0, "c"), _key(1, 1, 1)):
        a, b = of("a", key).yhat.to_numpy(), of("b", key).yhat.to_numpy()
        assert (a[:31] == b[:31]).all() and not np.isclose(a[31:], b[31:]).any()


@pytest.mark.parametrize("d", [0, 1, 2])
def test_steps_ahead_equal_a_plain_recursion(d):
    rng = np.random.default_rng(d)
    z = np.cumsum(rng.normal(size=30)) + 5
    ar, ma, errors, known = [0.5, -0.2], [0.3, 0.1], [0.7, -0.4], rng.normal(size=6)

    def path(shocks):
        w, e, out = list(np.diff(z, d)), errors[::-1] + list(shocks), list(z)
        for k in range(6):
            w.append(known[k] + 0.5 * w[-1] - 0.2 * w[-2] + shocks[k] + 0.3 * e[k + 1] + 0.1 * e[k])
            out.append(w[-1] + (0 if d == 0 else out[-1] if d == 1 else 2 * out[-1] - out[-2]))
        return np.array(out[-6:])

    mean, se = steps_ahead(ar, ma, np.diff(z, d)[::-1], errors, known, [z[-1], z[-1] - z[-2]], d)
    assert mean == pytest.approx(path(np.zeros(6)))
    shocked = np.array([path(np.eye(6)[k]) - path(np.zeros(6)) for k in range(6)])
    assert se == pytest.approx(np.sqrt((shocked**2).sum(axis=0)))


def test_forecasts_continue_the_series(spark):
    y = np.r_[20 + 0.5 * np.arange(100.0), [np.nan] * 5]
    roles = {"line": ["train"] * 100 + ["future"] * 5}
    pred = fc.Panel(fc.attach_specs(_rows(spark, {"line": y}, roles), [_key(0, 1, 0, "c"), _key(0, 1, 0, "c", log=True)])).ahead("future").toPandas()
    drift = pred[pred.spec_key == _key(0, 1, 0, "c")].sort_values("step")
    assert drift.yhat.to_numpy() == pytest.approx(69.5 + 0.5 * np.arange(1, 6))
    assert list(drift.step) == [1, 2, 3, 4, 5]


def test_scores_use_training_mean(spark):
    y = np.r_[np.full(80, 10.0), np.full(20, 12.0)]
    rows = fc.attach_specs(_rows(spark, {"flat": y}, {"flat": ["train"] * 80 + ["test"] * 20}), [_key(0, 1, 0)])
    s = fc.scores(fc.Panel(rows).ahead("test")).collect()[0]
    # A random walk predicts 10 for every test row: RMSE 2, 20% of the training mean.
    assert (s.rmse, s.rmse_pc, s.smape) == (pytest.approx(2.0), pytest.approx(20.0), pytest.approx(200 * 2 / 22))


def test_outside_and_date_regressors(spark):
    rng = np.random.default_rng(1)
    x = np.cumsum(rng.normal(size=300))
    y = 100 + 3 * x + np.cumsum(0.1 * rng.normal(size=300))
    rows = _rows(spark, {"a": y})
    given = spark.createDataFrame([(r.ts, [float(v)]) for r, v in zip(rows.orderBy("ts").collect(), x)], "ts date, x array<double>")
    dated = _key(0, 1, 0, "c", date=True)
    models = {r.spec_key: r for r in fc.Panel(fc.attach_specs(rows.join(given, "ts"), [_key(0, 1, 0), dated])).models.collect()}
    assert models[_key(0, 1, 0)].terms == ["x1"]
    assert models[_key(0, 1, 0)].coef == pytest.approx([3.0], abs=0.05)
    # A constant, four free weekdays, the day of month, the regressor and the variance.
    assert models[dated].aic == pytest.approx(-2 * models[dated].loglik + 2 * 8)


def test_walk_forward_with_boxcox_stays_on_scale(spark):
    y = 50 * np.exp(np.cumsum(0.01 + 0.01 * np.random.default_rng(9).normal(size=160)))
    rows = fc.attach_specs(_rows(spark, {"a": y}, {"a": ["train"] * 120 + ["test"] * 40}), [_key(0, 1, 0, "c", boxcox=True)])
    pred = fc.Panel(rows).walk_forward().toPandas()
    assert (np.abs(pred.yhat / pred.y - 1) < 0.05).all()


def test_series_that_cannot_be_fitted_keep_a_row(spark):
    series = {"short": np.arange(3.0), "negative": np.r_[-1.0, _ar(40, [0.2], 5.0)]}
    rows = fc.attach_specs(_rows(spark, series, {"short": ["train"] * 2 + ["test"], "negative": ["train"] * 30 + ["test"] * 11}),
                           [_key(1, 1, 0, "c"), _key(0, 1, 0, log=True), _key(0, 1, 0, boxcox=True), _key(0, 3, 0)])
    panel = fc.Panel(rows)
    for result in (panel.walk_forward(), panel.ahead("test"), panel.in_sample()):
        found = {(r.series_id, r.spec_key): r for r in fc.scores(result).collect()}
        assert len(found) == 8
        assert all((r.status == "ok") == (not r.error) for r in found.values())
        assert [found["negative", k].status for k in (_key(1, 1, 0, "c"), _key(0, 1, 0, log=True), _key(0, 1, 0, boxcox=True), _key(0, 3, 0))] == [
            "ok", "failed", "failed", "failed"]


def test_collinear_and_absent_regressors_do_no_harm():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(50, 2))
    x = np.column_stack([x, x.sum(axis=1), np.zeros(50)])
    y = x[:, 0] - 2 * x[:, 1] + rng.normal(size=50)
    v = np.column_stack([y, x])
    coef, _, sse, rank = solve_normal_equations((v.T @ v)[np.triu_indices(5)][None])
    errors = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    assert rank[0] == 2 and sse[0] == pytest.approx(errors @ errors) and x @ coef[0] == pytest.approx(y - errors)


def test_running_fits_do_not_depend_on_batches():
    rng = np.random.default_rng(4)
    rows = []
    for n, k in ((30, 2), (25, 3)):
        x = np.column_stack([np.ones(n), rng.normal(size=(n, k))])
        if k == 3:
            x[:, 3] = x[:, 0] + x[:, 1]
        rows += [{"t": i + 1, "target": float(v), "regressors": list(r), "used": i != 9, "wanted": i >= 12}
                 for i, (r, v) in enumerate(zip(x, x.sum(axis=1) + rng.normal(size=n)))]
    table = pa.Table.from_pylist(rows)
    whole, parts = ([r for b in running_fits(iter(table.to_batches(size))) for r in b.to_pylist()] for size in (100, 7))
    wanted = [(at, r) for at, r in enumerate(rows) if r["wanted"]]
    assert len(whole) == len(parts) == len(wanted)
    for (at, row), one, other in zip(wanted, whole, parts):
        earlier = [r for r in rows[at - row["t"] + 1 : at] if r["used"]]
        x, y = np.array([r["regressors"] for r in earlier]), np.array([r["target"] for r in earlier])
        coef = np.linalg.lstsq(x, y, rcond=None)[0]
        for found in (one, other):
            assert found["expected"] == pytest.approx(np.array(row["regressors"]) @ coef, rel=1e-8)
            assert (found["sse"], found["rank"], found["pairs"]) == (pytest.approx(((y - x @ coef) ** 2).sum()), 3, len(earlier))


def test_boxcox_lambda_is_the_likeliest_without_a_row_for_each_lambda(spark):
    rng = np.random.default_rng(2)
    series = {"skewed": np.exp(rng.normal(12, 1.5, 300)), "even": rng.uniform(50, 60, 300), "constant": np.full(20, 7.3)}
    rows = spark.createDataFrame([(k, float(v)) for k, values in series.items() for v in values], "k string, y double")
    found = boxcox_lambda(rows, ["k"], "y")
    grid = np.arange(-200, 201) / 100

    def likelihood(y, lam):
        z = np.log(y) if lam == 0 else (y**lam - 1) / lam
        return -len(y) / 2 * np.log(z.var()) + (lam - 1) * np.log(y).sum()

    wanted = {k: grid[np.argmax([likelihood(y, lam) for lam in grid])] for k, y in series.items() if k != "constant"}
    assert {r.k: r["lambda"] for r in found.collect()} == wanted | {"constant": -2.0}
    assert "sequence(" not in found._jdf.queryExecution().toString()


def test_tasks_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(fc, "ROWS_A_TASK", 200)
    rows = fc.attach_specs(_rows(spark, {f"s{k}": 50 + _ar(100, [0.5], seed=k) for k in range(12)}), [_key(1, 0, 0, "c"), _key(0, 1, 1)])
    panel = fc.Panel(rows)
    assert panel.tasks == 13
    assert len(panel.rows.inputFiles()) > 8
    assert {r.status for r in panel.models.collect()} == {"ok"}


def test_specs_of_one_form_share_their_rows(spark):
    grid = [_key(p, d, q, trend) for p, q in ((0, 0), (1, 0), (0, 1)) for d in (0, 1) for trend in ("n", "c", "ct")]
    roles = {"a": ["train"] * 60 + ["test"] * 20}
    panel = fc.Panel(fc.attach_specs(_rows(spark, {"a": 50 + _ar(80, [0.5])}, roles), grid))
    assert panel.rows.count() == 2 * 80
    assert panel.walk_forward().where("yhat IS NOT NULL").count() == len(grid) * 20


def test_specs_can_differ_between_series(spark):
    rows = _rows(spark, {name: 50 + _ar(80, [0.5], seed=k) for k, name in enumerate("abc")})
    pairs = [("a", _key(1, 0, 0, "c")), ("a", _key(0, 1, 0, "c", fourier=[(5, 1)])), ("b", _key(0, 1, 1, date=True))]
    models = fc.Panel(rows, spark.createDataFrame(pairs, "series_id string, spec_key string")).models.collect()
    assert sorted((m.series_id, m.spec_key) for m in models) == sorted(pairs)
    assert all(m.status == "ok" and len(m.coef) == len(m.terms) for m in models)


def test_rows_to_fit_leave_out_the_terms_that_dates_give(spark):
    specs = [_key(1, 1, 0, "ct", date=True, fourier=[(21, 2)]), _key(0, 1, 1, "c", fourier=[(5, 1)])]
    panel = fc.Panel(fc.attach_specs(_rows(spark, {"a": 50 + _ar(80, [0.5])}), specs))
    given = panel._in_order(panel.rows)
    assert "fixed" not in given.columns
    # Null arrays would make the hand-over to Python quadratic in the length of a batch.
    arrays = [f.name for f in given.schema if f.dataType.typeName() in ("array", "struct")]
    assert given.where(" OR ".join(f"{name} IS NULL" for name in arrays)).isEmpty()
    rows = panel.rows.select("t", "ts", "dated", "all_waves", fc._fixed().alias("fixed")).orderBy("t").collect()
    days = np.array([r.ts for r in rows], dtype="datetime64[D]")
    terms = fixed_terms(np.array([r.t for r in rows]), days, rows[0].dated, [w.asDict() for w in rows[0].all_waves])
    assert terms.shape == (80, 16)
    assert terms == pytest.approx(np.array([r.fixed for r in rows]), abs=1e-12)


def test_boxcox_sums_take_few_exponentials_of_each_value(monkeypatch):
    u, taken, plain = np.random.default_rng(6).exponential(1.0, 50), [], np.expm1
    monkeypatch.setattr(np, "expm1", lambda x: taken.append(np.size(x)) or plain(x))
    batch = pa.RecordBatch.from_arrays([pa.array(["a"] * 50), pa.array(u)], names=["k", "u"])
    for lo, hi in ((-200, 200), (5, 9), (-3, 0)):
        taken.clear()
        [row] = next(boxcox_sums(iter([batch]), lo, hi, 100.0)).to_pylist()
        assert sum(taken) <= 62 * len(u)
        terms = np.array([u if i == 0 else plain(i / 100 * u) / (i / 100) for i in range(lo, hi + 1)])
        assert row["_sums"] == pytest.approx(terms.sum(axis=1), rel=1e-12)
        assert row["_squares"] == pytest.approx((terms**2).sum(axis=1), rel=1e-12)
