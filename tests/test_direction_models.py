"""Logistic models from summed rows against a plain solver, and the direction jobs against loops over their rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticklake.operators import classify as clf
from ticklake.plans import classify

SETTINGS = [(p, w, c) for p in ("l2", "l1") for w in ("none", "balanced") for c in (0.05, 1.0)]


def _rows():
    # Made-up rows: two related features, a missing value, and group C with a single class.
    rng = np.random.default_rng(12)
    rows = []
    for group, slope in (("A", 1.5), ("B", -0.4)):
        for i in range(150):
            a = float(rng.normal())
            b = float(a + 0.1 * rng.normal())
            label = int(rng.random() < 1 / (1 + np.exp(-(slope * a - 0.7))))
            rows.append((group, i % 3, label, a, b if i else None))
    return rows + [("C", i % 3, 1, float(i), 0.0) for i in range(6)] + [("C", 0, None, 1.0, 1.0)]


def _objective(coef, x, y, weights, penalty, c):
    z = coef[0] + x @ coef[1:]
    size = np.abs(coef[1:]).sum() if penalty == "l1" else 0.5 * (coef[1:] ** 2).sum()
    return c * (weights * (np.logaddexp(0, z) - y * z)).sum() + size


def _plain_fit(x, y, weights, penalty, c):
    """Descend by small proximal steps until nothing changes."""
    full = np.column_stack([np.ones(len(x)), x])
    coef = np.zeros(full.shape[1])
    step = 4 / (c * weights.max() * np.linalg.norm(full, 2) ** 2 + 4)
    for _ in range(60_000):
        p = 1 / (1 + np.exp(-(full @ coef)))
        moved = coef - step * c * full.T @ (weights * (p - y))
        if penalty == "l1":
            moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - step, 0)
        else:
            moved[1:] /= 1 + step
        if np.abs(moved - coef).max() < 1e-11:
            break
        coef = moved
    return coef


def test_models_equal_a_plain_solver_for_every_setting_and_fold(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, fold int, label int, a double, b double")
    models = clf.fit_models(df, ["g"], ["a", "b"], settings=SETTINGS, fold="fold", folds=3).collect()
    assert len(models) == 3 * 4 * len(SETTINGS)
    for m in models:
        own = [r for r in rows if r[0] == m.g and r[1] != m.held_out and r[2] is not None]
        assert m.n_train == len(own)
        if m.g == "C":
            assert m.coef[0] > 20 and m.coef[1:] == [0.0, 0.0]
            continue
        x, y = np.array([[r[3], r[4] or 0.0] for r in own]), np.array([float(r[2]) for r in own])
        ones = y.mean()
        weights = np.where(y == 1, 0.5 / ones, 0.5 / (1 - ones)) if m.class_weight == "balanced" else np.ones(len(y))
        expected = _plain_fit(x, y, weights, m.penalty, m.c)
        assert m.coef == pytest.approx(expected, abs=2e-4), m
        assert _objective(np.array(m.coef), x, y, weights, m.penalty, m.c) <= \
            _objective(expected, x, y, weights, m.penalty, m.c) + 1e-6


def test_no_rows_give_no_models(spark):
    none = spark.createDataFrame([], "g string, label int, a double")
    assert clf.fit_models(none, ["g"], ["a"]).count() == 0


def test_tuning_takes_the_setting_with_the_best_folds(spark):
    rows = [r for r in _rows() if r[0] != "C"]
    df = spark.createDataFrame(rows, "underlying string, fold int, label int, a double, b double")
    models = clf.fit_models(df, ["underlying"], ["a", "b"], settings=classify.TUNE_GRID, fold="fold", folds=3).cache()
    found = {r.underlying: r for r in classify.tuned(df, df, models, ["a", "b"]).collect()}
    by_key = {(m.underlying, m.held_out, m.penalty, m.class_weight, m.c): m.coef for m in models.collect()}

    def accuracy(own, coef):
        return np.mean([(coef[0] + coef[1] * r[3] + coef[2] * (r[4] or 0.0) >= 0) == bool(r[2]) for r in own])

    for g in ("A", "B"):
        own = [r for r in rows if r[0] == g]
        means = [np.mean([accuracy([r for r in own if r[1] == k], by_key[g, k, *s]) for k in range(3)])
                 for s in classify.TUNE_GRID]
        best = classify.TUNE_GRID[int(np.argmax(np.round(means, 12)))]
        assert (found[g].penalty, found[g].class_weight, found[g].C) == best
        assert found[g].cv_accuracy == pytest.approx(max(means))
        assert found[g].test_accuracy == pytest.approx(accuracy(own, by_key[g, -1, *best]))
    models.unpersist()


def test_cross_validation_covers_all_training_rows_once(spark, sf_tiny):
    scores = classify.cross_val_scores(spark, sf_tiny).toPandas()
    sizes = classify.random_split(spark, sf_tiny).where("part = 'train'").groupBy("underlying").count().collect()
    assert scores.groupby("underlying").n_test.sum().to_dict() == {r.underlying: r["count"] for r in sizes}
    assert (scores.n_train + scores.n_test == scores.groupby("underlying").n_test.transform("sum")).all()
    assert scores.accuracy.between(0, 1).all()


def test_stored_predictions_give_the_reported_metrics(spark, sf_tiny, tmp_path):
    metrics = {r.underlying: r for r in classify.direction_classifier(spark, sf_tiny, str(tmp_path)).collect()}
    stored = spark.read.parquet(f"{tmp_path}/predictions").toPandas()
    assert set(metrics) == set(stored.underlying)
    for name, own in stored.groupby("underlying"):
        m = metrics[name]
        hits = ((own.label == 1) & (own.prediction == 1)).sum()
        assert m.n_test == len(own)
        assert m.accuracy == pytest.approx((own.label == own.prediction).mean())
        assert m.f1 == pytest.approx(2 * hits / max(1, own.label.sum() + own.prediction.sum()))
        ones, zeros = own[own.label == 1].prob, own[own.label == 0].prob
        if len(ones) and len(zeros):
            wins = [(a > b) + 0.5 * (a == b) for a in ones for b in zeros]
            assert m.auc == pytest.approx(np.mean(wins))


def test_multiclass_areas_lie_between_0_and_1(spark, sf_tiny):
    areas = classify.multiclass_auc(spark, sf_tiny)
    assert areas.where(~F.col("auc").between(0, 1)).count() == 0
    assert {(r.scheme, r.average) for r in areas.collect()} == {(s, a) for s in ("ovr", "ovo") for a in ("macro", "weighted")}
