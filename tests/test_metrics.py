"""Partial autocorrelations and classifier metrics against brute-force computations on built rows."""

from __future__ import annotations

import numpy as np
import pytest

from ticklake.operators import classify as clf


def _made_up_predictions():
    # Made-up labels and scores for the test, with tied scores and one group of a single class.
    rng = np.random.default_rng(4)
    rows = []
    for g in ("A", "B"):
        for i in range(60):
            label = int(rng.random() < 0.45)
            prob = round(float(np.clip(0.35 + 0.3 * label + rng.normal(0, 0.2), 0, 1)), 1)
            rows.append((g, label, prob, int(prob >= 0.5)))
    rows += [("C", 1, 0.7, 1), ("C", 1, 0.4, 0)]
    return rows


def test_confusion_report_and_auc_match_loops(spark):
    rows = _made_up_predictions()
    pred = spark.createDataFrame(rows, "g string, label int, prob double, prediction int")
    cm = {(r.g, r.actual, r.predicted): r["count"] for r in clf.confusion(pred, ["g"]).collect()}
    rep = {(r.g, r["class"]): r for r in clf.report(clf.confusion(pred, ["g"]), ["g"]).collect()}
    aucs = {r.g: r.auc for r in clf.auc(pred, ["g"], pred["label"] == 1, "prob").collect()}
    roc = {}
    for r in clf.roc(pred, ["g"]).collect():
        roc[r.g] = r.auc
    for g in ("A", "B"):
        sub = [x for x in rows if x[0] == g]
        for a in (0, 1):
            for p in (0, 1):
                assert cm[(g, a, p)] == sum(1 for x in sub if x[1] == a and x[3] == p)
        for c in (0, 1):
            tp = sum(1 for x in sub if x[1] == c and x[3] == c)
            support = sum(1 for x in sub if x[1] == c)
            predicted = sum(1 for x in sub if x[3] == c)
            prec = tp / predicted if predicted else 0.0
            rec = tp / support if support else 0.0
            assert rep[(g, c)].precision == pytest.approx(prec)
            assert rep[(g, c)].recall == pytest.approx(rec)
            assert rep[(g, c)].support == support
        acc = sum(1 for x in sub if x[1] == x[3]) / len(sub)
        assert rep[(g, 0)].accuracy == pytest.approx(acc)
        pos = [x[2] for x in sub if x[1] == 1]
        neg = [x[2] for x in sub if x[1] == 0]
        pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert aucs[g] == pytest.approx(pairs / (len(pos) * len(neg)))
        assert roc[g] == pytest.approx(pairs / (len(pos) * len(neg)))
    # One class only: no negatives, so the area is undefined.
    assert aucs["C"] is None
