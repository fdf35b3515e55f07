"""Toxicity: held-out accuracy, calibration against all step functions, and odd rows."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from ticklake.llm.boosting import BoostedTrees, fit_isotonic
from ticklake.llm.language import held_out
from ticklake.llm.toxicity import features, labelled_documents, score_toxicity, train_toxicity


def test_held_out_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").join(
        spark.read.parquet(f"{sf_small}/labels.parquet").select("doc_id", "toxic"), "doc_id")
    model = train_toxicity(docs.where(~held_out(F.col("doc_id"))))
    test = docs.where(held_out(F.col("doc_id")))
    rows = score_toxicity(test, model).join(test.select("doc_id", "toxic"), "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    right = [(r.score >= 0.5) == (r.toxic == 1) for r in rows]
    assert len(rows) > 50 and np.mean(right) >= 0.93


def test_labels_are_bounded_and_keep_their_texts(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "x") for i in range(50)] + [(None, None, "x")],
                                 "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(41, None), (None, 1)], "doc_id long, toxic int")
    every = labelled_documents(docs, labels).collect()
    assert sorted(every) == [(i, f"text {i}", i % 2) for i in range(40)]
    assert len(set(labelled_documents(docs, labels.where("doc_id IS NOT NULL"), most=10).collect()) & set(every)) == 10


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 4))
    y = ((x[:, 0] > 0.5) & (x[:, 2] < 0.3)).astype(float)
    trees = BoostedTrees().fit(x[:1500], y[:1500])
    assert ((trees.score(x[1500:]) > 0) == (y[1500:] == 1)).mean() > 0.97


def test_isotonic_steps_are_the_nearest_rising_ones():
    y = np.array([0, 1, 0, 0, 1, 1, 0, 1.0])
    at, value = fit_isotonic(np.arange(8.0), y)
    fitted = np.interp(np.arange(8.0), at, value)
    levels = [0, 1 / 3, 2 / 3, 1]
    best = min(((y - np.array(s)) ** 2).sum() for s in itertools.combinations_with_replacement(levels, 8))
    assert (np.diff(fitted) >= 0).all() and ((y - fitted) ** 2).sum() <= best + 1e-9


def test_odd_rows(spark):
    # Made-up insults.
    rows = [(i, f"you are a {'zonk' if i % 2 else 'friend'} number {i}", i % 2) for i in range(120)]
    learn = spark.createDataFrame([*rows, (None, None, 1), (200, "x", None)], "doc_id long, text string, toxic int")
    model = train_toxicity(learn)
    asked = spark.createDataFrame([(1, "you zonk"), (2, None), (3, ""), (None, "good day"), (5, "fine words " * 50_000)],
                                  "doc_id long, text string")
    got = [r.score for r in score_toxicity(asked, model).collect()]
    assert got[0] > 0.5 and max(got[1:]) < 0.5
    assert train_toxicity(learn.limit(0)) is None and score_toxicity(asked, None).agg(F.max("score")).first()[0] == 0
    assert features("Z0nk!", {b"zonk": 1.0})[12] == 1
