"""Neighbour search against brute force over made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

import ticklake.llm.neighbours as neighbours


def brute(rows, k):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    out = {}
    for i, v in zip(ids, vectors):
        if i % 20 == 0:
            score = (vectors * v).sum(axis=1)
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
            out[i] = ids[order].tolist()
    return out


def test_recall_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART", 300)  # so that the crowded list is searched in parts
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1, (40, 16))
    vectors = centres[rng.integers(0, 40, 3000)] + rng.normal(0, 0.4, (3000, 16))
    vectors *= rng.uniform(0.2, 3, (3000, 1))
    vectors[1000:1900] = vectors[1000]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, vector array<double>, list string")
    got = neighbours.nearest(frame, F.col("vec_id") % 20 == 0).toPandas()
    want = brute(rows, 20)
    found = {q: g.sort_values("rank").vec_id.tolist() for q, g in got.groupby("query_id")}
    assert set(found) == set(want) and all(len(f) == 20 for f in found.values())
    assert np.mean([len(set(found[q]) & set(want[q])) / 20 for q in want]) >= 0.95
    assert all(found[q] == want[q] for q in want if 1000 <= q < 1900)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]),
            (20, [-1.0, 0.0]), (40, [float("inf"), 1.0]), (None, [1.0, 1.0]), (1, [0.5, 0.5])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    got = neighbours.nearest(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 0.5), (0, 2, 20, -1.0), (20, 1, 1, -0.5), (20, 2, 0, -1.0)]
    assert neighbours.nearest(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert neighbours.nearest(frame.where("vec_id = 0"), F.col("vec_id") % 20 == 0).count() == 0
