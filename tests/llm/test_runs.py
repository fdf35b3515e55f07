"""Periodic runs against a literal search, and collapsed texts, on made-up documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticklake.llm.runs import collapse_runs, periodic_runs, run_summary, strongest_run


def literal_runs(words, min_words=24):
    found = {}
    for p in range(1, len(words) // 3 + 1):
        start = 0
        while start + p < len(words):
            end = start + p
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            if end - start >= max(min_words, 3 * p):
                found.setdefault((start, end - start), p)
            start = end - p + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_text(rng, letters):
    words = []
    for _ in range(rng.randint(0, 6)):
        if rng.random() < 0.5:
            words += [rng.randrange(letters) for _ in range(rng.randint(0, 40))]
        else:
            block = [rng.randrange(letters) for _ in range(rng.randint(1, 30))]
            words += (block * 9)[: rng.randint(1, 9 * len(block))]
    return words


@pytest.mark.parametrize("letters", [1, 2, 3, 300])
@pytest.mark.parametrize("min_words", [6, 24])
def test_runs_match_a_literal_search(letters, min_words):
    rng = random.Random(letters)
    texts = [made_up_text(rng, letters) for _ in range(60)]
    texts += texts[:5]
    assert periodic_runs([np.array(t, np.int64) for t in texts], min_words) == [literal_runs(t, min_words) for t in texts]


def test_collapsed_texts(spark):
    rng = random.Random(5)
    docs = [(i, " ".join(f"w{w}" for w in made_up_text(rng, 4))) for i in range(40)]
    docs += [(100, None), (101, ""), (102, "\n\t "), (None, "a b c " * 30), (None, "a b c " * 30), (103, "No no " * 50_000),
             (104, " ".join(str(i % 3000) for i in range(12_000)))]
    rows = collapse_runs(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, runs int"))
    got = sorted(map(str, [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in rows.collect()]))
    wanted = []
    for i, text in docs:
        words = (text or "").encode().split()
        runs = {103: [(0, 100_000, 2)], 104: [(0, 12_000, 3000)]}.get(i) or literal_runs(words)
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        wanted.append((i, runs, b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()))
    assert got == sorted(map(str, wanted))


def test_strongest_run_and_summary(spark):
    runs = [(5, 30, 10), (9, 61, 20), (40, 122, 40), (90, 61, 20)]
    frame = spark.createDataFrame([(runs,)], "runs array<struct<start:bigint,length:bigint,period:bigint>>")
    assert tuple(frame.select(strongest_run(F.col("runs"))).first()[0]) == (9, 61, 20)
    rows = run_summary(spark.createDataFrame([(1, "x y z " * 9 + "x"), (2, None)], "doc_id long, text string")).collect()
    one, none = sorted(rows)
    assert tuple(one[:6]) == (1, 1, 0, 28, 3, 9333) and tuple(none[:6]) == (2, 0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
