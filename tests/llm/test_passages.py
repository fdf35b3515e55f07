"""Passage removal against a count of all windows, on made-up documents."""

import random
from collections import Counter

from ticklake.llm.passages import WINDOW, remove_repeated_passages


def expected(texts):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + WINDOW]) for w in words for i in range(len(w) - WINDOW + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - WINDOW + 1):
            if seen[tuple(w[i : i + WINDOW])] > 1:
                gone |= set(range(i, i + WINDOW))
        out.append((len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    return out


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, first int, key string")
    rows = remove_repeated_passages(docs).select("row.*", "n_words", "n_removed", "kept").collect()
    got = {r.doc_id: (r.n_words, r.n_removed, (r.kept or "").encode().split()) for r in rows}
    assert got == dict(enumerate(expected(texts)))
    assert all(r.kept == texts[r.doc_id] for r in rows if not r.n_removed)
    return got


def test_matches_a_count_of_all_windows(spark):
    rng = random.Random(2)
    new = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    passages = [new(n) for n in (34, 35, 36, 50, 90, 200)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            parts += new(rng.randint(0, 60))
            passage = rng.choice(passages)
            a, b = sorted((rng.randint(0, len(passage)), rng.randint(0, len(passage))))
            parts += passage if rng.random() < 0.4 else passage[a:b]
            if rng.random() < 0.3:
                parts[rng.randrange(len(parts))] = "edited" if parts else ""
        texts.append("".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in parts))
    texts += [None, "", "é " * 34, "ü " * 35, "ß " * 36, "a b " * 40, " ".join(new(3000) * 2), texts[0], "x" * 100_000]
    got = check(spark, texts)
    assert sum(n for _, n, _ in got.values()) > 3000


def test_few_distinct_words(spark):
    rng = random.Random(9)
    check(spark, [" ".join(rng.choices("ab", [9, 1], k=rng.randint(30, 200))) for _ in range(40)])


def test_missing_ids_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(None, text), (None, "other"), (3, text + " tail"), (3, text)], "doc_id long, text string")
    rows = remove_repeated_passages(docs).select("row.doc_id", "n_removed", "kept").collect()
    assert sorted((r[0] or 0, r[1], r[2]) for r in rows) == [(0, 0, "other"), (0, 40, ""), (3, 40, ""), (3, 40, "tail")]
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
