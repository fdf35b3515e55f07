"""Line dedup against a plain loop over made-up documents."""

import random

from pyspark.sql import functions as F

from ticklake.llm.lines import drop_repeated_lines

SPACES = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs):
    def key(line):
        return line.strip(SPACES).translate(LOWER)

    holder = {}
    for doc_id, text in sorted(docs):
        for line in (text or "").split("\n"):
            holder.setdefault(key(line), doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or holder[key(x)] == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_matches_a_plain_loop(spark):
    rng = random.Random(3)
    pool = ["All Rights Reserved.", "  all rights reserved.\t", "short", "", "ÄÖÜ äöü ÄÖÜ", "äöü ÄÖÜ äöü", "\x0bten chars!",
            "TEN CHARS!", " no-break edge ", "no-break edge", *[f"line number {i}" for i in range(30)]]
    docs = [(i * 7 - 20, "\n".join(rng.choices(pool, k=rng.randint(0, 12)))) for i in range(80)]
    docs += [(1000, None), (1001, ""), (1002, "\n\n"), (1003, "same line in it\nsame line in it"), (1004, "same line in it"),
             (1005, "line number 1\n" * 20_000)]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, line string, id int")
    for batches, fanout in ((1, 4), (5, 2)):
        rows = drop_repeated_lines(frame, batches=batches, fanout=fanout).select("row.doc_id", "n_lines", "n_dropped", "kept")
        assert {r[0]: tuple(r[1:]) for r in rows.collect()} == expected(docs)


def test_rows_without_an_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a line of text"), (None, "one more line\na line of text"), (5, "a line of text"),
                                  (5, "a line of text")], "doc_id long, text string")
    rows = drop_repeated_lines(docs).select(F.col("row.doc_id"), "kept").collect()
    assert sorted((r[0] or 0, r[1]) for r in rows) == [(0, ""), (0, "one more line"), (5, "a line of text"),
                                                       (5, "a line of text")]


def test_rows_without_an_id_are_documents_of_their_own(spark):
    docs = spark.createDataFrame([(None, f"line shared by all\nline of row {i}") for i in range(6)], "doc_id long, text string")
    kept = sorted(r.kept for r in drop_repeated_lines(docs).collect())
    assert sum("shared" in k for k in kept) == 1
    assert sorted(k.split("\n")[-1] for k in kept) == [f"line of row {i}" for i in range(6)]


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
