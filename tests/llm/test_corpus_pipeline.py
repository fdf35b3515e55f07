"""The whole pipeline on made-up documents that each stage should keep or drop."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(3, 9)))
    text = lambda n: "\n".join(" ".join(word() for _ in range(12)) for _ in range(n))
    passage = " ".join(word() for _ in range(60))
    long = text(60)
    docs = [(i, text(5), "aa", "s") for i in range(40)]
    docs += [(100, None, None, "s"), (101, "12 34", "aa", None), (102, long, "aa", "s"), (103, long + " end", "aa", "s"),
             (104, f"{text(3)} x {passage} y {text(3)}", "aa", "s"), (105, f"{text(3)} {passage} {text(4)}", None, "s")]
    folder = str(tmp_path)
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    frame.write.parquet(f"{folder}/documents.parquet")
    now, columns = frame, frame.columns
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, folder).cache()
        assert now.columns == columns
        seen.append({r.doc_id: r.text for r in now.collect()})
    assert set(seen[0]) == {i for i, t, *_ in docs if t and i != 101}
    assert set(seen[1]) == set(seen[0]) and seen[1][103].split("\n")[-1].endswith(" end")
    assert all(seen[3][i] == t for i, t, *_ in docs if i < 40)
    assert passage[:100] in seen[2][104] and passage[:100] not in seen[3][104] + seen[3][105]
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == set(seen[3])


def test_one_row_stays_of_repeated_rows(spark, tmp_path):
    # Made-up documents; two of them were loaded twice, one with another source.
    rng = random.Random(5)
    text = lambda: "\n".join(" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(12)) for _ in range(5))
    docs = [(i, text(), "aa", "s") for i in range(20)]
    frame = spark.createDataFrame([*docs, docs[3], (*docs[4][:3], "t")], "doc_id long, text string, lang string, source string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    now = frame
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, str(tmp_path)).cache()
    assert sorted((r.doc_id, r.text) for r in now.collect()) == [d[:2] for d in docs]


def test_rows_without_an_id_stay(spark, tmp_path):
    # Made-up documents; every third has no id, and those share one long line, of which one copy should stay.
    rng = random.Random(6)
    line = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    shared = line(40)
    docs = [(i if i % 3 else None, "\n".join([line(12) for _ in range(5)] + [shared] * (i % 3 == 0)), "aa", "s")
            for i in range(24)]
    columns = "doc_id long, text string, lang string, source string"
    frame = spark.createDataFrame([*docs, docs[0]], columns)
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    now = frame
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, str(tmp_path)).cache()
    got = [(r.doc_id, r.text) for r in now.collect()]
    own = lambda text: "\n".join(text.split("\n")[:5])
    assert sorted((i or -1, own(t)) for i, t in got) == sorted((i or -1, own(t)) for i, t, *_ in docs)
    assert sum(shared in t for _, t in got) == 1
