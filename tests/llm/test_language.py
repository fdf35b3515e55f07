"""Language identification: accuracy on held-out documents, whole-text windows and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from ticklake.llm.language import (FILTERS, WIDTHS, WINDOW, ByteNetwork, _windows, held_out, identify_languages,
                                   train_language_model)


def test_held_out_accuracy(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    got = identify_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where(held_out(F.col("doc_id")))
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 150 and right >= 0.97


def test_responses_match_a_literal_convolution():
    rng = np.random.default_rng(0)
    model = ByteNetwork.new(["a", "b"], rng)
    data = bytes(rng.integers(0, 256, 700, dtype=np.uint8))
    padded = data + bytes(3 * WINDOW + max(WIDTHS) - len(data))
    hidden = [[max(0.0, max(sum(model.filters[i, k, padded[at + k], f] for k in range(width))
                            for at in range(w * WINDOW, (w + 1) * WINDOW)))
               for i, width in enumerate(WIDTHS) for f in range(FILTERS)] for w in range(3)]
    assert np.allclose(model.probabilities(_windows(data)), model._softmax(np.array(hidden, np.float32)), atol=1e-5)


def test_odd_rows(spark):
    # Made-up texts in two invented languages.
    rows = [(i, ("abab baba " if i % 2 else "xyxy yxyx ") * (i % 7 + 1), "ab" if i % 2 else "xy") for i in range(60)]
    learn = spark.createDataFrame([*rows, (None, None, "ab"), (61, "12", "cd"), (62, "text", None)],
                                  "doc_id long, text string, lang string")
    model = train_language_model(learn)
    assert model.languages == ["ab", "xy"]
    asked = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (None, "abab baba"), (5, "yxyx " * 50_000)],
                                  "doc_id long, text string")
    got = [tuple(r) for r in identify_languages(asked, model).collect()]
    assert [g[1] for g in got] == ["und", "und", "und", "ab", "xy"] and [g[2] for g in got[:3]] == [0, 0, 0]
    assert all(0 <= g[2] <= 1 for g in got)
    nothing = train_language_model(learn.limit(0))
    assert nothing is None and {r.lang_pred for r in identify_languages(asked, nothing).collect()} == {"und"}
