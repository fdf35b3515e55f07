"""Encoding and decoding against the tokenizers library on whole texts."""

from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer

import ticklake.llm.bpe as bpe
from ticklake.llm.tokens import default_vocabulary


def test_matches_the_library(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 100_000)
    library = Tokenizer.from_file(default_vocabulary())
    given = [r.text for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").select("text").collect()]
    # Made-up texts: special marks, other scripts, combining letters, odd white space, empty, null and long.
    texts = given + [None, "", " \t\n", "<|endoftext|>x <|startoftext|>", "É É İ ΑΣ ß", "a\x1cb\x85c d e", "日本語 👍🏽",
                     "I'll it's 12½ x_y", "same", "same", "ab " * 40_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, block int")
    rows = {r.doc_id: r for r in bpe.round_trip(docs, default_vocabulary(), with_texts=True).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids and rows[i].n_tokens == len(ids)
        assert rows[i].decoded == decoded
        assert rows[i].decoded_sha256 == sha256(decoded.encode()).hexdigest()
        assert rows[i].ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (2**60 + 1, None)], "doc_id long, text string")
    rows = bpe.round_trip(docs, default_vocabulary()).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 2), (0, 2), (2**60 + 1, 0)]
    assert bpe.round_trip(docs.limit(0), default_vocabulary()).count() == 0
