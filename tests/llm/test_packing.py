"""Packing: ids against the tokenizers library, gapless sequences, and plans against exhaustive search."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ticklake.llm.packing import pack_sequences, plan_sequences
from ticklake.llm.tokens import default_vocabulary


def fewest(items, capacity):
    """The least number of sequences, by trying all assignments."""
    best = len(items)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for k in {rooms.index(r) for r in rooms if r >= items[i]}:
            place(i + 1, [r - items[i] * (j == k) for j, r in enumerate(rooms)])
        place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best


def test_plan_places_each_piece_once_and_is_near_the_optimum():
    rng = random.Random(5)
    over = 0
    for _ in range(150):
        capacity = rng.choice([10, 13, 20])
        items = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 9))), reverse=True)
        counts = {n: items.count(n) for n in set(items)}
        used = {}
        ranks = {n: [] for n in counts}
        for length, first, last, sequence, offset in plan_sequences(counts, capacity):
            ranks[length] += range(first, last)
            for i in range(last - first):
                used.setdefault(sequence + i, []).append((offset, length))
        assert all(sorted(r) == list(range(counts[n])) for n, r in ranks.items())
        for parts in used.values():
            ends = list(itertools.accumulate(n for _, n in sorted(parts)))
            assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity
        over += len(used) - fewest(items, capacity)
    assert over <= 3


def test_documents_keep_their_ids(spark):
    # Made-up texts: special marks, other scripts, combining letters, odd white space, empty and null.
    texts = ["It's 42 Dogs,  don't\tPANIC", "<|endoftext|>a b<|startoftext|>", "ΑΣ İx é né e x", "", None,
             "word " * 50, "a\x1cb \x85 c\x0bd", "日本 語 x² ½", "same", "same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = pack_sequences(docs, default_vocabulary(), capacity=16, with_ids=True).toPandas()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(texts):
        own = rows[rows.doc_id == i].sort_values("piece")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert own.piece.tolist() == list(range(len(own))) and own.start.tolist() == [16 * p for p in own.piece]
        assert all(zlib.crc32(b) == c for b, c in zip(own.ids, own.ids_crc32))
    for _, own in rows.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 16


def test_null_ids_and_repeated_rows_are_packed_too(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (2**60 + 1, "a b"), (2**60 + 1, "a b")],
                                 "doc_id long, text string")
    rows = pack_sequences(docs, default_vocabulary(), capacity=4).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 1), (0, 3), (2**60 + 1, 3), (2**60 + 1, 3)]


def test_empty_table(spark):
    assert pack_sequences(spark.createDataFrame([], "doc_id long, text string"), default_vocabulary()).count() == 0


@pytest.mark.parametrize("length", [1, 7, 4096])
def test_one_common_length(spark, length):
    rows = plan_sequences({length: 10_001}, 4096)
    assert sum(last - first for _, first, last, _, _ in rows) == 10_001
    assert max(s + last - first for _, first, last, s, _ in rows) == -(-10_001 // (4096 // length))
