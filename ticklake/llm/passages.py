"""Remove passages that occur more than once in the corpus, by matching windows of words under shared anchors.

Every window of ``WINDOW`` words chooses an anchor, the run of ``GRAM`` words
in it with the least hash, and neighbouring windows with the same anchor form
a block.  Equal passages choose equal anchors wherever they stand, so a
document needs to meet only blocks with its own anchors.  Where a whole block
occurs elsewhere, one hash settles all its windows; the windows of other
blocks are looked up one by one.  Repeated windows that overlap are then
merged into spans.

This takes the place of a relative Lempel-Ziv parse, which goes through a
document from left to right and takes the longest match at each place.  Such
a parse needs the whole reference text in every task, while anchors are
matched by joins.  No passage of ``WINDOW`` words or more is missed, as it
consists of repeated windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ticklake.llm.common import WORD_BREAK, documents, map_texts, whole_rows
from ticklake.session import store_for_session

WINDOW = 35
GRAM = 8
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2**64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_WORDS = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


class Rolling:
    """Hashes of any run of words in a text, from sums over its prefixes (modulo 2^64)."""

    def __init__(self, words: list[bytes]):
        n = len(words)
        if len(_powers[0]) <= n:
            for i, base in enumerate((_BASE, _BACK)):
                steps = np.full(2 * n + 1, base, np.uint64)
                steps[0] = 1
                _powers[i] = np.multiply.accumulate(steps)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(np.fromiter(map(xxh64_intdigest, words), np.uint64, n) * _powers[0][:n], out=self.sums[1:])

    def of(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return _mix((self.sums[first + length] - self.sums[first]) * _powers[1][first])


def blocks(words: list[bytes]) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first window and number of windows of each block of a text."""
    n = len(words) - WINDOW + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4
    rolling = Rolling(words)
    grams = rolling.of(np.arange(len(words) - GRAM + 1), GRAM)
    choices = np.lib.stride_tricks.sliding_window_view(grams, WINDOW - GRAM + 1)
    anchor = np.arange(n) + choices.argmin(axis=1)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(first, append=n)
    place = ((anchor[first] - first) * 64 + count).astype(np.uint64)
    content = _mix(rolling.of(first, count + WINDOW - 1) + place)
    return grams[anchor[first]].view(np.int64), content.view(np.int64), first, count


def _block_rows(rows: DataFrame) -> DataFrame:
    def each_batch(texts: list[str | None]) -> tuple[np.ndarray, list]:
        found = [blocks((text or "").encode().split()) for text in texts]
        at = np.repeat(np.arange(len(texts)), [len(f[0]) for f in found])
        return at, [np.concatenate(c) for c in zip(*found)] if found else [[], [], [], []]

    keyed = rows.select(F.col("key").alias("doc_id"), F.col("row.text").cast("string").alias("text"))
    made = map_texts(keyed, each_batch, {"anchor": "long", "content": "long", "first": "long", "windows": "long"})
    return made.withColumnRenamed("doc_id", "key")


def _boundary_windows(joined: DataFrame) -> DataFrame:
    """One row for each window of the blocks listed in ``boundary``, with the window's hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            texts = batch.column("row").field("text").to_pylist()
            for text, listed in zip(texts, batch.column("boundary").to_pylist()):
                rolling = Rolling((text or "").encode().split())
                first, count, anchor, content, seen = (np.array([b[k] for b in listed]) for k in
                                                       ("first", "windows", "anchor", "content", "seen"))
                of = np.repeat(np.arange(len(listed)), count)
                place = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
                out.append((anchor[of], content[of], seen[of], place,
                            rolling.of(first[of] + place, WINDOW).view(np.int64)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 names=["anchor", "content", "seen", "place", "window"])

    return joined.select("row", "boundary").mapInArrow(
        run, "anchor long, content long, seen long, place long, window long")


def _cut(joined: DataFrame) -> DataFrame:
    """Merge the duplicate windows of each document into spans and leave out their words."""

    def cut(text: str | None, found: list[dict] | None) -> tuple[int, int, str | None]:
        words = _WORDS.findall((text or "").encode()) if found else (text or "").encode().split()
        if not found:
            return len(words), 0, text
        covered = np.zeros(len(words) + 1, np.int64)
        for block in found:
            starts = block["first"] + np.flatnonzero([block["mask"] >> i & 1 for i in range(WINDOW)])
            covered[starts] += 1
            covered[starts + WINDOW] -= 1
        factors = np.cumsum(covered[:-1]) > 0
        kept = b"".join(w for w, gone in zip(words, factors.tolist()) if not gone)
        return len(words), int(factors.sum()), kept.decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            rows = list(map(cut, row.field("text").to_pylist(), batch.column("found").to_pylist()))
            made = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([row, *made], names=["row", "n_words", "n_removed", "kept"])

    kind = joined.schema["row"].dataType.simpleString()
    return joined.select("row", "found").mapInArrow(
        run, f"row {kind}, n_words long, n_removed long, kept string")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a run of 35 words that also starts anywhere else in the corpus.

    All copies go, the first one too, and copies within one document count.
    Returns ``row`` (the input row), ``n_words``, ``n_removed`` and ``kept``:
    the text without those words and the white space after them; a text that
    loses nothing is returned as it came, null included.  Rows that repeat are
    copies of each other.
    """
    rows = whole_rows(docs).withColumn("key", F.xxhash64("row.doc_id", "row.text"))
    found = _block_rows(rows)
    # Stored, so that Spark may divide the blocks of a very common anchor among several tasks of the join.
    several = store_for_session(
        found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    shared = store_for_session(found.join(several, "anchor"), "shared-blocks")

    index = shared.groupBy("anchor", "content").agg(
        F.count("*").alias("seen"), F.min(F.struct("key", "first", "windows")).alias("at"))
    partly = index.groupBy("anchor").agg(F.count("*").alias("n"), F.min("seen").alias("least")).where(
        "n > 1 AND least = 1").select("anchor")
    boundary = (index.join(partly, "anchor").groupBy(F.col("at.key").alias("key")).agg(F.collect_list(
        F.struct("at.first", "at.windows", "anchor", "content", "seen")).alias("boundary")))
    windows = _boundary_windows(rows.join(boundary, "key"))
    repeated = windows.groupBy("anchor", "window").agg(F.sum("seen").alias("n")).where("n > 1").drop("n")
    masks = (windows.where("seen = 1").join(repeated, ["anchor", "window"]).groupBy("anchor", "content")
             .agg(F.bit_or(F.expr("shiftleft(1L, int(place))")).alias("mask")))

    whole = index.where("seen > 1").select("anchor", "content", F.lit(None).cast("long").alias("mask"))
    # Stored for the same reason as the anchors: many documents may share one block.
    repeats = store_for_session(whole.unionByName(masks), "repeated-blocks")
    spans = (shared.join(repeats, ["anchor", "content"])
             .select("key", "first", F.coalesce("mask", F.expr("shiftleft(1L, int(windows)) - 1")).alias("mask"))
             .groupBy("key").agg(F.collect_set(F.struct("first", "mask")).alias("found")))
    return _cut(rows.join(spans, "key", "left"))


def passage_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many stood in repeated passages, and a digest of the words that are left."""
    left = F.btrim(F.regexp_replace(F.coalesce("kept", F.lit("")), WORD_BREAK, " "))
    return remove_repeated_passages(documents(spark, data_dir)).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))
