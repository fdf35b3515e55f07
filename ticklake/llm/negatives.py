"""Hard negatives for contrastive training: close vectors of another label, but not as close as a positive.

Each anchor has a few positives, and each positive allows negatives whose score
lies in a window below its own.  The windows of an anchor overlap, so their
upper limits cut the scores into disjoint slots.  Every block of rows keeps
the best k of each slot, blocks are merged slot by slot, and the best k below
an upper limit are then the best k of its slot and all lower ones together.
So each pair is scored once for all windows, and an anchor needs little room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.common import partition_count
from ticklake.session import store_for_session

#: Anchors meet rows in blocks of at most about so many anchors and rows.
ANCHOR_BLOCK, ROW_BLOCK = 2048, 16384
#: Anchors scored at once against a block of rows.
_AT_ONCE = 32
_NO_LIMIT = 2**62


def whole_number_vectors(vectors: DataFrame, scale: float = 256.0) -> DataFrame:
    """Vectors as packed whole numbers: each component times ``scale``, rounded down.

    Rows take no part if their id, label or vector is null, if the vector is
    empty or has a null or non-finite component, or if its squared length
    reaches 2**56, from where 100 times a score may not fit a long.  Of rows
    that share an id one counts: that with the smallest label, then with the first packed vector.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            size = batch.column("vector").value_lengths().to_numpy()
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(size, dtype=np.int64) - size
            with np.errstate(invalid="ignore", over="ignore"):
                whole = np.floor(flat * scale)
                squares = np.add.reduceat(whole**2, starts)
                largest = np.maximum.reduceat(np.abs(whole), starts)
            usable = np.flatnonzero(squares < 2.0**56)
            packed = [whole[starts[k] : starts[k] + size[k]].astype("<i2" if largest[k] < 2**15 else "<i4").tobytes()
                      for k in usable.tolist()]
            kept = [batch.column(c).take(pa.array(usable)) for c in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(size[usable], pa.int32()), pa.array(packed, pa.binary())],
                                             names=["vec_id", "label", "dimensions", "vector"])

    complete = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
    packed = vectors.where(complete).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")).mapInArrow(
        run, "vec_id long, label long, dimensions int, vector binary")
    return packed.groupBy("vec_id").agg(F.min(F.struct("label", "dimensions", "vector")).alias("row")).select("vec_id", "row.*")


def _matrix(rows: pa.Table) -> np.ndarray:
    """Unpacked vectors of one length as rows of a matrix."""
    vectors, width = rows["vector"].to_pylist(), rows["dimensions"][0].as_py()
    matrix = np.empty((len(vectors), width))
    size = np.array(list(map(len, vectors))) // width
    for n in np.unique(size).tolist():
        at = np.flatnonzero(size == n)
        matrix[at] = np.frombuffer(b"".join([vectors[k] for k in at]), f"<i{n}").reshape(-1, width)
    return matrix


def _first(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    places = np.arange(len(score))
    if len(score) > k:
        places = np.flatnonzero(score >= np.partition(score, -k)[-k])
    return places[np.lexsort((ids[places], -score[places]))][:k]


def _best_of_block(anchors: pa.Table, rows: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The k best rows of a block in each slot of each anchor."""
    found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
    if len(anchors) and len(rows):
        asked, stored = _matrix(anchors), _matrix(rows)
        # Floating point is exact, and faster, unless a sum can pass 2**53.
        if np.sqrt((asked**2).sum(axis=1).max() * (stored**2).sum(axis=1).max()) > 2.0**52:
            asked, stored = asked.astype(np.int64), stored.astype(np.int64)
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        each = zip(*[anchors[c].to_pylist() for c in ("vec_id", "label", "lowest", "limits")])
        for at in range(0, len(asked), _AT_ONCE):
            for score, (anchor, label, lowest, limits) in zip((asked[at : at + _AT_ONCE] @ stored.T).astype(np.int64), each):
                fits = ((labels == label) == same_label) & (ids != anchor) & (score >= lowest) & (score <= limits[-1])
                places = np.flatnonzero(fits)
                slots = np.searchsorted(limits, score[places])
                for slot in np.unique(slots):
                    of = places[slots == slot]
                    best = of[_first(score[of], ids[of], k)]
                    for column, values in zip(found, (np.full(len(best), anchor), np.full(len(best), slot), score[best], ids[best])):
                        column.append(values)
    return pa.table([pa.array(np.concatenate(c), pa.int64()) for c in found], names=["anchor_id", "slot", "score", "vec_id"])


def _best_by_slot(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, k: int, same_label: bool) -> DataFrame:
    """The k best rows in each slot of each anchor: ``anchor_id, slot, score, vec_id``.

    ``anchors`` also has the ascending upper ``limits`` of its slots and the ``lowest`` score of interest.
    """
    down = -(-n_anchors // ANCHOR_BLOCK)
    across = max(-(-n_rows // ROW_BLOCK), partition_count(rows.sparkSession))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = ["dimensions", "x", "y"] + ["label"] * same_label
    anchors = anchors.select("*", own(down).alias("y")).select("*", every(across).alias("x"))
    rows = rows.select("*", own(across).alias("x")).select("*", every(down).alias("y"))
    blocks = anchors.groupBy(*cell).cogroup(rows.groupBy(*cell)).applyInArrow(
        lambda asked, stored: _best_of_block(asked, stored, k, same_label), "anchor_id long, slot long, score long, vec_id long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return blocks.withColumn("place", place).where(F.col("place") <= k).drop("place")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """The best negatives for each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``; ``is_anchor`` is a
    condition on them.  Scores are inner products of the whole-number vectors,
    higher ones first, ties to the smaller id.  An anchor's positives are the
    first other rows of its label, its negatives rows of another label that
    score ``low`` to ``high`` percent of the positive.  Only vectors as long
    as the anchor's are compared with it.  An anchor without positives, or a
    positive with a negative score or nothing in its window, gives no row.
    """
    rows = store_for_session(whole_number_vectors(vectors), "whole-number-vectors")
    anchors = rows.where(is_anchor).toDF(*rows.columns)  # new columns, for the cogroup with their own table
    sizes = max(1, anchors.count()), rows.count()
    open_ended = anchors.withColumns({"lowest": F.lit(-_NO_LIMIT), "limits": F.array(F.lit(_NO_LIMIT))})
    close = _best_by_slot(open_ended, rows, *sizes, positives, same_label=True)
    close = store_for_session(close.where("score >= 0").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"({low} * score + 99) div 100").alias("from"), F.expr(f"{high} * score div 100").alias("to")), "positives")

    windows = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.min("from").alias("lowest"), F.array_sort(F.collect_set("to")).alias("limits"))
    slots = _best_by_slot(anchors.join(windows, "vec_id"), rows, *sizes, negatives, same_label=False)
    # Highest scores first, so that the best below a limit are the start of the slots from there down.
    merged = slots.groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))).alias("best"))
    below = F.slice(F.filter("best", lambda x: -x["minus"] <= F.col("to")), 1, negatives)
    inside = F.filter(below, lambda x: -x["minus"] >= F.col("from"))
    return close.join(merged, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("place", "negative")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
        "positive_score", (-F.col("negative.minus")).alias("negative_score"))
