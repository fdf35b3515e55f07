"""Pack tokenised documents into as few fixed-length training sequences as possible.

Lengths are whole numbers up to the sequence capacity, so the packing problem
is fully described by how many pieces have each length.  Spark counts those,
``plan_sequences`` solves the counts (its size depends on the capacity, not on
the corpus), and Spark gives each piece its place by its rank among the pieces
of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict, deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm.common import documents, map_texts
from ticklake.llm.tokens import default_vocabulary, word_ids
from ticklake.session import store_for_session

#: Ranks within a length are counted in this many parts, so that one common length is not one task.
RANK_PARTS = 64
#: Plans of more rows than this are joined by shuffle instead of broadcast.
BROADCAST_ROWS = 200_000


class _Plan:
    """Counts of unplaced pieces by length, and the placements made so far."""

    def __init__(self, counts: dict[int, int]):
        self.left = {n: c for n, c in counts.items() if c}
        self.lengths = sorted(self.left)
        self.placed: dict[int, int] = defaultdict(int)
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        """Place ``count`` pieces of a length at ``offset`` in as many sequences from ``sequence`` on."""
        first = self.placed[length]
        self.rows.append((length, first, first + count, sequence, offset))
        self.placed[length] += count
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]
            self.lengths.pop(bisect_left(self.lengths, length))

    def fix(self, members: list[int], count: int) -> None:
        """Close ``count`` sequences that hold exactly these lengths."""
        offset = 0
        for length in members:
            self.put(length, count, self.sequences, offset)
            offset += length
        self.sequences += count


def _fix_dominating_sets(plan: _Plan, capacity: int) -> None:
    """Martello and Toth's reduction, on counts.

    From the longest piece down, a sequence is closed for good when no other
    filling of it can be better: the piece fits with nothing left; one partner
    fills it exactly (whatever else would share the sequence can take the
    partner's place); or at most one partner fits, and the longest is taken.
    """
    for length in sorted(plan.left, reverse=True):
        while plan.left.get(length):
            room, here = capacity - length, plan.left[length]
            small = [n for n in plan.lengths[:2] for _ in range(min(2, plan.left[n] - (n == length)))][:2]
            if not small or small[0] > room:
                plan.fix([length], here if small else 1)
            elif room in plan.left and (room != length or here > 1):
                plan.fix([length, room], here // 2 if room == length else min(here, plan.left[room]))
            elif len(small) < 2 or sum(small) > room:
                best = plan.lengths[bisect_left(plan.lengths, room + 1) - 1]
                if best == length:
                    if here < 2:
                        best = plan.lengths[plan.lengths.index(length) - 1]
                    else:
                        plan.fix([length, length], here // 2)
                        continue
                plan.fix([length, best], min(here, plan.left[best]))
            else:
                break


def _best_fit(plan: _Plan, capacity: int) -> None:
    """Longest pieces first, each into the fullest sequence that still has room for it.

    Sequences with equal room are kept as ranges and filled together.
    """
    rooms: list[int] = []
    ranges: dict[int, deque[tuple[int, int]]] = defaultdict(deque)

    def keep(room: int, first: int, count: int) -> None:
        if room and count:
            if not ranges[room]:
                insort(rooms, room)
            ranges[room].append((first, count))

    for length in sorted(plan.left, reverse=True):
        while here := plan.left.get(length, 0):
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = ranges[room].popleft()
                if not ranges[room]:
                    rooms.pop(at)
                took = min(here, count)
                plan.put(length, took, first, capacity - room)
                keep(room, first + took, count - took)
                keep(room - length, first, took)
            else:
                each = min(capacity // length, here)
                new = here // each
                for i in range(each):
                    plan.put(length, new, plan.sequences, i * length)
                keep(capacity - each * length, plan.sequences, new)
                plan.sequences += new


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into sequences of ``capacity``.

    Returns rows ``(length, first, last, sequence, offset)``: the pieces
    ranked ``first`` to ``last - 1`` among those of the length go to the
    sequences from ``sequence`` on, one each, at ``offset``.
    """
    plan = _Plan(counts)
    _fix_dominating_sets(plan, capacity)
    _best_fit(plan, capacity)
    return plan.rows


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1,
                 with_ids: bool = False) -> DataFrame:
    """Encode each text, end it with ``end_id`` and cut it where it is longer than ``capacity``.

    One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, if
    asked for, ``ids`` (little-endian unsigned 32-bit).  A null or empty text
    is one piece that holds only the end mark.
    """
    end, step = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(texts: list[str | None]) -> tuple[list[int], list]:
        words, at, rows = word_ids(vocabulary), [], []
        for i, text in enumerate(texts):
            ids = words.encode(text) + end
            for piece, first in enumerate(range(0, len(ids), step)):
                part = ids[first : first + step]
                at.append(i)
                rows.append((piece, first // 4, len(part) // 4, zlib.crc32(part), part))
        return at, [[r[k] for r in rows] for k in range(4 + with_ids)]

    columns = {"piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}
    return map_texts(docs, cut, columns | ({"ids": "binary"} if with_ids else {}))


def pack_sequences(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Give every piece of every document a ``sequence_id`` and an ``offset`` in it.

    Columns are those of ``token_pieces`` and these two.  Sequences are
    numbered from 0 and filled without gaps.  Rows that repeat are packed as
    often as they occur; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = token_pieces(docs, vocabulary, capacity, end_id, with_ids)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_PARTS)))
    pieces = store_for_session(pieces, "token-pieces")
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("here"))
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("here").alias("n")).collect()}

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "part", F.coalesce(F.sum("here").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("within", F.row_number().over(within) - 1)
              .join(parts, ["length", "part"])
              .withColumn("rank", F.col("before") + F.col("within")))

    rows = plan_sequences(counts, capacity)
    plan = spark.createDataFrame(rows, "length long, first long, last long, sequence long, offset long")
    plan = F.broadcast(plan) if len(rows) <= BROADCAST_ROWS else plan
    return (ranked.join(plan, "length").where("rank >= first AND rank < last")
            .select(*[c for c in pieces.columns if c != "part"],
                    (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the table packed into sequences of 4096 tokens."""
    return pack_sequences(documents(spark, data_dir), default_vocabulary())
