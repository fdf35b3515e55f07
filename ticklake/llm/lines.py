"""Drop lines that an earlier document already holds.

Line hashes live in sorted runs on shared storage, arranged in levels like a
log-structured merge tree.  A new batch of documents is merge-anti-joined
with the runs, and its new hashes become a run of their own; when a level has
``fanout`` runs they are compacted into one run of the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import LOWER, SPACES, UPPER, documents, whole_rows
from ticklake.session import store_for_session

_KEY = ["high", "low"]
#: Tells documents apart: the id, and for rows without one a hash of the text, which is 0 for all others.
_DOCUMENT = ["id", "unnamed"]


class LineRuns:
    """Sorted runs of line hashes, each with the first document that held the line."""

    def __init__(self, fanout: int = 4):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, keys: DataFrame) -> DataFrame:
        """Store the hashes of a batch that no run holds yet as a new run, and return that run.

        ``keys`` has one row ``(high, low, id, unnamed)`` per distinct line.
        """
        for run in [run for level in self.levels for run in level]:
            keys = keys.join(run.select(*_KEY).hint("merge"), _KEY, "left_anti")
        run = self._store(keys)
        self.levels[0].append(run)
        self._compact()
        return run

    def _store(self, keys: DataFrame) -> DataFrame:
        return store_for_session(keys.sortWithinPartitions(*_KEY), "line-run")

    def _compact(self) -> None:
        for depth, level in enumerate(self.levels):
            if len(level) < self.fanout:
                return
            if depth + 1 == len(self.levels):
                self.levels.append([])
            merged = reduce(DataFrame.unionByName, level).repartition(*_KEY)
            self.levels[depth + 1].append(self._store(merged))
            self.levels[depth] = []


def _line_key(line: Column) -> Column:
    """The line without outer white space and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACES))
    plain = F.octet_length(bare) == F.char_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, fanout: int = 4) -> DataFrame:
    """Keep each line only in the smallest ``doc_id`` that holds it.

    Lines are compared by ``_line_key``; those with keys under ``min_chars``
    code points always stay, and so do all copies within the document that
    keeps the line.  Documents enter the runs in ``batches`` ascending ranges
    of their ids.  Returns ``row`` (the input row), ``n_lines``, ``n_dropped``
    and ``kept`` (the text that is left).  A null or empty text is one empty
    line.  Rows without an id come after all others, in an order set by their
    texts.  Rows that repeat an id count as one document, as do rows without
    an id that have the same text.
    """
    rows = (whole_rows(docs)
            .withColumn("id", F.coalesce(F.col("row.doc_id").cast("long"), F.lit(2**63 - 1)))
            .withColumn("unnamed", F.when(F.col("row.doc_id").isNull(), F.shiftrightunsigned(F.xxhash64("row.text"), 1))
                        .otherwise(F.lit(0)))
            .withColumn("text_hash", F.hash("row.text")))
    lines = (rows.select(*_DOCUMENT, "text_hash", F.posexplode(_lines(F.col("row.text"))).alias("line", "content"))
             .withColumn("key", _line_key(F.col("content")))
             .where(F.char_length("key") >= min_chars)
             .select(*_DOCUMENT, "text_hash", "line", F.xxhash64("key").alias("high"),
                     F.xxhash64(F.lit("line"), "key").alias("low")))
    lines = store_for_session(lines, "line-hashes")

    shares = [i / batches for i in range(1, batches)]
    cuts = lines.agg(F.percentile_approx("id", shares, 1000).alias("at")).first()["at"] if shares else []
    cuts = sorted(set(cuts or []))
    runs, dropped = LineRuns(fanout), []
    for after, upto in zip([None, *cuts], [*cuts, None]):
        batch = lines
        batch = batch if after is None else batch.where(F.col("id") > after)
        batch = batch if upto is None else batch.where(F.col("id") <= upto)
        # The least of each column is the first document: any row with an id has the least ``unnamed``, too.
        run = runs.add(batch.groupBy(*_KEY).agg(*[F.min(c).alias(c) for c in _DOCUMENT]))
        dropped.append(batch.join(run, [*_KEY, *_DOCUMENT], "left_anti"))

    by_document = (reduce(DataFrame.unionByName, dropped).groupBy(*_DOCUMENT, "text_hash")
                   .agg(F.collect_set("line").alias("drop")))
    joined = (rows.join(by_document, [*_DOCUMENT, "text_hash"], "left")
              .select("row", "drop", _lines(F.col("row.text")).alias("lines")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "drop")
    kept = F.array_join(F.transform(left, lambda i: F.col("lines")[i]), "\n")
    return joined.select("row", F.size("lines").cast("long").alias("n_lines"),
                         F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped"),
                         F.when(F.col("drop").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(kept).alias("kept"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many went because an earlier document has them, and a digest of the rest."""
    return drop_repeated_lines(documents(spark, data_dir)).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
