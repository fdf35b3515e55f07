"""What the corpus operators share: reading tables, row structs and word rules.

A word is a run of characters other than the six ASCII white-space
characters.  ``bytes.split()`` splits UTF-8 text by exactly that rule, and
``WORD_BREAK`` states it for Spark's regular expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.session import ship_package

WORD_BREAK = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


#: Spark's setting for the size of the batches that it sends to Python, its default, and ours for long texts.
BATCH_BYTES, USUAL_BYTES, TEXT_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b", "8m"


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of ``data_dir``; also ships this package to the session's Python workers.

    Batches of texts get smaller than usual, as both sides hold several of
    them at once; a size that the session sets itself stays.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES) == USUAL_BYTES:
        spark.conf.set(BATCH_BYTES, TEXT_BATCH)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and texts of the documents table."""
    return corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def whole_rows(docs: DataFrame) -> DataFrame:
    """One column ``row`` that holds each row as it came, so that no name can clash with a later column."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def with_text(docs: DataFrame, rows: DataFrame, text: Column) -> DataFrame:
    """``rows`` of ``whole_rows(docs)`` laid out as ``docs`` again, with ``text`` in place of the old text."""
    return rows.select(*[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
          "binary": pa.binary(), "array<double>": pa.list_(pa.float64()),
          "array<struct<start:bigint,length:bigint,period:bigint>>":
              pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))}

#: Texts are handed over in parts of at most so many bytes, or one text if it is longer.
PART_BYTES = 8 << 20


def _parts(column: pa.Array, texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """A column and its texts in parts of bounded size, none of them copied."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // PART_BYTES)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
        yield column.slice(start, end - start), texts.slice(start, end - start)


def map_texts(docs: DataFrame, each_batch: Callable[[list[str | None]], tuple[Sequence[int], list]],
              columns: dict[str, str]) -> DataFrame:
    """Rows computed from texts in Arrow batches, each with the ``doc_id`` of its text, nulls included.

    ``each_batch`` gets a list of texts and returns the position in that list
    which each new row comes from, and the values of ``columns`` (name to type).
    If ``docs`` is ``whole_rows`` of a table, ``row`` takes the place of ``doc_id``.
    """
    whole = docs.columns == ["row"]
    name = "row" if whole else "doc_id"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(name)
            for source, texts in _parts(column, column.field("text") if whole else batch.column("text")):
                at, values = each_batch(texts.to_pylist())
                # Whole rows are large, so they are not copied if each text gives one row.
                in_place = whole and isinstance(at, range) and at == range(len(source))
                taken = source if in_place else source.take(pa.array(at, pa.int64()))
                made = [pa.array(v, _ARROW[kind]) for v, kind in zip(values, columns.values())]
                yield pa.RecordBatch.from_arrays([taken, *made], names=[name, *columns])

    kind = docs.schema[name].dataType.simpleString()
    schema = ", ".join([f"{name} {kind}", *[f"{made} {of}" for made, of in columns.items()]])
    return docs.select(*(["row"] if whole else ["doc_id", "text"])).mapInArrow(run, schema)


def partition_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
