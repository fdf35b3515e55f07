"""Prepare a document corpus for training: filter, deduplicate and pack.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written and read back as the next stage's ``docs``.  All but the last return
the columns they got; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import language, lines, packing, passages, simhash
from ticklake.llm.common import corpus_table, whole_rows, with_text
from ticklake.llm.tokens import default_vocabulary
from ticklake.session import store_for_session

#: A document goes if no language reaches this probability.
LEAST_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told; texts without a letter go."""
    learn = corpus_table(spark, data_dir, "documents").where(
        ~F.coalesce(language.held_out(F.col("doc_id")), F.lit(False)))
    told = language.identify_languages(whole_rows(docs), language.train_language_model(learn))
    known = told.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    return known.select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each line only in the first document that has it; documents left without a word go."""
    return _with_words(with_text(docs, lines.drop_repeated_lines(docs), F.col("kept")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that of the smallest id, also when rows repeat it.

    A row without an id stays only if no row of its group has one.
    """
    rows = whole_rows(docs).withColumn("key", F.xxhash64("row.doc_id", "row.text"))
    name = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "key")
    groups = simhash.near_duplicates(rows.select(name.alias("doc_id"), "row.text"))
    kept = groups.where("doc_id = component_id").select("doc_id.key").distinct()
    return rows.dropDuplicates(["key"]).join(kept, "key", "left_semi").select("row.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand in several places; documents left without a word go."""
    return _with_words(with_text(docs, passages.remove_repeated_passages(docs), F.col("kept")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 4096 tokens."""
    return packing.pack_sequences(docs, default_vocabulary())


def _with_words(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("passage dedup", remove_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents table, storing each stage's result once."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store_for_session(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
