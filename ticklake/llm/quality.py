"""Rule-based document quality, as a cascade that asks the most telling cheap rule first.

All work is done by Spark expressions.  Every document gets its base counts;
the rules on top of them form one short-circuit expression, so a document
that one rule rejects costs nothing more.  Their order comes from a sample:
each rule's running time and share of rejected documents are measured, and
rules are asked in order of rejections per second.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import SPACES, WORD_BREAK, documents, whole_rows
from ticklake.session import store_for_session

#: Bound of the sample that rules are measured on, in documents.
SAMPLE = 2000
GRAM = 5

#: A document is rejected if any of these holds.  They may read the base counts, ``words`` and ``lines``.
RULES = {
    "too many symbols": "10 * n_symbols > n_words",
    "odd word length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "mostly repeated lines": "n_dup_lines > 2 AND 10 * n_dup_lines > 3 * size(lines)",
    "stuttering": "10 * size(filter(words, (w, i) -> i > 0 AND w = get(words, i - 1))) > 3 * n_words",
    "few words with letters": r"10 * size(filter(words, w -> w RLIKE '\\p{L}')) < 7 * n_words",
    "mostly bullet points": r"size(lines) > 3 AND 10 * size(filter(lines, x -> x RLIKE '^\\s*[-•*]')) > 9 * size(lines)",
    "mostly cut-off lines": r"size(lines) > 3 AND 10 * size(filter(lines, x -> x RLIKE '(\\.\\.\\.|…)\\s*$')) > 3 * size(lines)",
}


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words covered by 5-word windows that occur twice or more in the text.

    Windows are compared by hash.  Most texts repeat none, which a count of
    distinct hashes shows; the others have their windows sorted, so that equal
    ones stand side by side and the cost stays near the text's length.
    """
    at = F.sequence(F.lit(0), F.size("words") - GRAM)
    window = lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(GRAM)])
    equal = lambda p, k, step: F.coalesce(p["gram"] == F.get("sorted", k + step)["gram"], F.lit(False))
    gap = lambda s, k: F.least(F.lit(GRAM), F.coalesce(F.get("starts", k + 1) - s, F.lit(GRAM)))
    return (rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("grams", F.when(F.size("words") >= GRAM, F.transform(at, window)))
            .withColumn("sorted", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), F.sort_array(
                F.transform("grams", lambda g, i: F.struct(g.alias("gram"), i.alias("start"))))))
            .withColumn("starts", F.sort_array(F.array_compact(F.transform("sorted", lambda p, k: F.when(
                equal(p, k, -1) | equal(p, k, 1), p["start"])))))
            .withColumn("gaps", F.transform("starts", gap))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate("gaps", F.lit(0), lambda a, g: a + g), F.lit(0)))
            .drop("hashes", "grams", "sorted", "starts", "gaps"))


def measured(docs: DataFrame) -> DataFrame:
    """``row`` (the input row), its ``words`` and ``lines``, and the base counts of every document."""
    text = F.coalesce("row.text", F.lit(""))
    bare = F.btrim(text, F.lit(SPACES))
    dense = F.regexp_replace(text, WORD_BREAK, "")
    full_lines = F.filter("lines", lambda x: F.btrim(x, F.lit(SPACES)) != "")
    rows = (whole_rows(docs)
            .withColumn("words", F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, WORD_BREAK)))
            .withColumn("lines", F.split(text, "\n"))
            .withColumn("full_lines", full_lines)
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("word_chars", F.char_length(dense).cast("long"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
            .withColumn("n_dup_lines", (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long")))
    return _repeated_words(rows).withColumn("n_repeat_words", F.col("n_repeat_words").cast("long"))


def order_rules(docs: DataFrame, rules: dict[str, str]) -> list[str]:
    """Names of ``rules``, most rejections per second first, as measured on a bounded sample of ``docs``."""
    n = docs.count()
    if not n:
        return list(rules)
    sample = store_for_session(measured(docs.sample(min(1.0, SAMPLE / n), seed=1)).drop("row"), "quality-sample")

    def worth(rule: str) -> float:
        rejected = sample.agg(F.count_if(F.expr(rule)))
        began = time.perf_counter()
        count = rejected.first()[0]
        return (count + 1) / (time.perf_counter() - began)

    return sorted(rules, key=lambda name: -worth(rules[name]))


def _any_rejects(order: list[str], rules: dict[str, str]) -> Column:
    cascade = F.when(F.expr(rules[order[0]]), True)
    for name in order[1:]:
        cascade = cascade.when(F.expr(rules[name]), True)
    return cascade.otherwise(False)


def judge_quality(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``row``, the base counts, ``base_failed`` and ``kept`` for every document.

    A document fails the base rules with fewer than 10 words or with more than
    a fifth of its words in repeated 5-word windows; it is kept if it passes
    those and every one of ``rules``.  The order of rules never changes the
    verdict.  A null or empty text has no words.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rejected = _any_rejects(order_rules(docs, rules), rules)
    return measured(docs).select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        F.when(failed, False).when(rejected, False).otherwise(True).alias("kept"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(documents(spark, data_dir)).select("row.doc_id", "*").drop("row")
