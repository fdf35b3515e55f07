"""Judge URLs by a list of allowed and blocked hosts and paths.

A listed entry covers its host with all subdomains, and every path that starts
with its own.  So each URL has a handful of canonical forms that an entry may
have.  A blocked Bloom filter, one 64-bit word a block, lets few of the forms
through that are not listed; an exact join removes those.  URLs without a
possible hit never reach the join.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import LOWER, UPPER, corpus_table, whole_rows
from ticklake.session import store_for_session

#: Bits set in a word of the filter for each entry, filter bits per entry, and the most words that a filter has.
HASHES, BITS_PER_ENTRY, MOST_WORDS = 4, 16, 1 << 18

#: Entries of the page filter: host, path, verdict.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The canonical host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _word_and_bits(form: Column, words: int) -> tuple[Column, Column]:
    """The word of the filter that a canonical form belongs to, and its bits there."""
    place, spread = F.xxhash64(form), F.xxhash64(F.lit("bits"), form)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(spread, 6 * k).bitwiseAND(63).cast("int"))
            for k in range(HASHES)]
    return F.pmod(place, F.lit(words)), reduce(Column.bitwiseOR, bits)


class UrlFilter:
    """Blocked Bloom filter over canonical forms, held as one constant array.

    Its size follows the list up to ``MOST_WORDS`` words (2 MB).  With a longer
    list it lets more forms through, and the join that follows does more.
    """

    def __init__(self, forms: DataFrame, entries: int):
        self.words = min(MOST_WORDS, max(1, math.ceil(entries * BITS_PER_ENTRY / 64)))
        word, bits = _word_and_bits(F.col("form"), self.words)
        filled = forms.select(word.alias("word"), bits.alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        every = forms.sparkSession.range(self.words).withColumnRenamed("id", "word").join(filled, "word", "left")
        in_order = F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits"))))
        text = every.agg(F.array_join(F.transform(in_order, lambda w: w["bits"].cast("string")), ",")).first()[0]
        self.table = F.split(F.lit(text), ",").cast("array<long>")  # folded into a constant when a query is planned

    def may_hold(self, form: Column) -> Column:
        word, bits = _word_and_bits(form, self.words)
        return F.get(self.table, word.cast("int")).bitwiseAND(bits) == bits


def _possible_forms(host: Column, path: Column, listed: UrlFilter, lengths: list[int]) -> Column:
    """Canonical forms of a URL that the filter lets through: host with or without subdomains, and start of the path."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.array(*[F.when(F.char_length(path) >= n, F.left(path, F.lit(n))) for n in lengths])
    forms = F.transform(F.filter(hosts, listed.may_hold), lambda h: F.transform(F.array_compact(starts), lambda p: F.concat(h, p)))
    return F.filter(F.flatten(forms), listed.may_hold)


def listed_entries(rules: DataFrame) -> DataFrame:
    """The distinct canonical forms of a list of ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).

    Of entries that repeat with both verdicts ``block`` counts.  An entry
    without a host, and one whose path does not start with ``/``, fits nothing.
    """
    host, path = F.translate("host", UPPER, LOWER), F.coalesce("path", F.lit(""))
    fitting = rules.where((F.col("host") != "") & ((path == "") | path.startswith("/")) & F.col("verdict").isin("allow", "block"))
    return fitting.groupBy(host.alias("host"), path.alias("start")).agg(F.max("verdict").alias("verdict")).withColumn(
        "form", F.concat("host", "start"))


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """``row`` (the page as it came), ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    The longest entry that fits ``url`` decides, of equally long ones that with
    the longer host; ``rule`` is null and the verdict ``unlisted`` if none fits.
    A null URL has neither host nor path.  Rows that repeat stay.
    """
    entries = store_for_session(listed_entries(rules), "url-entries")
    n, lengths = entries.agg(F.count("*"), F.array_sort(F.collect_set(F.char_length("start")))).first()
    host, path = host_and_path(F.col("row.url"))
    judged = whole_rows(pages).select("row", host.alias("host"), path.alias("path"))
    if not n:
        return judged.select("*", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict"))
    hosts = entries.select(F.col("host").alias("form"))
    listed = UrlFilter(entries.select("form").unionByName(hosts).distinct(), 2 * n)
    judged = judged.withColumn("forms", _possible_forms(F.col("host"), F.col("path"), listed, lengths))
    passed = judged.where(F.size("forms") == 0).drop("forms")
    possible = judged.where(F.size("forms") > 0)

    # Each distinct URL is looked up once, then rows take over the decision.
    order = F.struct(F.char_length("form"), F.char_length("listed"))
    decided = (possible.groupBy("host", "path").agg(F.first("forms").alias("forms")).select("host", "path", F.explode("forms").alias("form"))
               .join(entries.select("form", F.col("host").alias("listed"), "verdict"), "form")
               .groupBy("host", "path").agg(F.max_by(F.struct(F.col("form").alias("rule"), "verdict"), order).alias("best")))
    found = possible.drop("forms").join(decided, ["host", "path"], "left").select("row", "host", "path", "best.rule", "best.verdict")
    return found.unionByName(passed, allowMissingColumns=True).withColumn("verdict", F.coalesce("verdict", F.lit(unlisted)))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Entries stated in code as a table of ``host``, ``path`` and ``verdict``."""
    rows = [F.struct(*[F.lit(v).alias(c) for v, c in zip(rule, ("host", "path", "verdict"))]) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES)).select("row.page_id", "host", "path", "rule", "verdict")
