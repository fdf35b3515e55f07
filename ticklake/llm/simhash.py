"""Near-duplicate documents by SimHash fingerprints, linked by meeting in the middle.

Two fingerprints that differ in at most 2r bits have a common neighbour within
r bits of both.  So every distinct fingerprint is sent to all its neighbours
within half the distance, and those that meet there are linked.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ticklake.llm.common import documents, map_texts, partition_count
from ticklake.llm.components import component_roots
from ticklake.session import store_for_session

_SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit fingerprint: each bit is 1 if set in over half the shingle hashes.

    Shingles are runs of ``shingle`` words with A-Z in lower case, repeats
    included; a shorter text is one shingle, and one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(shingle, len(words))
    joined = map(b" ".join, zip(*[words[i:] for i in range(n)]))
    hashes = np.fromiter(map(xxh64_intdigest, joined, repeat(_SEED)), ">u8", len(words) - n + 1)
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(lanes[:, k], minlength=256) @ _BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of every document."""

    def each_batch(texts: list[str | None]) -> tuple[range, list]:
        return range(len(texts)), [list(map(partial(simhash, shingle=shingle), texts))]

    return map_texts(docs, each_batch, {"fingerprint": "long"})


def _flips(radius: int) -> list[int]:
    """Every mask of at most ``radius`` bits, as signed longs."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` bits of each other.

    Every fingerprint emits its variants within half the distance.  Those that
    meet at a variant number at most as many as there are variants; each is
    linked to the smallest of them after a check of the distance, and for odd
    distances to every other one that passes the check.
    """
    radius = (max_bits + 1) // 2
    flips = F.array(*[F.lit(m).cast("long") for m in _flips(radius)])
    # The few bytes of the fingerprints become many variants, so they are dealt out to all tasks first.
    distinct = prints.select("fingerprint").distinct().repartition(partition_count(prints.sparkSession), "fingerprint")
    spread = distinct.select(
        F.posexplode(F.transform(flips, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("flip", "variant"))
    # Nearly all variants are alone: sorting them takes less memory than grouping them in a hash table.
    met = spread.withColumn("n", F.count("*").over(Window.partitionBy("variant"))).where("n > 1")
    groups = met.groupBy("variant").agg(F.collect_list("flip").alias("flips"))
    members = F.transform("flips", lambda i: F.col("variant").bitwiseXOR(F.element_at(flips, i + 1)))
    groups = groups.select(F.array_sort(members).alias("members"))
    if max_bits == 2 * radius:
        links = groups.select(F.col("members")[0].alias("a"), F.explode(F.slice("members", 2, 2**31 - 2)).alias("b"))
    else:
        links = (groups.select("members", F.explode("members").alias("a"))
                 .select("a", F.explode("members").alias("b")).where("a < b"))
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ``doc_id`` that links lead to) of every row.

    Null, empty and wordless texts share the fingerprint 0 and are linked like
    any other.  Rows without an id take part in links but name no component;
    a component of such rows alone has a null id.  Rows that repeat stay.
    """
    prints = store_for_session(fingerprints(docs, shingle), "fingerprints")
    roots = component_roots(fingerprint_links(prints, max_bits))
    named = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
             .join(roots, F.col("fingerprint") == F.col("node"), "left")
             .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = named.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    return near_duplicates(documents(spark, data_dir)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
