"""Connected components of a graph of links, by alternating large-star and small-star steps.

Each step is a group-by and a join over the links, so no component ever has
to fit into one task.  (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.session import store_for_session


def _star(links: DataFrame, whole: bool) -> DataFrame:
    """Link neighbours of each node to the smallest one: the larger neighbours if ``whole``, else the smaller."""
    if whole:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = around.join(least, "a")
    if whole:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``(node, root)``.

    ``links`` has two columns of one ordered type.  Nodes without links are
    not listed; roots are not listed either.
    """
    a, b = links.columns
    links = store_for_session(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "links")
    sign = None
    while True:
        links = store_for_session(_star(_star(links, whole=True), whole=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == sign:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        sign = now
