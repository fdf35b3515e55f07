"""Approximate nearest neighbours by inner product, over balanced posting lists.

Vectors get one more coordinate that makes them equally long; among those,
the largest inner product is the smallest distance.  Centroids of a bounded
sample, split where they attract too many vectors, head the posting lists.
A graph over the centroids finds the lists near a vector.  Vectors that lie
nearly as close to other centroids are stored in those lists too, and a query
reads the lists whose distance stays within a ratio of the nearest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm.common import corpus_table
from ticklake.session import store_for_session

#: Bounds: vectors that centroids are learned from, and centroids (which every task holds).
SAMPLE, MOST_LISTS = 20_000, 4096
#: A list is searched in parts of at most about so many vectors by so many queries.
PART = 4096
#: Lists that store a vector, and how much further than the nearest centroid theirs may be (squared distances).
COPIES, COPY_RATIO = 4, 1.3
#: Lists that a query reads at most and, whatever their distance, at least; and the ratio for those between.
PROBES, LEAST_PROBES, PROBE_RATIO = 96, 24, 2.0
_NEAR, _BEAM, _STEPS = 24, 160, 3


@dataclass
class CentroidGraph:
    """Centroids with links to their nearest neighbours, searched from a few entry points."""

    centroids: np.ndarray
    length: float  # of the longest vector

    def __post_init__(self) -> None:
        c = self.centroids
        squares = (c**2).sum(axis=1)
        self.links = np.empty((len(c), min(_NEAR, len(c))), np.int64)
        for at in range(0, len(c), 512):
            far = squares - 2 * c[at : at + 512] @ c.T
            self.links[at : at + 512] = np.argsort(far, axis=1)[:, : self.links.shape[1]]
        self.entries = np.linspace(0, len(c) - 1, min(_BEAM, len(c))).astype(np.int64)

    def lift(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Add the coordinate that makes all stored vectors equally long; queries get their length scaled and a zero."""
        if queries:
            scaled = vectors * (self.length / np.linalg.norm(vectors, axis=1, keepdims=True))
            return np.hstack([scaled, np.zeros((len(vectors), 1))])
        rest = np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0)
        return np.hstack([vectors, np.sqrt(rest)[:, None]])

    def _distances(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return ((self.centroids[ids] - points[:, None]) ** 2).sum(axis=2)

    def search(self, points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and squared distances of the nearest centroids found for each point, nearest first."""
        rows = np.arange(len(points))[:, None]
        best = np.repeat(self.entries[None], len(points), axis=0)
        far = self._distances(points, best)
        beam = min(max(_BEAM, most), len(self.centroids))
        for _ in range(_STEPS):
            lead = best[rows, np.argsort(far, axis=1)[:, : max(4, most // 4)]]
            new = self.links[lead].reshape(len(points), -1)
            both = np.hstack([best, new])
            far = np.hstack([far, self._distances(points, new)])
            order = np.argsort(both, axis=1, kind="stable")
            both, far = both[rows, order], far[rows, order]
            far[:, 1:][both[:, 1:] == both[:, :-1]] = np.inf
            order = np.argsort(far, axis=1)[:, :beam]
            best, far = both[rows, order], far[rows, order]
        return best[:, :most], far[:, :most]


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def fit_centroids(vectors: DataFrame, n: int, rounds: int = 8) -> CentroidGraph:
    """K-means on at most ``SAMPLE`` vectors in hash order; crowded centroids are split, empty ones moved there."""
    length = vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0]
    sample = np.array([r.vector for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(SAMPLE).collect()])
    graph = CentroidGraph(np.zeros((1, sample.shape[1] + 1)), length)
    points, rng = graph.lift(sample), np.random.default_rng(3)
    k = int(min(MOST_LISTS, max(1, 2 * np.sqrt(n)), len(points)))
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        squares = (centroids**2).sum(axis=1)
        of = np.concatenate([(squares - 2 * points[i : i + 2048] @ centroids.T).argmin(axis=1)
                             for i in range(0, len(points), 2048)])
        count = np.bincount(of, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, of, points)
        centroids = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centroids)
        crowded = np.flatnonzero(count > 3 * len(points) / k)
        spare = np.argsort(count, kind="stable")[: len(crowded)]
        for a, b in zip(crowded, spare):
            centroids[b] = points[rng.choice(np.flatnonzero(of == a))]
    return CentroidGraph(centroids, length)


def _to_lists(vectors: DataFrame, graph: CentroidGraph, most: int, least: int, ratio: float, queries: bool) -> DataFrame:
    """One row for each list that a vector is stored in, or that a query reads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                points = np.array(part.column("vector").to_pylist(), float)
                lists, far = graph.search(graph.lift(points, queries), most)
                near = (far <= ratio * far[:, :1]) | (np.arange(far.shape[1]) < least)
                row, column = np.nonzero(np.isfinite(far) & near)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists[row, column], pa.int32()), *[part.column(c).take(pa.array(row)) for c in ("vec_id", "vector")]],
                    names=["list", "vec_id", "vector"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "list int, vec_id long, vector array<double>")


def _best(queries: pa.Table, stored: pa.Table, k: int) -> pa.Table:
    """The k best stored vectors of each query; ties go to the smaller id."""
    names = ["query_id", "vec_id", "score"]
    kinds = [pa.int64(), pa.int64(), pa.float64()]
    found: list[tuple] = []
    if len(queries) and len(stored):
        ids = stored["vec_id"].to_numpy()
        vectors = np.array(stored["vector"].to_pylist())
        asked = np.array(queries["vector"].to_pylist())
        for query_id, query, near in zip(queries["vec_id"].to_pylist(), asked, asked @ vectors.T):
            near[ids == query_id] = -np.inf
            least = np.partition(near, -k)[-k] if len(near) > k else -np.inf
            rows = np.flatnonzero((near >= least - 1e-9 * (1 + abs(least))) & (ids != query_id)) if np.isfinite(
                least) else np.flatnonzero(ids != query_id)
            score = (vectors[rows] * query).sum(axis=1)  # in one order for all, so that equal vectors tie
            first = np.lexsort((ids[rows], -score))[:k]
            found += zip([query_id] * len(first), ids[rows[first]].tolist(), score[first].tolist())
    return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else ([], [], []), kinds)], names=names)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, exact: bool = False) -> DataFrame:
    """The ``k`` nearest other vectors found for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector``.  Nearest is the largest inner
    product in double precision, ties to the smaller id.  Vectors that are
    null, zero or hold a null or non-finite number take no part, nor do rows
    without an id; of rows that repeat an id one counts.  With ``exact`` every
    query reads all lists and so finds its true neighbours.
    """
    vectors = (vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
               .where(F.col("vec_id").isNotNull() & _usable(F.col("vector"))).dropDuplicates(["vec_id"]))
    vectors = store_for_session(vectors, "vectors")
    n = vectors.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    graph = fit_centroids(vectors, n)
    stored = store_for_session(_to_lists(vectors, graph, COPIES, 1, COPY_RATIO, False), "posting-lists")
    most, least = (len(graph.centroids),) * 2 if exact else (PROBES, LEAST_PROBES)
    asked = store_for_session(_to_lists(vectors.where(is_query), graph, most, least, PROBE_RATIO, True), "list-queries")

    # Crowded lists are searched in parts: stored vectors in one direction, queries in the other.
    parts = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias(name))
    sizes = F.broadcast(parts(stored, "across").join(parts(asked, "down"), "list"))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    cells = ["list", "x", "y"]
    stored = stored.join(sizes, "list").select("*", own("across").alias("x"), every("down").alias("y")).drop("across", "down")
    asked = asked.join(sizes, "list").select("*", every("across").alias("x"), own("down").alias("y")).drop("across", "down")
    found = asked.groupBy(*cells).cogroup(stored.groupBy(*cells)).applyInArrow(
        lambda queries, kept: _best(queries, kept, k), "query_id long, vec_id long, score double")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one of the embeddings table."""
    vectors = corpus_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 20 == 0)
