"""Find stretches of words that repeat with a period, such as looped boilerplate or stuck generators, and collapse them.

A run of period p is a maximal stretch in which words p apart are identical.
Runs are at least three periods and ``min_words`` long, so a regular grid of
positions whose step shrinks with p (in all, a harmonic sum of positions) has
one with equal words ahead at distance p in every run.  From there the run is
extended both ways by longest-common-extension queries: only suffixes that
start at a difference cover modulo 13 are sorted; any two positions reach such
suffixes after comparing at most 12 words, and the rest is a range minimum
over the sorted suffixes' common prefixes.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, compress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.common import map_texts

#: Any two residues modulo 13 can be shifted by one number so that both fall into this set.
MODULUS, COVER = 13, (0, 1, 3, 9)
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class CommonExtensions:
    """Answers how many words two positions of one text have in common from there on.

    ``words`` are numbers; every text is followed by a number that stands
    nowhere else, and ``text_of`` tells which text a position belongs to.
    """

    def __init__(self, words: np.ndarray, text_of: np.ndarray):
        self.words = np.concatenate([words, np.full(2 * MODULUS, -1)])
        in_cover = np.isin(np.arange(2 * MODULUS) % MODULUS, COVER)
        self.shift = np.array([[next(d for d in range(MODULUS) if in_cover[a + d] and in_cover[b + d])
                                for b in range(MODULUS)] for a in range(MODULUS)])
        classes = [np.arange(r, len(words), MODULUS) for r in COVER]
        self.first = np.zeros(MODULUS, np.int64)
        self.first[list(COVER)] = np.cumsum([0, *map(len, classes)])[:-1]
        at = np.concatenate(classes)
        names = self._names(at, text_of)
        order = np.argsort(names[-1])
        self.rank = names[-1]
        self.minima = [self._common_prefixes(at, order[:-1], order[1:], names)]
        while 2 ** len(self.minima) <= len(self.minima[0]):
            last, half = self.minima[-1], 2 ** (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _names(self, at: np.ndarray, text_of: np.ndarray) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first 13, 26, 52, ... words, until all differ."""
        width = int(self.words.max() + 1).bit_length()
        together = 62 // width
        name = text_of[at]
        for k in range(0, MODULUS, together):
            packed = np.zeros(len(at), np.int64)
            for ahead in range(k, min(k + together, MODULUS)):
                packed = packed << width | self.words[at + ahead] + 1
            name = _ranks(name, _ranks(packed))
        names = [name]
        while names[-1].max() < len(at) - 1:
            # The next sampled suffix of the same residue starts 13 words further on.
            further = np.minimum(np.arange(len(at)) + 2 ** (len(names) - 1), len(at) - 1)
            names.append(_ranks(names[-1], names[-1][further]))
        return names

    def _common_prefixes(self, at: np.ndarray, a: np.ndarray, b: np.ndarray, names: list[np.ndarray]) -> np.ndarray:
        start = a
        for k in reversed(range(len(names) - 1)):
            same = (names[k][a] == names[k][b]) * 2**k
            a, b = a + same, b + same
        return ((a - start) * MODULUS + self._compare(at[a], at[b], np.full(len(a), MODULUS))).astype(np.int32)

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Number of equal words from i and j on, at most ``most`` (up to 13)."""
        same, equal = np.zeros(len(i), np.int64), np.ones(len(i), bool)
        for k in range(most.max(initial=0)):
            equal &= (k < most) & (self.words[i + k] == self.words[j + k])
            same += equal
        return same

    def length(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of words that positions i and j (never equal) of the same text have in common."""
        shift = self.shift[i % MODULUS, j % MODULUS]
        same = self._compare(i, j, shift)
        far = np.flatnonzero(same == shift)
        a, b = (self.rank[self.first[p % MODULUS] + p // MODULUS] for p in (i[far] + shift[far], j[far] + shift[far]))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            same[far[at]] += np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - 2**k])
        return same


def _ranks(high: np.ndarray, low: np.ndarray | None = None) -> np.ndarray:
    """Dense ranks from 0 of numbers, or of pairs of ranks."""
    keys = high if low is None else high * (low.max() + 1) + low
    return np.unique(keys, return_inverse=True)[1]


def _starting_points(words: np.ndarray, text_of: np.ndarray, lengths: np.ndarray,
                     min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods that cover every run: some words ahead equal those a period further on.

    Texts come longest first, so that a period is tried only where it fits three times.
    """
    ends = np.cumsum(lengths + 1) + 1
    at, periods = [], []
    for period in range(1, int(lengths.max(initial=0)) // 3 + 1):
        end = ends[np.searchsorted(-lengths, -max(3 * period, min_words), "right") - 1]
        # At least so many words of a run have their equal one period on; half of them follow a grid point.
        equal = max(min_words - period, 2 * period)
        step = (equal + 1) // 2
        found = np.flatnonzero(words[: end - period : step] == words[period:end:step]) * step
        for k in range(1, min(equal - step + 1, 8)):
            if not len(found):
                break
            found = found[words[found + k] == words[np.minimum(found + k + period, len(words) - 1)]]
        if len(found):
            found = found[text_of[found] == text_of[found + period]]
            at.append(found)
            periods.append(np.full(len(found), period))
    return (np.concatenate(at), np.concatenate(periods)) if at else (np.zeros(0, np.int64),) * 2


def periodic_runs(texts: list[np.ndarray], min_words: int = 24) -> list[list[tuple[int, int, int]]]:
    """Every run ``(start, length, smallest period)`` of each text, by start and then period.

    Texts are arrays of word numbers from 0.  A run has at least ``min_words``
    words and three periods, and no neighbouring word extends it.
    """
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    order = sorted((k for k in range(len(texts)) if len(texts[k]) >= max(min_words, 3)), key=lambda k: -len(texts[k]))
    if not order:
        return runs
    words, text_of, starts = _joined([texts[k] for k in order])
    at, period = _starting_points(words, text_of, np.array([len(texts[k]) for k in order]), min_words)
    if not len(at):
        return runs

    # Suffixes are sorted only for texts that may hold a run.
    some, which = np.unique(text_of[at], return_inverse=True)
    old = starts[some]
    words, text_of, starts = _joined([texts[order[k]] for k in some])
    at = at - old[which] + starts[which]
    ahead = CommonExtensions(words, text_of).length(at, at + period)
    last = len(words) - 1
    behind = CommonExtensions(words[::-1], text_of[::-1]).length(last - at + 1, last - at - period + 1)
    start, length = at - behind, behind + ahead + period
    long = length >= np.maximum(min_words, 3 * period)
    # A run is also found with multiples of its period.
    found = np.stack([start, length, period])[:, long]
    found = found[:, np.lexsort(found[::-1])]
    new = np.ones(found.shape[1], bool)
    new[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
    start, length, period = found[:, new]
    text = text_of[start]
    place = np.lexsort((period, start))
    for k, *run in zip(some[text[place]].tolist(), (start - starts[text])[place].tolist(), length[place].tolist(),
                       period[place].tolist()):
        runs[order[k]].append(tuple(run))
    return runs


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as one array with a number of its own before, between and after them; their numbers and starts."""
    lengths = np.array([len(t) for t in texts])
    unused = max(int(t.max()) for t in texts) + 1
    gaps = np.arange(unused, unused + len(texts) + 1)[:, None]
    words = np.concatenate([gaps[0], *chain.from_iterable(zip(texts, gaps[1:]))])
    text_of = np.concatenate([[0], np.repeat(np.arange(len(texts)), lengths + 1)])
    return words, text_of, np.cumsum(lengths + 1) - lengths


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that any run holds after its first period."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = compress(words, (np.cumsum(edges) == 0).tolist())
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """``doc_id``, ``runs`` (``start``, ``length``, ``period`` in words) and ``collapsed`` text of every row.

    Words are compared as they stand.  A text without words has no runs and
    collapses to an empty one, as does a null text.  Each row is judged by
    itself, so rows that repeat or have no id give a row each.
    """

    def each_batch(texts: list[str | None]) -> tuple[range, list]:
        words = [(text or "").encode().split() for text in texts]
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        coded = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64)
        runs = periodic_runs(np.split(coded, np.cumsum([len(w) for w in words])[:-1]), min_words)
        return range(len(texts)), [runs, list(map(_collapse, words, runs))]

    return map_texts(docs, each_batch, {"runs": RUNS, "collapsed": "string"})


def strongest_run(runs: Column) -> Column:
    """The run that holds most periods; ties go to the smallest start, then to the smallest period."""
    return F.aggregate(runs, runs[0], lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_summary(docs: DataFrame) -> DataFrame:
    """Number of runs, the strongest one, and digests of all runs and of the collapsed text, for every row."""
    found = collapse_runs(docs).withColumn("best", F.when(F.size("runs") > 0, strongest_run(F.col("runs"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
