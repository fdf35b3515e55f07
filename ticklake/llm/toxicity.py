"""Toxicity scores from boosted trees over a few dense features of the whole text.

The lexicon is learned: words that labelled toxic documents hold far more
often than others.  Features are its density and strength, how near its words
stand to second-person words, and rates of capitals, punctuation and
obfuscated words.  Scores are calibrated to probabilities.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.boosting import BoostedTrees, fit_isotonic
from ticklake.llm.common import corpus_table, map_texts
from ticklake.llm.language import held_out
from ticklake.session import store_for_session

#: Bounds: labelled documents to learn from, words of the lexicon, and documents for trees and calibration.
LABELLED, LEXICON, LEARN = 200_000, 500, 20_000
#: Least z-score of a word's log-odds to enter the lexicon.
LEAST_Z = 4.0
#: Bytes of a word that make its stem.
STEM = 6
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
                          "tú ti tus usted ustedes vosotros".split())
_ASCII_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
#: The same marks and white space, for Spark's regular expressions.
_BREAK = r"[\x20\x09-\x0D!-/:-@\[-`{-~]+"
_TO_SPACE = bytes.maketrans(_MARKS.encode(), b" " * len(_MARKS))
#: Letters with digits or signs between them, and what those signs stand for.
_OBFUSCATED = re.compile(rb"[a-z][a-z]*[0-9@$!*][a-z0-9@$!*]*[a-z]")
_PLAIN = bytes.maketrans(b"01345@$!", b"oieasasi")


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> DataFrame:
    """``doc_id, text, toxic`` of the labelled documents, or of ``most`` labels in hash order if there are more.

    The chosen labels are few enough to broadcast at any size of the corpus,
    so texts stay where they are.
    """
    chosen = labels.where("toxic IN (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def learn_lexicon(labelled: DataFrame) -> dict[bytes, float]:
    """Words and stems by log-odds of standing in toxic documents, from counts over all of ``labelled``.

    A stem is ``~`` and the first ``STEM`` bytes of a longer word, so that
    unseen endings of a known word count too.
    """
    # Each UTF-8 byte as one letter: stems are cut by bytes, and Spark hashes strings where it would compare binaries.
    letters = F.decode(F.encode(F.lower("text"), "UTF-8"), "ISO-8859-1")
    whole = F.array_distinct(F.split(letters, _BREAK))
    stems = F.transform(F.filter("whole", lambda w: F.char_length(w) > STEM),
                        lambda w: F.concat(F.lit("~"), F.substring(w, 1, STEM)))
    words = labelled.select("toxic", whole.alias("whole")).select(
        "toxic", F.explode(F.concat("whole", F.array_distinct(stems))).alias("word"))
    toxic = F.count_if(F.col("toxic") == 1)
    counts = words.where("word <> ''").groupBy("word").agg(toxic.alias("t"), F.count_if(F.col("toxic") == 0).alias("c"))
    total = labelled.agg(toxic.alias("t"), F.count_if(F.col("toxic") == 0).alias("c")).first()
    odds = (F.log((F.col("t") + 0.5) / (total.t - F.col("t") + 0.5))
            - F.log((F.col("c") + 0.5) / (total.c - F.col("c") + 0.5)))
    top = (counts.where("t >= 3").withColumn("odds", odds)
           .withColumn("z", F.col("odds") / F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5)))
           .where(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "word").limit(LEXICON))
    return {r.word.encode("latin-1"): r.odds for r in top.collect()}


def features(text: str | None, lexicon: dict[bytes, float]) -> list[float]:
    """Dense features of one text; an empty or null text has zeros."""
    data = (text or "").encode()
    low = (text or "").lower().encode()
    words = low.translate(_TO_SPACE).split()
    n, size = max(len(words), 1), max(len(data), 1)
    odds = [lexicon.get(w) or lexicon.get(b"~" + w[:STEM]) for w in words] if lexicon else []
    hits = [i for i, o in enumerate(odds) if o]
    weights = [odds[i] for i in hits]
    near = 0
    if hits:
        person = [w.decode() in SECOND_PERSON for w in words]
        near = sum(any(person[max(0, i - 5) : i + 6]) for i in hits)
    hidden = _OBFUSCATED.findall(low)
    unmasked = sum(w.translate(_PLAIN) in lexicon for w in hidden)
    letters = size - len(data.translate(None, _ASCII_LETTERS))
    capitals = size - len(data.translate(None, _ASCII_LETTERS[:26]))
    return [len(hits) / n, len(hits), sum(weights) / n, max(weights, default=0), sum(weights), near / n, near,
            capitals / max(letters, 1), data.count(b"!") / n, data.count(b"?") / n,
            (size - len(data.translate(None, _MARKS.encode()))) / size, len(hidden) / n, unmasked, math.log1p(len(words))]


@dataclass
class ToxicityModel:
    lexicon: dict[bytes, float]
    trees: BoostedTrees
    steps: tuple[np.ndarray, np.ndarray]

    def score(self, texts: list[str | None]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        return np.interp(self.trees.score(np.array([features(t, self.lexicon) for t in texts])), *self.steps)


def train_toxicity(labelled: DataFrame) -> ToxicityModel | None:
    """Learn from ``labelled`` (``doc_id, text, toxic``); rows without a text or a 0/1 label are left out.

    The lexicon counts all rows.  Trees learn from three quarters of at most
    ``LEARN`` rows in hash order, calibration from the rest.  If only one
    class is labelled there is no model.
    """
    labelled = labelled.where("text IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "text", "toxic")
    labelled = store_for_session(labelled, "toxicity-labels")
    lexicon = learn_lexicon(labelled)
    order = F.xxhash64("doc_id", "text")
    chosen = labelled.select(order.alias("order"), "doc_id", "toxic").orderBy("order", "toxic").limit(LEARN)
    last = chosen.agg(F.max("order")).first()[0]
    if last is None:
        return None
    sample = labelled.where(order <= last)

    def each_batch(texts: list[str | None]) -> tuple[range, list]:
        return range(len(texts)), [[features(t, lexicon) for t in texts]]

    keyed = sample.select(F.struct(order.alias("order"), "toxic").alias("doc_id"), "text")
    rows = map_texts(keyed, each_batch, {"features": "array<double>"}).orderBy("doc_id").collect()
    x, y = np.array([r.features for r in rows]), np.array([r.doc_id.toxic for r in rows], float)
    part = np.arange(len(y)) % 4 == 3
    if len(np.unique(y[~part])) < 2 or not part.any():
        return None
    trees = BoostedTrees().fit(x[~part], y[~part])
    return ToxicityModel(lexicon, trees, fit_isotonic(trees.score(x[part]), y[part]))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (probability of being toxic) of every row; 0 for all if there is no model."""

    def each_batch(texts: list[str | None]) -> tuple[range, list]:
        return range(len(texts)), [model.score(texts) if model else np.zeros(len(texts))]

    return map_texts(docs, each_batch, {"score": "double"})


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learned from labels outside the held-out fifth."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = corpus_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = train_toxicity(labelled_documents(docs, labels))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
