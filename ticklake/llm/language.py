"""Language identification with a small convolutional network over bytes, written in numpy.

Text is read as UTF-8 bytes in windows of ``WINDOW``.  Filters of widths 2, 3
and 4 slide over a window, the strongest response of each filter is kept, and
a softmax layer turns those into language probabilities.  A document's
probabilities are the mean over its windows, weighted by their length, so
the whole text counts however long it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm.common import corpus_table, map_texts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Bound of the training sample: excerpts of so many characters, at most so many per language.
EXCERPT, PER_LANGUAGE = 400, 1500
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
#: Positions looked at together; their responses fit into the processor's cache.
_CHUNK = 16


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that models never learn from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _windows(data: bytes) -> np.ndarray:
    """The bytes in rows of one window each, with the first bytes of the next window at the end of each row."""
    n = max(1, -(-len(data) // WINDOW))
    padded = np.zeros(n * WINDOW + max(WIDTHS) - 1, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW + max(WIDTHS) - 1)[::WINDOW]


@dataclass
class ByteNetwork:
    """Filter weights by byte and place, and the layer from pooled responses to languages."""

    languages: list[str]
    filters: np.ndarray  # width index, place in the filter, byte, filter
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        filters = rng.normal(0, 0.3, (len(WIDTHS), max(WIDTHS), 256, FILTERS)).astype(np.float32)
        for i, width in enumerate(WIDTHS):
            filters[i, width:] = 0
        pooled = len(WIDTHS) * FILTERS
        return cls(languages, filters, np.zeros(pooled, np.float32),
                   rng.normal(0, 0.1, (pooled, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))

    def _pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to every pair of bytes: of all filters at places 0 and 1, of the wider ones at places 2 and 3."""
        first, second = [(f[:, k, :, None] + f[:, k + 1, None]).reshape(len(f), 65536, FILTERS)
                         for f, k in ((self.filters, 0), (self.filters[1:], 2))]
        return tuple(np.ascontiguousarray(t.transpose(1, 0, 2).reshape(65536, -1)) for t in (first, second))

    def probabilities(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        first, second = tables or self._pair_tables()
        pooled = np.empty((len(windows), first.shape[1]), np.float32)
        for at in range(0, len(windows), _CHUNK):
            part = windows[at : at + _CHUNK].astype(np.uint16)
            pairs = part[:, :-1] * np.uint16(256) + part[:, 1:]
            response = first.take(pairs[:, :WINDOW], axis=0)
            response[:, :, FILTERS:] += second.take(pairs[:, 2 : WINDOW + 2], axis=0)
            pooled[at : at + _CHUNK] = response.max(axis=1)
        return self._softmax(np.maximum(pooled + self.bias, 0))

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        scores = hidden @ self.output + self.output_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def step(self, windows: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One step of gradient descent with AdaGrad's rates; pooling passes the gradient to the strongest place."""
        n, rows = len(windows), np.arange(len(windows))[:, None]
        response = np.zeros((n, WINDOW, len(WIDTHS), FILTERS), np.float32)
        for i, width in enumerate(WIDTHS):
            for k in range(width):
                response[:, :, i] += self.filters[i, k][windows[:, k : k + WINDOW]]
        response = response.reshape(n, WINDOW, -1)
        strongest = response.argmax(axis=1)
        hidden = np.maximum(response[rows, strongest, np.arange(response.shape[2])] + self.bias, 0)
        error = self._softmax(hidden)
        error[np.arange(n), target] -= 1
        error /= n
        back = (error @ self.output.T) * (hidden > 0)
        slopes = np.zeros_like(self.filters)
        for i, width in enumerate(WIDTHS):
            own = slice(i * FILTERS, (i + 1) * FILTERS)
            for k in range(width):
                np.add.at(slopes[i, k], (windows[rows, strongest[:, own] + k], np.arange(FILTERS)), back[:, own])
        pairs = ((self.filters, slopes), (self.bias, back.sum(axis=0)), (self.output, hidden.T @ error),
                 (self.output_bias, error.sum(axis=0)))
        if not hasattr(self, "_squares"):
            self._squares = [np.full_like(weights, 1e-8) for weights, _ in pairs]
        for (weights, slope), squares in zip(pairs, self._squares):
            squares += slope**2
            weights -= rate * slope / np.sqrt(squares)


def train_language_model(labelled: DataFrame, epochs: int = 8, seed: int = 7) -> ByteNetwork | None:
    """Fit the network on a bounded, hash-ordered sample of ``labelled`` (``doc_id, text, lang``).

    At most ``PER_LANGUAGE`` excerpts of ``EXCERPT`` characters are taken for
    each language, from places that differ between documents.  Rows without a
    language or a letter are left out; without any such row there is no model.
    """
    order = F.xxhash64("doc_id", "text")
    at = 1 + F.pmod(order, F.greatest(F.char_length("text") - EXCERPT, F.lit(1))).cast("int")
    sample = (labelled.where("lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
              .select("lang", order.alias("order"), F.substring("text", at, F.lit(EXCERPT)).alias("excerpt"))
              .withColumn("part", F.pmod("order", F.lit(64))))
    # First within parts of a language, so that a common one is not ranked by a single task.
    for group in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("order"))
        sample = sample.withColumn("rank", rank).where(F.col("rank") <= PER_LANGUAGE)
    sample = sample.orderBy("order", "lang").collect()
    if not sample:
        return None
    rng = np.random.default_rng(seed)
    languages = sorted({r.lang for r in sample})
    model = ByteNetwork.new(languages, rng)
    texts = [r.excerpt.encode().lower()[:WINDOW] for r in sample]
    target = np.array([languages.index(r.lang) for r in sample])
    weight = 1 / np.bincount(target)[target]
    for epoch in range(epochs):
        # Excerpts of all lengths, so that short texts are known too, and each language equally often.
        for chosen in np.array_split(rng.choice(len(texts), len(texts), p=weight / weight.sum()), -(-len(texts) // 64)):
            ends = rng.integers(16, WINDOW, len(chosen))
            ends[rng.random(len(chosen)) < 0.5] = WINDOW
            windows = np.concatenate([_windows(texts[i][:end]) for i, end in zip(chosen, ends)])
            model.step(windows, target[chosen], 0.05 * (1 - epoch / epochs))
    return model


def identify_languages(docs: DataFrame, model: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) of every row.

    For ``whole_rows`` of a table the result has ``row`` instead of ``doc_id``.
    A text that is null or has no letter is ``und`` with score 0, as is every
    text if there is no model.
    """

    def each_batch(texts: list[str | None]) -> tuple[range, list]:
        known = [i for i, text in enumerate(texts) if model and text and _LETTER.search(text)]
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        tables = model._pair_tables() if known else None
        for i in known:
            data = texts[i].encode().lower()
            parts = model.probabilities(_windows(data), tables)
            lengths = np.full(len(parts), WINDOW)
            lengths[-1] = len(data) - WINDOW * (len(parts) - 1)
            mean = lengths @ parts / len(data)
            names[i], scores[i] = model.languages[int(mean.argmax())], float(min(mean.max(), 1))
        return range(len(texts)), [names, scores]

    return map_texts(docs, each_batch, {"lang_pred": "string", "score": "double"})


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that learned from four fifths of the labelled ones."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
