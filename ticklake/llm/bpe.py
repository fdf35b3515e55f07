"""Encode a corpus into subword ids by way of a table of its distinct words, and decode it again.

Documents are dealt into blocks.  Each block sends its distinct words to the
word table, which is split by word; there every distinct word of the corpus
is encoded once.  The ids go back to the blocks that asked for them and are
put in place by the positions of the words.  Decoding looks each id up in the
vocabulary's table of pieces.

Texts, words and ids travel compressed, and a block's size is bounded, so memory and shuffle
stay in proportion to the texts whatever words they hold.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh32_intdigest

from ticklake.llm.common import documents, map_texts
from ticklake.llm.tokens import WordIds, default_vocabulary

#: Bytes of text in a block, on average.
BLOCK_BYTES = 32_000_000


@lru_cache(maxsize=2)
def pieces(vocabulary: str) -> list[bytes]:
    """The piece of each id."""
    table = Tokenizer.from_file(vocabulary)
    return [(table.id_to_token(i) or "").encode() for i in range(table.get_vocab_size(with_added_tokens=True))]


def _squeeze(data: bytes) -> bytes:
    return zstandard.compress(data, 1)


def _expand(data: pa.BinaryScalar) -> bytes:
    return zstandard.decompress(data.as_py())


def _packed(docs: DataFrame, blocks: int) -> DataFrame:
    def each_batch(texts: list[str | None]) -> tuple[range, list]:
        return range(len(texts)), [[_squeeze((t or "").encode()) for t in texts]]

    block = F.pmod(F.xxhash64("doc_id", "packed"), F.lit(blocks)).cast("int")
    return map_texts(docs, each_batch, {"packed": "binary"}).withColumn("block", block)


def _words(packed: pa.ChunkedArray) -> Iterable[list[bytes]]:
    return (_expand(p).split() for p in packed)


def word_lists(packed: DataFrame, parts: int) -> DataFrame:
    """The distinct words of each block, by the part of the word table that they belong to."""

    def distinct(table: pa.Table) -> pa.Table:
        found: set[bytes] = set()
        for words in _words(table["packed"]):
            found.update(words)
        lists: list[list[bytes]] = [[] for _ in range(parts)]
        for word in found:
            lists[xxh32_intdigest(word) % parts].append(word)
        return pa.table({"block": pa.array([table["block"][0].as_py()] * parts, pa.int32()),
                         "part": pa.array(range(parts), pa.int32()),
                         "words": pa.array([_squeeze(b" ".join(sorted(words))) for words in lists], pa.binary())})

    # All columns go in, so that the shuffle is the same one that places the ids later, and runs once.
    return packed.groupBy("block").applyInArrow(distinct, "block int, part int, words binary")


def word_table(lists: DataFrame, vocabulary: str) -> DataFrame:
    """The lists with the ids of their words and the number of ids of each word; a word is encoded once."""

    def encode(table: pa.Table) -> pa.Table:
        known = WordIds(vocabulary, limit=2**62)
        ids = [list(map(known.__getitem__, _expand(words).split())) for words in table["words"]]
        return pa.table({"block": table["block"], "words": table["words"],
                         "ids": pa.array([_squeeze(b"".join(i)) for i in ids], pa.binary()),
                         "sizes": pa.array([_squeeze(np.array([len(i) // 4 for i in own], "<u4").tobytes()) for own in ids],
                                           pa.binary())})

    return lists.groupBy("part").applyInArrow(encode, "block int, words binary, ids binary, sizes binary")


def round_trip(docs: DataFrame, vocabulary: str, with_texts: bool = False) -> DataFrame:
    """Encode and decode every text.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids in decimal
    with single spaces) and ``decoded_sha256``, and with ``with_texts`` also
    ``ids`` (little-endian unsigned 32-bit) and ``decoded``.  A null text is
    taken as empty.  Rows that repeat stay.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    packed = _packed(docs, blocks)
    table = word_table(word_lists(packed, blocks), vocabulary)

    def place(texts: pa.Table, lists: pa.Table) -> pa.Table:
        ids_of: dict[bytes, bytes] = {}
        for words, ids, sizes in zip(lists["words"], lists["ids"], lists["sizes"]):
            ids, ends = _expand(ids), (4 * np.cumsum(np.frombuffer(_expand(sizes), "<u4"), dtype=np.int64)).tolist()
            ids_of.update((w, ids[a:b]) for w, a, b in zip(_expand(words).split(), [0, *ends], ends))
        names = pieces(vocabulary)
        numbers = [str(i).encode() for i in range(len(names))]
        rows = []
        for words in _words(texts["packed"]):
            ids = b"".join(map(ids_of.__getitem__, words))
            listed = np.frombuffer(ids, "<u4").tolist()
            decoded = b" ".join(map(names.__getitem__, listed))
            rows.append((len(listed), sha256(b" ".join(map(numbers.__getitem__, listed))).hexdigest(),
                         sha256(decoded).hexdigest(), *((ids, decoded.decode()) if with_texts else ())))
        kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string(),
                 **({"ids": pa.binary(), "decoded": pa.string()} if with_texts else {})}
        made = {name: pa.array([r[k] for r in rows], kind) for k, (name, kind) in enumerate(kinds.items())}
        return pa.table({"doc_id": texts["doc_id"], **made})

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
              + ", ids binary, decoded string" * with_texts)
    return packed.groupBy("block").cogroup(table.groupBy("block")).applyInArrow(place, schema)


def round_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return round_trip(documents(spark, data_dir), default_vocabulary())
