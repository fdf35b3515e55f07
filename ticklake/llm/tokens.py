"""Subword ids of words, encoded with the tokenizers library when a word is first met.

The vocabularies served here drop white space and mark word ends, so the ids
of a text are the ids of its words one after another.  That lets a task keep
a table of words instead of encoding every occurrence anew.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
#: How the vocabulary's pre-tokenizer splits a word.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words of these characters have one normal form and need only lower case.
_PLAIN = regex.compile("[!-~À-ÿ]+")


def default_vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if printable, else the next one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """Maps a word (UTF-8 bytes) to its ids (little-endian unsigned 32-bit), encoding it when first met.

    The table is emptied when it holds ``limit`` words, which bounds a worker's memory.
    """

    def __init__(self, path: str, limit: int = 800_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self._pieces: dict[str, bytes] = {}
        self._letters = _byte_letters()
        self._special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if _PLAIN.fullmatch(text) and not any(s in text for s in self._special):
            ids = b"".join(map(self._piece, _PIECES.findall(text.lower())))
        else:
            ids = self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            letters = piece.encode().decode("latin-1").translate(self._letters)
            ids = self._pack([t.id for t in self.tokenizer.model.tokenize(letters)])
            if len(self._pieces) >= self.limit:
                self._pieces.clear()
            self._pieces[piece] = ids
        return ids

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text has none."""
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The table that a Python worker keeps from task to task."""
    return WordIds(path)
