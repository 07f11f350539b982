"""Tokenizer lookups inside Spark tasks: a fixed table of frequent pieces and a
bounded cache for the rest.

A *piece* is a run of bytes between ASCII white space.  Tokenizers that drop
white space encode each piece on its own, so the ids of a text are those of its
pieces in turn.  ``splits_at_spaces`` tests that on the tokenizer itself; with
any other tokenizer the whole text counts as a single piece.
"""

from __future__ import annotations

import json
import re
import sys
from pathlib import Path

import numpy as np
from pyspark import cloudpickle
from tokenizers import Tokenizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CACHED_PIECES = 700_000
CACHED_PIECE_BYTES = 64

#: ASCII punctuation that tokenizers split from a word beside it; an apostrophe may belong to the word.
PUNCTUATION = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
#: Latin letters end here; later scripts may differ between Unicode versions.
LATIN_END = "\u0250"


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file on the Spark driver, without truncation or padding."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    return json.dumps(spec | {"truncation": None, "padding": None})


def splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Whether texts encode to the ids of their white-space separated pieces."""
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    parts = ids("word") + ids("Next,") + ids("12")
    return all(ids(text) == parts for text in ("word Next, 12", "word  Next,\n12", " word\tNext, \r\n 12 ", "word\x0bNext,\x0c12"))


def byte_letters() -> dict[int, str]:
    """The character by which byte-level vocabularies write each byte: itself
    where it is printable, and otherwise the next one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class PieceTable(dict):
    """What each piece encodes to: its ids as little-endian unsigned 32-bit
    integers, or only their number.

    Travels as a broadcast, so a Python worker builds the tokenizer once and
    keeps its cache from task to task.  Pieces of the vocabulary are in the
    table that the broadcast brings.  Others are encoded once and cached; when
    the cache is full it starts anew, and takes over what is used again.
    """

    def __init__(self, spec: str, lengths_only: bool, frequent: dict | None = None, by_piece: bool = False, by_word: bool = False):
        super().__init__(frequent or {})
        self.spec, self.lengths_only, self.by_piece, self.by_word = spec, lengths_only, by_piece, by_word
        self.frequent, self.older, self.tokenizer = frequent, {}, None
        self.letters = byte_letters()
        self.special = re.compile(b"|".join(re.escape(t["content"].encode()) for t in json.loads(spec)["added_tokens"]) or b"(?!)")
        if frequent is None:
            self._prepare()

    def _prepare(self) -> None:
        """Test how the tokenizer splits texts, and encode the words of its vocabulary."""
        self.by_piece = splits_at_spaces(self._tokenizer())
        suffix = json.loads(self.spec)["model"].get("end_of_word_suffix") or ""
        words = sorted({w for t in self._tokenizer().get_vocab() if t.endswith(suffix) and (w := t.removesuffix(suffix)).isascii() and w.isalpha()})
        tried = [*words[::97], "Stra\u00dfe", "\u00c9t\u00e9", "(word),", '"Ni\u00f1o!!"', "a.b", "word###"]
        self.by_word = self.by_piece and all(self._by_word(w.encode()) in (None, self._encoded(w)) for w in tried)
        self.frequent = {w.encode(): self._encoded(w) for w in words} if self.by_piece else {}
        self.clear()
        self.update(self.frequent)

    def __reduce__(self):
        return PieceTable, (self.spec, self.lengths_only, self.frequent, self.by_piece, self.by_word)

    def _tokenizer(self) -> Tokenizer:
        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_str(self.spec)
        return self.tokenizer

    def _value(self, ids: list[int]) -> int | bytes:
        return len(ids) if self.lengths_only else np.array(ids, dtype="<u4").tobytes()

    def _encoded(self, text: str) -> int | bytes:
        return self._value(self._tokenizer().encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> int | bytes:
        return self._value([t.id for t in self._tokenizer().model.tokenize(word)])

    def _by_word(self, piece: bytes) -> int | bytes | None:
        """The value of a Latin word with punctuation around it, put together
        from its parts; null for any other piece."""
        if piece.isalpha():
            return self._word(piece.decode()) if piece.islower() else self[piece.lower()]
        core = piece.strip(PUNCTUATION)
        word = core.decode("utf-8", errors="replace").lower()
        if not word.isalpha() or max(word) >= LATIN_END or self.special.search(piece):
            return None
        lower = word.encode()
        if lower == piece:
            return self._word(lower.decode("latin-1").translate(self.letters))
        at, end = piece.index(core), len(piece)
        value = self[lower]
        if at:
            value = self[piece[:at]] + value
        return value + self[piece[at + len(core) :]] if at + len(core) < end else value

    def __missing__(self, piece: bytes) -> int | bytes:
        value = self.older.get(piece)
        if value is None and self.by_word:
            value = self._by_word(piece)
        if value is None:
            value = self._encoded(piece.decode("utf-8", errors="replace"))
        if len(piece) <= CACHED_PIECE_BYTES:
            if len(self) >= CACHED_PIECES:
                self.older = dict(self)
                self.clear()
                self.update(self.frequent)
            self[piece] = value
        return value

    def pieces(self, text: bytes) -> list[bytes]:
        return text.split() if self.by_piece else [text]

    def count(self, text: bytes) -> int:
        return sum(map(self.__getitem__, self.pieces(text)))

    def ids(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces(text)))
