"""Token ids of texts with a file of the ``tokenizers`` library, cached by piece of text.

A byte-level vocabulary never joins a blank to what stands before it, so a text
can be cut before each blank that follows a visible character, and equal pieces
have equal ids wherever they occur.
"""

from __future__ import annotations

import codecs
import os
import re
import struct
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

BYTE_VOCABULARY = "byte_bpe_50k.json"
ID_BYTES = 4
# Entries per worker in each of two generations; some 170 MB together.
CACHED_PIECES, CACHED_WORDS = 300_000, 100_000
LONGEST_CACHED = 60
# The vocabulary's published rule for splitting text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def _byte_letters() -> str:
    """The letter that stands for each byte in the vocabulary: printable ones for themselves, the rest from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


_BYTE_LETTERS = _byte_letters()


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)


class _Memo(dict):
    """Remembers results of a function; entries unused while as many new ones came in are dropped."""

    def __init__(self, function: Callable[[str], bytes], capacity: int):
        self._function, self._capacity, self._older = function, capacity, {}

    def __missing__(self, key: str) -> bytes:
        value = self._older.get(key)
        if value is None:
            value = self._function(key)
        if len(key) <= LONGEST_CACHED:
            if len(self) >= self._capacity:
                self._older = dict(self)
                self.clear()
            self[key] = value
        return value


class PieceEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers, without special tokens."""

    def __init__(self, path: str):
        self._model = Tokenizer.from_file(path).model
        self._words = _Memo(self._word_ids, CACHED_WORDS)
        self._after_blank = _Memo(self._ids_after_blank, CACHED_PIECES)

    def _word_ids(self, word: str) -> bytes:
        letters, _ = codecs.charmap_decode(word.encode(), "strict", _BYTE_LETTERS)
        ids = [token.id for token in self._model.tokenize(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _piece_ids(self, piece: str) -> bytes:
        return b"".join([self._words[word] for word in WORDS.findall(piece)])

    def _ids_after_blank(self, piece: str) -> bytes:
        # Letters alone are a single word, so they need no splitting and no second place in memory.
        return self._word_ids(" " + piece) if piece.isalpha() else self._piece_ids(" " + piece)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text has none."""
        if not text:
            return b""
        # Looking for the blank first is much faster than trying every white space.
        blanks_meet = text[0] == " " or re.search(r" (?<=\s\s)", text)
        first, *rest = re.split(r"(?<=\S) ", text) if blanks_meet else text.split(" ")
        return self._piece_ids(first) + b"".join(map(self._after_blank.__getitem__, rest))


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
