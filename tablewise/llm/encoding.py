"""Token ids of whole texts, word by word through a bounded cache.

Natural text repeats its words, while a tokenizer spends most of its time on
normalising and splitting.  For tokenizers that never join letters across a
single space, the ids of a text are those of its words in order.  Texts where
that could differ (runs of white space, leading or trailing white space) are
encoded whole.
"""

from __future__ import annotations

import hashlib
import struct

from pyspark.sql import SparkSession

#: Words whose ids one Python worker remembers; later new words are encoded each time.
CACHED_WORDS = 1_200_000

_encoders: dict[str, TextEncoder] = {}


def _byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


def _latin(text: str) -> bool:
    """Only characters up to U+00FF, whose normal form and lower case don't depend on their surroundings."""
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


class _WholeText(Exception):
    """The text has white space that must be encoded together with its surroundings."""


class _Words(dict):
    """Word -> little-endian 32-bit ids of ``before + word``."""

    characters = _byte_characters()

    def __init__(self, tokenizer, before: str, at_line_start: _Words | None = None):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._before = before
        self._at_line_start = self if at_line_start is None else at_line_start
        self.lowers = self.ids("A") == self.ids("a")
        self._mark = "" if self.ids(" a") == self.ids("a") else before.translate(self.characters)
        self._newline = self.ids("\n")
        self.drops_space = not self._newline and not self.ids(" ")

    def ids(self, text: str) -> bytes:
        found = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)

    def letters(self, word: str) -> bytes:
        """Ids of a word of Latin letters, which normalising and splitting leave as it is."""
        word = word.lower() if self.lowers else word
        written = word if word.isascii() else word.encode().decode("latin-1").translate(self.characters)
        found = [x.id for x in self._tokenize(self._mark + written)]
        return struct.pack(f"<{len(found)}I", *found)

    def __missing__(self, word: str) -> bytes:
        found = self.new(word)
        if len(self) < CACHED_WORDS:
            self[word] = found
        return found

    def new(self, word: str) -> bytes:
        if word[-1:] in (",", ".") and word[-2:-1].isalpha() and word[-2] <= "\xff":
            return self[word[:-1]] + self._at_line_start[word[-1]]
        if not word or word[0].isspace() or word[-1].isspace():
            raise _WholeText
        head, newline, tail = word.partition("\n")
        if newline and not head[-1].isspace() and not tail[0].isspace():
            return self[head] + self._at_line_start._newline + self._at_line_start[tail]
        if word.isalpha() and _latin(word):
            return self.letters(word)
        return self.ids(self._before + word)


class TextEncoder:
    """Encodes texts with one tokenizer.

    A special token's own string in a text becomes that token, as in a plain call of
    the tokenizer, or ordinary text without ``special_tokens``.
    """

    def __init__(self, definition: str, special_tokens: bool = True):
        from tokenizers import Tokenizer

        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        self._special = [t.content for t in tokenizer.get_added_tokens_decoder().values() if t.special and special_tokens]
        self._first = _Words(tokenizer, "")
        self._others = _Words(tokenizer, " ", self._first)

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers; null and empty texts have none."""
        if not text:
            return b""
        if any(token in text for token in self._special):
            self._tokenizer.encode_special_tokens = False
            found = self._first.ids(text)
            self._tokenizer.encode_special_tokens = True
            return found
        if self._first.lowers and _latin(text):
            text = text.lower()
        if self._first.drops_space:
            text = text.replace("\n", " ")
        first, *others = text.split(" ")
        try:
            return self._first[first] + b"".join(map(self._others.__getitem__, others))
        except _WholeText:
            return self._first.ids(text)


def encoder_factory(spark: SparkSession, tokenizer_file: str):
    """A function for use in tasks that returns the worker's encoder.

    The driver reads the tokenizer's definition (a file of a few MB) and sends
    it along, so executors need no copy of the file.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    key = hashlib.sha256(definition.encode()).hexdigest()
    sent = spark.sparkContext.broadcast(definition)

    def encoder() -> TextEncoder:
        if key not in _encoders:
            _encoders[key] = TextEncoder(sent.value)
        return _encoders[key]

    return encoder
