"""Encoding texts to byte-level BPE token ids, and decoding ids to text.

A word boundary lies before every single space that a non-space follows, so texts are cut there and
each word in them is encoded once and remembered by the worker. Each word that the
split pattern finds is merged with a contiguous rank array; words of over 200 bytes, where
scanning that array again and again would be slow, are merged with a heap.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fareway.llm.merging import merge_with_heap, merge_with_rank_array

#: How byte-level vocabularies of this family split a text into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_WORD = 200
_LOOSE_SPACE = re.compile(r" (?!\S)")


class ByteVocabulary:
    """Tokens of a tokenizers JSON file with a byte-level BPE model, as byte strings."""

    def __init__(self, content: bytes) -> None:
        stored = json.loads(content)
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        byte_of = byte_alphabet()
        tokens = {t: i for t, i in stored["model"]["vocab"].items() if t not in self.special}
        self.ids = {bytes(map(byte_of.__getitem__, token)): i for token, i in tokens.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        self.ranks = {bytes(map(byte_of.__getitem__, a + b)): rank for rank, (a, b) in enumerate(merges)}
        self.token_bytes = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, for U+0100 onward.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Remembered(dict):
    """Packed ids of text pieces by piece, computed when missing.

    When ``limit`` pieces are held they become the older generation, from which those still in use
    return; the generation before it is forgotten.
    """

    def __init__(self, encode: Callable[[str], bytes], before: str, limit: int) -> None:
        self.encode, self.before, self.limit = encode, before, limit
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            packed = self.encode(self.before + piece)
        if len(piece) <= 64:
            if len(self) >= self.limit:
                self.older = self.copy()
                self.clear()
            self[piece] = packed
        return packed


class RememberedWords(Remembered):
    """Like ``Remembered``, but a piece of several words is put together from the ids of each.

    So a word is merged and held once, whatever punctuation follows it.
    """

    def __init__(self, words: Callable[[str], list[str]], encode_word: Callable[[str], bytes], limit: int) -> None:
        super().__init__(encode_word, " ", limit)
        self.words, self.inner = words, lru_cache(10_000)(encode_word)

    def __missing__(self, piece: str) -> bytes:
        if piece not in self.older:
            first, *rest = self.words(" " + piece)
            if rest:
                return self[first[1:]] + b"".join(map(self.inner, rest))
        return super().__missing__(piece)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``encode_piece`` gives the packed ids of a piece that holds no special token. Special tokens
    inside a text get their own id, as the tokenizers library does by default.
    """

    def __init__(self, encode_piece: Callable[[str], bytes], special: dict[str, int], remembered: int = 270_000) -> None:
        self.encode_piece = encode_piece
        self.special = {t: int(i).to_bytes(4, "little") for t, i in special.items()}
        longest_first = sorted(map(re.escape, special), key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(longest_first)})") if special else None
        self.spaced = Remembered(encode_piece, " ", remembered)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.cut and any(token in text for token in self.special):
            return b"".join(self.special.get(part) or self._plain(part) for part in self.cut.split(text) if part)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if _LOOSE_SPACE.search(text):  # spaces in a row, or before a line end, belong together
            return b"".join(self.encode_piece(piece) for piece in _joined_spaces(text))
        first, *rest = text.split(" ")
        return (self.encode_piece(first) if first else b"") + b"".join(map(self.spaced.__getitem__, rest))


def _joined_spaces(text: str) -> list[str]:
    """Cut a text before those single spaces that stand between two visible characters."""
    return re.split(r"(?<=\S)(?= \S)", text)


def rank_array_encoder(vocabulary: ByteVocabulary) -> TextEncoder:
    """Encoder that splits pieces into words and merges each with the rank array."""
    find, ids, ranks = regex.compile(SPLIT_PATTERN).findall, vocabulary.ids, vocabulary.ranks

    def encode_word(word: str) -> bytes:
        data = word.encode()
        if len(data) <= LONG_WORD:
            parts = merge_with_rank_array(data, ranks)
        else:
            merge_with_heap(parts := [data[i : i + 1] for i in range(len(data))], ranks)
        return array("I", [ids[part] for part in parts if part is not None]).tobytes()

    encoder = TextEncoder(lambda piece: b"".join(map(encode_word, find(piece))), vocabulary.special)
    encoder.spaced = RememberedWords(find, encode_word, 200_000)
    return encoder


_loaded: dict[tuple, object] = {}


def loaded_once(make: Callable, content: bytes) -> object:
    """What ``make`` builds from a file's content, kept while the worker lives."""
    key = (make.__qualname__, hash(content))
    if key not in _loaded:
        _loaded[key] = make(content)
    return _loaded[key]


def _encoder(content: bytes) -> TextEncoder:
    return rank_array_encoder(ByteVocabulary(content))


def broadcast_file(spark: SparkSession, path: str):
    """A vocabulary file, read on the driver and sent to every executor once."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(documents: DataFrame, vocabulary_path: str, *, text: str = "text") -> DataFrame:
    """``documents`` with ``ids`` (array of int), the token ids of each whole text.

    Null and empty texts get an empty array. A column named ``ids`` is replaced; every row is kept.
    """
    content = broadcast_file(documents.sparkSession, vocabulary_path)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = loaded_once(_encoder, content.value)
        for texts in batches:
            for start in range(0, len(texts), 500):  # ids take more room than text, so they leave in small parts
                yield pd.Series([np.frombuffer(encoder.encode(t), dtype="<i4") for t in texts.iloc[start : start + 500]], dtype=object)

    return documents.withColumn("ids", encode(F.col(text)))


def decode_ids(documents: DataFrame, vocabulary_path: str, *, ids: str = "ids") -> DataFrame:
    """``documents`` with ``decoded`` (string), the text that each array of ids stands for.

    Special tokens are written out. Bytes that aren't valid UTF-8 become U+FFFD; null ids give an
    empty text.
    """
    content = broadcast_file(documents.sparkSession, vocabulary_path)

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        token_bytes = loaded_once(ByteVocabulary, content.value).token_bytes
        return pd.Series(["" if row is None else b"".join(map(token_bytes.__getitem__, row.tolist())).decode("utf-8", "replace") for row in rows], dtype=object)

    return documents.withColumn("decoded", decode(F.col(ids)))


@F.pandas_udf(StringType())
def ids_sha256(rows: pd.Series) -> pd.Series:
    """Lowercase hex SHA-256 of ids written as little-endian unsigned 32-bit integers."""
    return pd.Series([hashlib.sha256(np.asarray(row, dtype="<i4").tobytes()).hexdigest() for row in rows], dtype=object)
