"""Token counts of texts under a piece vocabulary, without producing token ids.

The count is the number of initial symbols minus the number of merges. Pieces never span the start
of a word, so each distinct word is merged once and its count remembered by the worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.merging import merge_with_heap

SPACE_MARK = "▁"
_WORD = re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+")


class PieceCounter(dict):
    """Counts the pieces of texts; as a dict, remembers the count of the words seen last.

    ``model`` is the content of a sentencepiece BPE model file. Words of over 64 characters are
    merged anew each time, and the memory is emptied when it holds ``remembered`` words.
    """

    def __init__(self, model: bytes, remembered: int = 1_000_000) -> None:
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        special = [vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) for i in ids]
        score = {vocabulary.id_to_piece(i): vocabulary.get_score(i) for i in ids if not special[i]}
        order = {s: rank for rank, s in enumerate(sorted(set(score.values()), reverse=True))}
        self.ranks = {piece: order[s] for piece, s in score.items()}
        self.known = {piece for piece in score if len(piece) == 1}
        self.bytes_for_unknown = any(vocabulary.is_byte(i) for i in ids)
        self.by_word = not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in score)
        self.remembered = remembered

    def __missing__(self, word: str) -> int:
        count = self._count(SPACE_MARK + word)
        if len(word) <= 64:
            if len(self) >= self.remembered:
                self.clear()
            self[word] = count
        return count

    def _count(self, symbols: str) -> int:
        initial = len(symbols)
        if self.bytes_for_unknown and not self.known.issuperset(symbols):
            initial += sum(len(c.encode()) - 1 for c in symbols if c not in self.known)
        return initial - merge_with_heap(list(symbols), self.ranks)

    def count(self, text: str | None) -> int:
        """Pieces of a whole text; an empty or missing text has none."""
        if not text:
            return 0
        marked = SPACE_MARK + text.replace(" ", SPACE_MARK)
        if not self.by_word:
            return self._count(marked)
        if SPACE_MARK * 2 not in marked:
            return sum(map(self.__getitem__, marked[1:].split(SPACE_MARK)))
        return sum(self[w[1:]] if w[1:2] != SPACE_MARK else self._count(w) for w in _WORD.findall(marked))


_counters: dict[int, PieceCounter] = {}


def piece_counter(spark: SparkSession, model_path: str) -> Callable[[Column], Column]:
    """A column function that counts the pieces of a text column.

    The model file is read here once and travels to the tasks, so executors need not hold it.
    """
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count_pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        key = hash(model.value)
        if key not in _counters:  # a reused worker keeps its words
            _counters.clear()
            _counters[key] = PieceCounter(model.value)
        counter = _counters[key]
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count_pieces


def count_tokens(documents: DataFrame, model_path: str, *, text: str = "text") -> DataFrame:
    """``documents`` with ``n_tokens`` (long), the pieces of each whole text.

    Null and empty texts count 0 tokens. A column named ``n_tokens`` is replaced; rows are neither
    merged nor dropped, so repeated rows, null ids and empty tables pass through.
    """
    count = piece_counter(documents.sparkSession, model_path)
    return documents.withColumn("n_tokens", count(F.col(text)))
