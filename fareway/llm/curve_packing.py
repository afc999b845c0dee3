"""Packing documents into fixed-length token sequences along a space-filling curve.

Similar documents should share a sequence, and no token may be lost. Each document's hashed word
vector is projected to a few coordinates; the place of that point on a Hilbert curve is its sort key.
The documents are range-partitioned by key, and each partition lays its documents end to end and
cuts the stream every ``length`` tokens. Only the last sequence of a partition is not full.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.byte_pairs import SPLIT_PATTERN, ByteVocabulary, TextEncoder, broadcast_file, loaded_once
from fareway.llm.word_hashes import word_hashes

DIMENSIONS, BITS = 4, 8
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places along a Hilbert curve of integer points (one row each, coordinates below 2^bits).

    Turns each point's coordinates into the transposed index with Skilling's bit exchanges, then
    interleaves their bits.
    """
    x = points.T.astype(np.int64)
    n = len(x)
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for i in range(n):
            flip = (x[i] & high) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> level & 1)
    return key


def text_points(texts: pd.Series) -> np.ndarray:
    """Coordinates of texts: sums of pseudo-random signs of their words, squashed to BITS bits."""
    sums = np.zeros((len(texts), DIMENSIONS))
    for row, words in enumerate(word_hashes(texts)):
        for d in range(DIMENSIONS if len(words) else 0):
            positive = np.count_nonzero(words & np.uint64(1 << (40 + d)))
            sums[row, d] = (2 * positive - len(words)) / len(words)
    return np.clip((1 + np.tanh(4 * sums)) * (1 << (BITS - 1)), 0, (1 << BITS) - 1).astype(np.int64)


def _fast_encoder(content: bytes) -> TextEncoder:
    """Encoder over the compiled BPE of tiktoken, given the same vocabulary as ranks."""
    vocabulary = ByteVocabulary(content)
    encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ids, special_tokens={})
    return TextEncoder(lambda piece: array("I", encoding.encode_ordinary(piece)).tobytes(), vocabulary.special, remembered=100_000)


def pack_documents(documents: DataFrame, vocabulary_path: str, *, length: int = 2048, end_id: int = 1,
                   id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents and the place of each in a sequence of at most ``length`` tokens.

    A document's tokens are the ids of its whole text, then ``end_id``; a null or empty text is
    ``end_id`` alone. ``vocabulary_path`` is a tokenizers JSON file whose ids follow the order of its
    merges. Returns one row per piece: the document's id, ``start`` (tokens of the document before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within it. Columns other than the id and the text are ignored;
    repeated rows and null ids are packed like any other row.
    """
    content = broadcast_file(documents.sparkSession, vocabulary_path)

    @F.pandas_udf("long")
    def curve_key(texts: pd.Series) -> pd.Series:
        return pd.Series(hilbert_keys(text_points(texts)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded_once(_fast_encoder, content.value)
        end = end_id.to_bytes(4, "little")
        sequence, filled = TaskContext.get().partitionId() << 33, 0
        for part in (batch.slice(first, 500) for batch in batches for first in range(0, batch.num_rows, 500)):  # few texts at once are held twice
            pieces = []
            for row, body in enumerate(part.column(1)):
                ids = encoder.encode(body.as_py()) + end
                total, start = len(ids) // 4, 0
                while start < total:
                    taken = min(total - start, length - filled)
                    pieces.append((row, start, taken, ids[4 * start : 4 * (start + taken)], total, sequence, filled))
                    start, filled = start + taken, filled + taken
                    if filled == length:
                        sequence, filled = sequence + 1, 0
            places, *columns = map(pa.array, zip(*pieces))
            yield pa.RecordBatch.from_arrays([part.column(0).take(places), *columns], names)

    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    names = [id_column, *(column.split()[0] for column in PIECES.split(", "))]
    # the id splits the many copies of one text, which share a key, over partitions
    ordered = rows.withColumn("key", curve_key("text")).repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    return ordered.select("id", "text").mapInArrow(pack, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, {PIECES}")
