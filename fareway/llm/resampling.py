"""Drawing documents whose word statistics resemble those of target texts.

Words and pairs of neighbouring words are hashed to buckets. A bucket that is more frequent in the target
texts than in the documents has a positive gain, and a document's weight is the mean gain of its features.
Adding Gumbel noise to the weights and keeping the highest sums draws without replacement, with odds that
follow the weights. The lowest sum that is kept is found without sorting all rows: quantiles from a
sketch bracket it, exact counts outside the bracket confirm or widen it, and only the bracket is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.session import work_path

BUCKETS = 10_000
#: Errors of the quantile sketch; the bracket begins twice as wide on either side of the cutoff.
SKETCH_ERROR = 0.001

# ASCII letters in lower case and digits, and all bytes of other characters; the rest separates words
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _after_space() -> np.ndarray:
    """The change that a space makes to a CRC-32, by the CRC's lowest byte."""
    return np.array([crc32(b" ", low) for low in range(256)], dtype=np.uint32)


_AFTER_SPACE = _after_space()


def feature_buckets(text: str | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every word and of every two words in a row."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    if not words:
        return 0, np.zeros(0, dtype=np.int64)
    single = np.fromiter(map(crc32, words), dtype=np.uint32, count=len(words))
    spaced = _AFTER_SPACE[single & np.uint32(0xFF)] ^ (single >> np.uint32(8))
    double = np.fromiter(map(crc32, words[1:], spaced.tolist()), dtype=np.uint32, count=len(words) - 1)
    return len(words), (np.concatenate([single, double]) % np.uint32(buckets)).astype(np.int64)


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts in each bucket; every task sends one row per bucket that it has met."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for body in batch.column(0):
                held += np.bincount(feature_buckets(body.as_py(), buckets)[1], minlength=buckets)
        met = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(held[met])], ["bucket", "held"])

    totals = np.zeros(buckets, dtype=np.int64)
    for row in texts.select(text).mapInArrow(count, "bucket long, held long").groupBy("bucket").agg(F.sum("held").alias("held")).collect():
        totals[row["bucket"]] = row["held"]
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    n, total, wanted = len(documents), int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (total + n) / ((s + 1) * (wanted + n)))) for s, t in zip(documents.tolist(), target.tolist())], dtype=np.int64)


def gumbel_noise(row_id: Column, seed: int) -> Column:
    """Noise in thousandths that depends on the seed and the row's id alone; a null id counts as empty."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(row_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def score_documents(documents: DataFrame, target: DataFrame, *, seed: int = 7, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, n_words, n_features, weight and score (weight plus noise).

    ``target`` holds the texts to resemble, in a column of the same name. A text without words has weight
    0. Repeated rows are scored one by one, and other columns are ignored.
    """
    gains = documents.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(documents, text), bucket_counts(target, text)))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, len(batch)), dtype=np.int64)
            for i, body in enumerate(batch.column(1)):
                n_words, buckets = feature_buckets(body.as_py())
                rows[:, i] = n_words, len(buckets), gains.value[buckets].sum() // max(len(buckets), 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows)], names)

    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    names = [id_column, "n_words", "n_features", "weight"]
    weighed = rows.mapInArrow(weigh, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    return weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col(id_column), seed))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (score, id, ...) with ``rank``: 1 for the highest score, ties to the smaller id, null ids last.

    Every task sorts one range of the order and numbers it onward from the ranges before.
    """
    order = F.desc("score"), F.asc_nulls_last("id")
    # rows keep their place in the stored partitions, which the generated numbers count
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    placed = placed.withColumn("place", F.monotonically_increasing_id())
    part = F.shiftright("place", 33).cast("int")
    sizes = dict(placed.groupBy(part).count().collect())  # one row per partition
    before = [0, *np.cumsum([sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]).tolist()]
    return placed.withColumn("rank", F.get(F.lit(before), part) + F.col("place").bitwiseAND((1 << 33) - 1) + 1).drop("place")


def last_drawn(rows: DataFrame, number: int, total: int) -> tuple[int, object]:
    """Score and id of the lowest of the ``number`` highest of all ``total`` rows (score, id)."""
    share, width = 1 - number / total, 2 * SKETCH_ERROR
    while True:
        low, high = rows.approxQuantile("score", [max(share - width, 0.0), min(share + width, 1.0)], SKETCH_ERROR)
        inside = F.col("score").between(low, high)
        above, within = rows.agg(F.count_if(F.col("score") > high), F.count_if(inside)).first()
        if above < number <= above + within:
            return tuple(numbered(rows.where(inside)).where(F.col("rank") == number - above).select("score", "id").first())
        width *= 4


def draw_similar(documents: DataFrame, target: DataFrame, *, percent: int = 25, min_words: int = 20, seed: int = 7,
                 id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, n_words, n_features, weight, score and rank.

    Of the documents with at least ``min_words`` words, ``percent`` percent (rounded down) are drawn, those
    of the highest scores; ties go to the smaller id and null ids come last. ``rank`` is a drawn document's
    place in that order, from 1, and null for the others. Repeated rows are drawn one by one.
    """
    spark = documents.sparkSession
    path = work_path(spark, "resampling")
    score_documents(documents, target, seed=seed, id_column=id_column, text=text).withColumnRenamed(id_column, "id").write.parquet(path)
    scored = spark.read.parquet(path)
    long_enough = F.col("n_words") >= min_words
    eligible = scored.where(long_enough).select("score", "id")
    total = eligible.count()
    number = percent * total // 100
    drawn = F.lit(False)
    if number:
        score, last_id = last_drawn(eligible, number, total)
        tied = F.lit(True) if last_id is None else F.coalesce(F.col("id") <= last_id, F.lit(False))
        drawn = long_enough & ((F.col("score") > score) | ((F.col("score") == score) & tied))
    ranked = numbered(scored.where(drawn))
    # of equal rows at the end, only as many as asked for are drawn
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= number, F.col("rank")))
    every = ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))
    return every.select(F.col("id").alias(id_column), "n_words", "n_features", "weight", "score", "rank")
