"""Document quality scores learned from preference pairs.

A Bradley-Terry model gives each document a score, linear in its text features, such that a
document labelled good beats one labelled bad with probability sigmoid(difference of scores). The
weights minimise the logistic loss on the feature differences of all such pairs. The threshold is the
quantile of the labelled documents' scores at which the share of bad labels lies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.word_hashes import mix, word_hashes
from fareway.session import work_path

FEATURES = ("upper-case letters", "symbols", "digits", "word repeats the last one", "repeated three-word runs", "repeated words", "word length", "log words")
#: Names of the features as columns.
COLUMNS = tuple(f"x{i}" for i in range(len(FEATURES)))
#: Documents whose scores agree to this part of 1 are taken together while fitting.
SCORE_STEPS = 32
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_SYMBOL = np.isin(np.arange(256), list(b"!#$%&*<>|{}^~="))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))


def text_features(texts: pd.Series) -> np.ndarray:
    """FEATURES of whole texts, one row each; shares are square roots, so small ones still tell."""
    rows = np.zeros((len(texts), len(FEATURES)))
    for row, text, words in zip(rows, texts, word_hashes(texts)):
        if not (n := len(words)):
            continue
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        count = np.bincount(data, minlength=256)
        runs = np.unique(mix(words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7))) if n > 2 else words
        row[:3] = count[_UPPER].sum() / len(data), min(count[_SYMBOL].sum() / n, 1), count[_DIGIT].sum() / len(data)
        row[3] = np.count_nonzero(words[1:] == words[:-1]) / n
        row[4] = 1 - len(runs) / max(n - 2, 1) if n > 2 else 0
        row[5] = max(0.0, 1 - len(np.unique(words)) / n - 0.5)
        row[:6] = np.sqrt(row[:6])
        row[6:] = min(len(data) / n, 30) / 10, np.log1p(n) / 10
    return rows


@dataclass(frozen=True)
class PairwiseModel:
    """Weights of the features, and the score at the threshold."""

    weights: np.ndarray
    threshold: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; 0.5 is the threshold."""
        return 1 / (1 + np.exp(-np.clip(features @ self.weights - self.threshold, -30, 30)))


def _sum_by_score(rows: DataFrame, score: Column) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Count, feature sums and sums of feature products of the good and the bad rows, by steps of their score."""
    x, (one, other) = [F.col(name) for name in COLUMNS], np.triu_indices(len(COLUMNS))
    sums = [F.count("*").cast("double"), *map(F.sum, x), *(F.sum(x[i] * x[j]) for i, j in zip(one, other))]
    found = rows.groupBy("good", F.floor(score * SCORE_STEPS)).agg(F.array(*sums).alias("sums")).collect()
    kinds = []
    for good in (True, False):
        table = np.array([r["sums"] for r in found if r["good"] == good]).reshape(-1, len(sums))
        products = np.zeros((len(table), len(x), len(x)))
        products[:, one, other] = products[:, other, one] = table[:, len(x) + 1 :]
        kinds.append([table[:, 0], table[:, 1 : len(x) + 1], products])
    return kinds[0], kinds[1]


def _linear(weights: np.ndarray) -> Column:
    return sum((F.col(name) * float(w) for name, w in zip(COLUMNS, weights)), F.lit(0.0))


def fit_pairs(rows: DataFrame, *, ridge: float = 1e-3) -> PairwiseModel:
    """Fit the model to all (good, bad) pairs of ``rows`` (good, and COLUMNS) by Newton's method.

    The chance that one document beats another depends on their scores alone. So each step sums up the
    documents of nearly equal scores in Spark, and the pairs of those sums stand for all pairs of documents.
    With labels of one kind only there is nothing to prefer, and every document scores 0.5.
    """
    weights = np.zeros(len(COLUMNS))
    for _ in range(25):
        (n, x, xx), (m, y, yy) = _sum_by_score(rows, _linear(weights))
        if not len(n) or not len(m):
            return PairwiseModel(np.zeros(len(COLUMNS)), 0.0)
        pairs = n.sum() * m.sum()
        loses = 1 / (1 + np.exp(np.clip((x @ weights / n)[:, None] - y @ weights / m, -30, 30)))
        spread = loses * (1 - loses)
        gradient = ((loses @ m) @ x - (n @ loses) @ y) / pairs - ridge * weights
        across = x.T @ spread @ y
        curvature = (np.tensordot(spread @ m, xx, 1) + np.tensordot(n @ spread, yy, 1) - across - across.T) / pairs
        change = np.linalg.solve(curvature + ridge * np.eye(len(weights)), gradient)
        weights = weights + change
        if np.abs(change).max() < 1e-5:
            break
    weights = weights.round(6)  # the order in which Spark adds the sums up doesn't show
    counts = rows.groupBy(F.round(_linear(weights), 3).alias("score")).count().orderBy("score").collect()
    scores, up_to = np.array([r["score"] for r in counts]), np.cumsum([r["count"] for r in counts])
    # the middle of the gap around that quantile, so that documents on either side keep a distance
    around = np.clip(m.sum() / up_to[-1] + np.array([-0.01, 0.01]), 0, 1) * (up_to[-1] - 1)
    return PairwiseModel(weights, float(scores[np.searchsorted(up_to, around, side="right")].mean()))


def fit_quality_model(documents: DataFrame, labels: DataFrame, *, usable: Column | None = None) -> PairwiseModel:
    """Learn from all ``labels`` (doc_id, quality 0 or 1) and the texts of those documents.

    ``usable`` limits the labels, for held-out tests. The features are stored in the checkpoint folder.
    """
    spark = documents.sparkSession
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & (F.lit(True) if usable is None else usable))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_features(texts)))

    # features meet the labels, not texts, which would be much to shuffle
    described = documents.select("doc_id", features("text").alias("features")).join(known.select("doc_id", "quality"), "doc_id")
    path = work_path(spark, "labelled-features")
    described.select((F.col("quality") == 1).alias("good"), *(F.col("features")[i].alias(name) for i, name in enumerate(COLUMNS))).write.parquet(path)
    return fit_pairs(spark.read.parquet(path))


def quality_score(text: Column, model: PairwiseModel) -> Column:
    """The score (0 to 1) of each whole text; a null text counts as empty and is scored too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_features(texts)))

    return score(text)


def score_documents(documents: DataFrame, model: PairwiseModel, *, text: str = "text") -> DataFrame:
    """``documents`` with ``score`` and ``predicted`` (1 from a score of 0.5 up); columns of these names are replaced."""
    scored = documents.withColumn("score", quality_score(F.col(text), model))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
