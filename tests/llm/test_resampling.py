"""Documents drawn to resemble target texts, against a plain Python version."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareway.llm import queries, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in (*words, *map(" ".join, zip(words, words[1:])))]


def drawn(documents, target, percent=25, min_words=20):
    """(id, features, weight, score, rank) of each (id, text)."""
    described = [(doc_id, *features(text)) for doc_id, text in documents]
    held, wanted = Counter(b for *_, f in described for b in f), Counter(b for text in target for b in features(text)[1])
    total, goal = held.total() + 10_000, wanted.total() + 10_000
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * total / ((held[b] + 1) * goal))) for b in range(10_000)]
    rows = []
    for doc_id, n_words, found in described:
        weight = sum(gains[b] for b in found) // max(len(found), 1)
        number = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((number + 0.5) / 4294967296))), None, n_words])
    order = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(order[: percent * len(order) // 100], 1):
        row[4] = rank
    return sorted((tuple(row[:5]) for row in rows), key=str)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_drawn_documents(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    documents = queries.table(spark, folder, "documents").select("doc_id", "text").collect()
    target = [r["text"] for r in queries.table(spark, folder, "benchmark").collect()]
    rows = queries.documents_like_benchmark(spark, folder).collect()
    assert sorted(map(tuple, rows), key=str) == drawn(map(tuple, documents), target)


def test_ties_nulls_and_repeated_rows(spark):
    made_up = [(i if i % 5 else None, "some words of no great interest " * (i % 4 + 1)) for i in range(40)]
    made_up += [(7, "repeated words " * 20)] * 30 + [(50, None), (51, "!?"), (52, "long " * 100_000)]
    documents = spark.createDataFrame(made_up, "doc_id long, text string").withColumns({n: F.lit(n) for n in ("id", "score", "rank", "place")})
    target = spark.createDataFrame([("words of interest",), (None,)], "text string")
    for percent in (0, 1, 50, 100):
        rows = resampling.draw_similar(documents, target, percent=percent).select("doc_id", "n_features", "weight", "score", "rank").collect()
        assert sorted(map(tuple, rows), key=str) == drawn(made_up, ["words of interest"], percent)
    assert resampling.draw_similar(documents.where("false"), target).count() == 0
    assert resampling.draw_similar(documents, target.where("false")).count() == len(made_up)


def test_a_bracket_that_misses_is_widened(spark, monkeypatch):
    rows = spark.range(5000).select(F.expr("id div 7").alias("score"), "id")
    monkeypatch.setattr(resampling, "SKETCH_ERROR", 0.0001)
    expected = sorted(((i // 7, i) for i in range(5000)), key=lambda r: (-r[0], r[1]))
    assert [resampling.last_drawn(rows, n, 5000) for n in (1, 1234, 5000)] == [expected[n - 1] for n in (1, 1234, 5000)]
    monkeypatch.setattr(type(rows), "approxQuantile", lambda self, column, shares, error: [100.0 * share for share in shares])
    assert resampling.last_drawn(rows, 4990, 5000) == expected[4989]
