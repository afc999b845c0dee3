"""Nearest neighbours among parallel vectors, in blocks of queries, and where only a share is searched."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fareway.llm import multi_index


def test_ties_go_to_the_smallest_ids(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "QUERY_BLOCK", 7)
    draw = np.random.default_rng(4)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(3000)]
    direction = draw.normal(size=8)
    for i in range(0, 3000, 20):  # parallel vectors; powers of two keep their cosines equal to the last bit
        rows[i] = (i, (direction * 2.0 ** (i // 20 % 10)).tolist())
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({n: F.lit(n) for n in ("bucket", "block", "id", "score")})
    found = multi_index.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    for query in range(0, 3000, 100):
        expected = [i for i in range(0, 140, 20) if i != query][:5]
        assert [r["vec_id"] for r in found if r["query_id"] == query] == expected


def test_a_share_of_the_vectors_holds_most_neighbours(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(6000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = multi_index.nearest_neighbours(table, F.col("vec_id") % 50 == 0, at_least=0).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 6000, 50):
        nearness = units @ units[query]
        nearness[query] = -2
        hits += len({*np.argsort(-nearness)[:5].tolist()} & {r["vec_id"] for r in found if r["query_id"] == query})
    assert len(found) == 600 and hits >= 0.9 * 600
