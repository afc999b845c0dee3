"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are scaled to length 1 and cut into two halves, each half is assigned to one of K centroids,
and a vector's cell is its pair of centroids. A query visits cells by growing sum of its halves'
distances, which a heap yields in order, until they hold enough vectors; those are ranked by their
exact cosine. Equal vectors are indexed once with their smallest ids, which is all that a ranking with
ties by id can use, so thousands of copies of one vector don't fill its cell.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one cell that are ranked together; a larger cell is cut into parts of about this size.
CELL_PART = 4096
MAX_PARTS = 1 << 24
#: Distinct query vectors that are compared with a part together.
QUERY_BLOCK = 8192
#: Cosines from matrix products that lie this close may be equal when computed exactly.
ROUNDING = 1e-9


def parts_of(sizes):
    return sizes // CELL_PART + 1


def usable(vector: Column) -> Column:
    """Vectors with finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of length 1, in double precision."""
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nearest_centroids(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of rows to centroids."""
    return (rows**2).sum(1)[:, None] - 2 * rows @ centroids.T + (centroids**2).sum(1)


def fit_centroids(rows: np.ndarray, k: int, *, rounds: int = 15, seed: int = 11) -> np.ndarray:
    """Centroids of rows by Lloyd's algorithm from random distinct rows."""
    rows_once = np.unique(rows, axis=0)
    random = np.random.default_rng(seed)
    centroids = rows_once[random.permutation(len(rows_once))[:k]]
    for _ in range(rounds):
        owner = nearest_centroids(rows, centroids).argmin(1)
        sizes = np.bincount(owner, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, owner, rows)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves, and the number of indexed vectors in each cell."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        a = nearest_centroids(rows[:, :half], self.first).argmin(1)
        b = nearest_centroids(rows[:, half:], self.second).argmin(1)
        return a * len(self.second) + b

    def visit(self, query: np.ndarray, enough: float) -> list[int]:
        """Non-empty cells by growing summed distance, until they hold ``enough`` vectors."""
        half = self.first.shape[1]
        near_a = nearest_centroids(query[None, :half], self.first)[0]
        near_b = nearest_centroids(query[None, half:], self.second)[0]
        order_a, order_b = near_a.argsort(), near_b.argsort()
        heap, found, held = [(near_a[order_a[0]] + near_b[order_b[0]], 0, 0)], [], 0
        while heap and held < enough:
            _, i, j = heappop(heap)
            cell = int(order_a[i]) * len(order_b) + int(order_b[j])
            if self.sizes[cell]:
                found.append(cell)
                held += self.sizes[cell]
            if j + 1 < len(order_b):
                heappush(heap, (near_a[order_a[i]] + near_b[order_b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(order_a):
                heappush(heap, (near_a[order_a[i + 1]] + near_b[order_b[0]], i + 1, 0))
        return found


def nearest_neighbours(vectors: DataFrame, is_query: Column, *, neighbours: int = 5, centroids: int = 16, share: float = 0.6,
                       at_least: int = 4000, max_sample: int = 20_000, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query row, its ``neighbours`` nearest other rows: query_id, rank, vec_id and score.

    Score is the cosine of the original vectors in double precision; ties go to the smaller id. Rows
    with a null id or an unusable vector take no part, and other columns are ignored. All vectors must
    have one dimension. ``max_sample`` distinct vectors at most train the centroids; every vector is
    indexed, under ``centroids`` per half. A query is compared with ``share`` of the distinct vectors,
    and with ``at_least`` so many. The default finds over 0.9 of the true neighbours even of vectors
    without any structure; where vectors form clusters, a far smaller share does.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")).where(usable(F.col("vector")) & F.col("id").isNotNull())
    order = Window.partitionBy("vector").orderBy("id")
    smallest = rows.select("vector", "id").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours + 1)
    distinct = smallest.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    count = distinct.count()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not count:
        return empty
    drawn = min(1.0, 1.2 * max_sample / count)
    sample = distinct.select("vector").where(F.pmod(F.xxhash64("vector"), F.lit(1_000_003)) < drawn * 1_000_003).limit(max_sample)
    train = unit_rows(pd.Series([r["vector"] for r in sample.collect()]))
    half, enough = (train.shape[1] + 1) // 2, max(at_least, share * count)
    first, second = fit_centroids(train[:, :half], centroids), fit_centroids(train[:, half:], centroids)
    bare = spark.sparkContext.broadcast(MultiIndex(first, second, np.zeros(0)))

    @F.pandas_udf("int")
    def cell_of(batch: pd.Series) -> pd.Series:
        return pd.Series(bare.value.cells(unit_rows(batch)) if len(batch) else [], dtype="int32")

    entries = distinct.withColumn("cell", cell_of("vector")).checkpoint()
    sizes = np.zeros(len(first) * len(second), dtype=np.int64)  # at most centroids squared
    for row in entries.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    index = spark.sparkContext.broadcast(MultiIndex(first, second, sizes))

    @F.pandas_udf("long")
    def bucket_of(cells: pd.Series, ids: pd.Series) -> pd.Series:
        return cells.astype("int64") * MAX_PARTS + ids % parts_of(index.value.sizes[cells])

    @F.pandas_udf("array<long>")
    def buckets_to_visit(batch: pd.Series) -> pd.Series:
        def buckets(row: np.ndarray) -> list[int]:
            cells = index.value.visit(row, enough)
            return [cell * MAX_PARTS + part for cell in cells for part in range(parts_of(index.value.sizes[cell]))]

        return pd.Series([buckets(row) for row in unit_rows(batch)] if len(batch) else [], dtype=object)

    def rank_bucket(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(asked):
            held = held.sort_values("id", ignore_index=True)
            originals = np.stack([np.asarray(v, dtype=np.float64) for v in held["vector"]])
            lengths, units, ids = np.linalg.norm(originals, axis=1), unit_rows(held["vector"]), held["id"].to_numpy()
            for start in range(0, len(asked), 256):
                queries = asked["vector"].iloc[start : start + 256]
                nearness = unit_rows(queries) @ units.T
                last = max(len(ids) - neighbours - 1, 0)
                enough = np.partition(nearness, last, axis=1)[:, last] - ROUNDING
                for query, row, least in zip(queries, nearness, enough):
                    near = np.flatnonzero(row >= least)  # all that may tie with the last place
                    exact = np.asarray(query, dtype=np.float64)
                    scores = (originals[near] * exact).sum(1) / (lengths[near] * np.linalg.norm(exact))
                    found += [(query, float(scores[i]), int(ids[near[i]])) for i in np.lexsort((ids[near], -scores))[: neighbours + 1]]
        return pd.DataFrame(found, columns=["vector", "score", "id"])

    queries = rows.where("asks").select("id", "vector").distinct()
    blocks = queries.select("vector").distinct().count() // QUERY_BLOCK + 1
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    held = entries.select(bucket_of("cell", F.col("ids")[0]).alias("bucket"), "vector", F.col("ids")[0].alias("id")).select("*", every_block)
    asked = queries.select("vector").distinct().select("vector", F.explode(buckets_to_visit("vector")).alias("bucket"))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vector"), F.lit(blocks)).cast("int"))
    kind = rows.schema["vector"].dataType.simpleString()
    ranked = held.groupBy("bucket", "block").cogroup(asked.groupBy("bucket", "block")).applyInPandas(rank_bucket, f"vector {kind}, score double, id long")
    by_score = Window.partitionBy("vector").orderBy(F.desc("score"), "id")
    nearest = ranked.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= neighbours + 1)
    # back from distinct vectors to their ids; a query's own id leaves, so one more than asked for is kept
    copies = nearest.join(entries.select(F.col("ids")[0].alias("id"), "ids"), "id")
    hits = copies.groupBy("vector").agg(F.sort_array(F.flatten(F.collect_list(
        F.transform("ids", lambda i: F.struct((-F.col("score")).alias("behind"), i.alias("id")))))).alias("hits"))
    others = F.slice(F.filter("hits", lambda h: h["id"] != F.col("query_id")), 1, neighbours)
    answers = queries.select(F.col("id").alias("query_id"), "vector").join(hits, "vector").select("query_id", F.posexplode(others).alias("place", "hit"))
    return answers.select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), (-F.col("hit.behind")).alias("score"))
