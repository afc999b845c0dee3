"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _toward_smallest(links: DataFrame, *, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node itself."""
    both = links if larger_only else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    pairs = both.join(smallest, "a")
    moved = pairs.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if larger_only:  # the node itself moves too
        moved = moved.union(smallest.select("a", F.col("low").alias("b")))
    else:
        moved = pairs.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a != b").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b); the component is its smallest node.

    Large-star and small-star steps alternate until the links no longer change; every step needs two
    shuffles of the links, and the number of steps grows with the logarithm of the longest chain.
    No node's neighbours are ever gathered in one row. Each step is stored in the checkpoint folder.
    """
    current = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    fingerprint = lambda table: tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before, now = None, fingerprint(current)
    while before != now:
        current = _toward_smallest(_toward_smallest(current, larger_only=False), larger_only=True).checkpoint()
        before, now = now, fingerprint(current)
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
