"""Near-duplicate documents with an LSH forest.

Every document's set of word shingles gets MinHash values, dealt into several trees. In each tree, the
documents are ordered by their row of values, so those that share the longest prefix are neighbours.
A region is a run of documents that share a prefix; it is cut at a deeper value where documents are dense,
until one task can hold it. Within a region, full shingle sets are compared, but only those of different
groups: a document that joins a group needs no further links to it. So a region yields fewer links than
it has documents, however many of them are alike. Documents with equal sets are one entry of the forest.
What such cuts keep apart is compared at the end, in blocks, where groups are still separate by then.
The forest has so many trees that similar documents share a region in one of them in all but one in 10^9 cases.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.components import component_labels
from fareway.llm.word_hashes import mix, shingle_set, word_hashes
from fareway.session import work_path

#: MinHash values of 8 bits of each document, which are dealt into the trees.
VALUES = 432
#: Share of the pairs of just the similarity asked for that may have no region in common.
UNMET = 1e-9
#: How many values more than at first the documents of a region that was cut share.
DEEPER = 2
#: Trees searched in the first of two steps. The second only looks at regions that still hold several groups.
FIRST_TREES = 8
#: Shingles of all sets of a region, beyond which it is cut.
REGION_SHINGLES = 1 << 20

_random = np.random.default_rng(2024)
_FACTORS = _random.integers(1, 1 << 31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, VALUES, dtype=np.uint32)


def least_depth(similarity_percent: int) -> int:
    """How many values neighbours share at least: as many as leave enough trees for all but ``UNMET`` of the similar pairs."""
    met = lambda depth: (similarity_percent / 100) ** depth
    return max((depth for depth in range(1, 17) if (1 - met(depth)) ** (VALUES // depth) <= UNMET), default=1)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each of VALUES hash functions over a set of shingle hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(short), 512):
        part = short[start : start + 512, None] * _FACTORS + _SHIFTS
        np.minimum(lowest, part.min(axis=0), out=lowest)
    return lowest


def signature(shingles: np.ndarray) -> bytes:
    """The values of all trees, one after another; the first ones follow once more, for regions that are cut in the last tree."""
    spread = mix(min_hashes(shingles).astype(np.uint64) + np.arange(1, VALUES + 1, dtype=np.uint64)).astype(np.uint8)
    return spread.tobytes() + spread[:DEEPER].tobytes()


def document_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """id, n_shingles, set_key (equal for equal sets) and labels of each document.

    Documents without words have no set key.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, words in zip(batch["id"], word_hashes(batch["text"])):
                shingles = shingle_set(words, shingle_words)
                if len(shingles):
                    key = shingles.sum().tobytes() + mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum().tobytes()
                    rows.append((doc_id, len(shingles), key, signature(shingles)))
                else:
                    rows.append((doc_id, 0, None, None))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "set_key", "labels"])

    return documents.mapInPandas(describe, "id long, n_shingles long, set_key binary, labels binary")


def regions(entries: DataFrame, least: int) -> tuple[DataFrame, DataFrame | None]:
    """tree, region and id: the regions with several of the ``entries`` (id, n_shingles, labels), which share ``least`` values.

    An entry is in one region of each tree at most. A region that is too large is cut by the values that follow,
    and one that is too large even then is dealt out by chance. The second table holds the regions that were cut or
    dealt out, as they were before (region, id, n_shingles), if there are any; ``blocks`` covers all their pairs.
    """
    prefix = lambda depth: f"xxhash64(tree, substring(labels, tree * {least} + 1, {depth}))"
    trees = F.expr(f"transform(sequence(0, {VALUES // least - 1}), tree -> struct(tree, {prefix(least)} as region))")
    placed = entries.select("id", "n_shingles", F.explode(trees).alias("place")).select("id", "n_shingles", "place.*")
    found = crowded = None
    for depth in range(least, least + DEEPER + 2):
        sizes = placed.groupBy("region").agg(F.count("*").alias("held"), F.sum("n_shingles").alias("load")).where("held > 1").select("region", "load").checkpoint()
        light = placed.join(sizes.where(F.col("load") <= REGION_SHINGLES), "region").select("tree", "region", "id")
        found = light if found is None else found.union(light)
        heavy = sizes.where(F.col("load") > REGION_SHINGLES)
        if heavy.isEmpty():
            return found, crowded
        placed = placed.join(heavy, "region")
        if crowded is None:
            crowded = placed.select("region", "id", "n_shingles")
        if depth < least + DEEPER:
            deeper = placed.drop("region", "load").join(entries.select("id", "labels"), "id").withColumn("region", F.expr(prefix(depth + 1)))
            placed = deeper.drop("labels").checkpoint()
        elif depth == least + DEEPER:
            placed = placed.withColumn("region", F.expr(f"xxhash64(region, pmod(xxhash64(id, tree), load div {REGION_SHINGLES // 2} + 1))")).drop("load").checkpoint()
    return found.union(placed.select("tree", "region", "id")), crowded


def different_regions(placed: DataFrame) -> DataFrame:
    """``placed`` (tree, region, id) with one region, that of the lowest tree, of those that hold the same documents."""
    held = placed.groupBy("region").agg(F.min("tree").alias("tree"), F.count("*").alias("held"), F.bit_xor(F.xxhash64("id")).alias("one"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("other"))
    return placed.join(held.groupBy("held", "one", "other").agg(F.min_by("region", "tree").alias("region")), "region", "left_semi")


def blocks(crowded: DataFrame) -> DataFrame:
    """Regions that one task can hold, in which all documents of different components of a larger one meet.

    ``crowded`` holds region, id, n_shingles and component. Each region's largest component and the rest are cut
    into blocks, and each block of the rest meets every other block. So the work grows with the rest, and a
    region of one component needs none.
    """
    loads = crowded.groupBy("region", "component").agg(F.sum("n_shingles").alias("load"))
    largest = loads.groupBy("region").agg(F.max(F.struct("load", "component")).alias("largest"), F.sum("load").alias("load"), F.count("*").alias("held")).where("held > 1")
    parts = lambda load: F.ceil(load / (REGION_SHINGLES // 2))
    cut = largest.select("region", F.col("largest.component").alias("main"), parts(F.col("largest.load")).alias("main_parts"), parts(F.col("load") - F.col("largest.load")).alias("rest_parts"))
    block = F.expr("if(component = main, rest_parts + pmod(xxhash64(id), main_parts), pmod(xxhash64(id), rest_parts))")
    placed = crowded.join(F.broadcast(cut), "region").withColumn("block", block)  # few rows: each stands for over REGION_SHINGLES shingles
    others = F.expr("filter(sequence(0, rest_parts + main_parts - 1), other -> other != block and least(other, block) < rest_parts)")
    met = placed.withColumn("other", F.explode(others))
    return met.select(F.expr("xxhash64(region, least(block, other), greatest(block, other))").alias("region"), "id", "component")


def joining_links(sets: list[np.ndarray], groups: np.ndarray, similarity_percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets, by place, that join all ``groups`` which any such pair joins.

    One set at a time is compared with all others, until those not yet compared are in one group.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    present, waiting, groups = np.zeros(codes.max() + 1, dtype=bool), np.arange(len(sets)), groups.copy()
    while len(waiting):
        names, counts = np.unique(groups[waiting], return_counts=True)
        if len(names) == 1:
            return
        place = np.argmax(groups[waiting] != names[counts.argmax()])
        one, waiting = waiting[place], np.delete(waiting, place)
        own = codes[starts[one] : starts[one + 1]]
        present[own] = True
        shared = np.add.reduceat(present[codes], starts[:-1], dtype=np.int64)
        present[own] = False
        alike = (100 * shared >= similarity_percent * (sizes[one] + sizes - shared)) & (groups != groups[one])
        joined, others = np.unique(groups[alike], return_index=True)
        yield from ((int(one), int(other)) for other in np.flatnonzero(alike)[others])
        groups[np.isin(groups, joined)] = groups[one]


def region_links(members: DataFrame, similarity_percent: int) -> DataFrame:
    """Links (a, b) between components; ``members`` holds region, id, component and shingles."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in chain(batches, [None]):
            links = []

            def close() -> None:
                if len(held) > 1:
                    ids, groups, sets = zip(*held)
                    links.extend((ids[i], ids[j]) for i, j in joining_links(list(sets), np.array(groups), similarity_percent))
                held.clear()

            if batch is None:
                close()
            else:
                for region, doc_id, group, shingles in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3)):
                    if region != current:
                        close()
                        current = region
                    held.append((doc_id, group, np.frombuffer(shingles.as_py(), dtype=np.uint64)))
            one, other = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(one, pa.int64()), pa.array(other, pa.int64())], ["a", "b"])

    together = members.select("region", "id", "component", "shingles").repartition("region").sortWithinPartitions("region")
    return together.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(documents: DataFrame, *, shingle_words: int = 5, similarity_percent: int = 80,
                          id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, n_shingles, component_id and kept.

    Documents are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles
    reaches the percentage. ``component_id`` is the smallest id that links reach; ``kept`` marks the
    document of that id. A text with fewer words is one shingle; without words it is linked with
    nothing. Rows that share an id count as one document; a row with a null id is
    kept, in no group.
    Ids must be integers. Other columns are ignored.
    """
    spark = documents.sparkSession
    path = work_path(spark, "near-duplicates")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    @F.pandas_udf("binary")
    def shingles_of(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(words, shingle_words).tobytes() for words in word_hashes(texts)], dtype=object)

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    described = stored(document_sets(rows, shingle_words), "sets")
    known = described.where(F.col("set_key").isNotNull() & F.col("id").isNotNull())
    # one entry per distinct set, named by its smallest id
    entries = stored(known.groupBy("set_key").agg(F.min_by(F.struct("id", "n_shingles", "labels"), "id").alias("first"), F.count("*").alias("copies")).select("set_key", "copies", "first.*"), "entries")
    found, crowded = regions(entries, least_depth(similarity_percent))
    placed = stored(different_regions(stored(found, "regions")), "different-regions")
    # only texts with neighbours are needed again, and their sets are stored once
    neighbours = placed.select("id") if crowded is None else placed.select("id").union(crowded.select("id"))
    involved = stored(neighbours.distinct(), "involved")
    sets = stored(rows.join(involved, "id", "left_semi").select("id", shingles_of("text").alias("shingles")), "shingles")
    links = groups = None

    def with_components(members: DataFrame) -> DataFrame:
        if groups is None:
            return members.withColumn("component", F.col("id"))
        return members.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))

    for step, searched in enumerate([F.col("tree") < FIRST_TREES, F.col("tree") >= FIRST_TREES]):
        members = with_components(placed.where(searched).select("region", "id"))
        if groups is not None:
            several = members.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
            members = members.join(several, "region", "left_semi")
        fresh = stored(region_links(members.join(sets, "id"), similarity_percent), f"links-{step}")
        links = fresh if links is None else links.union(fresh)
        groups = component_labels(links)
    if crowded is not None:
        apart = stored(blocks(with_components(crowded)), "blocks")
        links = links.union(stored(region_links(apart.join(sets, "id"), similarity_percent), "links-crowded"))
        groups = component_labels(links)
    grouped = entries.join(groups.withColumnRenamed("node", "id"), "id", "left").where("copies > 1 or component is not null")
    grouped = stored(grouped.select("set_key", F.coalesce("component", "id").alias("component")), "grouped")
    joined = described.select("id", "n_shingles", "set_key").join(grouped, "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return joined.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame, *, shingle_words: int = 5, similarity_percent: int = 80, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each near-duplicate group, that of the smallest id.

    Of rows that share that id, any one stays. Rows with a null id are all kept.
    """
    spark = documents.sparkSession
    groups = near_duplicate_groups(documents, shingle_words=shingle_words, similarity_percent=similarity_percent, id_column=id_column, text=text)
    path = work_path(spark, "duplicates")
    named = groups.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(F.count("*").alias("rows"), F.bool_and("kept").alias("kept"))
    named.where("rows > 1 or not kept").write.parquet(path)  # stored, so that the planner knows the table's size
    odd = spark.read.parquet(path)
    match = lambda ids: documents[id_column] == ids["id"]
    single = documents.join(odd, match(odd), "left_anti")
    repeated = odd.where("rows > 1 and kept")
    if repeated.isEmpty():
        return single
    return single.unionByName(documents.join(repeated, match(repeated), "left_semi").dropDuplicates([id_column]))
