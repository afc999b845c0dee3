"""Packing pieces of documents into as few sequences as possible, by hierarchical best fit.

Each task packs its own pieces by best fit: the largest first, each into the sequence with the least room
that holds it. Sequences too full for any other's content are done. The others are items of the next
round: they are gathered in fewer tasks and packed by best fit again, until one task holds them all or
nothing more comes together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from fareway.llm.byte_pairs import broadcast_file, loaded_once
from fareway.llm.lower_words import LowerWordEncoder
from fareway.session import work_path

#: Underfull sequences that one task packs in a later round.
GATHERED = 100_000


class BestFit:
    """Sequences with room left, kept by that room; a new one begins where none has enough."""

    def __init__(self, capacity: int, first_id: int) -> None:
        self.capacity, self.next_id = capacity, first_id
        self.by_room: dict[int, list[int]] = defaultdict(list)
        self.rooms = 0  # a bit for each room that some sequence has

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that takes an item of this size, and the item's offset there."""
        enough = self.rooms >> size
        if enough:
            room = size + (enough & -enough).bit_length() - 1
            sequence = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
        else:
            room, sequence = self.capacity, self.next_id
            self.next_id += 1
        if room > size:
            self.by_room[room - size].append(sequence)
            self.rooms |= 1 << (room - size)
        return sequence, self.capacity - room


def cut_documents(documents: DataFrame, vocabulary_path: str, *, length: int = 4096, end_id: int = 1,
                  id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``length`` tokens: the document's id, piece, start, length and ids.

    A document's tokens are the ids of its whole text, then ``end_id``; a null or empty text is ``end_id``
    alone. Only longer documents are cut, every ``length`` tokens. ``piece`` counts from 0, ``start`` is the
    number of tokens before it, and ``ids`` are little-endian unsigned 32-bit integers. Other columns are
    ignored; repeated rows and null ids are cut like any other row.
    """
    content = broadcast_file(documents.sparkSession, vocabulary_path)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded_once(LowerWordEncoder, content.value)
        for whole in batches:
            for first in range(0, len(whole), 500):  # ids take more room than text, so they leave in small parts
                batch = whole.slice(first, 500)
                tokens = [encoder.encode(body.as_py()) + end for body in batch.column(1)]
                counts = [-(-len(ids) // (4 * length)) for ids in tokens]
                owner = np.repeat(np.arange(len(tokens)), counts)
                piece = np.concatenate([np.arange(n) for n in counts])
                pieces = [tokens[i][4 * length * n : 4 * length * (n + 1)] for i, n in zip(owner, piece)]
                columns = [batch.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(piece * length, pa.int64()),
                           pa.array([len(ids) // 4 for ids in pieces], pa.int64()), pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    names = [id_column, "piece", "start", "length", "ids"]
    return rows.mapInArrow(cut, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def _pack_within_tasks(items: DataFrame, capacity: int, size: str) -> DataFrame:
    """``items`` with sequence_id and offset; the items of a task share sequences, those of others don't."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = BestFit(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            sizes = np.asarray(batch.column(size).fill_null(0)).astype(np.int64)
            if len(sizes) and not 0 <= sizes.min() <= sizes.max() <= capacity:
                raise ValueError(f"{size} must lie between 0 and {capacity}")
            places = np.zeros((2, len(sizes)), dtype=np.int64)
            for i in np.argsort(-sizes, kind="stable").tolist():
                places[:, i] = sequences.place(int(sizes[i]))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, places)], [*batch.schema.names, "sequence_id", "offset"])

    return items.mapInArrow(pack, StructType([*items.schema]).add("sequence_id", LongType()).add("offset", LongType()))


def pack_best_fit(items: DataFrame, capacity: int, *, size: str = "length") -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: where each lies in sequences of at most ``capacity``.

    ``size`` names the column of the items' sizes, from 0 to ``capacity``; null counts as 0 and a larger
    size raises an error. The items of a sequence follow one another without gaps. Columns named
    sequence_id or offset are replaced, all others stay; repeated rows are packed one by one.
    """
    spark = items.sparkSession
    folder = work_path(spark, "best-fit")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    placed = stored(_pack_within_tasks(items.drop("sequence_id", "offset"), capacity, size), "placed")
    filled = placed.groupBy(F.col("sequence_id").alias("item")).agg(F.sum(F.coalesce(F.col(size), F.lit(0))).cast("long").alias("filled"))
    open_items, moves = stored(filled.where(F.col("filled") < capacity), "open-0"), None
    for level in range(1, 64):
        # a sequence stays open as long as the emptiest one would fit into it
        least = open_items.agg(F.min("filled")).first()[0]
        open_items = open_items.where(F.col("filled") <= capacity - (least or 0))
        count = open_items.count()
        if count < 2:
            break
        tasks = -(-count // GATHERED)
        packed = stored(_pack_within_tasks(open_items.repartition(tasks), capacity, "filled"), f"packed-{level}")
        # a merged sequence keeps the id of the first one in it
        named = packed.where("offset = 0").groupBy("sequence_id").agg(F.min("item").alias("into"))
        step = stored(packed.join(named, "sequence_id").select("item", "into", F.col("offset").alias("shift"), "filled"), f"step-{level}")
        changed = step.where("item != into").select("item", "into", "shift")
        if moves is not None:
            later = changed.select(F.col("item").alias("into"), F.col("into").alias("last"), F.col("shift").alias("further"))
            moves = moves.join(later, "into", "left").select("item", F.coalesce("last", "into").alias("into"), (F.col("shift") + F.coalesce("further", F.lit(0))).alias("shift")).union(changed)
        else:
            moves = changed
        moves = stored(moves, f"moves-{level}")
        open_items = stored(step.groupBy(F.col("into").alias("item")).agg(F.sum("filled").alias("filled")).where(F.col("filled") < capacity), f"open-{level}")
        if tasks == 1 or changed.isEmpty():
            break
    if moves is None:
        return placed
    joined = placed.join(moves, placed["sequence_id"] == moves["item"], "left")
    kept = [placed[name] for name in placed.columns[:-2]]
    return joined.select(*kept, F.coalesce(moves["into"], placed["sequence_id"]).alias("sequence_id"), (placed["offset"] + F.coalesce(moves["shift"], F.lit(0))).alias("offset"))
