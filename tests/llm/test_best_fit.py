"""Best-fit packing and the encoder behind it, against the tokenizers library and on odd rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareway.llm import best_fit, queries
from fareway.llm.lower_words import LowerWordEncoder


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.vocabulary("word_bpe_49k.json"))


def lengths_of_sequences(rows):
    """Length of each sequence, after checking that its pieces follow one another."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"] or 0))
    lengths = {}
    for sequence, places in sequences.items():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        lengths[sequence] = end
    return lengths


def test_encoder_equals_the_library(tokenizer):
    with open(queries.vocabulary("word_bpe_49k.json"), "rb") as file:
        encoder = LowerWordEncoder(file.read())
    draw = random.Random(3)
    letters = [*"abcdest ABC'llrevm0129.,!?-_\n\t", "\x00", "\x1c", "\x85", "\xa0", " ", "İ", "Σ", "ς", "ß", "é", "é", "́", "한", "日本", "🙂", "½", "²",
               " ", "\U00010d50", "<|endoftext|>", "</w>", "x" * 3000]
    for _ in range(5000):
        text = "".join(draw.choices(letters, k=draw.randrange(14)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    assert encoder.encode(None) == b""


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_pieces_hold_every_token_in_few_sequences(spark, tokenizer, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    texts = queries.table(spark, folder, "documents").select("doc_id", "text").collect()
    expected = []
    for doc_id, ids in zip((r["doc_id"] for r in texts), tokenizer.encode_batch([r["text"] or "" for r in texts], add_special_tokens=False)):
        tokens = np.array([*ids.ids, 1], dtype="<u4")
        expected += [(doc_id, i, 4096 * i, len(part), zlib.crc32(part.tobytes())) for i, part in enumerate(np.split(tokens, range(4096, len(tokens), 4096)))]
    rows = queries.best_fit_pieces(spark, folder).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    lengths = lengths_of_sequences(rows)
    assert max(lengths.values()) <= 4096 and len(lengths) <= 1.01 * sum(lengths.values()) / 4096 + 1


def test_underfull_sequences_of_many_tasks_are_merged(spark, monkeypatch):
    monkeypatch.setattr(best_fit, "GATHERED", 10)  # several rounds
    items = spark.range(3000, numPartitions=60).select("id", (F.pmod(F.xxhash64("id"), F.lit(60)) + 1).alias("length"), F.lit("kept").alias("item"), F.lit("replaced").alias("offset"))
    rows = best_fit.pack_best_fit(items, 1000).collect()
    lengths = lengths_of_sequences(rows)
    assert {r["id"] for r in rows} == set(range(3000)) and {r["item"] for r in rows} == {"kept"}
    # alone, every task would need two sequences for its 1,500 or so
    assert max(lengths.values()) <= 1000 and len(lengths) < 1.12 * sum(lengths.values()) / 1000


def test_odd_sizes(spark):
    items = spark.createDataFrame([(1, None), (2, 0), (3, 10), (3, 10), (4, 7), (5, 3)], "id long, length int")
    rows = best_fit.pack_best_fit(items, 10).collect()
    assert len(rows) == 6 and sorted(lengths_of_sequences(rows).values())[-3:] == [10, 10, 10]
    assert best_fit.pack_best_fit(items.where("false"), 10).count() == 0
    with pytest.raises(Exception, match="length must lie between 0 and 9"):
        best_fit.pack_best_fit(items, 9)
    documents = spark.createDataFrame([(None, None, "x"), (1, "", "x"), (1 << 60, "one two " * 6000, "x")], "doc_id long, text string, ids string")
    pieces = best_fit.cut_documents(documents, queries.vocabulary("word_bpe_49k.json")).collect()
    assert sorted((r["doc_id"] or 0, r["piece"], r["length"]) for r in pieces) == [(0, 0, 1), (1, 0, 1), (1 << 60, 0, 4096), (1 << 60, 1, 4096), (1 << 60, 2, 3809)]
