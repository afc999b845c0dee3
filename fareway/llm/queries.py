"""The text operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm import (
    best_fit,
    byte_pairs,
    curve_packing,
    host_rules,
    multi_index,
    near_duplicates,
    pairwise_quality,
    piece_counts,
    resampling,
    surrogates,
    url_filter,
    warc,
)
from fareway.session import work_path

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
TOKEN_LIMIT = 4096


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def surrogate_key() -> str:
    """The secret behind the surrogates of personal data, from the environment variable SURROGATE_KEY.

    Without it, one is drawn that lasts as long as the process, so later runs give other surrogates.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for the URL of every page."""
    return url_filter.filter_urls(table(spark, folder, "pages"), URL_RULES)


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return surrogates.replace_personal_data(table(spark, folder, "documents"), surrogate_key())


def held_out() -> Column:
    """Documents that never serve for learning: a third of them, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labels."""
    documents = table(spark, folder, "documents")
    model = pairwise_quality.fit_quality_model(documents, table(spark, folder, "labels"), usable=~held_out())
    scored = pairwise_quality.score_documents(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def piece_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and piece tokens of every document, and whether they exceed a context of 4096 tokens."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    counted = piece_counts.count_tokens(documents, vocabulary("piece_bpe_32k.model"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by two-word shingles."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=2)


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = vocabulary("byte_bpe_50k.json")
    encoded = byte_pairs.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), path)
    decoded = byte_pairs.decode_ids(encoded.select("doc_id", "ids"), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), byte_pairs.ids_sha256("ids").alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every 50th vector."""
    return multi_index.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    pieces = curve_packing.pack_documents(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def best_fit_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in as few sequences of 4096 tokens as possible."""
    pieces = best_fit.cut_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), length=TOKEN_LIMIT)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return best_fit.pack_best_fit(digests, TOKEN_LIMIT)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents of 20 words or more, drawn by how much their words resemble the benchmark's."""
    drawn = resampling.draw_similar(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, with its source as the host."""
    judged = host_rules.judge_documents(table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives, normalised to one member per record, and read back."""
    archives = work_path(spark, "archives")
    whole = warc.write_whole_streams(warc.with_revisits(table(spark, folder, "pages")), f"{archives}/whole")
    records = warc.read_archives(warc.normalise_archives(whole, f"{archives}/records"), f"{archives}/records")
    digest = F.coalesce(F.sha1("payload"), "payload_digest")
    size = F.coalesce(F.length("payload").cast("long"), "payload_bytes")
    return records.select(F.col("record_id").cast("long").alias("page_id"), size.alias("payload_bytes"), digest.alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to"))
