"""Streaming sources: message envelopes from a broker or from envelope files, and the sessions that a
stream still holds open.

A file stream of envelope Parquet files stands in for a topic where no broker is reachable; both
give the same columns ``(key, value, topic, partition, offset, timestamp, timestampType)``, so
every job downstream is the same.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareway.schemas import ddl_schema

ENVELOPE_SCHEMA = ddl_schema(
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def file_glob(path: str) -> str:
    """A stream path for ``path``: folders and globs as they are, one file as a one-file glob
    (a file stream needs a folder or a pattern)."""
    if any(ch in path for ch in "*?[{") or not path.endswith(".parquet") or os.path.isdir(path):
        return path
    folder, name = os.path.split(path)
    return f"{folder}/{{{name}}}"


def read_topic_files(
    spark: SparkSession,
    path: str,
    schema: StructType = ENVELOPE_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream envelope rows from Parquet files under ``path``; each new file is read once."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(file_glob(path))


def read_kafka(
    spark: SparkSession,
    servers: str,
    topics: str,
    starting: str = "earliest",
    **options: str,
) -> DataFrame:
    """Subscribe to topics from the earliest or latest offset (needs the Kafka connector).

    ``starting`` may also be a JSON of per-partition offsets; ``startingTimestamp`` and other
    source options pass through ``options``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Sessions that a session-window job with this checkpoint has counted but not closed yet:
    ``session_window``, the grouping columns and ``count``, as of its last micro-batch."""
    return spark.read.format("statestore").load(checkpoint).select("value.*")
