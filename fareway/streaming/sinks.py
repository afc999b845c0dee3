"""Streaming sinks. Each returns a started ``StreamingQuery`` with its own checkpoint folder, so a
query stopped (or an executor lost) mid-way resumes from its last committed micro-batch.

Sinks built on ``foreachBatch`` give the same result when a micro-batch is replayed after a failure:
they overwrite what its first try wrote. Keyed tables hold one row per key at any time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from fareway.operators.messages import is_valid_json, last_offset, to_envelope, value_text
from fareway.schemas import ddl_schema
from fareway.streaming.sources import ENVELOPE_SCHEMA

BATCH_COLUMN = "batch_id"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """'available' processes what is there and stops; an interval such as '30 seconds' runs
    micro-batches on that schedule; None runs them back to back."""
    if trigger == "available":
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def sink_table(df: DataFrame, path: str, checkpoint: str, trigger: str | None = "available",
               mode: str = "append", partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append each micro-batch to a Parquet table; the file sink's log makes it exactly-once."""
    writer = df.writeStream.format("parquet").outputMode(mode).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer, trigger).start(path)


def _read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet rows under ``path``; none if nothing is stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def upsert_batch(batch: DataFrame, batch_id: int, path: str, staging: str, keys: Sequence[str], partition: str,
                 order: Sequence[str] = ()) -> None:
    """Merge a micro-batch into the keyed table at ``path``, rewriting only the partitions it touches.

    The merged partitions are first stored under ``staging`` and only then replace the old ones. A run
    that ends while they are being replaced finds them there and replaces them again.
    """
    spark = batch.sparkSession
    note = ddl_schema("staged_batch bigint")
    if _read_folder(spark, f"{staging}/complete", note).where(F.col("staged_batch") == batch_id).isEmpty():
        batch.persist()
        touched = [row[0] for row in batch.select(partition).distinct().collect()]
        if not touched:
            batch.unpersist()
            return
        stored = _read_folder(spark, path, batch.schema)
        old = stored.where(F.col(partition).isin([v for v in touched if v is not None]) | F.lit(None in touched) & F.col(partition).isNull())
        rows = old.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
        group = list(dict.fromkeys([partition, *keys]))
        values = [c for c in batch.columns if c not in group]
        latest = rows.groupBy(*group).agg(F.max_by(F.struct(*values), F.struct(*order, "_new")).alias("_row"))
        merged = latest.select(*group, "_row.*").select(*batch.columns).hint("rebalance", partition)
        merged.write.mode("overwrite").parquet(f"{staging}/rows")
        spark.range(1).select(F.lit(batch_id).cast("bigint").alias("staged_batch")).write.mode("overwrite").parquet(f"{staging}/complete")
        batch.unpersist()
    staged = spark.read.schema(batch.schema).parquet(f"{staging}/rows").hint("rebalance", partition)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def sink_keyed_table(df: DataFrame, path: str, checkpoint: str, keys: Sequence[str], partition: str,
                     order: Sequence[str] = (), mode: str = "update", trigger: str | None = "available") -> StreamingQuery:
    """Upsert every micro-batch into a table with one row per key.

    ``partition`` is a column that follows from the key, such as its day. The newest micro-batch wins,
    or with ``order`` the row that is largest by those columns.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, path, f"{checkpoint}/staging", keys, partition, order)

    return with_trigger(df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write), trigger).start()


def sink_restated_table(df: DataFrame, path: str, checkpoint: str, trigger: str | None = "available") -> StreamingQuery:
    """Keep the full result of a complete-mode stream as a table that every micro-batch replaces."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return with_trigger(df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write), trigger).start()


def sink_topic(messages: DataFrame, path: str, checkpoint: str, topic: str, partitions: int = 1,
               mode: str = "append", trigger: str | None = "available") -> StreamingQuery:
    """Publish keyed text messages ``(key, value)`` as envelope files under ``path``.

    Keys pick the partition by hash (unkeyed messages by their value's hash); offsets are
    unique and go on from those of earlier micro-batches, also when a micro-batch is replayed.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        after = last_offset(batch.sparkSession, path, before_batch=batch_id)
        to_envelope(batch, topic, partitions, after).write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    writer = messages.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(publish)
    return with_trigger(writer, trigger).start()


def read_topic_batches(spark: SparkSession, path: str) -> DataFrame:
    """Envelope rows published by ``sink_topic``, with their batch id."""
    return _read_folder(spark, path, StructType([*ENVELOPE_SCHEMA.fields, StructField(BATCH_COLUMN, LongType())]))


def sink_memory(df: DataFrame, name: str, mode: str = "append") -> StreamingQuery:
    """Keep a stream's output in driver memory as a table named ``name``: for small results
    and debugging only, since every row is held by the driver."""
    return df.writeStream.format("memory").queryName(name).outputMode(mode).start()


def sink_console(df: DataFrame, mode: str = "append", every: str | None = None) -> StreamingQuery:
    """Print each micro-batch, for debugging."""
    return with_trigger(df.writeStream.format("console").outputMode(mode).option("truncate", False), every).start()


def sink_jdbc_append(df: DataFrame, url: str, table: str, checkpoint: str, properties: dict | None = None,
                     trigger: str | None = None) -> StreamingQuery:
    """Append each micro-batch to a database table (at-least-once: a replayed batch re-inserts)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").jdbc(url, table, properties=properties or {})

    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return with_trigger(writer, trigger).start()


def sink_json_batches(env: DataFrame, root: str, checkpoint: str, trigger: str | None = "available",
                      rejected: str | None = None) -> StreamingQuery:
    """Land valid JSON messages as JSON-array text files: one file per micro-batch and UTC
    arrival day, under ``<root>/batch_id=n/day=YYYY-MM-DD``. Days without messages get no file;
    invalid messages go to ``rejected`` (with their offsets) when given, else they are skipped.

    Each document is a line of its array. A file is written row by row and never held in memory.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        valid = is_valid_json(value_text())
        if rejected is not None:
            bad = batch.where(~valid).select("topic", "partition", "offset", "timestamp", "value")
            bad.write.mode("overwrite").parquet(f"{rejected}/{BATCH_COLUMN}={batch_id}")
        one_line = F.translate(value_text(), "\r\n", "  ")  # in valid JSON, line breaks only stand between tokens
        place = ["day", "topic", "partition", "offset"]
        documents = batch.where(valid).withColumns({"day": F.to_date("timestamp"), "document": one_line})
        in_day = Window.partitionBy("day").orderBy(*place[1:])
        opening = F.when(F.row_number().over(in_day) == 1, "[").otherwise(",")
        closing = F.when(F.lead(F.lit(1)).over(in_day).isNull(), "\n]").otherwise("")
        lines = documents.withColumn("value", F.concat(opening, "document", closing)).sortWithinPartitions(*place)
        if not documents.isEmpty():
            lines.select("day", "value").write.mode("overwrite").partitionBy("day").text(f"{root}/{BATCH_COLUMN}={batch_id}")
        batch.unpersist()

    writer = env.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    return with_trigger(writer, trigger).start()


def read_json_batches(spark: SparkSession, root: str) -> DataFrame:
    """Documents landed by ``sink_json_batches``: one row per array element with its day."""
    lines = spark.read.option("basePath", root).text(root).where(F.col("value") != "]")
    return lines.select(F.col("day").cast("date").alias("day"), F.expr("substring(value, 2)").alias("document"))
