"""Storage layouts: even file rewrites, day-partitioned clustered tables and the raw landing zone.

Writes are idempotent: a rewrite or a landing replaces exactly the folders or partitions it
owns, so a task or job retried after an executor loss leaves the same files behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_parquet_files(df: DataFrame, path: str, files: int) -> DataFrame:
    """Rewrite ``df`` as ``files`` Parquet files of even row counts and report each file.

    Round-robin repartitioning spreads rows evenly whatever the keys; the report reads the
    written files' metadata: one row per file with ``file_name``, ``row_count`` and ``size_bytes``.
    """
    df.repartition(files).write.mode("overwrite").parquet(path)
    return file_report(df.sparkSession, path)


def file_report(spark: SparkSession, path: str) -> DataFrame:
    """Rows and bytes on disk of each Parquet file under ``path``."""
    stored = spark.read.parquet(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("size_bytes"),
    )
    return stored.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max("size_bytes").alias("size_bytes"),
    )


def write_clustered(
    df: DataFrame,
    path: str,
    day_of: str,
    cluster_by: Sequence[str],
    day_col: str = "pickup_date",
    partitions: int | None = None,
) -> None:
    """Store ``df`` partitioned by the calendar day of ``day_of`` and sorted by ``cluster_by``
    within each day, so day filters prune folders and key filters skip row groups.

    Rows are rebalanced by day: adaptive execution packs small days into one task and splits a
    day holding a large share of the rows over several tasks, each writing a file sorted by the
    cluster keys.
    """
    staged = df.withColumn(day_col, F.to_date(F.col(day_of)))
    if partitions is not None:
        staged = staged.repartition(partitions, day_col)
    else:
        staged = staged.hint("rebalance", day_col)
    (
        staged.sortWithinPartitions(day_col, *cluster_by)
        .write.mode("overwrite")
        .partitionBy(day_col)
        .parquet(path)
    )


def read_day_range(spark: SparkSession, path: str, schema: StructType, day_col: str, first, last) -> DataFrame:
    """Read a day-partitioned table, keeping only the partitions of ``first``..``last``."""
    table = spark.read.schema(schema).parquet(path)
    return table.where(F.col(day_col).between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def land_raw(df: DataFrame, root: str, service: str, year_col: str = "year", month_col: str = "month") -> None:
    """Land raw rows in ``root`` partitioned by service, year and month.

    Dynamic partition overwrite replaces only the (service, year, month) partitions present in
    ``df``; other months stay untouched, and landing a month again replaces it.
    """
    (
        df.withColumn("service", F.lit(service))
        .hint("rebalance", year_col, month_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("service", year_col, month_col)
        .parquet(root)
    )
