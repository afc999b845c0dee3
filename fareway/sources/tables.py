"""Batch sources and table publishing: Parquet and CSV readers, external tables, seeds, views.

Readers are lazy: nothing is scanned until a plan runs, and Catalyst pushes the plan's filters
and column choices into the Parquet reader.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table of a warehouse folder."""
    return spark.read.parquet(table_path(root, name))


def read_parquet(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Parquet file, folder or glob, local or in an object store."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.parquet(*paths)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str | None = None,
    sep: str = ",",
) -> DataFrame:
    """Header CSV, plain or gzip. Without a schema every column is text."""
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    paths = [paths] if isinstance(paths, str) else list(paths)
    return reader.csv(paths)


def parse_datetime_columns(df: DataFrame, fmt: str | None = None) -> DataFrame:
    """Parse every column whose name contains 'datetime' (any case) as a timestamp."""
    cols = {}
    for f in df.schema.fields:
        if "datetime" in f.name.lower() and not isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols[f.name] = (
                F.try_to_timestamp(F.col(f.name).cast("string"))
                if fmt is None
                else F.try_to_timestamp(F.col(f.name).cast("string"), F.lit(fmt))
            )
        elif isinstance(f.dataType, TimestampNTZType) and "datetime" in f.name.lower():
            cols[f.name] = F.col(f.name).cast("timestamp")
    return df.withColumns(cols) if cols else df


def read_csv_inferred(
    spark: SparkSession,
    paths: str | Sequence[str],
    sampling_ratio: float = 1.0,
    sep: str = ",",
) -> DataFrame:
    """Header CSV with column types inferred from the data, then every '*datetime*' column
    parsed as a timestamp. Inference costs one extra pass over the sampled rows."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .csv(paths)
    )
    return parse_datetime_columns(df)


def external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Name files without copying them, replacing an older definition of the same name."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.load(path)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def load_seed(spark: SparkSession, path: str, name: str, schema: StructType | str | None = None,
              table_path: str | None = None) -> DataFrame:
    """Load a lookup file (CSV, or Parquet by extension) as a named table.

    With ``table_path`` the seed is stored as Parquet there and the name points at the stored
    copy; otherwise the name is a view over the file.
    """
    if path.endswith(".parquet"):
        df = spark.read.parquet(path)
    else:
        df = read_csv(spark, path, schema)
    return materialize(df, name, "table" if table_path else "view", table_path)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Create or replace ``name`` as a view (inlined into readers' plans) or as a stored table.

    A table is written to ``path`` and the name then reads the stored files, which also cuts the
    lineage of the plan that built it.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind != "table":
        raise ValueError(f"unknown kind {kind!r}")
    if path is None:
        raise ValueError("a stored table needs a path")
    df.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    stored.createOrReplaceTempView(name)
    return spark.table(name)


_SNAKE_1 = re.compile(r"(.)([A-Z][a-z]+)")
_SNAKE_2 = re.compile(r"([a-z0-9])([A-Z])")


def snake_case(name: str) -> str:
    """'Trip_Pickup_DateTime' -> 'trip_pickup_date_time'."""
    s = _SNAKE_1.sub(r"\1_\2", name)
    s = _SNAKE_2.sub(r"\1_\2", s)
    return re.sub(r"_+", "_", s).lower()
