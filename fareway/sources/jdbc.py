"""Relational databases as sources and sinks.

Reads split a table into parallel slices on an integer column; rows whose value is NULL or
outside the bounds still land in the first or last slice (Spark's bounds only shape the slices),
so the read returns every row once. Writes recreate the table and append in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.sources.tables import parse_datetime_columns


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_on: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    slices: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table``; with ``split_on`` and bounds, in ``slices`` parallel range queries."""
    props = dict(properties or {})
    if split_on is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({split_on}) AS lo, MAX({split_on}) AS hi FROM {table}) b", properties=props
        ).first()
        lower, upper = bounds["lo"] or 0, bounds["hi"] or 0
    return spark.read.jdbc(
        url, table, column=split_on, lowerBound=lower, upperBound=max(upper, lower + 1),
        numPartitions=slices, properties=props,
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    batch: int = 100_000,
    properties: dict | None = None,
) -> None:
    """Recreate (``overwrite``) or extend (``append``) ``table``, inserting ``batch`` rows per
    round trip from each task."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch))
    props.setdefault("truncate", "false")
    df.write.mode(mode).jdbc(url, table, properties=props)


def upload_month(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Drop and recreate ``table`` with the rows of one monthly file, every '*datetime*' column
    as a timestamp, without the file name, in batches of 100,000 rows."""
    rows = parse_datetime_columns(df.drop("filename"))
    write_jdbc(rows, url, table, mode="overwrite", batch=100_000, properties=properties)
