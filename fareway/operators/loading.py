"""Incremental loading: conform monthly trip files, fingerprint their rows and insert the unseen
ones into a merged table partitioned by pickup day.

The merge is an anti-join on (pickup_day, unique_row_id). The fingerprint hashes the pickup
time, so a matching row can only sit in the batch's own pickup days: the target is first
semi-joined to those days, which dynamic partition pruning turns into a partition filter, so
only those days of the target are read instead of all of it. Rows are only ever appended; nothing is
updated, and rows repeated inside one file are all kept.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fareway.functions.columns import money, row_fingerprint, time_text
from fareway.schemas import ddl_schema
from fareway.session import work_path


@dataclass(frozen=True)
class ServiceSpec:
    """Column layout of one trip service's monthly files and merged table."""

    name: str
    pickup: str
    dropoff: str
    fingerprint: tuple[str, ...]
    # (column, target type) in merged-table order, after unique_row_id and filename.
    columns: tuple[tuple[str, str], ...]


_MONEY = "decimal(18,2)"

YELLOW = ServiceSpec(
    "yellow",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"),
    (
        ("VendorID", "string"), ("tpep_pickup_datetime", "timestamp"), ("tpep_dropoff_datetime", "timestamp"),
        ("passenger_count", "int"), ("trip_distance", _MONEY), ("RatecodeID", "string"),
        ("store_and_fwd_flag", "string"), ("PULocationID", "string"), ("DOLocationID", "string"),
        ("payment_type", "int"), ("fare_amount", _MONEY), ("extra", _MONEY), ("mta_tax", _MONEY),
        ("tip_amount", _MONEY), ("tolls_amount", _MONEY), ("improvement_surcharge", _MONEY),
        ("total_amount", _MONEY), ("congestion_surcharge", _MONEY),
    ),
)

GREEN = ServiceSpec(
    "green",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    ("VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID"),
    (
        ("VendorID", "string"), ("lpep_pickup_datetime", "timestamp"), ("lpep_dropoff_datetime", "timestamp"),
        ("store_and_fwd_flag", "string"), ("RatecodeID", "string"), ("PULocationID", "string"),
        ("DOLocationID", "string"), ("passenger_count", "int"), ("trip_distance", _MONEY),
        ("fare_amount", _MONEY), ("extra", _MONEY), ("mta_tax", _MONEY), ("tip_amount", _MONEY),
        ("tolls_amount", _MONEY), ("ehail_fee", _MONEY), ("improvement_surcharge", _MONEY),
        ("total_amount", _MONEY), ("payment_type", "int"), ("trip_type", "int"),
        ("congestion_surcharge", _MONEY),
    ),
)

FHV = ServiceSpec(
    "fhv",
    "pickup_datetime",
    "dropOff_datetime",
    ("dispatching_base_num", "pickup_datetime", "dropOff_datetime", "PUlocationID", "DOlocationID"),
    (
        ("dispatching_base_num", "string"), ("pickup_datetime", "timestamp"), ("dropOff_datetime", "timestamp"),
        ("PUlocationID", "string"), ("DOlocationID", "string"), ("SR_Flag", "int"),
    ),
)

SERVICES = {s.name: s for s in (YELLOW, GREEN, FHV)}

PARTITION_COLUMN = "pickup_day"

COMMENTS = {
    "unique_row_id": "MD5 of vendor or base, both times and both locations; rows with a known one aren't loaded again",
    "filename": "Monthly file that the row came in",
    "vendorid": "Provider of the trip record",
    "dispatching_base_num": "Licence number of the base that dispatched the trip",
    "pickup_datetime": "Start of the trip, local wall-clock time",
    "dropoff_datetime": "End of the trip, local wall-clock time",
    "passenger_count": "Passengers, as entered by the person driving",
    "trip_distance": "Metered distance in miles",
    "ratecodeid": "Rate in effect at the end of the trip",
    "store_and_fwd_flag": "Y if the record was held in the vehicle before it was sent",
    "pulocationid": "Zone in which the trip began",
    "dolocationid": "Zone in which the trip ended",
    "sr_flag": "1 for a shared ride, else NULL",
    "payment_type": "How the passenger paid, as a code",
    "trip_type": "1 for a street hail, 2 for a dispatched trip",
    "fare_amount": "Metered fare in dollars",
    "extra": "Rush-hour and overnight charges in dollars",
    "mta_tax": "Transit tax in dollars",
    "tip_amount": "Tips paid by card, in dollars",
    "tolls_amount": "Tolls in dollars",
    "ehail_fee": "Fee for electronic hailing in dollars",
    "improvement_surcharge": "Surcharge at the start of the trip in dollars",
    "total_amount": "All charges without cash tips, in dollars",
    "congestion_surcharge": "Congestion surcharge in dollars",
    PARTITION_COLUMN: "Day on which the trip began; the table is partitioned by it",
}


def merged_schema(spec: ServiceSpec) -> StructType:
    """Schema of a service's merged table: every column with a comment, the partition column last."""
    ddl = ", ".join([f"`{c}` {t}" for c, t in spec.columns])
    body = ddl_schema(f"unique_row_id binary, filename string, {ddl}, {PARTITION_COLUMN} date")
    comment = lambda name: COMMENTS[name.lower().removeprefix("tpep_").removeprefix("lpep_")]
    return StructType([StructField(f.name, f.dataType, True, {"comment": comment(f.name)}) for f in body.fields])


def _conform_value(raw: DataFrame, col: str, dtype: str) -> Column:
    c = F.col(col)
    if col == "SR_Flag":
        return F.nullif(c.cast("string"), F.lit("")).try_cast("int")
    if dtype == _MONEY:
        return money(c)
    return c.cast(dtype)


def conform_month(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Raw monthly rows to the merged-table layout: fingerprint, file name, cast columns and the
    pickup day. Codes become text; trip times keep their wall-clock value as UTC instants."""
    fp_parts = [time_text(c) if c in (spec.pickup, spec.dropoff) else F.col(c) for c in spec.fingerprint]
    return raw.select(
        row_fingerprint(fp_parts).alias("unique_row_id"),
        F.col("filename"),
        *[_conform_value(raw, c, t).alias(c) for c, t in spec.columns],
        F.to_date(F.col(spec.pickup)).alias(PARTITION_COLUMN),
    )


def with_source_file(df: DataFrame, name: str = "filename") -> DataFrame:
    """Stamp each row with the name of the file it was read from."""
    return df.withColumn(name, F.col("_metadata.file_name"))


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = (),
                 reset: bool = False) -> DataFrame:
    """Create an empty partitioned Parquet table at ``path`` if none exists; ``reset`` empties it.

    Returns the table. An existing table is left as it is.
    """
    exists = _table_exists(spark, path)
    if reset or not exists:
        spark.createDataFrame([], schema).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(schema).parquet(path)


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def counted_by_file(rows: DataFrame, files: Sequence[str]) -> tuple[DataFrame, Callable[[], list[int]]]:
    """``rows``, and a function that gives how many of them came from each of ``files`` once they are written.

    Rows are counted as they pass, so the counts need no further scan.
    """
    written = Observation()
    counts = [F.count_if(F.col("filename") == name).alias(str(i)) for i, name in enumerate(files)]
    if counts:
        rows = rows.observe(written, *counts)
    return rows, lambda: [written.get[str(i)] for i in range(len(files))]


def append_partitioned(df: DataFrame, path: str, schema: StructType, files: Sequence[str] = ()) -> list[int]:
    """Append rows to a day-partitioned table; returns how many came from each of ``files``.

    The rebalance hint lets adaptive execution gather each day into few files and split a
    day that holds a large share of the rows over several tasks.
    """
    rows, counts = counted_by_file(df.to(schema).hint("rebalance", PARTITION_COLUMN), files)
    rows.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)
    return counts()


def merge_new_rows(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``target``; repeats inside the batch are all kept.

    When the first key column is the target's partition column, the target is first cut down
    to the batch's partitions with a semi-join, which dynamic partition pruning turns into a
    partition filter on the target scan (an anti-join alone would read every partition).
    """
    part = key[0]
    seen = target.select(*key).join(batch.select(part).distinct(), part, "left_semi")
    return batch.join(seen, list(key), "left_anti")


def load_month(spark: SparkSession, raw_month: DataFrame, spec: ServiceSpec, target_path: str) -> DataFrame:
    """Load one monthly file into the service's merged table at ``target_path``.

    Creates the table if absent, appends the file's rows whose fingerprint it lacks, and returns
    the table. Loading the same file again appends nothing.
    """
    schema = merged_schema(spec)
    target = ensure_table(spark, target_path, schema, [PARTITION_COLUMN])
    batch = conform_month(raw_month, spec)
    new_rows = merge_new_rows(target, batch, [PARTITION_COLUMN, "unique_row_id"])
    append_partitioned(new_rows, target_path, schema)
    return spark.read.schema(schema).parquet(target_path)


def file_month(filename: Column) -> Column:
    """'YYYY-MM' of a monthly file name such as 'yellow_tripdata_2019-10.csv'."""
    return F.regexp_extract(filename, r"(\d{4}-\d{2})", 1)


def month_list(first: str, last: str) -> list[str]:
    """Months 'YYYY-MM' from first to last inclusive."""
    y, m = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def run_month(run_date) -> str:
    """The month a run date stands for, as 'YYYY-MM'."""
    d = run_date if isinstance(run_date, _dt.date) else _dt.date.fromisoformat(str(run_date))
    return f"{d.year:04d}-{d.month:02d}"


def rows_of_months(raw: DataFrame, months: Sequence[str]) -> DataFrame:
    """Rows of the monthly files of some months ('YYYY-MM').

    The months' file names are looked up first, one per monthly file, so the filter on them reaches the scan.
    """
    names = raw.select("filename").distinct().where(file_month(F.col("filename")).isin(*months)).collect()
    return raw.where(F.col("filename").isin([row.filename for row in names]))


def insert_unseen(batch: DataFrame, spec: ServiceSpec, target_path: str, files: Sequence[str] = ()) -> list[int]:
    """Insert conformed rows of several monthly files, equal to loading the files month by month.

    A fingerprint's rows are kept only from the earliest file holding it (all of that file's
    repeats), then rows already in the target are dropped, and the rest is appended once. Only
    fingerprints are shuffled to find those in files of several months. These are usually few and are stored,
    so that the planner knows their number and can leave the rows where they are until they are written.
    Returns the rows inserted from each of ``files``.
    """
    spark, schema = batch.sparkSession, merged_schema(spec)
    target = ensure_table(spark, target_path, schema, [PARTITION_COLUMN])
    month = F.coalesce(F.regexp_replace(file_month(F.col("filename")), "-", "").try_cast("int"), F.lit(0))
    months = batch.groupBy("unique_row_id").agg(F.min(month).alias("_first"), F.max(month).alias("_last"))
    path = work_path(spark, "repeated-fingerprints")
    months.where("_first < _last").select("unique_row_id", "_first").write.parquet(path)
    repeated = spark.read.parquet(path)
    later = (batch["unique_row_id"] == repeated["unique_row_id"]) & (month > repeated["_first"])
    rows = batch.join(repeated, later, "left_anti")
    if not target.isEmpty():
        rows = merge_new_rows(target, rows, [PARTITION_COLUMN, "unique_row_id"])
    return append_partitioned(rows, target_path, schema, files)


def backfill(spark: SparkSession, raw: DataFrame, spec: ServiceSpec, months: Sequence[str], target_path: str) -> DataFrame:
    """Load a range of monthly files in one pass, equal to loading each month in order."""
    insert_unseen(conform_month(rows_of_months(raw, months), spec), spec, target_path)
    return spark.read.schema(merged_schema(spec)).parquet(target_path)
