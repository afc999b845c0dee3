"""Load and layout jobs over the raw monthly trip tables.

* ``load_trip_month``: one monthly file into the service's merged table, unseen fingerprints only
* ``backfill_trip_months``: a range of months for several services, equal to monthly loads in order
* ``load_trip_folder``: a folder of monthly CSV files of all services, with a report per file
* ``land_raw_month``: raw files into a raw zone partitioned by service, year and month
* ``write_clustered_trips``: yellow trips partitioned by pickup day, sorted by vendor within a day
* ``rewrite_trip_files``: one month as a fixed number of even Parquet files, with a file report

Each job writes under a folder it is given; the ``*_report`` functions run a job in a fresh folder
under the session's shared checkpoint folder and return what it stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareway.operators.loading import (
    PARTITION_COLUMN,
    SERVICES,
    backfill,
    conform_month,
    counted_by_file,
    file_month,
    insert_unseen,
    load_month,
    merged_schema,
    month_list,
    rows_of_months,
    run_month,
    with_source_file,
)
from fareway.schemas import ddl_schema
from fareway.session import use_utc, work_path
from fareway.sources.files import land_raw, read_day_range, write_clustered, write_parquet_files
from fareway.sources.tables import read_csv, read_table

RAW_TABLES = {"yellow": "yellow_trips", "green": "green_trips", "fhv": "fhv_trips"}


def _merged_columns(service: str) -> list[str]:
    return [f for f in merged_schema(SERVICES[service]).fieldNames() if f != PARTITION_COLUMN]


def load_trip_month(spark: SparkSession, root: str, target_path: str, service: str = "yellow",
                    filename: str = "yellow_tripdata_2019-10.csv") -> DataFrame:
    """Load one monthly file of ``service`` into its merged table at ``target_path``."""
    use_utc(spark)
    raw = read_table(spark, root, RAW_TABLES[service]).where(F.col("filename") == filename)
    return load_month(spark, raw, SERVICES[service], target_path).select(*_merged_columns(service))


def load_csv_month(spark: SparkSession, path: str, target_path: str, schema: StructType, service: str = "yellow") -> DataFrame:
    """Load a monthly CSV file of ``service``, plain or gzip, into its merged table at ``target_path``.

    ``schema`` declares the file's columns; each row is stamped with the name of its file.
    """
    use_utc(spark)
    raw = with_source_file(read_csv(spark, path, schema))
    return load_month(spark, raw, SERVICES[service], target_path).select(*_merged_columns(service))


LOAD_REPORT = ddl_schema("service string, filename string, rows_read bigint, rows_inserted bigint, rows_skipped bigint")


def load_trip_folder(spark: SparkSession, folder: str, target_root: str) -> DataFrame:
    """Load all monthly trip files in ``folder`` into the merged tables ``<target_root>/<service>``.

    Files are header CSV, plain or gzip, named ``<service>_tripdata_YYYY-MM.csv``; those of a service share
    their order of columns. Returns one row per file: rows read, inserted and skipped because an earlier month
    or the table holds them. Loading the folder again inserts nothing. A gzip file can't be split, so each one is
    unpacked once, into Parquet, and all further work spreads over the cluster.
    """
    use_utc(spark)
    paths = [row.path for row in spark.read.format("binaryFile").load(folder).select("path").collect()]
    unpacked, report = work_path(spark, "unpacked"), []
    for service, spec in SERVICES.items():
        files = {path.rsplit("/", 1)[1]: path for path in sorted(paths) if path.rsplit("/", 1)[1].startswith(f"{service}_")}
        if not files:
            continue
        trips = conform_month(with_source_file(read_csv(spark, list(files.values()))), spec)
        trips, rows_read = counted_by_file(trips, list(files))
        trips.write.parquet(f"{unpacked}/{service}")
        inserted = insert_unseen(spark.read.parquet(f"{unpacked}/{service}"), spec, f"{target_root}/{service}", list(files))
        report += [(service, name, read, new, read - new) for name, read, new in zip(files, rows_read(), inserted)]
    return spark.createDataFrame(report, LOAD_REPORT)


def backfill_trip_months(spark: SparkSession, root: str, target_root: str,
                         services: Sequence[str] = ("yellow", "green"),
                         first: str = "2019-01", last: str = "2020-12", run_date=None) -> dict[str, DataFrame]:
    """Backfill each service's merged table (``<target_root>/<service>``) over a month range, or
    over the month of ``run_date``."""
    use_utc(spark)
    months = [run_month(run_date)] if run_date is not None else month_list(first, last)
    out = {}
    for service in services:
        raw = read_table(spark, root, RAW_TABLES[service])
        table = backfill(spark, raw, SERVICES[service], months, f"{target_root}/{service}")
        out[service] = table.select(*_merged_columns(service))
    return out


def fhv_backfill_months(spark: SparkSession, root: str, first: str = "2019-01", last: str = "2020-12") -> DataFrame:
    """The merged for-hire table after a backfill of a month range into a fresh folder."""
    return backfill_trip_months(spark, root, work_path(spark, "fhv-backfill"), ("fhv",), first, last)["fhv"]


def land_raw_month(spark: SparkSession, root: str, zone_root: str, service: str = "yellow",
                   months: Sequence[str] | None = None) -> DataFrame:
    """Land monthly raw files in the raw zone; year and month come from the file name."""
    use_utc(spark)
    raw = read_table(spark, root, RAW_TABLES[service])
    if months is not None:
        raw = rows_of_months(raw, months)
    ym = file_month(F.col("filename"))
    raw = raw.withColumns({
        "year": F.substring(ym, 1, 4).cast("int"),
        "month": F.substring(ym, 6, 2).cast("int"),
    })
    ts = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "timestamp_ntz"]
    raw = raw.withColumns({c: F.col(c).cast("timestamp") for c in ts})
    land_raw(raw, zone_root, service)
    return read_raw_zone(spark, zone_root, service)


def read_raw_zone(spark: SparkSession, zone_root: str, service: str) -> DataFrame:
    """One service of the raw zone, with its service, year and month columns."""
    zone = spark.read.option("basePath", zone_root).parquet(f"{zone_root}/service={service}")
    return zone.withColumns({"year": F.col("year").cast("int"), "month": F.col("month").cast("int")})


def write_clustered_trips(spark: SparkSession, root: str, table_path: str) -> DataFrame:
    """Yellow trips stored by pickup day and sorted by vendor within each day."""
    use_utc(spark)
    yellow = read_table(spark, root, "yellow_trips")
    yellow = yellow.withColumns({
        "tpep_pickup_datetime": F.col("tpep_pickup_datetime").cast("timestamp"),
        "tpep_dropoff_datetime": F.col("tpep_dropoff_datetime").cast("timestamp"),
    })
    write_clustered(yellow, table_path, "tpep_pickup_datetime", ["VendorID"])
    return spark.read.schema(_clustered_schema(yellow)).parquet(table_path)


def _clustered_schema(yellow: DataFrame):
    return yellow.withColumn("pickup_date", F.to_date("tpep_pickup_datetime")).schema


def distinct_vendors_in_days(spark: SparkSession, table_path: str, schema, first="2020-03-01",
                             last="2020-03-15") -> DataFrame:
    """Distinct vendors of the clustered table in an inclusive range of days (partition-pruned)."""
    rows = read_day_range(spark, table_path, schema, "pickup_date", first, last)
    return rows.select("VendorID").distinct()


def rewrite_trip_files(spark: SparkSession, root: str, out_path: str,
                       filename: str = "yellow_tripdata_2019-10.csv", files: int = 4) -> DataFrame:
    """One monthly file's rows rewritten as ``files`` even Parquet files; per-file report."""
    use_utc(spark)
    month = read_table(spark, root, "yellow_trips").where(F.col("filename") == filename)
    return write_parquet_files(month, out_path, files)


# ---------------------------------------------------------------- runs in fresh folders

def load_trip_month_report(spark: SparkSession, root: str) -> DataFrame:
    return load_trip_month(spark, root, work_path(spark, "merged-yellow"))


def backfill_trip_months_report(spark: SparkSession, root: str) -> DataFrame:
    return backfill_trip_months(spark, root, work_path(spark, "backfill"))["yellow"]


def land_raw_month_report(spark: SparkSession, root: str) -> DataFrame:
    return land_raw_month(spark, root, work_path(spark, "raw-zone"))


def write_clustered_trips_report(spark: SparkSession, root: str) -> DataFrame:
    return write_clustered_trips(spark, root, work_path(spark, "yellow-by-day"))


def distinct_vendors_in_days_report(spark: SparkSession, root: str) -> DataFrame:
    path = work_path(spark, "yellow-by-day")
    stored = write_clustered_trips(spark, root, path)
    return distinct_vendors_in_days(spark, path, stored.schema)


def rewrite_trip_files_report(spark: SparkSession, root: str) -> DataFrame:
    return rewrite_trip_files(spark, root, work_path(spark, "yellow-files"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_YELLOW_MERGED_SELECT = """
  unhex(md5(concat(coalesce(CAST(VendorID AS VARCHAR), ''),
    coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), ''),
    coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), ''),
    coalesce(CAST(PULocationID AS VARCHAR), ''), coalesce(CAST(DOLocationID AS VARCHAR), '')))) AS unique_row_id,
  filename, CAST(VendorID AS VARCHAR) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
  passenger_count, trip_distance, CAST(RatecodeID AS VARCHAR) AS RatecodeID, store_and_fwd_flag,
  CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID,
  payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
  total_amount, congestion_surcharge"""

LOAD_TRIP_MONTH_SQL = f"""
SELECT {_YELLOW_MERGED_SELECT}
FROM yellow_trips WHERE filename = 'yellow_tripdata_2019-10.csv'
"""

BACKFILL_TRIP_MONTHS_SQL = f"""
WITH merged AS (
  SELECT {_YELLOW_MERGED_SELECT}, regexp_extract(filename, '(\\d{{4}}-\\d{{2}})', 1) AS file_month
  FROM yellow_trips
  WHERE regexp_extract(filename, '(\\d{{4}}-\\d{{2}})', 1) BETWEEN '2019-01' AND '2020-12'
), first_month AS (
  SELECT unique_row_id, min(file_month) AS file_month FROM merged GROUP BY unique_row_id
)
SELECT m.* EXCLUDE (file_month)
FROM merged m JOIN first_month f ON m.unique_row_id = f.unique_row_id AND m.file_month = f.file_month
"""

LAND_RAW_MONTH_SQL = """
SELECT *, 'yellow' AS service,
  CAST(substr(regexp_extract(filename, '(\\d{4}-\\d{2})', 1), 1, 4) AS INTEGER) AS year,
  CAST(substr(regexp_extract(filename, '(\\d{4}-\\d{2})', 1), 6, 2) AS INTEGER) AS month
FROM yellow_trips
"""

WRITE_CLUSTERED_TRIPS_SQL = """
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips
"""

DISTINCT_VENDORS_IN_DAYS_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2020-03-01' AND DATE '2020-03-15'
"""
