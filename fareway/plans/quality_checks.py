"""Data tests of the staged trips and quality reports over the raw trip tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators.quality import (
    Check,
    check_not_null,
    check_references,
    quality_report,
    raise_on_error,
)
from fareway.operators.relational import bounded_broadcast, union_tagged
from fareway.plans.staging import STAGE_FHV_SQL, STAGE_GREEN_SQL, STAGE_YELLOW_SQL, stage_fhv, stage_green, stage_yellow
from fareway.plans.sql import compose_sql
from fareway.session import use_utc, work_path
from fareway.sources.tables import read_table

# Payment type codes the staged models accept.
ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)


def fhv_checks(raw: DataFrame, staged: DataFrame, zones: DataFrame, severities: Mapping[str, str] | None = None) -> list[Check]:
    """The data tests of the for-hire model: every trip has a base, and locations are known zones.

    ``severities`` gives a test's severity by 'model.column'; the others only warn.
    """
    base, severity = "dispatching_base_num", severities or {}
    checks = [("fhv_trips", "not_null", base, check_not_null(raw, base)), ("stage_fhv_trips", "not_null", base, check_not_null(staged, base))]
    checks += [("stage_fhv_trips", "relationships", c, check_references(staged, c, zones, "locationid")) for c in ("pickup_locationid", "dropoff_locationid")]
    return [Check(*check, severity.get(f"{check[0]}.{check[2]}", "warn")) for check in checks]


def staging_test_results(model: str, staged: DataFrame, zones: DataFrame, dropoff_severity: str = "warn") -> DataFrame:
    """The five data tests of one staged trip model, from one pass over its rows.

    Zone keys are broadcast to flag orphan locations. What the tests look at (ids, orphans and payment
    codes outside the accepted list) is unpivoted to one column of values. Counting how often each value
    occurs answers all five tests, so the staged rows are shuffled, sorted and read once.
    """
    keys = bounded_broadcast(zones.select(F.col("locationid").alias("_zone")).distinct())
    rows = staged.select("tripid", "pickup_locationid", "dropoff_locationid", "payment_type")
    for col, flag in (("pickup_locationid", "_pu_orphan"), ("dropoff_locationid", "_do_orphan")):
        rows = rows.join(keys, rows[col] == keys["_zone"], "left").select(
            *rows.columns, F.when(F.col(col).isNotNull() & F.col("_zone").isNull(), "orphan").alias(flag)
        )
    outside = F.when(~F.col("payment_type").isin(*ACCEPTED_PAYMENT_TYPES), F.col("payment_type").cast("string"))
    tested = rows.select("tripid", "_pu_orphan", "_do_orphan", outside.alias("_outside"))
    values = tested.unpivot([], tested.columns, "tested", "value").groupBy("tested", "value").agg(F.count(F.lit(1)).alias("n"))

    def found(column: str) -> Column:
        return (F.col("tested") == column) & F.col("value").isNotNull()

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    failures = values.agg(
        F.count_if(found("tripid") & (F.col("n") > 1)).alias("unique_failures"),
        rows_where((F.col("tested") == "tripid") & F.col("value").isNull()).alias("null_failures"),
        rows_where(found("_pu_orphan")).alias("pu_failures"),
        rows_where(found("_do_orphan")).alias("do_failures"),
        F.count_if(found("_outside")).alias("accepted_failures"),
    )

    def result(name: str, column: str, failures: str, severity: str):
        return F.struct(
            F.lit(name).alias("test_name"),
            F.lit(column).alias("column_name"),
            F.col(failures).cast("long").alias("failures"),
            F.lit(severity).alias("severity"),
        )

    # The one row of failures is unpivoted in place, so the aggregate runs once.
    results = failures.select(
        F.explode(
            F.array(
                result("unique", "tripid", "unique_failures", "warn"),
                result("not_null", "tripid", "null_failures", "warn"),
                result("relationships", "pickup_locationid", "pu_failures", "warn"),
                result("relationships", "dropoff_locationid", "do_failures", dropoff_severity),
                result("accepted_values", "payment_type", "accepted_failures", "warn"),
            )
        ).alias("t")
    )
    return results.select(
        F.lit(model).alias("model"),
        F.col("t.test_name").alias("test_name"),
        F.col("t.column_name").alias("column_name"),
        F.col("t.failures").alias("failures"),
        F.when(F.col("t.failures") == 0, F.lit("pass")).otherwise(F.col("t.severity")).alias("status"),
    )


def _checked(report: DataFrame) -> DataFrame:
    """The report, computed once and stored; raises if a test failed that is an error."""
    path = work_path(report.sparkSession, "quality-report")
    report.write.parquet(path)
    return raise_on_error(report.sparkSession.read.parquet(path))


def staging_quality_report(spark: SparkSession, root: str, fail_on_error: bool = True) -> DataFrame:
    """Failure count and status per data test of the staged green and yellow trips.

    The green dropoff relationship test is an error, which raises ``QualityError`` unless
    ``fail_on_error`` is off; every other test only warns.
    """
    use_utc(spark)
    zones = read_table(spark, root, "zones")
    green = stage_green(read_table(spark, root, "green_trips"))
    yellow = stage_yellow(read_table(spark, root, "yellow_trips"))
    report = staging_test_results("stage_green_trips", green, zones, dropoff_severity="error").unionByName(
        staging_test_results("stage_yellow_trips", yellow, zones)
    )
    return _checked(report) if fail_on_error else report


def fhv_quality_report(spark: SparkSession, root: str, severities: Mapping[str, str] | None = None) -> DataFrame:
    """Failure count and status per data test of the for-hire model, run on its staged trips.

    Raises ``QualityError`` if a test fails that ``severities`` makes an error (see ``fhv_checks``).
    """
    use_utc(spark)
    raw = read_table(spark, root, "fhv_trips")
    report = quality_report(fhv_checks(raw, stage_fhv(raw), read_table(spark, root, "zones"), severities))
    return _checked(report) if severities else report


def duplicate_trip_keys(yellow: DataFrame) -> DataFrame:
    """(vendor, pickup time) keys held by two or more raw rows, with the number of rows and of
    distinct rows (ignoring the file name)."""
    body = [c for c in yellow.columns if c != "filename"]
    keyed = yellow.where(F.col("VendorID").isNotNull())
    return (
        keyed.groupBy("VendorID", F.col("tpep_pickup_datetime").cast("timestamp").alias("tpep_pickup_datetime"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct(*body)).alias("distinct_rows"),
        )
        .where(F.col("row_count") >= 2)
    )


def invalid_payment_codes(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Raw payment codes outside the accepted list, and NULL codes, with row counts per service."""
    codes = union_tagged(
        [(yellow.select("payment_type"), "Yellow"), (green.select("payment_type"), "Green")],
        "service_type",
    )
    bad = codes.where(F.col("payment_type").isNull() | ~F.col("payment_type").isin(*ACCEPTED_PAYMENT_TYPES))
    return bad.groupBy("service_type", "payment_type").agg(F.count(F.lit(1)).alias("row_count"))


def orphan_zone_references(yellow: DataFrame, green: DataFrame, zones: DataFrame) -> DataFrame:
    """Location ids with no zone, per (service, column), with raw row counts.

    Ids are counted first, which shrinks each column to one row per id before the anti-join
    against the (broadcast) zone ids.
    """
    parts = []
    for df, service in ((yellow, "Yellow"), (green, "Green")):
        for col in ("PULocationID", "DOLocationID"):
            parts.append(
                df.where(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("locationid"))
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(service).alias("service_type"), F.lit(col).alias("column_name"),
                        "locationid", "row_count")
            )
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    keys = bounded_broadcast(zones.select(F.col("locationid")).distinct())
    return counts.join(keys, "locationid", "left_anti").select(
        "service_type", "column_name", "locationid", "row_count"
    )


# ---------------------------------------------------------------- queries over a table folder

def duplicate_trip_keys_report(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return duplicate_trip_keys(read_table(spark, root, "yellow_trips"))


def invalid_payment_codes_report(spark: SparkSession, root: str) -> DataFrame:
    return invalid_payment_codes(read_table(spark, root, "yellow_trips"), read_table(spark, root, "green_trips"))


def orphan_zone_references_report(spark: SparkSession, root: str) -> DataFrame:
    return orphan_zone_references(
        read_table(spark, root, "yellow_trips"),
        read_table(spark, root, "green_trips"),
        read_table(spark, root, "zones"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _staging_checks_sql(model: str, view: str, dropoff_severity: str) -> str:
    return f"""
  SELECT '{model}' AS model, 'unique' AS test_name, 'tripid' AS column_name,
    (SELECT count(*) FROM (SELECT tripid FROM {view} WHERE tripid IS NOT NULL
                           GROUP BY tripid HAVING count(*) > 1)) AS failures, 'warn' AS severity
  UNION ALL
  SELECT '{model}', 'not_null', 'tripid', (SELECT count(*) FROM {view} WHERE tripid IS NULL), 'warn'
  UNION ALL
  SELECT '{model}', 'relationships', 'pickup_locationid',
    (SELECT count(*) FROM {view} WHERE pickup_locationid IS NOT NULL
       AND pickup_locationid NOT IN (SELECT locationid FROM zones)), 'warn'
  UNION ALL
  SELECT '{model}', 'relationships', 'dropoff_locationid',
    (SELECT count(*) FROM {view} WHERE dropoff_locationid IS NOT NULL
       AND dropoff_locationid NOT IN (SELECT locationid FROM zones)), '{dropoff_severity}'
  UNION ALL
  SELECT '{model}', 'accepted_values', 'payment_type',
    (SELECT count(DISTINCT payment_type) FROM {view} WHERE payment_type IS NOT NULL
       AND payment_type NOT IN (1, 2, 3, 4, 5, 6)), 'warn'"""


STAGING_QUALITY_REPORT_SQL = compose_sql(
    {
        "stg_green": STAGE_GREEN_SQL,
        "stg_yellow": STAGE_YELLOW_SQL,
        "checks": _staging_checks_sql("stage_green_trips", "stg_green", "error")
        + "\n  UNION ALL"
        + _staging_checks_sql("stage_yellow_trips", "stg_yellow", "warn"),
    },
    """
SELECT model, test_name, column_name, failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM checks
""",
)

DUPLICATE_TRIP_KEYS_SQL = """
WITH counts AS (
  SELECT VendorID, tpep_pickup_datetime, count(*) AS row_count
  FROM yellow_trips WHERE VendorID IS NOT NULL
  GROUP BY VendorID, tpep_pickup_datetime HAVING count(*) >= 2
), distinct_rows AS (
  SELECT VendorID, tpep_pickup_datetime, count(*) AS distinct_rows FROM (
    SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
      trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
      fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
      congestion_surcharge
    FROM yellow_trips WHERE VendorID IS NOT NULL
  ) GROUP BY VendorID, tpep_pickup_datetime
)
SELECT c.VendorID, c.tpep_pickup_datetime, c.row_count, d.distinct_rows
FROM counts c JOIN distinct_rows d USING (VendorID, tpep_pickup_datetime)
"""

INVALID_PAYMENT_CODES_SQL = """
SELECT service_type, payment_type, count(*) AS row_count FROM (
  SELECT 'Yellow' AS service_type, payment_type FROM yellow_trips
  UNION ALL SELECT 'Green', payment_type FROM green_trips
) WHERE payment_type IS NULL OR payment_type NOT IN (1, 2, 3, 4, 5, 6)
GROUP BY service_type, payment_type
"""

ORPHAN_ZONE_REFERENCES_SQL = """
SELECT service_type, column_name, locationid, count(*) AS row_count FROM (
  SELECT 'Yellow' AS service_type, 'PULocationID' AS column_name, PULocationID AS locationid FROM yellow_trips
  UNION ALL SELECT 'Yellow', 'DOLocationID', DOLocationID FROM yellow_trips
  UNION ALL SELECT 'Green', 'PULocationID', PULocationID FROM green_trips
  UNION ALL SELECT 'Green', 'DOLocationID', DOLocationID FROM green_trips
) WHERE locationid IS NOT NULL AND locationid NOT IN (SELECT locationid FROM zones)
GROUP BY service_type, column_name, locationid
"""

FHV_QUALITY_REPORT_SQL = f"""
WITH staged AS ({STAGE_FHV_SQL}),
results AS (
  SELECT 'fhv_trips' AS model, 'not_null' AS test_name, 'dispatching_base_num' AS column_name,
    count(*) FILTER (dispatching_base_num IS NULL) AS failures FROM fhv_trips
  UNION ALL
  SELECT 'stage_fhv_trips', 'not_null', 'dispatching_base_num', count(*) FILTER (dispatching_base_num IS NULL) FROM staged
  UNION ALL
  SELECT 'stage_fhv_trips', 'relationships', 'pickup_locationid', count(*) FROM staged
  WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT locationid FROM zones)
  UNION ALL
  SELECT 'stage_fhv_trips', 'relationships', 'dropoff_locationid', count(*) FROM staged
  WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT locationid FROM zones)
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status FROM results
"""
