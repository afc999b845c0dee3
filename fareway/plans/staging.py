"""Staging models: raw monthly trip rows to typed, de-duplicated, keyed trips; the zone dimension.

Green and yellow trips share one plan driven by their column names. Per (vendor, pickup time)
one row survives: the first by the remaining staged columns, ascending with NULLs last, which makes
the staged trip deterministic. The ``row_number() == 1`` filter is planned with a partial group
limit before the shuffle, so whole repeats are dropped map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.columns import (
    money,
    payment_label,
    replace_text,
    safe_cast,
    surrogate_key,
    time_text,
)
from fareway.operators.relational import dedupe, require_not_null
from fareway.session import use_utc, work_path
from fareway.sources.tables import materialize, read_table

MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)

# Raw columns that the staged green and yellow models leave out.
UNSTAGED_COLUMNS = ("congestion_surcharge", "filename")


def _stage_cab_trips(raw: DataFrame, pickup: str, dropoff: str, trip_type: Column, ehail_fee: Column) -> DataFrame:
    trips = require_not_null(raw, ["VendorID"])
    rest = [c for c in raw.columns if c not in ("VendorID", pickup)]
    # Rows that differ only in unstaged columns at the end give the same staged trip, so these are not shuffled.
    while rest[-1] in UNSTAGED_COLUMNS:
        rest.pop()
    # The high-cardinality pickup time leads the keys so that sort prefixes tell rows apart.
    kept = dedupe(trips, [pickup, "VendorID"], [F.col(c).asc_nulls_last() for c in rest])

    def code(c: str) -> Column:
        # Codes are cast leniently: a value that does not convert becomes NULL.
        return safe_cast(c, "bigint")

    return kept.select(
        surrogate_key(F.col("VendorID"), time_text(pickup)).alias("tripid"),
        code("VendorID").alias("vendorid"),
        code("RatecodeID").alias("ratecodeid"),
        code("PULocationID").alias("pickup_locationid"),
        code("DOLocationID").alias("dropoff_locationid"),
        F.col(pickup).cast("timestamp").alias("pickup_datetime"),
        F.col(dropoff).cast("timestamp").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        code("passenger_count").alias("passenger_count"),
        money("trip_distance").alias("trip_distance"),
        trip_type.alias("trip_type"),
        money("fare_amount").alias("fare_amount"),
        money("extra").alias("extra"),
        money("mta_tax").alias("mta_tax"),
        money("tip_amount").alias("tip_amount"),
        money("tolls_amount").alias("tolls_amount"),
        ehail_fee.alias("ehail_fee"),
        money("improvement_surcharge").alias("improvement_surcharge"),
        money("total_amount").alias("total_amount"),
        safe_cast("payment_type", "bigint", 0).alias("payment_type"),
        payment_label(F.coalesce(F.col("payment_type"), F.lit(0))).alias("payment_type_description"),
    )


def stage_green(raw: DataFrame) -> DataFrame:
    """Staged green trips (21 columns), keyed by ``tripid``."""
    return _stage_cab_trips(
        raw,
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        safe_cast("trip_type", "bigint"),
        money("ehail_fee"),
    )


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Staged yellow trips: green's plan with trip_type 1 and ehail_fee 0."""
    return _stage_cab_trips(
        raw,
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        F.lit(1).cast("bigint"),
        F.lit(0).cast("decimal(18,2)"),
    )


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Staged for-hire trips: rows without a base dropped, keyed by (base, pickup); no dedupe."""
    trips = require_not_null(raw, ["dispatching_base_num"])
    return trips.select(
        surrogate_key(F.col("dispatching_base_num"), time_text("pickup_datetime")).alias("tripid"),
        F.col("dispatching_base_num"),
        safe_cast("PUlocationID", "bigint").alias("pickup_locationid"),
        safe_cast("DOlocationID", "bigint").alias("dropoff_locationid"),
        F.col("pickup_datetime").cast("timestamp").alias("pickup_datetime"),
        F.col("dropOff_datetime").cast("timestamp").alias("dropoff_datetime"),
        safe_cast(F.nullif(F.col("SR_Flag"), F.lit("")), "int").alias("sr_flag"),
    )


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Zone lookup with the 'Boro' service zone renamed 'Green' (case-sensitive, every occurrence)."""
    return zones.select(
        F.col("locationid"),
        F.col("borough"),
        F.col("zone"),
        replace_text("service_zone", "Boro", "Green").alias("service_zone"),
    )


# ---------------------------------------------------------------- queries over a table folder

def stage_green_trips(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return stage_green(read_table(spark, root, "green_trips"))


def stage_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return stage_yellow(read_table(spark, root, "yellow_trips"))


def stage_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return stage_fhv(read_table(spark, root, "fhv_trips"))


def zone_dimension_table(spark: SparkSession, root: str) -> DataFrame:
    return zone_dimension(read_table(spark, root, "zones"))


def publish_green_trips(spark: SparkSession, root: str, name: str = "stg_green_trips") -> DataFrame:
    """Staged green trips, published as the view ``name``."""
    return materialize(stage_green_trips(spark, root), name)


def publish_zone_dimension(spark: SparkSession, root: str, name: str = "dim_zones") -> DataFrame:
    """The zone dimension, stored as the table ``name``."""
    return materialize(zone_dimension_table(spark, root), name, "table", work_path(spark, name))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The same staging written as plain SQL over the raw tables, used to test the plans above.
STAGE_GREEN_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY VendorID, lpep_pickup_datetime
    ORDER BY lpep_dropoff_datetime ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST,
      RatecodeID ASC NULLS LAST, PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST,
      passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, fare_amount ASC NULLS LAST,
      extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST,
      tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST, improvement_surcharge ASC NULLS LAST,
      total_amount ASC NULLS LAST, payment_type ASC NULLS LAST, trip_type ASC NULLS LAST,
      congestion_surcharge ASC NULLS LAST, filename ASC NULLS LAST) AS rn
  FROM green_trips
  WHERE VendorID IS NOT NULL
)
SELECT
  md5(concat_ws('-', CAST(VendorID AS VARCHAR),
      coalesce(strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_fareway_null_'))) AS tripid,
  CAST(VendorID AS BIGINT) AS vendorid,
  CAST(RatecodeID AS BIGINT) AS ratecodeid,
  CAST(PULocationID AS BIGINT) AS pickup_locationid,
  CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
  lpep_pickup_datetime AS pickup_datetime,
  lpep_dropoff_datetime AS dropoff_datetime,
  store_and_fwd_flag,
  CAST(passenger_count AS BIGINT) AS passenger_count,
  trip_distance,
  CAST(trip_type AS BIGINT) AS trip_type,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
  total_amount,
  CAST(coalesce(payment_type, 0) AS BIGINT) AS payment_type,
  CASE coalesce(payment_type, 0)
    WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
    ELSE 'EMPTY' END AS payment_type_description
FROM ranked
WHERE rn = 1
"""

STAGE_YELLOW_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY VendorID, tpep_pickup_datetime
    ORDER BY tpep_dropoff_datetime ASC NULLS LAST, passenger_count ASC NULLS LAST,
      trip_distance ASC NULLS LAST, RatecodeID ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST,
      PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST, payment_type ASC NULLS LAST,
      fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST,
      tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, improvement_surcharge ASC NULLS LAST,
      total_amount ASC NULLS LAST, congestion_surcharge ASC NULLS LAST, filename ASC NULLS LAST) AS rn
  FROM yellow_trips
  WHERE VendorID IS NOT NULL
)
SELECT
  md5(concat_ws('-', CAST(VendorID AS VARCHAR),
      coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_fareway_null_'))) AS tripid,
  CAST(VendorID AS BIGINT) AS vendorid,
  CAST(RatecodeID AS BIGINT) AS ratecodeid,
  CAST(PULocationID AS BIGINT) AS pickup_locationid,
  CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
  tpep_pickup_datetime AS pickup_datetime,
  tpep_dropoff_datetime AS dropoff_datetime,
  store_and_fwd_flag,
  CAST(passenger_count AS BIGINT) AS passenger_count,
  trip_distance,
  CAST(1 AS BIGINT) AS trip_type,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  CAST(0 AS DECIMAL(18,2)) AS ehail_fee,
  improvement_surcharge, total_amount,
  CAST(coalesce(payment_type, 0) AS BIGINT) AS payment_type,
  CASE coalesce(payment_type, 0)
    WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
    ELSE 'EMPTY' END AS payment_type_description
FROM ranked
WHERE rn = 1
"""

STAGE_FHV_SQL = """
SELECT
  md5(concat_ws('-', dispatching_base_num,
      coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_fareway_null_'))) AS tripid,
  dispatching_base_num,
  CAST(PUlocationID AS BIGINT) AS pickup_locationid,
  CAST(DOlocationID AS BIGINT) AS dropoff_locationid,
  pickup_datetime,
  dropOff_datetime AS dropoff_datetime,
  TRY_CAST(nullif(SR_Flag, '') AS INTEGER) AS sr_flag
FROM fhv_trips
WHERE dispatching_base_num IS NOT NULL
"""

ZONE_DIMENSION_SQL = """
SELECT locationid, borough, zone, replace(service_zone, 'Boro', 'Green') AS service_zone
FROM zones
"""
