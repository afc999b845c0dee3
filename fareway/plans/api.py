"""Ingest of the paged JSON ride API and the mean trip length of its rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.columns import boundaries_crossed, parse_timestamp
from fareway.schemas import ddl_schema
from fareway.session import use_utc, work_path
from fareway.sources.paged import drop_empty_columns, records_from_pages, snake_columns
from fareway.sources.tables import read_table

# One ride record of the API, by its field names.
API_RIDE_SCHEMA = ddl_schema(
    "vendor_name string, Trip_Pickup_DateTime string, Trip_Dropoff_DateTime string, "
    "Passenger_Count bigint, Trip_Distance double, Start_Lon double, Start_Lat double, "
    "Rate_Code string, store_and_forward string, Payment_Type string, Fare_Amt double, "
    "surcharge double, mta_tax double, Tip_Amt double, Tolls_Amt double, Total_Amt double"
)
API_TIME_FIELDS = ("Trip_Pickup_DateTime", "Trip_Dropoff_DateTime")


def ride_records(pages: DataFrame, first_page: int = 1) -> DataFrame:
    """API pages to ride records: snake_case names, times as UTC instants, and fields that are
    NULL in every record left out."""
    records = records_from_pages(pages, API_RIDE_SCHEMA, first_page)
    records = records.withColumns({c: parse_timestamp(c) for c in API_TIME_FIELDS})
    return snake_columns(drop_empty_columns(records))


def ingest_rides(spark: SparkSession, pages: DataFrame, table_path: str) -> DataFrame:
    """Write the API's ride records as a Parquet table and return the stored rows."""
    use_utc(spark)
    ride_records(pages).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def mean_trip_minutes(rides: DataFrame) -> DataFrame:
    """Mean number of minute boundaries crossed between pickup and dropoff, over rides with both
    times."""
    both = rides.where(F.col("trip_pickup_date_time").isNotNull() & F.col("trip_dropoff_date_time").isNotNull())
    minutes = boundaries_crossed("trip_pickup_date_time", "trip_dropoff_date_time", "minute")
    return both.agg(F.avg(minutes.cast("double")).alias("avg_trip_minutes"))


# ---------------------------------------------------------------- queries over a table folder

def paged_api_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    return ingest_rides(spark, read_table(spark, root, "api_pages"), work_path(spark, "api-rides"))


def api_mean_trip_minutes_report(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return mean_trip_minutes(ride_records(read_table(spark, root, "api_pages")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_API_PAGES_READ = """
pages AS (SELECT page_number, body FROM api_pages WHERE page_number >= 1),
stop AS (
  SELECT CASE WHEN NOT EXISTS (SELECT 1 FROM pages WHERE page_number = 1) THEN 1
    ELSE least(
      coalesce((SELECT min(page_number) FROM pages
                WHERE coalesce(json_array_length(body), 0) = 0), 4611686018427387904),
      coalesce((SELECT min(a.page_number + 1) FROM pages a
                WHERE NOT EXISTS (SELECT 1 FROM pages b WHERE b.page_number = a.page_number + 1)),
               4611686018427387904))
  END AS s
),
records AS (
  SELECT unnest(json_transform(body, '[{"vendor_name": "VARCHAR", "Trip_Pickup_DateTime": "VARCHAR",
    "Trip_Dropoff_DateTime": "VARCHAR", "Passenger_Count": "BIGINT", "Trip_Distance": "DOUBLE",
    "Start_Lon": "DOUBLE", "Start_Lat": "DOUBLE", "Payment_Type": "VARCHAR", "Fare_Amt": "DOUBLE",
    "surcharge": "DOUBLE", "mta_tax": "DOUBLE", "Tip_Amt": "DOUBLE", "Tolls_Amt": "DOUBLE",
    "Total_Amt": "DOUBLE"}]')) AS r
  FROM pages, stop WHERE page_number < stop.s
),
rides AS (
  SELECT r.vendor_name,
    TRY_STRPTIME(r.Trip_Pickup_DateTime, '%Y-%m-%d %H:%M:%S') AS trip_pickup_date_time,
    TRY_STRPTIME(r.Trip_Dropoff_DateTime, '%Y-%m-%d %H:%M:%S') AS trip_dropoff_date_time,
    r.Passenger_Count AS passenger_count, r.Trip_Distance AS trip_distance, r.Start_Lon AS start_lon,
    r.Start_Lat AS start_lat, r.Payment_Type AS payment_type, r.Fare_Amt AS fare_amt,
    r.surcharge AS surcharge, r.mta_tax AS mta_tax, r.Tip_Amt AS tip_amt, r.Tolls_Amt AS tolls_amt,
    r.Total_Amt AS total_amt
  FROM records
)"""

PAGED_API_INGEST_SQL = f"""
WITH {_API_PAGES_READ.strip()}
SELECT * FROM rides
"""

API_MEAN_TRIP_MINUTES_SQL = f"""
WITH {_API_PAGES_READ.strip()}
SELECT avg(CAST(date_diff('minute', date_trunc('minute', trip_pickup_date_time),
                                     date_trunc('minute', trip_dropoff_date_time)) AS DOUBLE)) AS avg_trip_minutes
FROM rides
WHERE trip_pickup_date_time IS NOT NULL AND trip_dropoff_date_time IS NOT NULL
"""
