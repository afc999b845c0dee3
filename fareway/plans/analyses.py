"""Analytical queries over the raw trip tables: histograms, top-1 reports, counts and ranges.

Dates, zones and thresholds are parameters with the usual defaults. Top-1 reports break ties
explicitly (NULLs last, then the group key) so the answer does not depend on task order.
Zone names are resolved with joins, never by collecting names to the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.columns import bucketize, elapsed_hours, truncate_time
from fareway.operators.relational import (
    bounded_broadcast,
    count_rows,
    distinct_values,
    filter_dates,
    filter_period,
    top_k,
    union_tagged,
)
from fareway.plans.staging import STAGE_YELLOW_SQL, stage_yellow
from fareway.plans.sql import compose_sql
from fareway.session import use_utc
from fareway.sources.tables import read_table

# Distance bands (right-closed edges in miles) and their labels; NULL falls in the last band.
DISTANCE_EDGES = (1, 3, 7, 10)
DISTANCE_LABELS = (
    "1.Up to 1 mile",
    "2.BETWEEN 1 AND 3 miles",
    "3.BETWEEN 3 AND 7 miles",
    "4.BETWEEN 7 AND 10 miles",
    "5.Over 10 miles",
)


def _month_range(month: str) -> tuple[str, str]:
    y, m = (int(x) for x in month.split("-"))
    nxt = _dt.date(y + (m == 12), m % 12 + 1, 1)
    return _dt.date(y, m, 1).isoformat(), nxt.isoformat()


def distance_histogram(green: DataFrame, start="2019-10-01", end="2019-11-01") -> DataFrame:
    """Trips per distance band among trips dropped off in [start, end)."""
    rows = filter_period(green, "lpep_dropoff_datetime", start, end)
    band = bucketize("trip_distance", DISTANCE_EDGES, DISTANCE_LABELS)
    return rows.groupBy(band.alias("miles_bucket")).agg(F.count(F.lit(1)).alias("trips_count"))


def longest_distance_day(green: DataFrame) -> DataFrame:
    """The pickup day with the greatest single trip distance (ties: earliest day)."""
    per_day = green.groupBy(truncate_time("lpep_pickup_datetime", "day").alias("pickup_day")).agg(
        F.max("trip_distance").alias("max_trip_distance")
    )
    return top_k(per_day, [F.col("max_trip_distance").desc_nulls_last(), F.col("pickup_day").asc_nulls_last()], 1)


def high_revenue_zones(green: DataFrame, zones: DataFrame, day="2019-10-18", minimum=13000) -> DataFrame:
    """Pickup zone names whose total amount on one day is at least ``minimum``.

    Trips without a zone keep a NULL name, which is one group; ids sharing a name merge.
    """
    rows = filter_dates(green, "lpep_pickup_datetime", day, day).select("PULocationID", "total_amount")
    dim = bounded_broadcast(zones.select("locationid", "zone"))
    joined = rows.join(dim, rows["PULocationID"] == dim["locationid"], "left")
    per_zone = joined.groupBy("zone").agg(F.sum("total_amount").alias("total_amount"))
    return per_zone.where(F.col("total_amount") >= F.lit(minimum))


def largest_tip_dropoff(green: DataFrame, zones: DataFrame, origins: DataFrame, month: str = "2019-10") -> DataFrame:
    """Dropoff zone with the largest tip among trips from an origin zone name in one month.

    ``origins`` is a one-column DataFrame ``zone`` of origin names. Dropoffs without a zone are a
    NULL name. Ties go to the alphabetically first name, NULL last.
    """
    start, end = _month_range(month)
    rows = filter_period(green, "lpep_pickup_datetime", start, end).select(
        "PULocationID", "DOLocationID", "tip_amount"
    )
    dim = bounded_broadcast(zones.select("locationid", "zone"))
    pu = dim.select(F.col("locationid").alias("_pu"), F.col("zone").alias("pickup_zone"))
    do = dim.select(F.col("locationid").alias("_do"), F.col("zone").alias("dropoff_zone"))
    rows = rows.join(pu, rows["PULocationID"] == pu["_pu"], "left")
    names = bounded_broadcast(origins.select(F.col("zone").alias("pickup_zone")).distinct())
    rows = rows.join(names, "pickup_zone", "left_semi")
    rows = rows.join(do, rows["DOLocationID"] == do["_do"], "left")
    per_zone = rows.groupBy("dropoff_zone").agg(F.max("tip_amount").alias("max_tip"))
    return top_k(per_zone, [F.col("max_tip").desc_nulls_last(), F.col("dropoff_zone").asc_nulls_last()], 1)


def longest_trip_hours(yellow: DataFrame) -> DataFrame:
    """The largest dropoff-minus-pickup duration in hours (negative durations count)."""
    return yellow.agg(
        F.max(elapsed_hours("tpep_pickup_datetime", "tpep_dropoff_datetime")).alias("longest_trip_hours")
    )


def rarest_pickup_zone(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """The least frequent pickup zone name among trips that match a zone (ties: first name)."""
    per_id = yellow.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"))
    dim = bounded_broadcast(zones.select("locationid", "zone"))
    joined = per_id.join(dim, per_id["PULocationID"] == dim["locationid"], "inner")
    per_zone = joined.groupBy("zone").agg(F.sum("n").alias("trip_count"))
    return top_k(per_zone, [F.col("trip_count").asc(), F.col("zone").asc_nulls_last()], 1)


def trips_on_day(yellow: DataFrame, day="2019-10-15") -> DataFrame:
    """Raw yellow rows picked up on one calendar day."""
    return count_rows(filter_dates(yellow, "tpep_pickup_datetime", day, day), name="trip_count")


def zero_fare_trips(yellow: DataFrame) -> DataFrame:
    """Raw yellow rows with a fare of exactly zero."""
    return count_rows(yellow, F.col("fare_amount") == 0, name="trip_count")


def distinct_pickup_locations(green: DataFrame, first="2020-06-01", last="2020-06-30") -> DataFrame:
    """Distinct pickup locations among trips picked up in an inclusive range of days."""
    return distinct_values(filter_dates(green, "lpep_pickup_datetime", first, last), ["PULocationID"])


def location_value_counts(green: DataFrame) -> DataFrame:
    """Rows, non-NULL pickup locations and distinct pickup locations, in one pass."""
    return green.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("PULocationID").alias("non_null_pickups"),
        F.count_distinct("PULocationID").alias("distinct_pickups"),
    )


def trips_per_pickup_zone(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per matched pickup location id with its zone name.

    Counting before the join shrinks the trip side to one row per id, so the join is tiny.
    """
    per_id = yellow.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trip_count"))
    dim = bounded_broadcast(zones.select("locationid", "zone"))
    joined = per_id.join(dim, per_id["PULocationID"] == dim["locationid"], "inner")
    return joined.select("locationid", "zone", "trip_count")


def daily_trip_counts(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Raw trips per (service, pickup date) across green and yellow."""
    days = union_tagged(
        [
            (green.select(F.to_date("lpep_pickup_datetime").alias("pickup_date")), "Green"),
            (yellow.select(F.to_date("tpep_pickup_datetime").alias("pickup_date")), "Yellow"),
        ],
        "service_type",
    )
    return days.groupBy("service_type", "pickup_date").agg(F.count(F.lit(1)).alias("trip_count"))


def payment_type_counts(staged: DataFrame) -> DataFrame:
    """Staged trips per payment type and its label."""
    return staged.groupBy("payment_type", "payment_type_description").agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def rows_per_file(frames: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Raw rows per (service, file name) over several raw tables."""
    files = union_tagged([(df.select("filename"), tag) for df, tag in frames], "service")
    return files.groupBy("service", "filename").agg(F.count(F.lit(1)).alias("row_count"))


def rows_per_year(per_file: DataFrame) -> DataFrame:
    """Yearly totals of the per-file row counts, the year taken from each monthly file's name."""
    year = F.regexp_extract(F.col("filename"), r"(\d{4})-\d{2}", 1).try_cast("int")
    return per_file.groupBy("service", year.alias("file_year")).agg(
        F.sum("row_count").alias("row_count"), F.count(F.lit(1)).alias("files")
    )


# ---------------------------------------------------------------- queries over a table folder

def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def distance_histogram_report(spark, root, start="2019-10-01", end="2019-11-01"):
    return distance_histogram(_t(spark, root, "green_trips"), start, end)


def longest_distance_day_report(spark, root):
    return longest_distance_day(_t(spark, root, "green_trips"))


def high_revenue_zones_report(spark, root, day="2019-10-18", minimum=13000):
    return high_revenue_zones(_t(spark, root, "green_trips"), _t(spark, root, "zones"), day, minimum)


def largest_tip_dropoff_report(spark, root, origin_ids: Sequence[int] = (74,), month="2019-10"):
    zones = _t(spark, root, "zones")
    origins = zones.where(F.col("locationid").isin(*origin_ids)).select("zone")
    return largest_tip_dropoff(_t(spark, root, "green_trips"), zones, origins, month)


def longest_trip_hours_report(spark, root):
    return longest_trip_hours(_t(spark, root, "yellow_trips"))


def rarest_pickup_zone_report(spark, root):
    return rarest_pickup_zone(_t(spark, root, "yellow_trips"), _t(spark, root, "zones"))


def trips_on_day_report(spark, root, day="2019-10-15"):
    return trips_on_day(_t(spark, root, "yellow_trips"), day)


def zero_fare_trips_report(spark, root):
    return zero_fare_trips(_t(spark, root, "yellow_trips"))


def distinct_pickup_locations_report(spark, root, first="2020-06-01", last="2020-06-30"):
    return distinct_pickup_locations(_t(spark, root, "green_trips"), first, last)


def location_value_counts_report(spark, root):
    return location_value_counts(_t(spark, root, "green_trips"))


def trips_per_pickup_zone_report(spark, root):
    return trips_per_pickup_zone(_t(spark, root, "yellow_trips"), _t(spark, root, "zones"))


def daily_trip_counts_report(spark, root):
    return daily_trip_counts(_t(spark, root, "green_trips"), _t(spark, root, "yellow_trips"))


def payment_type_counts_report(spark, root):
    return payment_type_counts(stage_yellow(_t(spark, root, "yellow_trips")))


def rows_per_file_report(spark, root):
    return rows_per_file(
        [
            (_t(spark, root, "yellow_trips"), "yellow"),
            (_t(spark, root, "green_trips"), "green"),
            (_t(spark, root, "fhv_trips"), "fhv"),
        ]
    )


def rows_per_service_year_report(spark, root):
    return rows_per_year(rows_per_file_report(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DISTANCE_HISTOGRAM_SQL = """
SELECT
  CASE
    WHEN trip_distance <= 1 THEN '1.Up to 1 mile'
    WHEN trip_distance <= 3 THEN '2.BETWEEN 1 AND 3 miles'
    WHEN trip_distance <= 7 THEN '3.BETWEEN 3 AND 7 miles'
    WHEN trip_distance <= 10 THEN '4.BETWEEN 7 AND 10 miles'
    ELSE '5.Over 10 miles'
  END AS miles_bucket,
  count(*) AS trips_count
FROM green_trips
WHERE lpep_dropoff_datetime >= TIMESTAMP '2019-10-01' AND lpep_dropoff_datetime < TIMESTAMP '2019-11-01'
GROUP BY 1
"""

LONGEST_DISTANCE_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, max(trip_distance) AS max_trip_distance
FROM green_trips
GROUP BY 1
ORDER BY max_trip_distance DESC NULLS LAST, pickup_day
LIMIT 1
"""

HIGH_REVENUE_ZONES_SQL = """
SELECT z.zone, CAST(sum(g.total_amount) AS DECIMAL(28,2)) AS total_amount
FROM green_trips g LEFT JOIN zones z ON g.PULocationID = z.locationid
WHERE CAST(g.lpep_pickup_datetime AS DATE) = DATE '2019-10-18'
GROUP BY z.zone
HAVING sum(g.total_amount) >= 13000
"""

LARGEST_TIP_DROPOFF_SQL = """
SELECT d.zone AS dropoff_zone, max(g.tip_amount) AS max_tip
FROM green_trips g
LEFT JOIN zones p ON g.PULocationID = p.locationid
LEFT JOIN zones d ON g.DOLocationID = d.locationid
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2019-10-01' AND g.lpep_pickup_datetime < TIMESTAMP '2019-11-01'
  AND p.zone IN (SELECT zone FROM zones WHERE locationid = 74)
GROUP BY d.zone
ORDER BY max_tip DESC NULLS LAST, dropoff_zone ASC NULLS LAST
LIMIT 1
"""

LONGEST_TRIP_HOURS_SQL = """
SELECT max(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 3600.0 AS longest_trip_hours
FROM yellow_trips
"""

RAREST_PICKUP_ZONE_SQL = """
SELECT z.zone, count(*) AS trip_count
FROM yellow_trips y JOIN zones z ON y.PULocationID = z.locationid
GROUP BY z.zone
ORDER BY trip_count, z.zone ASC NULLS LAST
LIMIT 1
"""

TRIPS_ON_DAY_SQL = """
SELECT count(*) AS trip_count FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2019-10-15'
"""

ZERO_FARE_TRIPS_SQL = """
SELECT count(*) AS trip_count FROM yellow_trips WHERE fare_amount = 0
"""

DISTINCT_PICKUP_LOCATIONS_SQL = """
SELECT DISTINCT PULocationID FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) BETWEEN DATE '2020-06-01' AND DATE '2020-06-30'
"""

LOCATION_VALUE_COUNTS_SQL = """
SELECT count(*) AS row_count, count(PULocationID) AS non_null_pickups,
  count(DISTINCT PULocationID) AS distinct_pickups
FROM green_trips
"""

TRIPS_PER_PICKUP_ZONE_SQL = """
SELECT z.locationid, z.zone, count(*) AS trip_count
FROM yellow_trips y JOIN zones z ON y.PULocationID = z.locationid
GROUP BY z.locationid, z.zone
"""

DAILY_TRIP_COUNTS_SQL = """
SELECT service_type, pickup_date, count(*) AS trip_count FROM (
  SELECT 'Green' AS service_type, CAST(lpep_pickup_datetime AS DATE) AS pickup_date FROM green_trips
  UNION ALL
  SELECT 'Yellow', CAST(tpep_pickup_datetime AS DATE) FROM yellow_trips
) GROUP BY service_type, pickup_date
"""

PAYMENT_TYPE_COUNTS_SQL = compose_sql(
    {"stg_yellow": STAGE_YELLOW_SQL},
    """
SELECT payment_type, payment_type_description, count(*) AS trip_count
FROM stg_yellow
GROUP BY payment_type, payment_type_description
""",
)

ROWS_PER_FILE_SQL = """
SELECT service, filename, count(*) AS row_count FROM (
  SELECT 'yellow' AS service, filename FROM yellow_trips
  UNION ALL SELECT 'green', filename FROM green_trips
  UNION ALL SELECT 'fhv', filename FROM fhv_trips
) GROUP BY service, filename
"""

ROWS_PER_SERVICE_YEAR_SQL = f"""
WITH per_file AS ({ROWS_PER_FILE_SQL})
SELECT service, TRY_CAST(regexp_extract(filename, '(\\d{{4}})-\\d{{2}}', 1) AS INTEGER) AS file_year,
  CAST(sum(row_count) AS BIGINT) AS row_count, count(*) AS files
FROM per_file GROUP BY 1, 2
"""
