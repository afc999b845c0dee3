"""Fact models: staged trips joined to the zone dimension in its pickup and dropoff roles.

The zone dimension is a lookup of a few hundred rows, broadcast after a size check, so building
facts adds no shuffle to the staging plans: the only exchanges are the staging de-duplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.columns import calendar_parts, elapsed_seconds
from fareway.operators.relational import attach_zones, filter_period, union_tagged
from fareway.plans.sql import compose_sql
from fareway.plans.staging import (
    STAGE_FHV_SQL,
    STAGE_GREEN_SQL,
    STAGE_YELLOW_SQL,
    stage_fhv,
    stage_green,
    stage_yellow,
    zone_dimension,
)
from fareway.session import use_utc, work_path
from fareway.sources.tables import materialize, read_table

# Boroughs whose trips are left out of the facts.
EXCLUDED_BOROUGHS = ("Unknown",)

FACT_COLUMNS = (
    "tripid", "trip_year", "trip_month", "trip_quarter", "vendorid", "service_type", "ratecodeid",
    "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance",
    "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "payment_type_description",
)


def known_zones(dim: DataFrame, excluded_boroughs: Sequence[str] = EXCLUDED_BOROUGHS) -> DataFrame:
    return dim.where(~F.col("borough").isin(*excluded_boroughs))


def trip_facts(
    green: DataFrame,
    yellow: DataFrame,
    dim: DataFrame,
    excluded_boroughs: Sequence[str] = EXCLUDED_BOROUGHS,
) -> DataFrame:
    """Staged green and yellow trips tagged by service, with calendar parts and both zones.

    Trips whose pickup or dropoff has no zone, or a zone in an excluded borough, are dropped.
    """
    trips = union_tagged([(green, "Green"), (yellow, "Yellow")], "service_type")
    trips = trips.withColumns(calendar_parts("pickup_datetime"))
    facts = attach_zones(trips, known_zones(dim, excluded_boroughs), how="inner")
    return facts.select(*FACT_COLUMNS)


def fhv_facts(
    fhv: DataFrame,
    dim: DataFrame,
    excluded_boroughs: Sequence[str] = EXCLUDED_BOROUGHS,
) -> DataFrame:
    """Staged for-hire trips with both zones, year, month and duration in whole seconds."""
    trips = fhv.withColumns(
        {
            "trip_year": F.year("pickup_datetime"),
            "trip_month": F.month("pickup_datetime"),
            "trip_duration": elapsed_seconds("pickup_datetime", "dropoff_datetime"),
        }
    )
    facts = attach_zones(trips, known_zones(dim, excluded_boroughs), how="inner")
    return facts.select(
        "tripid", "trip_year", "trip_month",
        "pickup_locationid", "pickup_borough", "pickup_zone",
        "dropoff_locationid", "dropoff_borough", "dropoff_zone",
        "pickup_datetime", "dropoff_datetime", "trip_duration", "sr_flag",
    )


# ---------------------------------------------------------------- queries over a table folder

def trip_facts_table(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Trip facts picked up from ``start`` on and before ``end``; the scan skips other times. The
    pickup time is part of the staging key, so the range never changes which repeat survives."""
    use_utc(spark)
    return trip_facts(
        stage_green(filter_period(read_table(spark, root, "green_trips"), "lpep_pickup_datetime", start, end)),
        stage_yellow(filter_period(read_table(spark, root, "yellow_trips"), "tpep_pickup_datetime", start, end)),
        zone_dimension(read_table(spark, root, "zones")),
    )


def publish_trip_facts(spark: SparkSession, root: str, name: str = "fact_trips") -> DataFrame:
    """The trip facts, stored as the table ``name``."""
    return materialize(trip_facts_table(spark, root), name, "table", work_path(spark, name))


def fhv_trip_facts(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """For-hire facts picked up from ``start`` on and before ``end``."""
    use_utc(spark)
    return fhv_facts(
        stage_fhv(filter_period(read_table(spark, root, "fhv_trips"), "pickup_datetime", start, end)),
        zone_dimension(read_table(spark, root, "zones")),
    )


def fhv_monthly_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """For-hire fact trips per pickup year and month."""
    facts = fhv_trip_facts(spark, root)
    return facts.groupBy("trip_year", "trip_month").agg(F.count(F.lit(1)).alias("trip_count"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_KNOWN_ZONES_SQL = "SELECT * FROM zones WHERE borough <> 'Unknown'"

TRIP_FACTS_SQL = compose_sql(
    {
        "stg_green": STAGE_GREEN_SQL,
        "stg_yellow": STAGE_YELLOW_SQL,
        "trips": """
  SELECT *, 'Green' AS service_type FROM stg_green
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM stg_yellow""",
        "dim": _KNOWN_ZONES_SQL,
    },
    """
SELECT
  t.tripid,
  CAST(year(t.pickup_datetime) AS INTEGER) AS trip_year,
  CAST(month(t.pickup_datetime) AS INTEGER) AS trip_month,
  CAST(quarter(t.pickup_datetime) AS INTEGER) AS trip_quarter,
  t.vendorid, t.service_type, t.ratecodeid,
  t.pickup_locationid, p.borough AS pickup_borough, p.zone AS pickup_zone,
  t.dropoff_locationid, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
  t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
  t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
  t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount, t.payment_type,
  t.payment_type_description
FROM trips t
JOIN dim p ON t.pickup_locationid = p.locationid
JOIN dim d ON t.dropoff_locationid = d.locationid
""",
)

FHV_FACTS_SQL = compose_sql(
    {"stg_fhv": STAGE_FHV_SQL, "dim": _KNOWN_ZONES_SQL},
    """
SELECT
  t.tripid,
  CAST(year(t.pickup_datetime) AS INTEGER) AS trip_year,
  CAST(month(t.pickup_datetime) AS INTEGER) AS trip_month,
  t.pickup_locationid, p.borough AS pickup_borough, p.zone AS pickup_zone,
  t.dropoff_locationid, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
  t.pickup_datetime, t.dropoff_datetime,
  CAST(epoch(t.dropoff_datetime) - epoch(t.pickup_datetime) AS BIGINT) AS trip_duration,
  t.sr_flag
FROM stg_fhv t
JOIN dim p ON t.pickup_locationid = p.locationid
JOIN dim d ON t.dropoff_locationid = d.locationid
""",
)

FHV_MONTHLY_TRIP_COUNTS_SQL = compose_sql(
    {"fhv_facts": FHV_FACTS_SQL},
    """
SELECT trip_year, trip_month, count(*) AS trip_count
FROM fhv_facts
GROUP BY trip_year, trip_month
""",
)
