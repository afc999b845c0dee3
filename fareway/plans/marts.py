"""Marts over the trip facts: monthly zone revenue, quarterly revenue and growth, fare
percentiles, for-hire route durations and the recent-trips slice.

Every mart is one grouped aggregate over the facts. Spark plans a partial aggregate on each
executor before the shuffle, so a hot pickup zone adds one partial row per task, not its trips.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.functions.columns import concat_label, exact_mean, percent_change, truncate_time
from fareway.operators.relational import (
    group_percentiles,
    nth_per_group,
    recent_rows,
    valid_fares,
)
from fareway.plans.facts import FHV_FACTS_SQL, TRIP_FACTS_SQL, fhv_trip_facts, trip_facts_table
from fareway.plans.sql import compose_sql
from fareway.session import use_utc, work_path
from fareway.sources.tables import read_table

REVENUE_COMPONENTS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_ehail_fee": "ehail_fee",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
}

FARE_PERCENTILES = {"p97": 0.97, "p95": 0.95, "p90": 0.90}


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Per (pickup zone name, pickup month, service): sums of each fare component (NULL when all
    values are NULL), the trip count, and mean passengers and distance of non-NULL values."""
    return facts.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        truncate_time("pickup_datetime", "month").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *[F.sum(src).alias(name) for name, src in REVENUE_COMPONENTS.items()],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        exact_mean("passenger_count").alias("avg_monthly_passenger_count"),
        exact_mean("trip_distance").alias("avg_monthly_trip_distance"),
    )


def quarterly_revenue(facts: DataFrame) -> DataFrame:
    """Sum of total_amount per (year, quarter, service) with a 'YYYY/Qn' label."""
    agg = facts.groupBy("trip_year", "trip_quarter", "service_type").agg(
        F.sum("total_amount").alias("revenue_amount")
    )
    return agg.select(
        concat_label(F.col("trip_year"), F.lit("/Q"), F.col("trip_quarter")).alias("year_quarter"),
        "trip_year",
        "trip_quarter",
        "service_type",
        "revenue_amount",
    )


def revenue_growth(quarterly: DataFrame, years: Sequence[int]) -> DataFrame:
    """Year-over-year percent change per (service, quarter) against the previous year present.

    Rows without a previous year, or with a zero base, are dropped; ascending by change.
    """
    q = quarterly.where(F.col("trip_year").isin(*years))
    w = Window.partitionBy("service_type", "trip_quarter").orderBy("trip_year")
    with_prev = q.withColumn("_prev", F.lag("revenue_amount").over(w))
    out = with_prev.select(
        "service_type",
        "year_quarter",
        percent_change("revenue_amount", "_prev").alias("yoy_pct"),
    ).where(F.col("yoy_pct").isNotNull())
    return out.orderBy("yoy_pct", "service_type", "year_quarter")


def monthly_fare_percentiles(facts: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """p97, p95 and p90 of valid fares per (service, year, month).

    Exact continuous percentiles by default. With ``approx_accuracy`` a fixed-size sketch per
    group is used instead, for groups too large to hold their distinct fares in memory.
    """
    valid = valid_fares(facts)
    return group_percentiles(
        valid,
        ["service_type", "trip_year", "trip_month"],
        "fare_amount",
        FARE_PERCENTILES,
        approx_accuracy=approx_accuracy,
    )


def route_duration_p90(fhv_facts: DataFrame) -> DataFrame:
    """p90 trip duration per (year, month, pickup id, dropoff id), reported by zone names.

    Ids sharing a name can give several rows for one pair of names; equal rows collapse.
    """
    agg = fhv_facts.groupBy(
        "trip_year", "trip_month", "pickup_locationid", "dropoff_locationid", "pickup_zone", "dropoff_zone"
    ).agg(F.percentile(F.col("trip_duration").cast("double"), F.lit(0.9)).alias("p90"))
    return agg.select("trip_year", "trip_month", "pickup_zone", "dropoff_zone", "p90").distinct()


def nth_slowest_route(p90: DataFrame, year: int, month: int, origins: DataFrame, n: int = 2) -> DataFrame:
    """For each origin zone name (a one-column DataFrame ``pickup_zone``), the dropoff zone
    ranked ``n`` by p90 descending (NULLs last, ties by dropoff zone)."""
    rows = p90.where((F.col("trip_year") == year) & (F.col("trip_month") == month))
    rows = rows.join(origins.select("pickup_zone").distinct(), "pickup_zone", "left_semi")
    ranked = nth_per_group(
        rows,
        ["pickup_zone"],
        [F.col("p90").desc_nulls_last(), F.col("dropoff_zone").asc_nulls_last()],
        n,
    )
    return ranked.select("pickup_zone", "dropoff_zone")


def days_back_setting(spark: SparkSession, days_back: int | None = None, default: int = 30) -> int:
    """The look-back: the argument, else the session setting ``fareway.days_back``, else 30."""
    if days_back is not None:
        return int(days_back)
    conf = spark.conf.get("fareway.days_back", None)
    return int(conf) if conf else default


def recent_facts(facts: DataFrame, days_back: int, as_of) -> DataFrame:
    """Facts picked up at or after midnight ``days_back`` days before ``as_of``; no upper bound."""
    return recent_rows(facts, "pickup_datetime", days_back, as_of)


# ---------------------------------------------------------------- queries over a table folder

def monthly_zone_revenue_mart(spark: SparkSession, root: str) -> DataFrame:
    return monthly_zone_revenue(trip_facts_table(spark, root))


def quarterly_revenue_mart(spark: SparkSession, root: str) -> DataFrame:
    return quarterly_revenue(trip_facts_table(spark, root))


def revenue_growth_yoy(spark: SparkSession, root: str, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    facts = trip_facts_table(spark, root, f"{min(years)}-01-01", f"{max(years) + 1}-01-01")
    return revenue_growth(quarterly_revenue(facts), years)


def monthly_fare_percentiles_mart(spark: SparkSession, root: str) -> DataFrame:
    return monthly_fare_percentiles(trip_facts_table(spark, root))


def approx_monthly_fare_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    return monthly_fare_percentiles(trip_facts_table(spark, root), approx_accuracy=accuracy)


def fhv_route_duration_p90(spark: SparkSession, root: str) -> DataFrame:
    return route_duration_p90(fhv_trip_facts(spark, root))


def zone_names_of(zones: DataFrame, location_ids: Sequence[int], name: str = "pickup_zone") -> DataFrame:
    """Zone names of some location ids, as a one-column DataFrame."""
    return zones.where(F.col("locationid").isin(*location_ids)).select(F.col("zone").alias(name))


def nth_slowest_route_report(
    spark: SparkSession,
    root: str,
    year: int = 2019,
    month: int = 11,
    origin_ids: Sequence[int] = (74, 132, 236),
    n: int = 2,
) -> DataFrame:
    origins = zone_names_of(read_table(spark, root, "zones"), origin_ids)
    following = _dt.date(year + month // 12, month % 12 + 1, 1)
    facts = fhv_trip_facts(spark, root, _dt.date(year, month, 1), following)
    return nth_slowest_route(route_duration_p90(facts), year, month, origins, n)


def recent_trip_facts(
    spark: SparkSession,
    root: str,
    days_back: int | None = None,
    as_of: _dt.date | None = None,
) -> DataFrame:
    """Trip facts picked up in the days before ``as_of`` (today if not given) or later."""
    as_of = as_of or _dt.date.today()
    days = days_back_setting(spark, days_back)
    return recent_facts(trip_facts_table(spark, root, as_of - _dt.timedelta(days=days)), days, as_of)


def write_mart(mart: DataFrame, path: str) -> DataFrame:
    """Store a mart as a Parquet table and return the stored rows."""
    use_utc(mart.sparkSession)
    mart.write.mode("overwrite").parquet(path)
    return mart.sparkSession.read.parquet(path)


def publish_monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The monthly zone revenue mart, stored in a fresh folder under the checkpoint folder."""
    return write_mart(monthly_zone_revenue_mart(spark, root), work_path(spark, "monthly-zone-revenue"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MONTHLY_ZONE_REVENUE_SQL = compose_sql(
    {"trip_facts": TRIP_FACTS_SQL},
    """
SELECT
  pickup_zone AS revenue_zone,
  CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
  service_type,
  CAST(sum(fare_amount) AS DECIMAL(28,2)) AS revenue_monthly_fare,
  CAST(sum(extra) AS DECIMAL(28,2)) AS revenue_monthly_extra,
  CAST(sum(mta_tax) AS DECIMAL(28,2)) AS revenue_monthly_mta_tax,
  CAST(sum(tip_amount) AS DECIMAL(28,2)) AS revenue_monthly_tip_amount,
  CAST(sum(tolls_amount) AS DECIMAL(28,2)) AS revenue_monthly_tolls_amount,
  CAST(sum(ehail_fee) AS DECIMAL(28,2)) AS revenue_monthly_ehail_fee,
  CAST(sum(improvement_surcharge) AS DECIMAL(28,2)) AS revenue_monthly_improvement_surcharge,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue_monthly_total_amount,
  count(*) AS total_monthly_trips,
  CAST(sum(passenger_count) AS DOUBLE) / count(passenger_count) AS avg_monthly_passenger_count,
  CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
FROM trip_facts
GROUP BY 1, 2, 3
""",
)

QUARTERLY_REVENUE_SQL = compose_sql(
    {"trip_facts": TRIP_FACTS_SQL},
    """
SELECT
  CAST(trip_year AS VARCHAR) || '/Q' || CAST(trip_quarter AS VARCHAR) AS year_quarter,
  trip_year, trip_quarter, service_type,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue_amount
FROM trip_facts
GROUP BY trip_year, trip_quarter, service_type
""",
)

REVENUE_GROWTH_YOY_SQL = compose_sql(
    {
        "quarterly": QUARTERLY_REVENUE_SQL,
        "with_prev": """
  SELECT *, lag(revenue_amount) OVER (PARTITION BY service_type, trip_quarter ORDER BY trip_year) AS prev
  FROM quarterly WHERE trip_year IN (2019, 2020)""",
    },
    """
SELECT service_type, year_quarter,
  round((CAST(revenue_amount AS DOUBLE) - CAST(prev AS DOUBLE)) / CAST(prev AS DOUBLE) * 100, 2) AS yoy_pct
FROM with_prev
WHERE prev IS NOT NULL AND prev <> 0
ORDER BY yoy_pct, service_type, year_quarter
""",
)

MONTHLY_FARE_PERCENTILES_SQL = compose_sql(
    {"trip_facts": TRIP_FACTS_SQL},
    """
SELECT service_type, trip_year, trip_month,
  quantile_cont(CAST(fare_amount AS DOUBLE), 0.97) AS p97,
  quantile_cont(CAST(fare_amount AS DOUBLE), 0.95) AS p95,
  quantile_cont(CAST(fare_amount AS DOUBLE), 0.90) AS p90
FROM trip_facts
WHERE fare_amount > 0 AND trip_distance > 0 AND payment_type_description IN ('Cash', 'Credit card')
GROUP BY service_type, trip_year, trip_month
""",
)

FHV_ROUTE_DURATION_P90_SQL = compose_sql(
    {
        "fhv_facts": FHV_FACTS_SQL,
        "by_ids": """
  SELECT trip_year, trip_month, pickup_locationid, dropoff_locationid,
    any_value(pickup_zone) AS pickup_zone, any_value(dropoff_zone) AS dropoff_zone,
    quantile_cont(CAST(trip_duration AS DOUBLE), 0.9) AS p90
  FROM fhv_facts
  GROUP BY trip_year, trip_month, pickup_locationid, dropoff_locationid""",
    },
    """
SELECT DISTINCT trip_year, trip_month, pickup_zone, dropoff_zone, p90
FROM by_ids
""",
)

NTH_SLOWEST_ROUTE_SQL = compose_sql(
    {
        "p90": FHV_ROUTE_DURATION_P90_SQL,
        "ranked": """
  SELECT pickup_zone, dropoff_zone,
    row_number() OVER (PARTITION BY pickup_zone ORDER BY p90 DESC NULLS LAST, dropoff_zone ASC NULLS LAST) AS rn
  FROM p90
  WHERE trip_year = 2019 AND trip_month = 11
    AND pickup_zone IN (SELECT zone FROM zones WHERE locationid IN (74, 132, 236))""",
    },
    """
SELECT pickup_zone, dropoff_zone FROM ranked WHERE rn = 2
""",
)

RECENT_TRIP_FACTS_SQL = compose_sql(
    {"trip_facts": TRIP_FACTS_SQL},
    """
SELECT * FROM trip_facts WHERE pickup_datetime >= TIMESTAMP '2020-12-01 00:00:00'
""",
)
