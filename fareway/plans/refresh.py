"""Stored trip facts and their monthly revenue mart, kept up to date as monthly files arrive.

A new file mostly brings trips of its own month, but also some of others, and one of its rows can replace
the trip kept for a vendor and pickup time. So a refresh stages only the keys that the new files hold,
compares them with the stored facts, and rewrites the pickup months in which a trip differs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.columns import truncate_time
from fareway.operators.loading import file_month, rows_of_months
from fareway.plans.facts import FACT_COLUMNS, TRIP_FACTS_SQL, trip_facts
from fareway.plans.marts import monthly_zone_revenue
from fareway.plans.staging import stage_green, stage_yellow, zone_dimension
from fareway.session import use_utc, work_path
from fareway.sources.tables import read_table

PICKUPS = {"green": "lpep_pickup_datetime", "yellow": "tpep_pickup_datetime"}
FACT_MONTH, MART_MONTH = "pickup_month", "revenue_month"


def _facts(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    facts = trip_facts(stage_green(green), stage_yellow(yellow), zone_dimension(zones))
    return facts.withColumn(FACT_MONTH, truncate_time("pickup_datetime", "month"))


def _write_months(table: DataFrame, path: str, column: str, months: list[dt.date] | None = None) -> None:
    """Write a table by month. With ``months``, replace only those, also where no row is left."""
    writer = table.hint("rebalance", column).write.mode("overwrite").partitionBy(column)
    if months is None:
        writer.parquet(path)
        return
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    left = {row[0] for row in table.select(column).distinct().collect()}
    for month in set(months) - left:
        table.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={month}")


def build_stored_marts(green: DataFrame, yellow: DataFrame, zones: DataFrame, store: str) -> None:
    """Store the trip facts and the monthly revenue of raw trips under ``store``, each by month."""
    spark = use_utc(green.sparkSession)
    facts = _facts(green, yellow, zones)
    _write_months(facts, f"{store}/trip_facts", FACT_MONTH)
    stored = spark.read.schema(facts.schema).parquet(f"{store}/trip_facts")
    _write_months(monthly_zone_revenue(stored), f"{store}/monthly_zone_revenue", MART_MONTH)


def refresh_stored_marts(green: DataFrame, yellow: DataFrame, zones: DataFrame, store: str, month: str) -> DataFrame:
    """Bring the tables under ``store`` up to date with the raw files of ``month`` ('YYYY-MM').

    ``green`` and ``yellow`` hold the raw trips of all files; those of later months are left out. Returns
    each mart row whose trips changed, with trips and revenue before and after; refreshing again gives no
    rows. New months are prepared aside, and the facts are replaced last: if a refresh ends early, the next
    one still finds the change and does all of it again.
    """
    spark = use_utc(green.sparkSession)
    aside = work_path(spark, "refresh")
    raw, months = {"green": green, "yellow": yellow}, set()
    for service, trips in raw.items():
        pickup = PICKUPS[service]
        keys = rows_of_months(trips, [month]).select("VendorID", pickup).distinct()
        starts = [row[0] for row in keys.select(F.date_trunc("month", pickup).cast("date")).distinct().collect()]
        months.update(starts)
        ranges = [F.col(pickup).between(F.lit(start), F.add_months(F.lit(start), 1)) for start in starts]
        near = trips.where(reduce(lambda a, b: a | b, ranges, F.lit(False))).where(file_month(F.col("filename")) <= month)
        raw[service] = near.join(keys, ["VendorID", pickup], "left_semi").select(*trips.columns)

    arrived = _facts(raw["green"], raw["yellow"], zones)
    stored = spark.read.schema(arrived.schema).parquet(f"{store}/trip_facts").select(*FACT_COLUMNS, FACT_MONTH)
    staged = {service: stage(raw[service]) for service, stage in (("green", stage_green), ("yellow", stage_yellow))}
    touched = staged["green"].select("tripid", F.lit("Green").alias("service_type")).union(staged["yellow"].select("tripid", F.lit("Yellow")))
    whole = F.struct(*FACT_COLUMNS, FACT_MONTH)
    old = stored.where(F.col(FACT_MONTH).isin(*months)).join(touched, ["tripid", "service_type"], "left_semi").select("tripid", "service_type", whole.alias("old"))
    new = arrived.select("tripid", "service_type", whole.alias("new"))
    differ = old.join(new, ["tripid", "service_type"], "full").where(~F.col("old").eqNullSafe(F.col("new")))
    differ.write.parquet(f"{aside}/differ")
    differ = spark.read.parquet(f"{aside}/differ")

    each = differ.select(F.explode(F.array_compact(F.array("old", "new"))).alias("trip")).select("trip.*")
    changed = [row[0] for row in each.select(FACT_MONTH).distinct().collect()]
    before = stored.where(F.col(FACT_MONTH).isin(*changed))
    kept = before.join(differ.select("tripid", "service_type"), ["tripid", "service_type"], "left_anti").select(*before.columns)
    kept.unionByName(differ.where("new is not null").select("new.*")).write.parquet(f"{aside}/facts")
    after = spark.read.parquet(f"{aside}/facts")

    parts = [rows.select("pickup_zone", FACT_MONTH, "service_type", "total_amount", F.lit(part).alias("part")) for part, rows in (("before", before), ("after", after), ("change", each))]
    sums = reduce(DataFrame.unionByName, parts).groupBy(F.col("pickup_zone").alias("revenue_zone"), F.col(FACT_MONTH).alias("revenue_month"), "service_type").agg(
        *(F.count_if(F.col("part") == part).alias(f"trips_{part}") for part in ("before", "after", "change")),
        *(F.sum(F.when(F.col("part") == part, F.col("total_amount"))).cast("decimal(28,2)").alias(f"revenue_{part}") for part in ("before", "after")))
    sums.where("trips_change > 0").drop("trips_change").write.parquet(f"{aside}/report")

    if changed:
        _write_months(monthly_zone_revenue(after), f"{store}/monthly_zone_revenue", MART_MONTH, changed)
        _write_months(after, f"{store}/trip_facts", FACT_MONTH, changed)
    return spark.read.parquet(f"{aside}/report")


def refresh_marts_for_month(spark: SparkSession, root: str, month: str = "2020-12", store: str | None = None) -> DataFrame:
    """Store the marts of all files before ``month``, refresh them with its files and return what changed."""
    store = store or work_path(spark, "stored-marts")
    green, yellow, zones = (read_table(spark, root, name) for name in ("green_trips", "yellow_trips", "zones"))
    earlier = file_month(F.col("filename")) < month
    build_stored_marts(green.where(earlier), yellow.where(earlier), zones, store)
    return refresh_stored_marts(green, yellow, zones, store, month)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _facts_of_files(condition: str) -> str:
    tables = ", ".join(f"{name} AS (SELECT * FROM main.{name} WHERE regexp_extract(filename, '\\d{{4}}-\\d{{2}}') {condition})" for name in ("green_trips", "yellow_trips"))
    return f"WITH {tables} SELECT *, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month FROM ({TRIP_FACTS_SQL})"


REFRESH_MARTS_FOR_MONTH_SQL = f"""
WITH earlier AS ({_facts_of_files("< '2020-12'")}),
later AS ({_facts_of_files("<= '2020-12'")}),
changed AS (
  SELECT DISTINCT pickup_zone, pickup_month, service_type
  FROM ((SELECT * FROM earlier EXCEPT ALL SELECT * FROM later) UNION ALL (SELECT * FROM later EXCEPT ALL SELECT * FROM earlier))
),
trips AS (SELECT *, 0 AS part FROM earlier UNION ALL SELECT *, 1 FROM later)
SELECT t.pickup_zone AS revenue_zone, t.pickup_month AS revenue_month, t.service_type,
  count(*) FILTER (part = 0) AS trips_before, count(*) FILTER (part = 1) AS trips_after,
  sum(total_amount) FILTER (part = 0) AS revenue_before, sum(total_amount) FILTER (part = 1) AS revenue_after
FROM trips t
JOIN changed c ON t.pickup_zone IS NOT DISTINCT FROM c.pickup_zone AND t.pickup_month = c.pickup_month AND t.service_type = c.service_type
GROUP BY ALL
"""
