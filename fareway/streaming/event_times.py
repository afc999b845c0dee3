"""Reports on event times, to choose the settings of the streaming jobs from the data.

Both follow the order of a key's events: trips of a route by time, messages of a topic partition by offset.
A busy key is cut into slices that are worked on apart; one row per slice carries over to the next ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.operators.messages import ENVELOPE_ID
from fareway.session import use_utc
from fareway.sources.tables import read_table
from fareway.streaming.transforms import decode_counter_events, route_events

SLICE_SECONDS, SLICE_OFFSETS = 3600, 10_000


def session_gaps(events: DataFrame, limit_seconds: int = 300) -> DataFrame:
    """Per route (PU_DO), its trips and the distribution of seconds between consecutive dropoffs.

    ``gaps_over_limit`` counts those longer than ``limit_seconds``: with that session gap, the route has
    one session more. A route with one trip has no gaps, and NULL for their sizes.
    """
    trips = events.select("PU_DO", F.unix_seconds("dropoff_time").alias("time")).withColumn("slice", F.floor(F.col("time") / SLICE_SECONDS))
    within = F.col("time") - F.lag("time").over(Window.partitionBy("PU_DO", "slice").orderBy("time"))
    slices = trips.groupBy("PU_DO", "slice").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    across = F.col("first") - F.lag("last").over(Window.partitionBy("PU_DO").orderBy("slice"))
    gaps = trips.select("PU_DO", within.alias("gap"), F.lit(1).alias("trip")).unionByName(slices.select("PU_DO", across.alias("gap"), F.lit(0).alias("trip")))
    counted = gaps.groupBy("PU_DO").agg(
        F.sum("trip").alias("trips"), F.count("gap").alias("gaps"), F.min("gap").alias("min_gap"), F.max("gap").alias("max_gap"),
        F.percentile("gap", F.lit([0.5, 0.9, 0.95, 0.97])).alias("p"), F.count_if(F.col("gap") > limit_seconds).alias("gaps_over_limit"))
    points = [F.col("p")[i].alias(name) for i, name in enumerate(("p50_gap", "p90_gap", "p95_gap", "p97_gap"))]
    return counted.select("PU_DO", "trips", "gaps", "min_gap", *points, "max_gap", "gaps_over_limit")


def event_lateness(events: DataFrame, time: Column) -> DataFrame:
    """Per topic partition, how far events lie behind the newest one at lower offsets, in milliseconds."""
    key = ["topic", "partition"]
    rows = events.select(*key, "offset", F.unix_millis(time).alias("time")).where("time is not null").withColumn("slice", F.floor(F.col("offset") / SLICE_OFFSETS))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max("time").over(earlier(Window.partitionBy(*key, "slice").orderBy("offset")))
    slices = rows.groupBy(*key, "slice").agg(F.max("time").alias("newest"))
    carried = slices.withColumn("carried", F.max("newest").over(earlier(Window.partitionBy(*key).orderBy("slice")))).drop("newest")
    behind = F.greatest(F.lit(0), F.greatest("newest", "carried") - F.col("time")).alias("late")
    late = rows.withColumn("newest", newest).join(carried, [*key, "slice"]).select(*key, behind)
    over = {"late_events": 0, "late_over_1s": 1000, "late_over_5s": 5000, "late_over_15s": 15_000}
    return late.groupBy(*key).agg(
        F.count("*").alias("events"), *(F.count_if(F.col("late") > limit).alias(name) for name, limit in over.items()),
        F.percentile("late", 0.99).alias("p99_lateness_ms"), F.max("late").alias("max_lateness_ms"))


def _messages(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(use_utc(spark), root, name).dropDuplicates(list(ENVELOPE_ID))


def green_trip_session_gaps(spark: SparkSession, root: str, limit_seconds: int = 300) -> DataFrame:
    """Gaps between the dropoffs of each route of the trip topic, to choose the session gap."""
    return session_gaps(route_events(_messages(spark, root, "trip_messages")), limit_seconds)


def event_lateness_report(spark: SparkSession, root: str) -> DataFrame:
    """Lateness of counter events and trips in their topic partitions, to choose the watermark delay."""
    counters = event_lateness(decode_counter_events(_messages(spark, root, "counter_messages")), F.col("event_timestamp"))
    return counters.unionByName(event_lateness(route_events(_messages(spark, root, "trip_messages")), F.col("dropoff_time")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _json_messages_sql(table: str) -> str:
    return f"""SELECT topic, partition, "offset", decode(value) AS t FROM (SELECT DISTINCT * FROM {table})
  WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'"""


_TRIP_EVENTS_SQL = f"""
  SELECT topic, partition, "offset", json_extract_string(t, '$.PULocationID') || '-' || json_extract_string(t, '$.DOLocationID') AS PU_DO,
    TRY_STRPTIME(trim(json_extract_string(t, '$.lpep_dropoff_datetime')), '%Y-%m-%d %H:%M:%S') AS event_time
  FROM ({_json_messages_sql("trip_messages")})"""

GREEN_TRIP_SESSION_GAPS_SQL = f"""
WITH events AS ({_TRIP_EVENTS_SQL}),
gaps AS (
  SELECT PU_DO, CAST(epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY PU_DO ORDER BY event_time)) AS BIGINT) AS gap
  FROM events WHERE event_time IS NOT NULL
)
SELECT PU_DO, count(*) AS trips, count(gap) AS gaps, min(gap) AS min_gap,
  quantile_cont(gap, 0.5) AS p50_gap, quantile_cont(gap, 0.9) AS p90_gap, quantile_cont(gap, 0.95) AS p95_gap, quantile_cont(gap, 0.97) AS p97_gap,
  max(gap) AS max_gap, count(*) FILTER (gap > 300) AS gaps_over_limit
FROM gaps GROUP BY PU_DO
"""

EVENT_LATENESS_REPORT_SQL = f"""
WITH numbers AS (
  SELECT topic, partition, "offset", TRY_CAST(trim(json_extract_string(t, '$.event_timestamp')) AS DECIMAL(38,6)) AS ms
  FROM ({_json_messages_sql("counter_messages")})
),
events AS (
  SELECT topic, partition, "offset", CAST(ms AS BIGINT) AS ms FROM numbers WHERE ms = floor(ms)
  UNION ALL
  SELECT topic, partition, "offset", epoch_ms(event_time) FROM ({_TRIP_EVENTS_SQL}) WHERE event_time IS NOT NULL
),
behind AS (
  SELECT topic, partition, greatest(0, coalesce(max(ms) OVER (PARTITION BY topic, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms, 0)) AS late
  FROM events
)
SELECT topic, partition, count(*) AS events, count(*) FILTER (late > 0) AS late_events, count(*) FILTER (late > 1000) AS late_over_1s,
  count(*) FILTER (late > 5000) AS late_over_5s, count(*) FILTER (late > 15000) AS late_over_15s,
  quantile_cont(late, 0.99) AS p99_lateness_ms, max(late) AS max_lateness_ms
FROM behind GROUP BY topic, partition
"""
