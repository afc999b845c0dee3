"""Log views over the message tables: replays, the current value per key and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.operators.logs import consumer_lag, latest_per_key, replay_from_committed, replay_from_time
from fareway.session import use_utc
from fareway.sources.tables import read_table

LOG_TABLES = ("trip_messages", "ride_messages", "change_documents")


def replay_from_time_report(spark: SparkSession, root: str, start: str = "2024-11-02 14:00:45") -> DataFrame:
    use_utc(spark)
    return replay_from_time(read_table(spark, root, "trip_messages"), start)


def replay_from_committed_report(spark: SparkSession, root: str, group_id: str = "session-sink") -> DataFrame:
    use_utc(spark)
    return replay_from_committed(
        read_table(spark, root, "trip_messages"), read_table(spark, root, "offset_commits"), group_id
    )


def latest_value_per_key_report(spark: SparkSession, root: str, max_age: str | None = None) -> DataFrame:
    use_utc(spark)
    return latest_per_key(read_table(spark, root, "ride_messages"), max_age)


def consumer_lag_report(spark: SparkSession, root: str) -> DataFrame:
    logs = None
    for name in LOG_TABLES:
        t = read_table(spark, root, name).select("topic", "partition", "offset")
        logs = t if logs is None else logs.unionByName(t)
    return consumer_lag(logs, read_table(spark, root, "offset_commits"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

REPLAY_FROM_TIME_SQL = """
WITH log AS (SELECT DISTINCT * FROM trip_messages),
starts AS (
  SELECT topic, partition, min("offset") AS s FROM log
  WHERE "timestamp" >= TIMESTAMPTZ '2024-11-02 14:00:45+00'
  GROUP BY topic, partition
)
SELECT l.key, l.value, l.topic, l.partition, l."offset", l."timestamp", l.timestampType
FROM log l JOIN starts s ON l.topic = s.topic AND l.partition = s.partition
WHERE l."offset" >= s.s
"""

REPLAY_FROM_COMMITTED_SQL = """
WITH log AS (SELECT DISTINCT * FROM trip_messages),
starts AS (
  SELECT topic, partition, arg_max(committed_offset, (commit_time, committed_offset)) AS s
  FROM offset_commits WHERE group_id = 'session-sink'
  GROUP BY topic, partition
)
SELECT l.key, l.value, l.topic, l.partition, l."offset", l."timestamp", l.timestampType
FROM log l LEFT JOIN starts s ON l.topic = s.topic AND l.partition = s.partition
WHERE s.s IS NULL OR l."offset" >= s.s
"""

LATEST_VALUE_PER_KEY_SQL = """
WITH last AS (
  SELECT topic, partition, key, arg_max(value, "offset") AS value, max("offset") AS "offset",
    arg_max("timestamp", "offset") AS "timestamp"
  FROM ride_messages WHERE key IS NOT NULL
  GROUP BY topic, partition, key
)
SELECT topic, partition, key, value, "offset", "timestamp" FROM last WHERE value IS NOT NULL
"""

CONSUMER_LAG_SQL = """
WITH logs AS (
  SELECT topic, partition, "offset" FROM trip_messages
  UNION ALL SELECT topic, partition, "offset" FROM ride_messages
  UNION ALL SELECT topic, partition, "offset" FROM change_documents
), ends AS (
  SELECT topic, partition, max("offset") + 1 AS end_offset FROM logs GROUP BY topic, partition
), latest AS (
  SELECT group_id, topic, partition, arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset
  FROM offset_commits GROUP BY group_id, topic, partition
)
SELECT l.group_id, l.topic, l.partition, l.committed_offset, e.end_offset,
  e.end_offset - l.committed_offset AS lag
FROM latest l LEFT JOIN ends e ON l.topic = e.topic AND l.partition = e.partition
"""
