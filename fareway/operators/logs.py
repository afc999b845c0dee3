"""Views over message logs in envelope form: replay from a time or from committed offsets, the
current value per key, and consumer lag.

Replays find each partition's first offset, filter the log with it, and remove re-read copies from
what is left. Nothing is gathered per partition into one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.operators.messages import ENVELOPE_COLUMNS, distinct_deliveries


def _instant(value) -> F.Column:
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else str(value)
    return F.lit(text).cast("timestamp")


def replay_from_time(env: DataFrame, start) -> DataFrame:
    """Per partition, every row from the first offset whose broker time is at or after ``start``.

    Later rows with earlier timestamps are included; partitions with no such row give nothing.
    """
    starts = (
        env.where(F.col("timestamp") >= _instant(start))
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("_start"))
    )
    # one row per topic partition, so the log is filtered where it is read and only the rest is shuffled
    read = env.join(F.broadcast(starts), ["topic", "partition"]).where(F.col("offset") >= F.col("_start"))
    return distinct_deliveries(read.select(*ENVELOPE_COLUMNS))


def latest_commits(commits: DataFrame) -> DataFrame:
    """The latest commit per (group, topic, partition): largest commit time, ties to the largest
    offset."""
    latest = F.max_by(F.col("committed_offset"), F.struct("commit_time", "committed_offset"))
    return commits.groupBy("group_id", "topic", "partition").agg(latest.alias("committed_offset"))


def replay_from_committed(env: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Every row at or after the group's latest committed offset of its partition; partitions the
    group never committed are read from their first offset."""
    starts = latest_commits(commits.where(F.col("group_id") == group_id)).select(
        "topic", "partition", F.col("committed_offset").alias("_start")
    )
    joined = env.join(F.broadcast(starts), ["topic", "partition"], "left")  # one row per topic partition
    read = joined.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
    return distinct_deliveries(read.select(*ENVELOPE_COLUMNS))


def latest_per_key(env: DataFrame, max_age: str | None = None) -> DataFrame:
    """Current state of a keyed log: per (topic, partition, key) the row with the largest offset,
    dropped when its value is NULL (a delete). With ``max_age`` (an interval such as '7 days'),
    keys whose row is older than that before the log's latest timestamp are dropped too.

    ``max_by`` is a partial aggregate, so a hot key costs one partial row per task.
    """
    keyed = env.where(F.col("key").isNotNull())
    last = keyed.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("value", "offset", "timestamp"), F.col("offset")).alias("_last")
    )
    out = last.select("topic", "partition", "key", "_last.value", "_last.offset", "_last.timestamp").where(
        F.col("value").isNotNull()
    )
    if max_age is not None:
        newest = env.agg(F.max("timestamp")).first()[0]
        if newest is not None:
            out = out.where(F.col("timestamp") >= F.lit(newest) - F.expr(f"INTERVAL {max_age}"))
    return out


def log_end_offsets(logs: DataFrame) -> DataFrame:
    """Next offset to be written per (topic, partition): the largest offset + 1."""
    return logs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(logs: DataFrame, commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition) of the commit log: latest committed offset, log end offset
    and their difference; NULL end offset when the log has no such partition."""
    ends = log_end_offsets(logs)
    latest = latest_commits(commits)
    joined = latest.join(ends, ["topic", "partition"], "left")
    return joined.select(
        "group_id",
        "topic",
        "partition",
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )
