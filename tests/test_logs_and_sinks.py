"""Log views and sinks on rows built here."""

import datetime as dt
import json

from pyspark.sql import functions as F

from fareway.operators.loading import YELLOW, ensure_table, merged_schema
from fareway.operators.logs import consumer_lag, latest_per_key, replay_from_committed, replay_from_time
from fareway.operators.messages import encode_json
from fareway.session import work_path
from fareway.streaming.sinks import sink_memory

ENV = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def _log(spark):
    t = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = [
        (b"a", b"1", "t", 0, 0, t, 0),
        (b"a", b"2", "t", 0, 1, t + dt.timedelta(minutes=1), 0),
        (b"b", b"1", "t", 0, 2, t + dt.timedelta(minutes=2), 0),
        (b"b", None, "t", 0, 3, t + dt.timedelta(minutes=3), 0),
        (b"c", b"9", "t", 1, 0, t - dt.timedelta(days=10), 0),
        (None, b"x", "t", 1, 1, t + dt.timedelta(minutes=4), 0),
        (b"a", b"2", "t", 0, 1, t + dt.timedelta(minutes=1), 0),
    ]
    return spark.createDataFrame(rows, ENV)


def test_latest_value_per_key_with_deletes_and_age(spark):
    log = _log(spark)
    latest = {bytes(r.key): bytes(r.value) for r in latest_per_key(log).collect()}
    assert latest == {b"a": b"2", b"c": b"9"}
    recent = {bytes(r.key) for r in latest_per_key(log, max_age="1 day").collect()}
    assert recent == {b"a"}


def test_replays_and_lag(spark):
    log = _log(spark)
    start = dt.datetime(2024, 1, 1, 12, 1, 30)
    got = sorted((r.partition, r.offset) for r in replay_from_time(log, start).collect())
    assert got == [(0, 2), (0, 3), (1, 1)]
    commits = spark.createDataFrame(
        [("g", "t", 0, 1, dt.datetime(2024, 1, 2)), ("g", "t", 0, 3, dt.datetime(2024, 1, 1)),
         ("h", "t", 5, 0, dt.datetime(2024, 1, 1))],
        "group_id string, topic string, partition int, committed_offset bigint, commit_time timestamp")
    replay = sorted((r.partition, r.offset) for r in replay_from_committed(log, commits, "g").collect())
    assert replay == [(0, 1), (0, 2), (0, 3), (1, 0), (1, 1)]
    lag = {(r.group_id, r.partition): (r.committed_offset, r.end_offset, r.lag) for r in
           consumer_lag(log.select("topic", "partition", "offset"), commits).collect()}
    assert lag == {("g", 0): (1, 4, 3), ("h", 5): (0, None, None)}


def test_typed_json_keeps_nulls_and_microseconds(spark):
    df = spark.createDataFrame([(1, None, dt.datetime(2024, 1, 1, 0, 0, 0, 123456))], "a int, b string, t timestamp")
    value = json.loads(encode_json(df).first().value)
    assert value == {"a": 1, "b": None, "t": "2024-01-01T00:00:00.123456"}


def test_ensure_table_creates_once_and_resets(spark):
    path = work_path(spark, "ensured")
    schema = merged_schema(YELLOW)
    assert ensure_table(spark, path, schema, ["pickup_day"]).count() == 0
    row = spark.createDataFrame([], schema).unionByName(
        spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    ).withColumn("pickup_day", F.lit("2019-10-01").cast("date"))
    row.write.mode("append").partitionBy("pickup_day").parquet(path)
    assert ensure_table(spark, path, schema, ["pickup_day"]).count() == 1
    assert ensure_table(spark, path, schema, ["pickup_day"], reset=True).count() == 0


def test_memory_sink_exposes_a_stream_as_a_table(spark):
    source = work_path(spark, "memory-source")
    spark.createDataFrame([(1,), (2,), (2,)], "v int").write.parquet(source)
    stream = spark.readStream.schema("v int").parquet(source)
    query = sink_memory(stream, "memory_values")
    query.processAllAvailable()
    query.stop()
    assert spark.sql("SELECT count(DISTINCT v) AS n FROM memory_values").first().n == 2
