"""Message codecs: round trips, dirty messages built here, and the envelope views."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fareway.operators.messages import decode_avro, decode_delimited, encode_avro, extract_json_id, split_malformed
from fareway.plans import messaging
from fareway.schemas import ddl_schema
from fareway.session import work_path
from fareway.sources.tables import read_table
from fareway.streaming.transforms import decode_green_trips
from tests.conftest import data_dir
from tests.oracle import plan_text, rows_of_spark

ENV = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def _env(spark, values):
    now = dt.datetime(2024, 1, 1)
    rows = [(None, None if v is None else v.encode(), "t", 0, i, now, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENV)


def test_ride_csv_round_trip(spark):
    yellow = read_table(spark, os.path.join(data_dir(), "odd"), "yellow_trips")
    messages = messaging.encode_ride_messages(yellow).select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    decoded = messaging.decode_ride_messages(messages)
    expected = yellow.select(
        F.col("VendorID").alias("vendor_id"),
        F.col("tpep_pickup_datetime").cast("timestamp").alias("tpep_pickup_datetime"),
        F.col("tpep_dropoff_datetime").cast("timestamp").alias("tpep_dropoff_datetime"),
        "passenger_count",
        F.col("trip_distance").cast("float").alias("trip_distance"),
        "payment_type",
        F.col("total_amount").cast("float").alias("total_amount"),
    )
    assert rows_of_spark(decoded) == rows_of_spark(expected)


def test_delimited_decoding_of_dirty_rows(spark):
    schema = messaging.RIDE_CSV_SCHEMA
    env = _env(spark, ["x, 2020-07-01 00:00:01", "1, , 2020-07-01 00:10:00, , 1.5", None,
                       "2, 2020-07-01 00:00:01, 2020-07-01 00:01:00, 1, 0.5, 1, 9.5, extra"])
    got = decode_delimited(env, schema).collect()
    assert got[0].vendor_id is None and got[0].tpep_pickup_datetime == dt.datetime(2020, 7, 1, 0, 0, 1)
    assert got[1].tpep_pickup_datetime is None and got[1].passenger_count is None and got[1].trip_distance == 1.5
    assert got[1].tpep_dropoff_datetime == dt.datetime(2020, 7, 1, 0, 10)
    assert all(v is None for v in got[2])
    assert got[3].total_amount == 9.5


def test_trip_json_round_trip_through_the_stream_decoder(spark):
    green = read_table(spark, os.path.join(data_dir(), "odd"), "green_trips")
    messages = messaging.encode_trip_messages(green).select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"))
    decoded = decode_green_trips(messages)
    assert decoded.where(~F.col("_ok")).count() == 0
    cols = [c for c in green.columns if c != "filename"]
    expected = green.select(*[
        F.col(c).cast("double").alias(c) if t.startswith("decimal") else
        (F.col(c).cast("timestamp").alias(c) if t.startswith("timestamp") else F.col(c))
        for c, t in green.dtypes if c != "filename"])
    assert rows_of_spark(decoded.select(*cols)) == rows_of_spark(expected)


def test_avro_round_trip(spark):
    yellow = read_table(spark, os.path.join(data_dir(), "odd"), "yellow_trips")
    encoded = messaging.encode_avro_rides(yellow)
    first = encoded.first()
    assert bytes(first.key)[:5] == b"\x00\x00\x00\x00\x01" and bytes(first.value)[:5] == b"\x00\x00\x00\x00\x02"
    decoded = messaging.decode_avro_rides(encoded)
    expected = yellow.dropna(subset=["VendorID", "passenger_count", "trip_distance", "payment_type", "total_amount"])
    expected = expected.select(F.col("VendorID").alias("vendor_id"), "passenger_count",
                               F.col("trip_distance").cast("float"), "payment_type", F.col("total_amount").cast("float"))
    assert rows_of_spark(decoded) == rows_of_spark(expected)


def test_avro_fields_of_every_type_and_size(spark):
    schema = ddl_schema("n int, big bigint, x float, y double, name string")
    rows = [(0, -2**63, 0.5, -1e300, ""), (-2**31, 2**63 - 1, float("inf"), 0.1, "Zoë"), (64, -65, -0.25, 2.0, "a" * 200)]
    env = encode_avro(spark.createDataFrame(rows + [(1, None, 1.0, 1.0, "skipped")], schema), ddl_schema("n int"), schema)
    assert sorted(map(tuple, decode_avro(env, {2: schema}).collect())) == sorted(rows)


def test_avro_messages_are_routed_by_schema_id(spark):
    # Made-up messages: two schemas, an unknown id, another first byte, a header cut short, no bytes and NULL.
    number, fraction = ddl_schema("n int, x float"), ddl_schema("n bigint, x double")
    values = [b"\0\0\0\0\2" + b"\x03" + b"\0\0\0?", b"\0\0\0\0\7" + b"\x80\x01" + b"\0" * 6 + b"\xe0?" + b"more",
              b"\0\0\0\0\3\x02", b"\1\0\0\0\2\x02", b"\0\0\0", b"", None]
    env = spark.createDataFrame([(v,) for v in values], "value binary")
    assert sorted(map(tuple, decode_avro(env, {2: number, 7: fraction}).collect())) == [(-2, 0.5), (64, 0.5)]
    assert decode_avro(env.where("value is null"), {2: number}).collect() == []
    cut = spark.createDataFrame([(values[0][:-1],), (values[0],)], "value binary")
    with pytest.raises(Exception, match="ArrowInvalid"):
        decode_avro(cut.coalesce(1), {2: number}).collect()


def test_computed_avro_values_are_computed_once(spark):
    yellow = read_table(spark, os.path.join(data_dir(), "sf0.001"), "yellow_trips")
    assert plan_text(messaging.decode_avro_rides(messaging.encode_avro_rides(yellow)), "simple").count("ArrowEvalPython") == 1


def test_json_validity_and_ids(spark):
    # Made-up change documents for the test: valid, truncated, heartbeat text, empty object,
    # a numeric id and a NULL value.
    values = ['{"meta": {"id": "a-1"}, "x": 1}', '{"meta": {"id": "a-2"', "heartbeat", "{}",
              '{"meta": {"id": 7}}', None]
    env = _env(spark, values)
    good, bad = split_malformed(env)
    assert sorted(r.offset for r in good.collect()) == [0, 3, 4]
    assert sorted(r.offset for r in bad.collect()) == [1, 2, 5]
    ids = {r.offset: r.doc_id for r in extract_json_id(env).collect()}
    assert ids == {0: "a-1", 1: None, 2: None, 3: None, 4: None, 5: None}


def test_published_messages_decode_back_to_the_rides(spark):
    from fareway.operators.messages import publish
    from fareway.session import work_path

    yellow = read_table(spark, os.path.join(data_dir(), "odd"), "yellow_trips")
    stored = publish(messaging.encode_ride_messages(yellow), work_path(spark, "rides-topic"), "rides_csv", 2)
    assert set(stored.columns) >= {"key", "value", "topic", "partition", "offset", "timestamp"}
    assert stored.select("topic", "partition", "offset").distinct().count() == yellow.count()
    keyed = stored.where(F.col("key").isNotNull())
    same_partition = keyed.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1")
    assert same_partition.count() == 0
    decoded = messaging.decode_ride_messages(stored)
    expected = messaging.decode_ride_messages(messaging.encode_ride_messages(yellow).select(
        F.col("value").cast("binary").alias("value")))
    assert rows_of_spark(decoded) == rows_of_spark(expected)


def test_json_validity_covers_the_whole_text(spark):
    from fareway.operators.messages import is_json_object, is_valid_json, json_string_at
    from fareway.session import use_utc

    use_utc(spark)
    # Made-up texts, with whether each is one complete JSON document.
    cases = {'{"a":1}': True, '{"a":1} garbage': False, '{"a":1}{"b":2}': False, '{"a":1,"a":2}': True, "1,2": False, "[1, 2]": True,
             "": False, " 7 ": True, '{"a":\n1}': True, '{"a":1': False, "null": True, '{"meta":{"id":"x"}} x': False}
    texts = spark.createDataFrame([(t,) for t in cases], "t string")
    t = F.col("t")
    rows = texts.select("t", is_valid_json(t).alias("valid"), is_json_object(t).alias("object"), json_string_at(t, "$.meta.id").alias("id")).collect()
    assert {r.t: r.valid for r in rows} == cases
    assert all(r.object == (r.valid and r.t.startswith("{")) and r.id is None for r in rows)


def test_published_messages_never_share_an_offset(spark):
    from fareway.operators.messages import publish
    from fareway.session import work_path

    # Made-up messages, published twice to one topic.
    messages = spark.createDataFrame([(str(i), f"value {i}") for i in range(10)], "key string, value string")
    path = work_path(spark, "published-twice")
    publish(messages, path, "t", partitions=2)
    stored = publish(messages, path, "t", partitions=2)
    assert stored.count() == 20 == stored.select("topic", "partition", "offset").distinct().count()


def test_malformed_documents_go_to_the_rejected_output(spark):
    # Made-up messages, one of them read twice.
    rows = [(None, value, "s", 0, offset, dt.datetime(2024, 5, 1), 0) for offset, value in ((0, b"{}"), (1, b"{cut"), (1, b"{cut"), (2, None))]
    env = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    path = work_path(spark, "rejected")
    assert {r.offset: r.is_valid for r in messaging.reject_malformed(env, path).collect()} == {0: True, 1: False, 2: False}
    assert sorted((r.offset, r.value and bytes(r.value)) for r in spark.read.parquet(path).collect()) == [(1, b"{cut"), (2, None)]


def test_json_messages_are_parsed_once(spark):
    plan = plan_text(messaging.decode_yellow_json_messages(_env(spark, ["{}"])).select("VendorID", "payment_type", "extra"))
    assert plan.split("Physical Plan")[-1].count("from_json(StructField(") == 1
