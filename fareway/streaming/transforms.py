"""Stream transforms shared by the streaming jobs. Each works on batch DataFrames too, which is
how the tests compare a stream's final result with the same transform run as a batch job."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from fareway.functions.columns import TIME_TEXT, parse_timestamp
from fareway.operators.messages import (
    ENVELOPE_ID,
    decode_delimited,
    decode_json_text,
    is_json_object,
    json_string_at,
    value_text,
)
from fareway.plans.messaging import RIDE_CSV_SCHEMA
from fareway.schemas import ddl_schema

# A green trip message's 20 fields and the types they convert to.
GREEN_STREAM_SCHEMA = ddl_schema(
    "VendorID int, lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp, "
    "store_and_fwd_flag string, RatecodeID int, PULocationID int, DOLocationID int, "
    "passenger_count int, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type int, trip_type int, congestion_surcharge double"
)

LINEAGE = ("topic", "partition", "offset", "timestamp")


OFFSETS_PER_BLOCK = 1 << 16


def drop_redeliveries(env: DataFrame) -> DataFrame:
    """Drop re-read copies (same topic, partition and offset), however late they are read.

    A stream remembers the offsets that it has seen as one compressed bit map per block of 65,536 offsets.
    Offsets mostly follow each other, so a block takes a few dozen bytes, and a busy partition spreads over
    as many tasks as it has new blocks. Partitions may lag behind each other and skip offsets.
    """
    if not env.isStreaming:
        return env.dropDuplicates(list(ENVELOPE_ID))
    columns = env.columns

    def first_deliveries(key, frames, state):
        seen = np.zeros(OFFSETS_PER_BLOCK, dtype=bool)
        if state.exists:
            seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), dtype=np.uint8)).astype(bool)
        for frame in frames:
            place = frame["offset"].to_numpy() % OFFSETS_PER_BLOCK
            fresh = ~seen[place] & ~frame["offset"].duplicated().to_numpy()
            seen[place] = True
            yield frame.loc[fresh, columns]
        state.update((zlib.compress(np.packbits(seen).tobytes()),))

    blocks = env.withColumn("_block", F.floor(F.col("offset") / OFFSETS_PER_BLOCK))
    return blocks.groupBy("topic", "partition", "_block").applyInPandasWithState(
        first_deliveries, env.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)


def integral(text: Column, dtype: str = "int") -> Column:
    """A number given as digits, quoted digits or with a zero fraction ('123.0'), else NULL."""
    d = F.trim(text).try_cast("decimal(38,6)")
    return F.when(d == F.floor(d), d).try_cast(dtype)


def decode_counter_events(env: DataFrame) -> DataFrame:
    """Counter messages that are JSON objects to (test_data, event_timestamp) plus lineage."""
    text = value_text()
    raw = F.from_json(text, "test_data string, event_timestamp string")
    millis = integral(raw["event_timestamp"], "bigint")
    return env.where(is_json_object(text)).select(
        *LINEAGE,
        integral(raw["test_data"]).alias("test_data"),
        F.timestamp_millis(millis).alias("event_timestamp"),
    )


def decode_ride_events(env: DataFrame) -> DataFrame:
    """Comma-delimited ride messages to typed rides plus lineage."""
    return decode_delimited(env, RIDE_CSV_SCHEMA, keep=LINEAGE)


def decode_green_trips(env: DataFrame) -> DataFrame:
    """Green trip JSON messages to typed columns with ``_ok`` telling whether the message
    decoded completely (a JSON object whose non-empty fields all convert)."""
    decoded = decode_json_text(env, GREEN_STREAM_SCHEMA, keep=(*LINEAGE, "value"))
    return decoded.withColumn("_ok", F.col("_decoded") & (F.col("_bad_fields") == 0)).drop(
        "_decoded", "_bad_fields"
    )


def route_events(env: DataFrame) -> DataFrame:
    """Trip messages that are JSON objects with a readable dropoff time, as (PU_DO, dropoff)
    plus lineage. PU_DO is the pickup and dropoff location text as sent, joined by '-'."""
    text = value_text()
    raw = F.from_json(text, "lpep_dropoff_datetime string, PULocationID string, DOLocationID string")
    events = env.where(is_json_object(text)).select(
        *LINEAGE,
        F.concat(raw["PULocationID"], F.lit("-"), raw["DOLocationID"]).alias("PU_DO"),
        parse_timestamp(F.trim(raw["lpep_dropoff_datetime"])).alias("dropoff_time"),
    )
    return events.where(F.col("dropoff_time").isNotNull())


def document_id(path: str = "$.meta.id") -> Column:
    """The string at ``path`` of a valid JSON value, else NULL (also for a non-string there)."""
    return json_string_at(value_text(), path)


def document_rows(env: DataFrame) -> DataFrame:
    """Valid JSON documents with a string meta.id: arrival day (UTC), id, text and lineage."""
    doc_id = document_id()
    rows = env.select(
        F.to_date("timestamp").alias("arrival_date"),
        doc_id.alias("doc_id"),
        value_text().alias("document"),
        "timestamp",
        "partition",
        "offset",
    )
    return rows.where(F.col("doc_id").isNotNull())


def time_label(c: str) -> Column:
    return F.date_format(F.col(c), TIME_TEXT)
