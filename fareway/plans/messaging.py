"""Message jobs over the trip tables and the message logs: encode trips as ride and trip
messages, decode ride messages, pull document ids and separate malformed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fareway.operators.messages import (
    ENVELOPE_ID,
    decode_avro,
    decode_delimited,
    decode_json_values,
    distinct_deliveries,
    encode_avro,
    encode_delimited,
    encode_json,
    extract_json_id,
    is_valid_json,
    publish,
    value_text,
)
from fareway.schemas import ddl_schema
from fareway.session import use_utc, work_path
from fareway.sources.tables import read_table

# Fields of a comma-delimited ride message, in position order.
RIDE_CSV_SCHEMA = ddl_schema(
    "vendor_id int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
    "passenger_count int, trip_distance float, payment_type int, total_amount float"
)
RIDE_CSV_SOURCE = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "payment_type", "total_amount",
)

# The 20 fields of a green trip message, each sent as text.
GREEN_TRIP_FIELDS = (
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "RatecodeID",
    "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "trip_type", "congestion_surcharge",
)

# Avro key and value records of a ride.
RIDE_KEY_SCHEMA = ddl_schema("vendor_id int")
RIDE_VALUE_SCHEMA = ddl_schema(
    "vendor_id int, passenger_count int, trip_distance float, payment_type int, total_amount float"
)

# Yellow trip columns of a JSON ride message (snake-case names) and the table's own names.
YELLOW_JSON_FIELDS = (
    ("vendor_id", "VendorID"), ("tpep_pickup_datetime", "tpep_pickup_datetime"),
    ("tpep_dropoff_datetime", "tpep_dropoff_datetime"), ("passenger_count", "passenger_count"),
    ("trip_distance", "trip_distance"), ("ratecode_id", "RatecodeID"),
    ("store_and_fwd_flag", "store_and_fwd_flag"), ("pu_location_id", "PULocationID"),
    ("do_location_id", "DOLocationID"), ("payment_type", "payment_type"),
    ("fare_amount", "fare_amount"), ("extra", "extra"), ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"), ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge"), ("total_amount", "total_amount"),
    ("congestion_surcharge", "congestion_surcharge"),
)
YELLOW_TABLE_SCHEMA = ddl_schema(
    "VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, passenger_count int, "
    "trip_distance decimal(18,2), RatecodeID int, store_and_fwd_flag string, PULocationID int, "
    "DOLocationID int, payment_type int, fare_amount decimal(18,2), extra decimal(18,2), "
    "mta_tax decimal(18,2), tip_amount decimal(18,2), tolls_amount decimal(18,2), "
    "improvement_surcharge decimal(18,2), total_amount decimal(18,2), congestion_surcharge decimal(18,2)"
)


def decode_ride_messages(env: DataFrame) -> DataFrame:
    """Comma-delimited ride messages to seven typed columns, one row per envelope row."""
    return decode_delimited(env, RIDE_CSV_SCHEMA)


def encode_ride_messages(yellow: DataFrame) -> DataFrame:
    """Yellow trips as ride messages keyed by vendor id."""
    return encode_delimited(yellow, RIDE_CSV_SOURCE, key="VendorID")


def encode_trip_messages(green: DataFrame) -> DataFrame:
    """Green trips as JSON messages whose 20 fields are all text; no key."""
    return encode_json(green, GREEN_TRIP_FIELDS, as_text=True)


def document_ids(env: DataFrame) -> DataFrame:
    """meta.id of each distinct change-document delivery (NULL when absent or invalid)."""
    return extract_json_id(distinct_deliveries(env))


def document_validity(env: DataFrame) -> DataFrame:
    """Whether each distinct delivery's value is one complete JSON document."""
    return distinct_deliveries(env).select(*ENVELOPE_ID, is_valid_json(value_text()).alias("is_valid"))


def reject_malformed(env: DataFrame, rejected_path: str) -> DataFrame:
    """``document_validity``, after storing each invalid message with its offsets under ``rejected_path``."""
    invalid = distinct_deliveries(env).where(~F.coalesce(is_valid_json(value_text()), F.lit(False)))
    invalid.select(*ENVELOPE_ID, "timestamp", "value").write.mode("append").parquet(rejected_path)
    return document_validity(env)


def encode_avro_rides(yellow: DataFrame, key_id: int = 1, value_id: int = 2) -> DataFrame:
    """Yellow trips as header-framed Avro ride messages; rows with a NULL field are skipped."""
    rides = yellow.select(
        F.col("VendorID").alias("vendor_id"),
        F.col("passenger_count"),
        F.col("trip_distance").cast("float").alias("trip_distance"),
        F.col("payment_type"),
        F.col("total_amount").cast("float").alias("total_amount"),
    )
    return encode_avro(rides, RIDE_KEY_SCHEMA, RIDE_VALUE_SCHEMA, key_id, value_id)


def decode_avro_rides(messages: DataFrame, value_id: int = 2) -> DataFrame:
    """Header-framed Avro ride values back to typed columns, routed by schema id."""
    return decode_avro(messages, {value_id: RIDE_VALUE_SCHEMA})


def decode_yellow_json_messages(env: DataFrame) -> DataFrame:
    """JSON ride messages with quoted numbers and array-wrapped times, under the yellow table's
    column names and types."""
    message_schema = StructType(
        [StructField(name, YELLOW_TABLE_SCHEMA[column].dataType, True) for name, column in YELLOW_JSON_FIELDS]
    )
    decoded = decode_json_values(env, message_schema, wrapped=("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    return decoded.select(*[F.col(name).alias(column) for name, column in YELLOW_JSON_FIELDS])


# ---------------------------------------------------------------- queries over a table folder

def decode_ride_csv_messages_report(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return decode_ride_messages(read_table(spark, root, "ride_messages"))


def _published_text(stored: DataFrame) -> DataFrame:
    return stored.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def encode_ride_csv_messages_report(spark: SparkSession, root: str, topic: str = "rides_csv") -> DataFrame:
    """Yellow trips published as keyed ride messages to a file-backed topic, read back."""
    use_utc(spark)
    messages = encode_ride_messages(read_table(spark, root, "yellow_trips"))
    return _published_text(publish(messages, work_path(spark, topic), topic, partitions=2))


def encode_trip_json_messages_report(spark: SparkSession, root: str, topic: str = "green-trips") -> DataFrame:
    """Green trips published as JSON trip messages to a file-backed topic, read back."""
    use_utc(spark)
    messages = encode_trip_messages(read_table(spark, root, "green_trips"))
    return _published_text(publish(messages, work_path(spark, topic), topic, partitions=3))


def extract_document_ids_report(spark: SparkSession, root: str) -> DataFrame:
    return document_ids(read_table(spark, root, "change_documents"))


def split_malformed_documents_report(spark: SparkSession, root: str) -> DataFrame:
    return reject_malformed(read_table(spark, root, "change_documents"), work_path(spark, "rejected-documents"))


def encode_avro_rides_report(spark: SparkSession, root: str) -> DataFrame:
    return encode_avro_rides(read_table(spark, root, "yellow_trips"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DECODE_RIDE_CSV_MESSAGES_SQL = """
WITH parts AS (SELECT string_split(decode(value), ', ') AS f FROM ride_messages)
SELECT
  CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS INTEGER) END AS vendor_id,
  TRY_STRPTIME(trim(f[2]), '%Y-%m-%d %H:%M:%S') AS tpep_pickup_datetime,
  TRY_STRPTIME(trim(f[3]), '%Y-%m-%d %H:%M:%S') AS tpep_dropoff_datetime,
  CASE WHEN regexp_full_match(trim(f[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4]) AS INTEGER) END AS passenger_count,
  TRY_CAST(nullif(trim(f[5]), '') AS FLOAT) AS trip_distance,
  CASE WHEN regexp_full_match(trim(f[6]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[6]) AS INTEGER) END AS payment_type,
  TRY_CAST(nullif(trim(f[7]), '') AS FLOAT) AS total_amount
FROM parts
"""

ENCODE_RIDE_CSV_MESSAGES_SQL = """
SELECT CAST(VendorID AS VARCHAR) AS key,
  concat_ws(', ',
    coalesce(CAST(VendorID AS VARCHAR), ''),
    coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), ''),
    coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), ''),
    coalesce(CAST(passenger_count AS VARCHAR), ''),
    coalesce(CAST(trip_distance AS VARCHAR), ''),
    coalesce(CAST(payment_type AS VARCHAR), ''),
    coalesce(CAST(total_amount AS VARCHAR), '')) AS value
FROM yellow_trips
"""

EXTRACT_DOCUMENT_IDS_SQL = """
SELECT DISTINCT topic, partition, "offset",
  CASE WHEN value IS NOT NULL AND json_valid(decode(value))
        AND json_type(decode(value), '$.meta.id') = 'VARCHAR'
       THEN json_extract_string(decode(value), '$.meta.id') END AS doc_id
FROM change_documents
"""

SPLIT_MALFORMED_DOCUMENTS_SQL = """
SELECT DISTINCT topic, partition, "offset",
  coalesce(value IS NOT NULL AND json_valid(decode(value)), false) AS is_valid
FROM change_documents
"""
