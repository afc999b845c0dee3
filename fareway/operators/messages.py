"""Message codecs between typed columns and the message envelope
``(key, value, topic, partition, offset, timestamp, timestampType)``.

Every codec is a column expression over whole tables and works the same on batch and streaming
DataFrames. Decoders are lenient where messages are dirty: a missing, empty or unreadable field
becomes NULL instead of failing the job. JSON validity is decided by parsing the whole document,
so a truncated message whose first fields look fine is still rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from fareway.functions.columns import TIME_TEXT, parse_timestamp

ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
ENVELOPE_ID = ("topic", "partition", "offset")


def value_text(col: str = "value") -> Column:
    """The message body as UTF-8 text (NULL stays NULL)."""
    return F.col(col).cast("string")


def distinct_deliveries(env: DataFrame) -> DataFrame:
    """Drop whole re-read copies: rows equal in (topic, partition, offset) are one delivery."""
    return env.dropDuplicates(list(ENVELOPE_ID))


# ---------------------------------------------------------------- text fields

def _text_to(text: Column, dtype) -> Column:
    """Lenient conversion of one text field: empty or unreadable text gives NULL."""
    t = F.nullif(F.trim(text), F.lit(""))
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return parse_timestamp(t).cast(dtype)
    if isinstance(dtype, StringType):
        return F.nullif(text, F.lit(""))
    return t.try_cast(dtype)


def field_text(col: Column, dtype) -> Column:
    """A typed value as message text: integers as digits, times as 'YYYY-MM-DD HH:MM:SS',
    decimals with their scale (0.50); NULL stays NULL."""
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.date_format(col, TIME_TEXT)
    return col.cast("string")


# ---------------------------------------------------------------- delimited text

def decode_delimited(env: DataFrame, schema: StructType, sep: str = ", ", keep: Sequence[str] = ()) -> DataFrame:
    """Split each value on ``sep`` and fill column i from field i; ``keep`` columns are carried.

    Missing fields (short rows), empty and unreadable fields give NULL, later fields keep their
    positions and extra fields are ignored. A NULL value gives a row of NULLs.
    """
    parts = F.split(value_text(), "\\Q" + sep + "\\E")
    return env.select(
        *[F.col(k) for k in keep],
        *[_text_to(F.get(parts, i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)],
    )


def encode_delimited(df: DataFrame, values: Sequence[str], key: str | None = None, sep: str = ", ") -> DataFrame:
    """Join columns into a text value; a NULL field is written empty so positions hold.
    The key is the text of ``key`` (NULL when it is NULL), or NULL without a key column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = [F.coalesce(field_text(F.col(c), types[c]), F.lit("")) for c in values]
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), F.concat_ws(sep, *texts).alias("value"))


# ---------------------------------------------------------------- JSON

def encode_json(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    key: str | None = None,
    as_text: bool = False,
) -> DataFrame:
    """Turn rows into JSON messages.

    With ``as_text`` every value is a JSON string (NULL as ""), as text-only producers send them;
    otherwise values keep their JSON types and times are written with microseconds.
    """
    cols = list(cols or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    if as_text:
        fields = [F.coalesce(field_text(F.col(c), types[c]), F.lit("")).alias(c) for c in cols]
        body = F.to_json(F.struct(*fields))
    else:
        body = F.to_json(
            F.struct(*[F.col(c) for c in cols]),
            {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"},
        )
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), body.alias("value"))


def text_schema(schema: StructType) -> StructType:
    """The same field names, every field as text."""
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


_JSON_END = "\u2042 end of the document"


def parsed_json(text: Column) -> Column:
    """The variant ``[document, end mark]`` of a text that is one complete JSON document, else NULL.

    The parser stops after the first value, so the text is put into an array before an end mark:
    anything after the document displaces the mark or breaks the array. Repeated names in an object
    are valid; they need ``spark.sql.variant.allowDuplicateKeys``, which ``use_utc`` turns on.
    """
    v = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_JSON_END}"]')))
    return F.when(F.try_variant_get(v, "$[1]", "string") == _JSON_END, v)


def is_json_object(text: Column) -> Column:
    """True when the text is one complete, valid JSON object."""
    document = F.try_variant_get(parsed_json(text), "$[0]", "variant")
    return F.coalesce(F.schema_of_variant(document).startswith("OBJECT"), F.lit(False))


def is_valid_json(text: Column) -> Column:
    """True when the text is one complete, valid JSON document; false for NULL."""
    return parsed_json(text).isNotNull()


def json_string_at(text: Column, path: str) -> Column:
    """The string at ``path`` (such as ``$.meta.id``) of a valid JSON text, else NULL."""
    v = parsed_json(text)
    inner = "$[0]" + path.removeprefix("$")
    kind = F.schema_of_variant(F.try_variant_get(v, inner, "variant"))
    return F.when(kind == "STRING", F.try_variant_get(v, inner, "string"))


def _with_json_fields(env: DataFrame, schema: StructType) -> DataFrame:
    """``env`` with ``_fields``, the fields of each JSON value as text.

    As a column of its own it is parsed once a message. Fields taken straight from ``from_json`` would each parse
    the whole message again, since Spark narrows the schema to the one field.
    """
    return env.withColumn("_fields", F.from_json(value_text(), text_schema(schema)))


def decode_json_text(env: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Parse JSON object values whose fields all arrive as text into typed columns.

    Adds ``_decoded`` (the value is a JSON object) and ``_bad_fields`` (how many non-empty fields
    did not convert), so callers can route undecodable messages to a quarantine.
    """
    text, raw = value_text(), F.col("_fields")
    converted = [_text_to(raw[f.name], f.dataType).alias(f.name) for f in schema.fields]
    bad = sum(
        (
            F.when(
                F.nullif(F.trim(raw[f.name]), F.lit("")).isNotNull()
                & _text_to(raw[f.name], f.dataType).isNull(),
                1,
            ).otherwise(0)
            for f in schema.fields
        ),
        F.lit(0),
    )
    return _with_json_fields(env, schema).select(
        *[F.col(k) for k in keep],
        *converted,
        is_json_object(text).alias("_decoded"),
        bad.alias("_bad_fields"),
    )


def decode_json_values(env: DataFrame, schema: StructType, wrapped: Sequence[str] = ()) -> DataFrame:
    """Decode JSON messages into ``schema``: quoted numbers are converted, fields named in
    ``wrapped`` arrive as one-element arrays whose first element is taken, unreadable text is NULL.

    Every field is read as raw JSON text first, because a typed reader would turn a quoted or
    fractional number into NULL.
    """
    raw, cols = F.col("_fields"), []
    for f in schema.fields:
        field = raw[f.name]
        if f.name in wrapped:
            field = F.get(F.from_json(field, "array<string>"), 0)
        cols.append(_text_to(field, f.dataType).alias(f.name))
    return _with_json_fields(env, schema).select(*cols)


def extract_json_id(env: DataFrame, path: str = "$.meta.id", keep: Sequence[str] = ENVELOPE_ID) -> DataFrame:
    """The string at ``path`` of each valid JSON value, else NULL (also for a non-string there)."""
    return env.select(*[F.col(k) for k in keep], json_string_at(value_text(), path).alias("doc_id"))


def split_malformed(env: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) messages: valid values are one complete JSON document."""
    flagged = env.withColumn("_valid", is_valid_json(value_text()))
    good = flagged.where(F.col("_valid")).drop("_valid")
    bad = flagged.where(~F.col("_valid")).drop("_valid")
    return good, bad


# ---------------------------------------------------------------- Avro with a schema-id header
# Records are flat: int, long, float, double and string fields, none nullable. Each message is the
# magic byte 0, the schema id as 4 bytes big-endian, then the record in Avro binary encoding.

_AVRO_TYPES = {
    IntegerType: "int",
    LongType: "long",
    FloatType: "float",
    DoubleType: "double",
    StringType: "string",
}
_ARROW_TYPES = {
    IntegerType: pa.int32(),
    LongType: pa.int64(),
    FloatType: pa.float32(),
    DoubleType: pa.float64(),
    StringType: pa.string(),
}


def avro_schema_json(name: str, schema: StructType) -> str:
    """The Avro schema text of a flat record."""
    import json

    fields = [{"name": f.name, "type": _AVRO_TYPES[type(f.dataType)]} for f in schema.fields]
    return json.dumps({"type": "record", "name": name, "fields": fields})


def _avro_codec(kinds: Sequence[str]):
    """Encoder and decoder of one flat record layout, as self-contained closures.

    The encoder takes one record; the decoder takes an Arrow column of messages and reads a field from all at once.
    The helpers are nested so that they travel to the executors with the UDF that uses them.
    """
    import struct as pack

    def zigzag_varint(n: int) -> bytes:
        z = (n << 1) ^ (n >> 63)
        out = bytearray()
        while True:
            b = z & 0x7F
            z >>= 7
            if z:
                out.append(b | 0x80)
            else:
                out.append(b)
                return bytes(out)

    def without_start(messages: pa.Array, size: int) -> pa.Array:
        return pc.binary_replace_slice(messages, 0, size, b"")

    def read_numbers(messages: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The variable-length integer at the start of each message, and what follows it."""
        def unsigned(n: int) -> pa.Scalar:
            return pa.scalar(n, pa.uint64())

        z, shift, unfinished = unsigned(0), 0, messages.is_valid()
        while unfinished.true_count:
            byte = pc.if_else(unfinished, pc.binary_slice(messages, 0, 1), b"\x00").cast(pa.binary(1)).view(pa.uint8()).cast(pa.uint64())
            z = pc.bit_wise_or(z, pc.shift_left_checked(pc.bit_wise_and(byte, unsigned(0x7F)), unsigned(shift)))
            messages = pc.if_else(unfinished, without_start(messages, 1), messages)
            unfinished, shift = pc.greater(byte, unsigned(0x7F)), shift + 7
        half, sign = (c.cast(pa.int64()) for c in (pc.shift_right(z, unsigned(1)), pc.bit_wise_and(z, unsigned(1))))
        return pc.bit_wise_xor(half, pc.negate(sign)), messages

    def encode(values: Sequence) -> bytes:
        out = bytearray()
        for v, kind in zip(values, kinds):
            if kind in ("int", "long"):
                out += zigzag_varint(int(v))
            elif kind == "float":
                out += pack.pack("<f", float(v))
            elif kind == "double":
                out += pack.pack("<d", float(v))
            else:
                data = str(v).encode("utf-8")
                out += zigzag_varint(len(data)) + data
        return bytes(out)

    def decode(messages: pa.Array) -> list[pa.Array]:
        out, rest = [], without_start(messages, 5)
        for kind in kinds:
            if kind in ("int", "long"):
                column, rest = read_numbers(rest)
            elif kind in ("float", "double"):
                size, dtype = (4, pa.float32()) if kind == "float" else (8, pa.float64())
                column = pc.binary_slice(rest, 0, size).cast(pa.binary(size)).view(dtype)
                rest = without_start(rest, size)
            else:
                lengths, rest = read_numbers(rest)
                cuts = list(zip(rest.to_pylist(), lengths.to_pylist()))
                column = pa.array([text[:n] for text, n in cuts], pa.binary()).cast(pa.string())
                rest = pa.array([text[n:] for text, n in cuts], pa.binary())
            out.append(column)
        return out

    return encode, decode


def _kinds(schema: StructType) -> list[str]:
    return [_AVRO_TYPES[type(f.dataType)] for f in schema.fields]


def encode_avro(df: DataFrame, key_schema: StructType, value_schema: StructType,
                key_id: int = 1, value_id: int = 2) -> DataFrame:
    """Avro keys and values behind a 5-byte schema-id header, one message per row.

    Rows with a NULL in any record field are skipped, as the records have no nullable fields.
    Encoding runs on Arrow batches in the executors.
    """
    fields = list(dict.fromkeys([f.name for f in key_schema.fields] + [f.name for f in value_schema.fields]))
    complete = df.where(F.lit(True) if not fields else
                        F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in fields)))
    encode_key_record, _ = _avro_codec(_kinds(key_schema))
    encode_value_record, _ = _avro_codec(_kinds(value_schema))
    key_names, value_names = key_schema.fieldNames(), value_schema.fieldNames()
    key_header = b"\x00" + key_id.to_bytes(4, "big")
    value_header = b"\x00" + value_id.to_bytes(4, "big")

    @F.pandas_udf("binary")
    def encode_key(rows: pd.DataFrame) -> pd.Series:
        return pd.Series([key_header + encode_key_record(r) for r in rows[key_names].itertuples(index=False)])

    @F.pandas_udf("binary")
    def encode_value(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [value_header + encode_value_record(r) for r in rows[value_names].itertuples(index=False)]
        )

    typed = complete.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in value_schema.fields],
        *[F.col(f.name).cast(f.dataType).alias(f"_k_{f.name}") for f in key_schema.fields],
    )
    key_struct = F.struct(*[F.col(f"_k_{f.name}").alias(f.name) for f in key_schema.fields])
    value_struct = F.struct(*[F.col(f.name) for f in value_schema.fields])
    return typed.select(encode_key(key_struct).alias("key"), encode_value(value_struct).alias("value"))


def schema_id(col: str = "value") -> Column:
    """The schema id in a message's 5-byte header, NULL if the magic byte is not 0."""
    c = F.col(col)
    ok = (F.length(c) >= 5) & (F.hex(F.substring(c, 1, 1)) == "00")
    return F.when(ok, F.conv(F.hex(F.substring(c, 2, 4)), 16, 10).cast("long"))


def decode_avro(env: DataFrame, schemas: dict[int, StructType], col: str = "value") -> DataFrame:
    """Decode header-framed Avro values, routing each message by its schema id.

    Messages with a NULL value or an unknown schema id are skipped. All schemas must share the
    output layout of the first one; decoding runs on whole Arrow columns in the executors.
    """
    out_schema = next(iter(schemas.values()))
    decoders = {sid: _avro_codec(_kinds(s))[1] for sid, s in schemas.items()}
    layout = pa.schema([(f.name, _ARROW_TYPES[type(f.dataType)]) for f in out_schema.fields])
    # Skipped messages are emptied here and dropped by the decoder: a filter on a value that the same
    # plan computes would compute it twice.
    known = schema_id(col).isin(*decoders)
    routed = env.select(F.when(known, F.col(col)).alias("value"), F.when(known, schema_id(col)).alias("sid"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sid, decoder in decoders.items():
                messages = batch["value"].filter(pc.equal(batch["sid"], sid))
                if len(messages):
                    columns = [c.cast(f.type, safe=False) for c, f in zip(decoder(messages), layout)]
                    yield pa.RecordBatch.from_arrays(columns, schema=layout)

    return routed.mapInArrow(decode, out_schema)


def last_offset(spark: SparkSession, path: str, before_batch: int | None = None) -> int:
    """The largest offset of the envelope files under ``path``, or -1 if there are none.

    With ``before_batch``, only the folders of earlier micro-batches count, so that a replayed
    micro-batch continues from the same offset as before.
    """
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:  # nothing published yet
        return -1
    if before_batch is not None:
        stored = stored.where(F.col("batch_id") < before_batch)
    last = stored.agg(F.max("offset")).first()[0]
    return -1 if last is None else last


def to_envelope(messages: DataFrame, topic: str, partitions: int = 1, after: int = -1) -> DataFrame:
    """Keyed text messages ``(key, value)`` in envelope form, as a topic would hold them.

    The key picks the partition by hash (unkeyed messages by their value's hash); offsets are
    unique, increasing and larger than ``after``, and broker time is the time of writing.
    """
    key = F.col("key").cast("binary")
    part = F.when(key.isNotNull(), F.pmod(F.hash(key), F.lit(partitions))).otherwise(
        F.pmod(F.hash(F.col("value")), F.lit(partitions))
    )
    return messages.select(
        key.alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        part.cast("int").alias("partition"),
        (F.monotonically_increasing_id() + F.lit(after + 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(messages: DataFrame, path: str, topic: str, partitions: int = 1) -> DataFrame:
    """Write keyed text messages as envelope Parquet files under ``path`` (a file-backed topic,
    partitioned by topic partition) and return them as stored. Offsets continue from the files there."""
    after = last_offset(messages.sparkSession, path)
    to_envelope(messages, topic, partitions, after).write.mode("append").partitionBy("partition").parquet(path)
    return messages.sparkSession.read.parquet(path)
