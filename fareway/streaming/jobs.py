"""Streaming jobs over message logs, in stages that each run as their own checkpointed query:

1. clean streams: drop re-read copies, decode, keep lineage; appended to Parquet tables
   (counter events, ride events, route events, green trips with a quarantine);
2. stateful streams over the clean tables: tumbling, sliding and session windows, running
   counts, count-triggered totals, first-copy de-duplication, keyed document landing.

Splitting the stages keeps one stateful operator per query, which is what update and complete
output modes support, and lets several jobs share one decoded stream.

Every job takes its folders as arguments and returns the started query. The functions named
after the registered queries run the stages with the ``available`` trigger over the whole log
(in a fresh folder under the session's checkpoint folder) and return the final result read back
from the sinks. Session windows in append mode only emit a session once the watermark has
passed it; the sessions still open are read from the job's state, so a later run can go on with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fareway.operators.messages import ENVELOPE_COLUMNS
from fareway.schemas import ddl_schema
from fareway.session import use_utc, work_path
from fareway.sources.tables import table_path
from fareway.streaming.sinks import (
    read_json_batches,
    read_topic_batches,
    sink_json_batches,
    sink_keyed_table,
    sink_restated_table,
    sink_table,
    sink_topic,
    with_trigger,
)
from fareway.streaming.sources import ENVELOPE_SCHEMA, open_sessions, read_topic_files
from fareway.streaming.transforms import (
    GREEN_STREAM_SCHEMA,
    decode_counter_events,
    decode_green_trips,
    decode_ride_events,
    document_id,
    document_rows,
    drop_redeliveries,
    route_events,
    time_label,
)

COUNTER_EVENTS = ddl_schema(
    "topic string, partition int, offset bigint, timestamp timestamp, test_data int, event_timestamp timestamp"
)
RIDE_EVENTS = ddl_schema(
    "topic string, partition int, offset bigint, timestamp timestamp, vendor_id int, "
    "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, passenger_count int, "
    "trip_distance float, payment_type int, total_amount float"
)
ROUTE_EVENTS = ddl_schema(
    "topic string, partition int, offset bigint, timestamp timestamp, PU_DO string, dropoff_time timestamp"
)
TUMBLING_COUNTS = ddl_schema("window_start timestamp, test_data int, num_hits bigint")
ROUTE_SESSIONS = ddl_schema("window_start timestamp, PU_DO string, trip_streak bigint")
SLIDING_COUNTS = ddl_schema("window_start timestamp, window_end timestamp, vendor_id int, count bigint")
RUNNING_COUNTS = ddl_schema("vendor_id int, count bigint")
TRIGGERED_TOTALS = ddl_schema("vendor_id int, emit_seq bigint, rides bigint, total_amount double")
VENDOR_TOTALS = ddl_schema("vendor_id int, rides bigint, total_amount double")
RECENT_DOCUMENTS = ddl_schema("doc_id string, timestamp timestamp")
REACHED_TIMES = ddl_schema("topic string, partition int, timestamp timestamp")
GAP_SESSIONS = ddl_schema(
    "test_data int, session_start timestamp, session_end timestamp, events bigint"
)


def _await(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


class Workspace:
    """Folders of one run of a staged stream job: sinks and checkpoints side by side."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


# ---------------------------------------------------------------- stage 1: clean streams

def counter_events_job(spark: SparkSession, source: str, ws: Workspace, trigger: str | None = "available",
                       max_files: int | None = None) -> StreamingQuery:
    """Counter messages to (test_data, event_timestamp) rows, appended to ``counter_events``."""
    env = read_topic_files(spark, source, max_files_per_trigger=max_files)
    events = decode_counter_events(drop_redeliveries(env))
    return sink_table(events, ws.table("counter_events"), ws.checkpoint("counter_events"), trigger)


def ride_events_job(spark: SparkSession, source: str, ws: Workspace, trigger: str | None = "available",
                    max_files: int | None = None) -> StreamingQuery:
    """Comma-delimited ride messages to typed rides, appended to ``ride_events``."""
    env = read_topic_files(spark, source, max_files_per_trigger=max_files)
    rides = decode_ride_events(drop_redeliveries(env))
    return sink_table(rides, ws.table("ride_events"), ws.checkpoint("ride_events"), trigger)


def route_events_job(spark: SparkSession, source: str, ws: Workspace, trigger: str | None = "available",
                     max_files: int | None = None) -> StreamingQuery:
    """Trip messages to (PU_DO, dropoff_time) route events, appended to ``route_events``."""
    env = read_topic_files(spark, source, max_files_per_trigger=max_files)
    events = route_events(drop_redeliveries(env))
    return sink_table(events, ws.table("route_events"), ws.checkpoint("route_events"), trigger)


def green_trips_job(spark: SparkSession, source: str, ws: Workspace, trigger: str | None = "available",
                    max_files: int | None = None, lateness: str = "15 seconds") -> StreamingQuery:
    """Green trip messages to the typed ``green_trips`` table with a pickup event time; messages
    that do not decode go to ``green_trips_quarantine`` with their offsets.

    Both outputs of micro-batch n are written under ``batch_id=n`` folders with overwrite, so a
    replayed batch rewrites its own files. The stream's event time is the pickup, with a watermark that
    trails it by ``lateness``; appending rows drops none, late or not.
    """
    env = read_topic_files(spark, source, max_files_per_trigger=max_files)
    decoded = decode_green_trips(drop_redeliveries(env))
    trips_path, quarantine_path = ws.table("green_trips"), ws.table("green_trips_quarantine")
    trip_cols = [f.name for f in _green_output_schema().fields]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(F.col("_ok")).select(*trip_cols).write.mode("overwrite").parquet(
            f"{trips_path}/batch_id={batch_id}")
        batch.where(~F.col("_ok")).select("topic", "partition", "offset", "timestamp", "value").write.mode(
            "overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        batch.unpersist()

    stream = decoded.withColumn("pickup_timestamp", F.col("lpep_pickup_datetime")).withWatermark("pickup_timestamp", lateness)
    writer = stream.writeStream.option("checkpointLocation", ws.checkpoint("green_trips")).foreachBatch(write)
    return with_trigger(writer, trigger).start()


def _green_output_schema() -> StructType:
    return StructType(list(GREEN_STREAM_SCHEMA.fields) + list(ddl_schema("pickup_timestamp timestamp").fields))


# ---------------------------------------------------------------- stage 2: stateful streams

def tumbling_counts_job(spark: SparkSession, ws: Workspace, size: str = "1 minute", lateness: str = "1 second",
                        trigger: str | None = "available", max_files: int | None = None) -> StreamingQuery:
    """Counter events per (window, test_data) in fixed windows, upserted each micro-batch."""
    events = read_topic_files(spark, ws.table("counter_events"), COUNTER_EVENTS, max_files)
    events = events.where(F.col("event_timestamp").isNotNull() & F.col("test_data").isNotNull())
    counts = (
        events.withWatermark("event_timestamp", lateness)
        .groupBy(F.window("event_timestamp", size), "test_data")
        .agg(F.count(F.lit(1)).alias("num_hits"))
        .select(F.to_date("window.start").alias("day"), F.col("window.start").alias("window_start"), "test_data", "num_hits")
    )
    return sink_keyed_table(counts, ws.table("tumbling_counts"), ws.checkpoint("tumbling_counts"),
                            ["window_start", "test_data"], "day", trigger=trigger)


def route_sessions_job(spark: SparkSession, ws: Workspace, gap: str = "5 minutes", lateness: str = "5 seconds",
                       trigger: str | None = "available", max_files: int | None = None) -> StreamingQuery:
    """Trip streaks per route: dropoff-time sessions with an inactivity ``gap``, appended once the
    watermark closes them. A closed session never comes again, so the table has one row per
    (window_start, PU_DO); ``route_sessions`` adds the open ones."""
    events = read_topic_files(spark, ws.table("route_events"), ROUTE_EVENTS, max_files)
    sessions = (
        events.withWatermark("dropoff_time", lateness)
        .groupBy(F.session_window("dropoff_time", gap), "PU_DO")
        .agg(F.count(F.lit(1)).alias("trip_streak"))
        .select(F.col("session_window.start").alias("window_start"), "PU_DO", "trip_streak")
    )
    return sink_table(sessions, ws.table("route_sessions"), ws.checkpoint("route_sessions"), trigger)


def route_sessions(spark: SparkSession, ws: Workspace) -> DataFrame:
    """All route sessions so far, closed and open."""
    still_open = open_sessions(spark, ws.checkpoint("route_sessions")).select(
        F.col("session_window.start").alias("window_start"), "PU_DO", F.col("count").alias("trip_streak"))
    return spark.read.schema(ROUTE_SESSIONS).parquet(ws.table("route_sessions")).unionByName(still_open)


def dynamic_gap_sessions_job(spark: SparkSession, ws: Workspace, gap: Column | None = None, lateness: str = "1 second",
                             trigger: str | None = "available", max_files: int | None = None) -> StreamingQuery:
    """Counter events sessionized per test_data with a gap computed from each row.

    The default gap is 10 seconds for the busy key 0 and 1 minute for every other key. Sessions are
    appended once closed; ``gap_sessions`` adds the open ones.
    """
    gap = gap if gap is not None else default_gap()
    events = read_topic_files(spark, ws.table("counter_events"), COUNTER_EVENTS, max_files)
    sessions = (
        events.where(F.col("event_timestamp").isNotNull() & F.col("test_data").isNotNull())
        .withWatermark("event_timestamp", lateness)
        .groupBy(F.session_window("event_timestamp", gap), "test_data")
        .agg(F.count(F.lit(1)).alias("events"))
        .select("test_data", F.col("session_window.start").alias("session_start"),
                F.col("session_window.end").alias("session_end"), "events")
    )
    return sink_table(sessions, ws.table("gap_sessions"), ws.checkpoint("gap_sessions"), trigger)


def gap_sessions(spark: SparkSession, ws: Workspace) -> DataFrame:
    """All sessions of counter events so far, closed and open."""
    still_open = open_sessions(spark, ws.checkpoint("gap_sessions")).select(
        "test_data", F.col("session_window.start").alias("session_start"),
        F.col("session_window.end").alias("session_end"), F.col("count").alias("events"))
    return spark.read.schema(GAP_SESSIONS).parquet(ws.table("gap_sessions")).unionByName(still_open)


def default_gap() -> Column:
    """Inactivity gap per counter event: short for the busy key 0, longer for the others."""
    return F.when(F.col("test_data") == 0, F.lit("10 seconds")).otherwise(F.lit("1 minute"))


def running_counts_job(spark: SparkSession, ws: Workspace, trigger: str | None = "available",
                       max_files: int | None = None) -> StreamingQuery:
    """Rides per vendor over the whole stream; the full table is restated every micro-batch."""
    rides = read_topic_files(spark, ws.table("ride_events"), RIDE_EVENTS, max_files)
    counts = rides.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("count"))
    return sink_restated_table(counts, ws.table("running_counts"), ws.checkpoint("running_counts"), trigger)


def sliding_counts(rides: DataFrame, size: str = "10 minutes", slide: str = "5 minutes",
                   lateness: str | None = None) -> DataFrame:
    """Rides per vendor in windows of ``size`` starting every ``slide`` of pickup time.

    Without ``lateness`` no watermark is set and late rides always count, at the price of state
    that grows with the number of windows.
    """
    rides = rides.where(F.col("tpep_pickup_datetime").isNotNull())
    if lateness:
        rides = rides.withWatermark("tpep_pickup_datetime", lateness)
    return (
        rides.groupBy(F.window("tpep_pickup_datetime", size, slide), "vendor_id")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "vendor_id", "count")
    )


def sliding_counts_job(spark: SparkSession, ws: Workspace, trigger: str | None = "available",
                       max_files: int | None = None) -> StreamingQuery:
    """Rides per vendor and sliding window, upserted each micro-batch."""
    rides = read_topic_files(spark, ws.table("ride_events"), RIDE_EVENTS, max_files)
    counts = sliding_counts(rides).withColumn("day", F.to_date("window_start"))
    return sink_keyed_table(counts, ws.table("sliding_counts"), ws.checkpoint("sliding_counts"),
                            ["window_start", "window_end", "vendor_id"], "day", trigger=trigger)


def sliding_counts_messages(counts: DataFrame) -> DataFrame:
    """Sliding counts as keyed messages: key vendor id, value 'window start, count'."""
    return counts.select(
        F.col("vendor_id").cast("string").alias("key"),
        F.concat(time_label("window_start"), F.lit(", "), F.col("count").cast("string")).alias("value"),
    )


def counts_to_topic_job(spark: SparkSession, ws: Workspace, topic: str = "vendor-counts",
                        trigger: str | None = "available", max_files: int | None = None) -> StreamingQuery:
    """Publish every update of the sliding per-vendor counts as keyed delimited messages."""
    rides = read_topic_files(spark, ws.table("ride_events"), RIDE_EVENTS, max_files)
    messages = sliding_counts_messages(sliding_counts(rides))
    return sink_topic(messages, ws.table("vendor_counts_topic"), ws.checkpoint("vendor_counts_topic"), topic,
                      partitions=2, mode="update", trigger=trigger)


def triggered_totals(rides: DataFrame, before: DataFrame, every: int = 100) -> DataFrame:
    """Per vendor, after every ``every``-th ride (in (timestamp, partition, offset) order), the ride
    count and the total amount so far; the remainder past the last multiple gives no row.

    ``rides`` are cut into numbered slices that follow that order (column ``slice``), and ``before`` holds
    each vendor's rides and total_amount from earlier. Totals are carried from slice to slice, so a
    vendor with most of the rides is still handled by many tasks.
    """
    amount = F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0))
    earlier = Window.partitionBy("vendor_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rides.groupBy("vendor_id", "slice").agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("amount"))
    slices = slices.select(F.col("vendor_id").alias("_vendor"), F.col("slice").alias("_slice"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_n"),
                           F.coalesce(F.sum("amount").over(earlier), F.lit(0.0)).alias("_amount"))
    known = before.select(F.col("vendor_id").alias("_known"), F.col("rides").alias("_rides"), F.col("total_amount").alias("_total"))
    carried = slices.join(known, F.col("_vendor").eqNullSafe(F.col("_known")), "left").select(
        "_vendor", "_slice", (F.col("_n") + F.coalesce("_rides", F.lit(0))).alias("_n"),
        (F.col("_amount") + F.coalesce("_total", F.lit(0.0))).alias("_amount"))
    within = Window.partitionBy("vendor_id", "slice").orderBy("timestamp", "partition", "offset").rowsBetween(
        Window.unboundedPreceding, 0)
    counted = rides.select("vendor_id", "slice", F.count(F.lit(1)).over(within).alias("n"), F.sum(amount).over(within).alias("amount"))
    totals = counted.join(carried, F.col("vendor_id").eqNullSafe(F.col("_vendor")) & (F.col("slice") == F.col("_slice")))
    totals = totals.select("vendor_id", (F.col("n") + F.col("_n")).alias("rides"), (F.col("amount") + F.col("_amount")).alias("total_amount"))
    return totals.where(F.col("rides") % every == 0).select(
        "vendor_id", F.expr(f"rides div {every}").alias("emit_seq"), "rides", "total_amount")


def triggered_totals_job(spark: SparkSession, ws: Workspace, every: int = 100,
                         trigger: str | None = "available", max_files: int | None = None) -> StreamingQuery:
    """Totals after every ``every``-th ride of a vendor, over all micro-batches.

    Each micro-batch stores the vendors' totals for the next one, beside those it started from, so
    a replayed micro-batch starts from the same totals.
    """
    rides = read_topic_files(spark, ws.table("ride_events"), RIDE_EVENTS, max_files)
    state, staged, out = (ws.table(f"triggered_totals{part}") for part in ("_state", "_slices", ""))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        order = ["vendor_id", "timestamp", "partition", "offset"]
        sliced = batch.select(*order, "total_amount").repartitionByRange(*order).withColumn("slice", F.spark_partition_id())
        sliced.write.mode("overwrite").parquet(staged)  # stored, because a repeated task might cut elsewhere
        sliced = session.read.parquet(staged)
        before = session.read.parquet(f"{state}/{(batch_id - 1) % 2}") if batch_id else session.createDataFrame([], VENDOR_TOTALS)
        triggered_totals(sliced, before, every).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        seen = sliced.select("vendor_id", F.lit(1).cast("bigint").alias("rides"), F.col("total_amount").cast("double").alias("total_amount"))
        after = before.unionByName(seen).groupBy("vendor_id").agg(
            F.sum("rides").alias("rides"), F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_amount"))
        after.write.mode("overwrite").parquet(f"{state}/{batch_id % 2}")

    return with_trigger(rides.writeStream.option("checkpointLocation", ws.checkpoint("triggered_totals")).foreachBatch(write), trigger).start()


def first_copies(env: DataFrame, known: DataFrame) -> DataFrame:
    """The earliest row by (timestamp, partition, offset) of each document id that ``known`` (column
    ``doc_id``) lacks, and every row without an id."""
    rows = env.withColumn("doc_id", document_id())
    row, order = F.struct(*ENVELOPE_COLUMNS), F.struct("timestamp", "partition", "offset")
    first = rows.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min_by(row, order).alias("row"))
    fresh = first.join(known.select("doc_id"), "doc_id", "left_anti").select("doc_id", "row.*")
    return fresh.unionByName(rows.where(F.col("doc_id").isNull()).select("doc_id", *ENVELOPE_COLUMNS))


def dedupe_documents_job(spark: SparkSession, source: str, ws: Workspace, delay: str = "1 hour",
                         trigger: str | None = "available", max_files: int | None = None) -> StreamingQuery:
    """Change documents with redeliveries of the same meta.id removed, in ``unique_documents``.

    An id is remembered until every topic partition has passed its first copy by ``delay`` of broker time, so a
    partition that lags behind still loses its copies. Each micro-batch stores the ids and the newest
    time per partition for the next one, beside those it started from; a replayed one writes the same again.
    """
    env = drop_redeliveries(read_topic_files(spark, source, max_files_per_trigger=max_files))
    recent, reached, out = (ws.table(name) for name in ("recent_documents", "reached_times", "unique_documents"))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        now, before = batch_id % 2, (batch_id - 1) % 2
        known = session.read.parquet(f"{recent}/{before}") if batch_id else session.createDataFrame([], RECENT_DOCUMENTS)
        times = session.read.parquet(f"{reached}/{before}") if batch_id else session.createDataFrame([], REACHED_TIMES)
        batch.persist()
        kept = f"{out}/batch_id={batch_id}"
        first_copies(batch, known).write.mode("overwrite").parquet(kept)
        newest = times.unionByName(batch.select(*REACHED_TIMES.fieldNames())).groupBy("topic", "partition")
        newest.agg(F.max("timestamp").alias("timestamp")).write.mode("overwrite").parquet(f"{reached}/{now}")
        batch.unpersist()
        passed = session.read.parquet(f"{reached}/{now}").agg(F.unix_micros(F.min("timestamp"))).first()[0]
        added = session.read.parquet(kept).where(F.col("doc_id").isNotNull()).select(*RECENT_DOCUMENTS.fieldNames())
        remembered = known.unionByName(added)
        if passed is not None:
            remembered = remembered.where(F.col("timestamp") + F.expr(f"INTERVAL {delay}") >= F.timestamp_micros(F.lit(passed)))
        remembered.write.mode("overwrite").parquet(f"{recent}/{now}")

    writer = env.writeStream.option("checkpointLocation", ws.checkpoint("unique_documents")).foreachBatch(write)
    return with_trigger(writer, trigger).start()


def land_documents_job(spark: SparkSession, source: str, ws: Workspace, trigger: str | None = "available",
                       max_files: int | None = None) -> StreamingQuery:
    """Valid change documents with a meta.id, stored one per (arrival day, id); the latest copy
    by (timestamp, partition, offset) replaces earlier ones."""
    env = read_topic_files(spark, source, max_files_per_trigger=max_files)
    rows = document_rows(drop_redeliveries(env))
    return sink_keyed_table(rows, ws.table("documents"), ws.checkpoint("documents"), ["arrival_date", "doc_id"], "arrival_date",
                            order=["timestamp", "partition", "offset"], mode="append", trigger=trigger)


def json_batches_job(spark: SparkSession, source: str, ws: Workspace, trigger: str | None = "available",
                     max_files: int | None = None) -> StreamingQuery:
    """Valid change documents as JSON-array files per micro-batch and arrival day; invalid
    messages go to ``rejected_documents``."""
    env = read_topic_files(spark, source, max_files_per_trigger=max_files)
    return sink_json_batches(drop_redeliveries(env), ws.table("json_batches"), ws.checkpoint("json_batches"),
                             trigger, rejected=ws.table("rejected_documents"))


# ---------------------------------------------------------------- registered queries

def _ws(spark: SparkSession, name: str) -> Workspace:
    use_utc(spark)
    return Workspace(work_path(spark, name))


def _log(root: str, name: str) -> str:
    return table_path(root, name)


def stream_counter_events(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, "counter-events")
    _await(counter_events_job(spark, _log(root, "counter_messages"), ws))
    return spark.read.parquet(ws.table("counter_events")).select("test_data", "event_timestamp")


def tumbling_event_counts(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, "tumbling-counts")
    _await(counter_events_job(spark, _log(root, "counter_messages"), ws))
    _await(tumbling_counts_job(spark, ws))
    return spark.read.parquet(ws.table("tumbling_counts")).select(*TUMBLING_COUNTS.fieldNames())


def dynamic_gap_sessions(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, "gap-sessions")
    _await(counter_events_job(spark, _log(root, "counter_messages"), ws))
    _await(dynamic_gap_sessions_job(spark, ws))
    return gap_sessions(spark, ws)


def stream_green_trips(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, "green-trips")
    _await(green_trips_job(spark, _log(root, "trip_messages"), ws))
    schema = _green_output_schema()
    return spark.read.schema(schema).parquet(ws.table("green_trips")).select(*schema.fieldNames())


def route_session_streaks(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, "route-sessions")
    _await(route_events_job(spark, _log(root, "trip_messages"), ws))
    _await(route_sessions_job(spark, ws))
    return route_sessions(spark, ws)


def close_sessions(sessions: DataFrame, limit: str = "7 minutes") -> DataFrame:
    """Sessions starting less than ``limit`` after the previous session start of their route."""
    w = Window.partitionBy("PU_DO").orderBy("window_start")
    with_prev = sessions.withColumn("prev_window_start", F.lag("window_start").over(w))
    close = F.col("window_start") < F.col("prev_window_start") + F.expr(f"INTERVAL {limit}")
    return with_prev.where(F.col("prev_window_start").isNotNull() & close).select(
        "PU_DO", "window_start", "prev_window_start", "trip_streak"
    )


def close_route_sessions(spark: SparkSession, root: str) -> DataFrame:
    return close_sessions(route_session_streaks(spark, root))


def longest_streaks(sessions: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` route sessions with the most trips (ties: earlier start, then route)."""
    ordered = sessions.orderBy(F.col("trip_streak").desc(), F.col("window_start").asc(),
                               F.col("PU_DO").asc_nulls_last())
    return ordered.limit(k).select("PU_DO", "window_start", "trip_streak")


def longest_route_streak(spark: SparkSession, root: str) -> DataFrame:
    return longest_streaks(route_session_streaks(spark, root))


def _rides_ws(spark: SparkSession, root: str, name: str) -> Workspace:
    ws = _ws(spark, name)
    _await(ride_events_job(spark, _log(root, "ride_messages"), ws))
    return ws


def vendor_running_counts(spark: SparkSession, root: str) -> DataFrame:
    ws = _rides_ws(spark, root, "running-counts")
    _await(running_counts_job(spark, ws))
    return spark.read.schema(RUNNING_COUNTS).parquet(ws.table("running_counts"))


def vendor_sliding_counts(spark: SparkSession, root: str) -> DataFrame:
    ws = _rides_ws(spark, root, "sliding-counts")
    _await(sliding_counts_job(spark, ws))
    return spark.read.parquet(ws.table("sliding_counts")).select(*SLIDING_COUNTS.fieldNames())


def vendor_counts_to_topic(spark: SparkSession, root: str) -> DataFrame:
    ws = _rides_ws(spark, root, "counts-topic")
    _await(counts_to_topic_job(spark, ws))
    published = read_topic_batches(spark, ws.table("vendor_counts_topic"))
    text = published.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "batch_id",
        "offset",
    )
    window = F.substring_index(F.col("value"), ", ", 1)
    latest = text.groupBy("key", window.alias("_window")).agg(
        F.max_by(F.col("value"), F.struct("batch_id", "offset")).alias("value")
    )
    return latest.select("key", "value")


def distinct_vendor_count_stream(spark: SparkSession, root: str, view: str = "decoded_rides") -> DataFrame:
    """The decoded rides stream's table, exposed as the view ``view``, and its distinct vendors."""
    ws = _rides_ws(spark, root, "rides-view")
    spark.read.schema(RIDE_EVENTS).parquet(ws.table("ride_events")).createOrReplaceTempView(view)
    return spark.sql(f"SELECT count(DISTINCT vendor_id) AS distinct_vendors FROM {view}")


def count_triggered_totals(spark: SparkSession, root: str, every: int = 100) -> DataFrame:
    ws = _rides_ws(spark, root, "triggered-totals")
    _await(triggered_totals_job(spark, ws, every))
    return spark.read.parquet(ws.table("triggered_totals")).select(*TRIGGERED_TOTALS.fieldNames())


def dedupe_redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, "unique-documents")
    _await(dedupe_documents_job(spark, _log(root, "change_documents"), ws))
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(ws.table("unique_documents")).select(*ENVELOPE_COLUMNS)


def land_change_documents(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, "landed-documents")
    _await(land_documents_job(spark, _log(root, "change_documents"), ws))
    return spark.read.parquet(ws.table("documents")).select("arrival_date", "doc_id", "document")


def change_json_batches(spark: SparkSession, root: str) -> DataFrame:
    ws = _ws(spark, "json-batches")
    _await(json_batches_job(spark, _log(root, "change_documents"), ws))
    return read_json_batches(spark, ws.table("json_batches"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COUNTER_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM counter_messages),
objects AS (
  SELECT decode(value) AS t FROM d
  WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
),
nums AS (
  SELECT TRY_CAST(trim(json_extract_string(t, '$.test_data')) AS DECIMAL(38,6)) AS td,
         TRY_CAST(trim(json_extract_string(t, '$.event_timestamp')) AS DECIMAL(38,6)) AS ms
  FROM objects
)
SELECT CASE WHEN td = floor(td) THEN TRY_CAST(td AS INTEGER) END AS test_data,
       CASE WHEN ms = floor(ms) THEN epoch_ms(CAST(ms AS BIGINT)) END AS event_timestamp
FROM nums"""

STREAM_COUNTER_EVENTS_SQL = _COUNTER_EVENTS_SQL.strip() + "\n"

TUMBLING_EVENT_COUNTS_SQL = f"""
WITH events AS ({_COUNTER_EVENTS_SQL})
SELECT date_trunc('minute', event_timestamp) AS window_start, test_data, count(*) AS num_hits
FROM events WHERE event_timestamp IS NOT NULL AND test_data IS NOT NULL
GROUP BY 1, 2
"""

_RIDES_SQL = """
WITH d AS (SELECT DISTINCT * FROM ride_messages),
parts AS (SELECT "timestamp", partition, "offset", string_split(decode(value), ', ') AS f FROM d)
SELECT "timestamp", partition, "offset",
  CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS INTEGER) END AS vendor_id,
  TRY_STRPTIME(trim(f[2]), '%Y-%m-%d %H:%M:%S') AS tpep_pickup_datetime,
  TRY_STRPTIME(trim(f[3]), '%Y-%m-%d %H:%M:%S') AS tpep_dropoff_datetime,
  CASE WHEN regexp_full_match(trim(f[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4]) AS INTEGER) END AS passenger_count,
  TRY_CAST(nullif(trim(f[5]), '') AS FLOAT) AS trip_distance,
  CASE WHEN regexp_full_match(trim(f[6]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[6]) AS INTEGER) END AS payment_type,
  TRY_CAST(nullif(trim(f[7]), '') AS FLOAT) AS total_amount
FROM parts"""

VENDOR_RUNNING_COUNTS_SQL = f"""
WITH rides AS ({_RIDES_SQL})
SELECT vendor_id, count(*) AS count FROM rides GROUP BY vendor_id
"""

_SLIDING_SQL = f"""
WITH rides AS ({_RIDES_SQL}),
starts AS (
  SELECT vendor_id, time_bucket(INTERVAL '5 minutes', tpep_pickup_datetime) AS b FROM rides
  WHERE tpep_pickup_datetime IS NOT NULL
),
windows AS (
  SELECT vendor_id, b AS window_start FROM starts
  UNION ALL
  SELECT vendor_id, b - INTERVAL '5 minutes' FROM starts
)
SELECT window_start, window_start + INTERVAL '10 minutes' AS window_end, vendor_id, count(*) AS count
FROM windows GROUP BY window_start, vendor_id"""

VENDOR_SLIDING_COUNTS_SQL = _SLIDING_SQL.strip() + "\n"

VENDOR_COUNTS_TO_TOPIC_SQL = f"""
WITH counts AS ({_SLIDING_SQL})
SELECT CAST(vendor_id AS VARCHAR) AS key,
  strftime(window_start, '%Y-%m-%d %H:%M:%S') || ', ' || CAST(count AS VARCHAR) AS value
FROM counts
"""

DISTINCT_VENDOR_COUNT_STREAM_SQL = f"""
WITH rides AS ({_RIDES_SQL})
SELECT count(DISTINCT vendor_id) AS distinct_vendors FROM rides
"""

COUNT_TRIGGERED_TOTALS_SQL = f"""
WITH rides AS ({_RIDES_SQL}),
ordered AS (
  SELECT vendor_id,
    row_number() OVER (PARTITION BY vendor_id ORDER BY "timestamp", partition, "offset") AS n,
    sum(CAST(total_amount AS DOUBLE)) OVER (PARTITION BY vendor_id ORDER BY "timestamp", partition, "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
  FROM rides
)
SELECT vendor_id, CAST(n / 100 AS BIGINT) AS emit_seq, n AS rides, coalesce(running_total, 0.0) AS total_amount
FROM ordered WHERE n % 100 = 0
"""

_ROUTE_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM trip_messages),
objects AS (
  SELECT decode(value) AS t FROM d
  WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
),
events AS (
  SELECT json_extract_string(t, '$.PULocationID') || '-' || json_extract_string(t, '$.DOLocationID') AS PU_DO,
    TRY_STRPTIME(trim(json_extract_string(t, '$.lpep_dropoff_datetime')), '%Y-%m-%d %H:%M:%S') AS ts
  FROM objects
),
marked AS (
  SELECT PU_DO, ts,
    CASE WHEN lag(ts) OVER (PARTITION BY PU_DO ORDER BY ts) IS NULL
           OR ts - lag(ts) OVER (PARTITION BY PU_DO ORDER BY ts) > INTERVAL '5 minutes' THEN 1 ELSE 0 END AS new_session
  FROM events WHERE ts IS NOT NULL
),
numbered AS (
  SELECT PU_DO, ts, sum(new_session) OVER (PARTITION BY PU_DO ORDER BY ts
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked
)
SELECT min(ts) AS window_start, PU_DO, count(*) AS trip_streak
FROM numbered GROUP BY PU_DO, session_no"""

ROUTE_SESSION_STREAKS_SQL = _ROUTE_SESSIONS_SQL.strip() + "\n"

CLOSE_ROUTE_SESSIONS_SQL = f"""
WITH sessions AS ({_ROUTE_SESSIONS_SQL}),
with_prev AS (
  SELECT PU_DO, window_start, lag(window_start) OVER (PARTITION BY PU_DO ORDER BY window_start) AS prev_window_start,
    trip_streak
  FROM sessions
)
SELECT PU_DO, window_start, prev_window_start, trip_streak FROM with_prev
WHERE prev_window_start IS NOT NULL AND window_start - prev_window_start < INTERVAL '7 minutes'
"""

LONGEST_ROUTE_STREAK_SQL = f"""
WITH sessions AS ({_ROUTE_SESSIONS_SQL})
SELECT PU_DO, window_start, trip_streak FROM sessions
ORDER BY trip_streak DESC, window_start ASC, PU_DO ASC NULLS LAST
LIMIT 1
"""

LAND_CHANGE_DOCUMENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM change_documents),
docs AS (
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
    json_extract_string(decode(value), '$.meta.id') AS doc_id, decode(value) AS document,
    "timestamp", partition, "offset"
  FROM d
  WHERE value IS NOT NULL AND json_valid(decode(value))
    AND json_type(decode(value), '$.meta.id') = 'VARCHAR'
)
SELECT arrival_date, doc_id, arg_max(document, ("timestamp", partition, "offset")) AS document
FROM docs GROUP BY arrival_date, doc_id
"""
