"""Streaming jobs: restarts from checkpoints, results across several micro-batches compared with
brute-force computations, late data, and the landing laws."""

import datetime as dt
import glob
import json
import os

import pandas as pd
from pyspark.sql import functions as F

from fareway.operators.messages import is_valid_json, value_text
from fareway.session import work_path
from fareway.sources.tables import read_table
from fareway.streaming import jobs
from fareway.streaming.sinks import read_json_batches, upsert_batch
from fareway.streaming.transforms import decode_counter_events, decode_ride_events
from tests.conftest import data_dir
from tests.oracle import rows_of_spark

ENV = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def _chunks(spark, root, table, parts):
    """A log table cut into ``parts`` consecutive ranges of broker time."""
    log = read_table(spark, root, table)
    qs = ",".join(str(i / parts) for i in range(1, parts))
    cuts = log.selectExpr(f"percentile(unix_micros(timestamp), array({qs}))").first()[0] if parts > 1 else []
    bounds = [None] + [dt.datetime.fromtimestamp(c / 1e6, dt.timezone.utc).replace(tzinfo=None) for c in cuts] + [None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        chunk = log
        if lo is not None:
            chunk = chunk.where(F.col("timestamp") >= F.lit(lo))
        if hi is not None:
            chunk = chunk.where(F.col("timestamp") < F.lit(hi))
        out.append(chunk)
    return out


def _split_log(spark, root, table, folder, parts):
    """Write a log as ``parts`` files in broker-time order, one write after another, so a file
    stream reading one file per trigger sees them as successive micro-batches."""
    for chunk in _chunks(spark, root, table, parts):
        chunk.coalesce(1).write.mode("append").parquet(folder)


def test_counter_stream_resumes_after_a_stop(spark):
    root = os.path.join(data_dir(), "sf0.001")
    source = work_path(spark, "counter-source")
    first, *rest = _chunks(spark, root, "counter_messages", 3)
    first.coalesce(1).write.mode("append").parquet(source)
    ws = jobs.Workspace(work_path(spark, "counter-restart"))
    jobs._await(jobs.counter_events_job(spark, source, ws, max_files=1))
    for chunk in rest:
        chunk.coalesce(1).write.mode("append").parquet(source)
    # The second run resumes from the checkpoint and reads only the files added since.
    jobs._await(jobs.counter_events_job(spark, source, ws, max_files=1))
    streamed = spark.read.parquet(ws.table("counter_events")).select("test_data", "event_timestamp")
    batch = decode_counter_events(read_table(spark, root, "counter_messages").dropDuplicates(
        ["topic", "partition", "offset"])).select("test_data", "event_timestamp")
    assert rows_of_spark(streamed) == rows_of_spark(batch)


def _brute_force_totals(rides: pd.DataFrame, every: int) -> set:
    out = set()
    for vendor, group in rides.groupby("vendor_id", dropna=False):
        group = group.sort_values(["timestamp", "partition", "offset"], kind="mergesort")
        total, n = 0.0, 0
        for amount in group["total_amount"]:
            n += 1
            if pd.notna(amount):
                total += float(amount)
            if n % every == 0:
                key = None if pd.isna(vendor) else int(vendor)
                out.add((key, n // every, n, round(total, 4)))
    return out


def test_triggered_totals_across_micro_batches(spark):
    root = os.path.join(data_dir(), "sf0.01")
    source = work_path(spark, "ride-source")
    ws = jobs.Workspace(work_path(spark, "totals"))
    for chunk in _chunks(spark, root, "ride_messages", 4):  # every run resumes from the checkpoint
        chunk.coalesce(1).write.mode("append").parquet(source)
        jobs._await(jobs.ride_events_job(spark, source, ws))
        jobs._await(jobs.triggered_totals_job(spark, ws, every=25))
    got = {(r.vendor_id, r.emit_seq, r.rides, round(r.total_amount, 4))
           for r in spark.read.parquet(ws.table("triggered_totals")).collect()}
    rides = decode_ride_events(read_table(spark, root, "ride_messages").dropDuplicates(
        ["topic", "partition", "offset"])).toPandas()
    assert got == _brute_force_totals(rides, 25)


def _brute_force_sessions(events: pd.DataFrame) -> set:
    out = set()
    for key, group in events.groupby("test_data"):
        gap = pd.Timedelta(seconds=10) if key == 0 else pd.Timedelta(minutes=1)
        times = sorted(group["event_timestamp"])
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t < last + gap:
                last, n = max(last, t), n + 1
            else:
                out.add((int(key), start, last + gap, n))
                start, last, n = t, t, 1
        out.add((int(key), start, last + gap, n))
    return out


def test_dynamic_gap_sessions_match_brute_force(spark):
    root = os.path.join(data_dir(), "sf0.01")
    got = {(r.test_data, r.session_start, r.session_end, r.events)
           for r in jobs.dynamic_gap_sessions(spark, root).collect()}
    events = decode_counter_events(read_table(spark, root, "counter_messages").dropDuplicates(
        ["topic", "partition", "offset"])).where("test_data IS NOT NULL AND event_timestamp IS NOT NULL").toPandas()
    want = {(k, s.to_pydatetime(), e.to_pydatetime(), n) for k, s, e, n in _brute_force_sessions(events)}
    assert got == want


def test_tumbling_counts_drop_only_late_events(spark):
    root = os.path.join(data_dir(), "sf0.01")
    source = work_path(spark, "tumbling-source")
    ws = jobs.Workspace(work_path(spark, "tumbling"))
    watermark, want = pd.Timestamp.min, {}
    for chunk in _chunks(spark, root, "counter_messages", 3):
        chunk.coalesce(1).write.mode("append").parquet(source)
        jobs._await(jobs.counter_events_job(spark, source, ws))
        jobs._await(jobs.tumbling_counts_job(spark, ws))
        events = decode_counter_events(chunk.dropDuplicates(["topic", "partition", "offset"])).dropna(subset=["test_data", "event_timestamp"]).toPandas()
        for time, key in zip(events.event_timestamp, events.test_data):
            start = time.floor("min")
            if start + pd.Timedelta(minutes=1) > watermark:  # else the window was closed before this micro-batch
                want[start.to_pydatetime(), int(key)] = want.get((start.to_pydatetime(), int(key)), 0) + 1
        watermark = max(watermark, events.event_timestamp.max() - pd.Timedelta(seconds=1))
    counts = spark.read.parquet(ws.table("tumbling_counts"))
    assert {(r.window_start, r.test_data): r.num_hits for r in counts.collect()} == want


def test_first_copies_keep_the_earliest_delivery(spark):
    t = dt.datetime(2024, 3, 10, 12, 0, 0)
    # Made-up change documents: id "a" delivered three times (the last after more than the
    # delay), id "b" once, one document without id read twice (a re-read copy).
    rows = [
        (None, b'{"meta": {"id": "a"}}', "s", 0, 5, t + dt.timedelta(minutes=1), 0),
        (None, b'{"meta": {"id": "a"}}', "s", 1, 2, t, 0),
        (None, b'{"meta": {"id": "a"}}', "s", 0, 9, t + dt.timedelta(hours=3), 0),
        (None, b'{"meta": {"id": "b"}}', "s", 2, 1, t, 0),
        (None, b"{}", "s", 2, 3, t, 0),
        (None, b"{}", "s", 2, 3, t, 0),
    ]
    source = work_path(spark, "documents-source")
    spark.createDataFrame(rows, ENV).coalesce(1).write.parquet(source)
    ws = jobs.Workspace(work_path(spark, "first-copies"))
    jobs._await(jobs.dedupe_documents_job(spark, source, ws, delay="1 hour"))
    kept = spark.read.parquet(ws.table("unique_documents")).collect()
    got = sorted((r.partition, r.offset) for r in kept)
    # One micro-batch: the earliest copy of "a" survives, and the copy three hours later is
    # either kept (the id has expired) or dropped; "b" and the id-less document appear once.
    assert (1, 2) in got and (0, 5) not in got and (2, 1) in got and got.count((2, 3)) == 1
    assert len(got) in (3, 4)


def test_json_batches_hold_the_valid_documents(spark):
    root = os.path.join(data_dir(), "sf0.001")
    out = jobs.change_json_batches(spark, root)
    docs = read_table(spark, root, "change_documents").dropDuplicates(["topic", "partition", "offset"])
    valid = docs.where(is_valid_json(value_text()))
    assert out.count() == valid.count()
    landed = sorted(str(r.document) for r in out.collect())
    assert len(landed) == valid.count()


def test_green_trips_and_quarantine_hold_each_message_once(spark):
    root = os.path.join(data_dir(), "odd")
    ws = jobs.Workspace(work_path(spark, "green"))
    jobs._await(jobs.green_trips_job(spark, os.path.join(root, "trip_messages.parquet"), ws))
    trips = spark.read.parquet(ws.table("green_trips")).count()
    quarantined = spark.read.parquet(ws.table("green_trips_quarantine")).count()
    env = read_table(spark, root, "trip_messages").dropDuplicates(["topic", "partition", "offset"])
    assert trips > 0 and quarantined > 0
    assert trips + quarantined == env.count()


def test_tumbling_counts_resume_after_a_stop(spark):
    root = os.path.join(data_dir(), "sf0.01")
    source = work_path(spark, "tumbling-restart-source")
    first, *rest = _chunks(spark, root, "counter_messages", 3)
    first.coalesce(1).write.mode("append").parquet(source)
    ws = jobs.Workspace(work_path(spark, "tumbling-restart"))
    # A lateness wider than any delay in the log, so no event is dropped and the counts must
    # equal the batch counts exactly, whatever the micro-batches were.
    jobs._await(jobs.counter_events_job(spark, source, ws, max_files=1))
    jobs._await(jobs.tumbling_counts_job(spark, ws, lateness="1 day", max_files=1))
    for chunk in rest:
        chunk.coalesce(1).write.mode("append").parquet(source)
    # Both stages resume from their checkpoints: window state and upserted rows carry over.
    jobs._await(jobs.counter_events_job(spark, source, ws, max_files=1))
    jobs._await(jobs.tumbling_counts_job(spark, ws, lateness="1 day", max_files=1))
    restarted = spark.read.parquet(ws.table("tumbling_counts")).select(*jobs.TUMBLING_COUNTS.fieldNames())
    events = decode_counter_events(read_table(spark, root, "counter_messages").dropDuplicates(
        ["topic", "partition", "offset"])).where("test_data IS NOT NULL AND event_timestamp IS NOT NULL")
    batch = events.groupBy(F.window("event_timestamp", "1 minute").start.alias("window_start"), "test_data").agg(
        F.count(F.lit(1)).alias("num_hits"))
    assert rows_of_spark(restarted) == rows_of_spark(batch.select("window_start", "test_data", "num_hits"))


def test_first_copies_on_the_change_log(spark):
    root = os.path.join(data_dir(), "sf0.01")
    kept = jobs.dedupe_redelivered_messages(spark, root).toPandas()
    from fareway.streaming.transforms import document_id

    log = read_table(spark, root, "change_documents").dropDuplicates(["topic", "partition", "offset"])
    ids = log.withColumn("doc_id", document_id()).toPandas()
    kept_keys = set(zip(kept.partition, kept.offset))
    without = ids[ids.doc_id.isna()]
    assert set(zip(without.partition, without.offset)) <= kept_keys
    is_kept = pd.Series([k in kept_keys for k in zip(ids.partition, ids.offset)], index=ids.index)
    kept_with = ids[ids.doc_id.notna() & is_kept]
    assert len(kept_keys) == len(without) + len(kept_with)
    for doc, group in ids[ids.doc_id.notna()].groupby("doc_id"):
        group = group.sort_values(["timestamp", "partition", "offset"])
        first = group.iloc[0]
        assert (first.partition, first.offset) in kept_keys
        extra = kept_with[(kept_with.doc_id == doc) & ~((kept_with.partition == first.partition)
                                                        & (kept_with.offset == first.offset))]
        assert all(t - first.timestamp > pd.Timedelta(hours=1) for t in extra.timestamp)


def _lagging_partitions(spark):
    """Made-up counter messages: four files, one topic partition each, over the same six hours; the
    last file also repeats a message of the first."""
    source = work_path(spark, "lagging-source")
    start = dt.datetime(2024, 5, 1)
    rows = [[(None, b'{"test_data": 1, "event_timestamp": 1714521600000}', "t", p, hour, start + dt.timedelta(hours=hour), 0)
             for hour in range(6)] for p in range(4)]
    for file in [*rows[:3], rows[3] + rows[0][:1]]:
        spark.createDataFrame(file, ENV).coalesce(1).write.mode("append").parquet(source)
    return source


def test_partitions_that_lag_behind_lose_no_message(spark):
    source = _lagging_partitions(spark)
    ws = jobs.Workspace(work_path(spark, "lagging"))
    jobs._await(jobs.counter_events_job(spark, source, ws, max_files=1))
    jobs._await(jobs.green_trips_job(spark, source, ws, max_files=1))
    jobs._await(jobs.ride_events_job(spark, source, ws, max_files=1))
    assert spark.read.parquet(ws.table("counter_events")).count() == 24
    assert spark.read.parquet(ws.table("ride_events")).count() == 24
    assert spark.read.parquet(ws.table("green_trips")).count() + spark.read.parquet(ws.table("green_trips_quarantine")).count() == 24


def test_a_copy_read_at_any_later_time_adds_nothing(spark):
    # Made-up counter messages with skipped offsets, in several blocks; each run reads earlier ones again.
    source, ws = work_path(spark, "late-copies"), jobs.Workspace(work_path(spark, "late-copies-out"))
    offsets = [0, 2, 3, 65535, 65536, 70001, 500000]
    rows = [(None, b'{"test_data": 1, "event_timestamp": 1714521600000}', "t", p, o, dt.datetime(2024, 5, 1), 0) for p in (0, 1) for o in offsets]
    for last in (5, 9, 14):
        read = rows[:last] + rows[:3] + [rows[0]]
        spark.createDataFrame(read, ENV).coalesce(1).write.mode("append").parquet(source)
        jobs._await(jobs.counter_events_job(spark, source, ws))
        stored = spark.read.parquet(ws.table("counter_events")).select("partition", "offset").collect()
        assert sorted(map(tuple, stored)) == [(r[3], r[4]) for r in rows[:last]]
    state = spark.read.format("statestore").load(ws.checkpoint("counter_events"))
    assert state.count() == 6  # one row per partition and block of offsets


def test_document_ids_are_forgotten_by_broker_time(spark):
    # Made-up change documents: partition 1 lags behind, and its copy of "a" still counts as a repeat.
    source, ws = work_path(spark, "recent-ids"), jobs.Workspace(work_path(spark, "recent-ids-out"))
    hour = lambda h: dt.datetime(2024, 5, 1) + dt.timedelta(hours=h)
    runs = [[("a", 0, 0, 1.0), ("x", 1, 0, 0.0)], [("b", 0, 1, 9.0)], [("a", 1, 1, 1.5)], [("c", 1, 2, 9.0)], [("b", 1, 3, 9.5), ("a", 1, 4, 9.6)]]
    for run in runs:
        rows = [(None, f'{{"meta": {{"id": "{i}"}}}}'.encode(), "s", p, o, hour(h), 0) for i, p, o, h in run]
        spark.createDataFrame(rows, ENV).coalesce(1).write.mode("append").parquet(source)
        jobs._await(jobs.dedupe_documents_job(spark, source, ws))
    kept = spark.read.parquet(ws.table("unique_documents")).collect()
    assert sorted((r.doc_id, r.partition, r.offset) for r in kept) == [("a", 0, 0), ("a", 1, 4), ("b", 0, 1), ("c", 1, 2), ("x", 1, 0)]
    remembered = spark.read.parquet(f"{ws.table('recent_documents')}/{(len(runs) - 1) % 2}")
    assert sorted(r.doc_id for r in remembered.collect()) == ["a", "b", "c"]


def test_first_copies_of_lagging_partitions_all_stay(spark):
    # Made-up change documents with ids of their own, from partitions that lag behind each other.
    source = work_path(spark, "lagging-documents")
    for p in range(4):
        rows = [(None, f'{{"meta": {{"id": "{p}-{h}"}}}}'.encode(), "s", p, h, dt.datetime(2024, 5, 1, h), 0) for h in range(6)]
        spark.createDataFrame(rows, ENV).coalesce(1).write.mode("append").parquet(source)
    ws = jobs.Workspace(work_path(spark, "lagging-first"))
    jobs._await(jobs.dedupe_documents_job(spark, source, ws, max_files=1))
    assert spark.read.parquet(ws.table("unique_documents")).count() == 24


def test_json_batches_return_documents_with_line_breaks(spark):
    # Made-up documents: one with line breaks between its fields, one with text after its end.
    values = [b'{"a":\n 1,\r\n "b": 2}', b'{"a": 3} trailing', b'{"c": 4}']
    source = work_path(spark, "broken-lines")
    rows = [(None, v, "s", 0, i, dt.datetime(2024, 5, 1), 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, ENV).coalesce(1).write.parquet(source)
    ws = jobs.Workspace(work_path(spark, "json-lines"))
    jobs._await(jobs.json_batches_job(spark, source, ws))
    stored = read_json_batches(spark, ws.table("json_batches"))
    assert sorted("".join(r.document.split()) for r in stored.collect()) == ['{"a":1,"b":2}', '{"c":4}']
    assert spark.read.parquet(ws.table("rejected_documents")).count() == 1
    (file,) = glob.glob(ws.table("json_batches").removeprefix("file:") + "/batch_id=*/day=*/*.txt")
    with open(file) as array:
        assert json.load(array) == [{"a": 1, "b": 2}, {"c": 4}]


def test_one_vendor_with_most_rides_is_cut_into_slices(spark):
    # Made-up rides of one vendor and a few without a vendor, in slices that follow their order.
    rows = [(1 if i % 10 else None, i // 30, dt.datetime(2024, 5, 1) + dt.timedelta(seconds=i), 0, i, float(i)) for i in range(200)]
    rides = spark.createDataFrame(rows, "vendor_id int, slice int, timestamp timestamp, partition int, offset long, total_amount float")
    before = spark.createDataFrame([(1, 5, 100.0)], jobs.VENDOR_TOTALS)
    got = sorted(tuple(r) for r in jobs.triggered_totals(rides, before, every=50).where("vendor_id = 1").collect())
    amounts = [0.0] * 4 + [100.0] + [float(i) for i in range(200) if i % 10]
    assert got == [(1, k, 50 * k, sum(amounts[:50 * k])) for k in (1, 2, 3)]
    assert jobs.triggered_totals(rides, before, every=20).where("vendor_id IS NULL").collect()[0].rides == 20


def _trip(route, time):
    return f'{{"PULocationID": "{route}", "DOLocationID": "9", "lpep_dropoff_datetime": "{time}"}}'.encode()


def test_sessions_go_on_after_a_stop(spark):
    # Made-up trips: the second run extends the open session of route 1-9 and adds one a day later.
    source = work_path(spark, "session-trips")
    ws = jobs.Workspace(work_path(spark, "session-restart"))
    runs = [[("1", "2024-05-01 08:00:00"), ("2", "2024-05-01 07:00:00"), ("1", "2024-05-01 08:03:00")],
            [("1", "2024-05-01 08:07:00"), ("2", "2024-05-02 09:00:00")]]
    offset = 0
    for trips in runs:
        rows = [(None, _trip(*trip), "t", 0, offset + i, dt.datetime(2024, 5, 3), 0) for i, trip in enumerate(trips)]
        offset += len(rows)
        spark.createDataFrame(rows, ENV).coalesce(1).write.mode("append").parquet(source)
        jobs._await(jobs.route_events_job(spark, source, ws))
        jobs._await(jobs.route_sessions_job(spark, ws))
    got = sorted((r.PU_DO, str(r.window_start), r.trip_streak) for r in jobs.route_sessions(spark, ws).collect())
    assert got == [("1-9", "2024-05-01 08:00:00", 3), ("2-9", "2024-05-01 07:00:00", 1), ("2-9", "2024-05-02 09:00:00", 1)]


def test_sessions_of_a_log_without_trips_are_empty(spark):
    source = work_path(spark, "no-trips")
    spark.createDataFrame([(None, b"no trip", "t", 0, 0, dt.datetime(2024, 5, 3), 0)], ENV).write.parquet(source)
    ws = jobs.Workspace(work_path(spark, "no-sessions"))
    jobs._await(jobs.route_events_job(spark, source, ws))
    jobs._await(jobs.route_sessions_job(spark, ws))
    assert jobs.route_sessions(spark, ws).count() == 0


def test_keyed_table_has_one_row_per_key_after_replays(spark):
    path, staging = work_path(spark, "keyed"), work_path(spark, "keyed-staging")
    day = lambda n: None if n is None else dt.date(2024, 5, n)
    batches = [[(day(1), "a", 1), (day(2), "b", 1), (None, "c", 1)], [(day(1), "a", 2), (day(1), "d", 2)], [(None, "c", 3)]]
    for n, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "day date, id string, version int")
        for _ in range(2):  # the second time, as after a failure
            upsert_batch(batch, n, path, staging, ["id"], "day")
    stored = sorted((r.id, r.day, r.version) for r in spark.read.parquet(path).collect())
    assert stored == [("a", day(1), 2), ("b", day(2), 1), ("c", None, 3), ("d", day(1), 2)]
