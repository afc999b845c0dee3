"""Loading and storage layouts: reruns add nothing, a backfill equals monthly loads in order,
re-landing replaces only its own partitions, day filters prune partitions, rewrites are even."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from fareway.operators import loading
from fareway.operators.loading import GREEN, YELLOW, backfill, load_month
from fareway.plans import loads
from fareway.session import work_path
from fareway.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import plan_text, rows_of_spark


def _root():
    return os.path.join(data_dir(), "odd")


def test_load_month_twice_adds_nothing(spark):
    root = _root()
    target = work_path(spark, "merged")
    first = loads.load_trip_month(spark, root, target).count()
    raw = read_table(spark, root, "yellow_trips").where(F.col("filename") == "yellow_tripdata_2019-10.csv")
    assert first == raw.count() and first > 0
    assert loads.load_trip_month(spark, root, target).count() == first


def test_backfill_equals_monthly_loads_in_order(spark):
    root = _root()
    raw = read_table(spark, root, "yellow_trips")
    months = ["2019-09", "2019-10", "2019-11"]
    sequential = work_path(spark, "sequential")
    for m in months:
        load_month(spark, raw.where(F.col("filename") == f"yellow_tripdata_{m}.csv"), YELLOW, sequential)
    once = work_path(spark, "once")
    backfill(spark, raw, YELLOW, months, once)
    a = rows_of_spark(spark.read.parquet(sequential).drop("pickup_day"))
    b = rows_of_spark(spark.read.parquet(once).drop("pickup_day"))
    assert a == b and len(a) > 0
    again = backfill(spark, raw, YELLOW, months, once).count()
    assert again == len(b)


def test_relanding_replaces_only_its_partitions(spark):
    root = _root()
    zone = work_path(spark, "zone")
    all_rows = loads.land_raw_month(spark, root, zone).count()
    again = loads.land_raw_month(spark, root, zone, months=["2019-10"]).count()
    assert again == all_rows == read_table(spark, root, "yellow_trips").count()


def test_day_filter_reads_only_its_partitions(spark):
    root = _root()
    path = work_path(spark, "by-day")
    stored = loads.write_clustered_trips(spark, root, path)
    assert stored.count() == read_table(spark, root, "yellow_trips").count()
    vendors = loads.distinct_vendors_in_days(spark, path, stored.schema, "2020-03-01", "2020-03-15")
    plan = plan_text(vendors)
    assert "PartitionFilters" in plan and "pickup_date" in plan.split("PartitionFilters")[1].split("\n")[0]


def test_rewrite_gives_even_files(spark):
    root = _root()
    report = loads.rewrite_trip_files(spark, root, work_path(spark, "files"), files=4).collect()
    counts = [r.row_count for r in report]
    month = read_table(spark, root, "yellow_trips").where(F.col("filename") == "yellow_tripdata_2019-10.csv")
    assert sum(counts) == month.count()
    assert len(counts) == min(4, month.count())
    assert max(counts) <= 1.1 * (sum(counts) / len(counts)) + 10
    assert all(r.size_bytes > 0 for r in report)


def test_merge_reads_only_the_batch_days_of_the_target(spark):
    root = _root()
    target = work_path(spark, "pruned")
    raw = read_table(spark, root, "yellow_trips")
    backfill(spark, raw, YELLOW, ["2019-09", "2019-10", "2019-11"], target)
    from fareway.operators.loading import PARTITION_COLUMN, conform_month, merge_new_rows, merged_schema

    stored = spark.read.schema(merged_schema(YELLOW)).parquet(target)
    month = conform_month(raw.where(F.col("filename") == "yellow_tripdata_2019-10.csv"), YELLOW)
    new_rows = merge_new_rows(stored, month, [PARTITION_COLUMN, "unique_row_id"])
    assert new_rows.count() == 0
    assert "dynamicpruningexpression(pickup_day" in plan_text(new_rows)


@pytest.mark.parametrize("service", ["yellow", "green", "fhv"])
def test_a_gzip_csv_file_loads_like_the_table(spark, service):
    raw = read_table(spark, _root(), loads.RAW_TABLES[service])
    name = raw.agg(F.min("filename")).first()[0]
    month = raw.where(F.col("filename") == name).drop("filename")
    folder, target = work_path(spark, "csv"), work_path(spark, "from-csv")
    month.coalesce(1).write.option("header", True).csv(folder, compression="gzip")
    loaded = loads.load_csv_month(spark, folder, target, month.schema, service)
    assert loaded.where("filename not like '%.csv.gz'").isEmpty()
    expected = loads.load_trip_month(spark, _root(), work_path(spark, "from-table"), service, name)
    assert rows_of_spark(loaded.drop("filename")) == rows_of_spark(expected.drop("filename")) != []
    count = loaded.count()
    assert loads.load_csv_month(spark, folder, target, month.schema, service).count() == count


def test_backfill_leaves_rows_in_place_until_written(spark, monkeypatch):
    append, plans = loading.append_partitioned, []
    monkeypatch.setattr(loading, "append_partitioned", lambda rows, *rest: plans.append(plan_text(rows)) or append(rows, *rest))
    backfill(spark, read_table(spark, _root(), "yellow_trips"), YELLOW, ["2019-09", "2019-10"], work_path(spark, "in-place"))
    assert plans and "hashpartitioning(unique_row_id" not in plans[0]


def test_fhv_backfill_equals_monthly_loads(spark):
    names = [r.filename for r in read_table(spark, _root(), "fhv_trips").select("filename").distinct().orderBy("filename").limit(2).collect()]
    months = [name.rsplit("_", 1)[1][:7] for name in names]
    target = work_path(spark, "fhv-months")
    for name in names:
        stored = loads.load_trip_month(spark, _root(), target, "fhv", name)
    assert rows_of_spark(loads.fhv_backfill_months(spark, _root(), months[0], months[-1])) == rows_of_spark(stored) != []


def test_a_folder_of_files_loads_once_in_order_of_months(spark):
    folder, target = work_path(spark, "folder").removeprefix("file:"), work_path(spark, "folder-merged")
    os.makedirs(folder)
    # Made-up for-hire and green trips: one is repeated within its file and again in the next month's.
    base = "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number"
    trip = "B1,2019-01-31 23:50:00,2019-02-01 00:10:00,7,,1,B1"
    green = ",".join(name for name, _ in GREEN.columns)
    files = {"fhv_tripdata_2019-02.csv.gz": [base, trip, "B2,2019-02-03 10:00:00,,,,,"], "fhv_tripdata_2019-01.csv.gz": [base, trip, trip],
             "fhv_tripdata_2019-03.csv.gz": [base],
             "green_tripdata_2019-01.csv": [green, "2,2019-01-05 08:00:00,2019-01-05 08:09:00,N,1,7,8,1,1.5,7,0,0.5,0,0,,0.3,7.8,1,1,"]}
    for name, lines in files.items():
        with (gzip.open if name.endswith(".gz") else open)(f"{folder}/{name}", "wt") as file:
            file.write("\n".join(lines) + "\n")
    report = sorted(map(tuple, loads.load_trip_folder(spark, folder, target).collect()))
    assert report == [("fhv", "fhv_tripdata_2019-01.csv.gz", 2, 2, 0), ("fhv", "fhv_tripdata_2019-02.csv.gz", 2, 1, 1),
                      ("fhv", "fhv_tripdata_2019-03.csv.gz", 0, 0, 0), ("green", "green_tripdata_2019-01.csv", 1, 1, 0)]
    stored = spark.read.parquet(f"{target}/fhv")
    assert sorted((str(r.pickup_day), r.filename[-14:-7], r.SR_Flag) for r in stored.collect()) == [
        ("2019-01-31", "2019-01", 1), ("2019-01-31", "2019-01", 1), ("2019-02-03", "2019-02", None)]
    assert all(f.metadata.get("comment") for f in stored.schema.fields if f.name != "pickup_day")
    assert {r.rows_inserted for r in loads.load_trip_folder(spark, folder, target).collect()} == {0}


def test_rows_are_counted_by_file_while_they_are_written(spark):
    names, context = ["a.csv", "b.csv", "none.csv"], spark.sparkContext
    trips = spark.createDataFrame([("a.csv",), ("b.csv",), ("a.csv",), ("other.csv",), (None,)], "filename string")
    context.setJobGroup("counted-by-file", "")
    rows, counts = loading.counted_by_file(trips, names)
    rows.write.parquet(work_path(spark, "counted"))
    jobs = context.statusTracker().getJobIdsForGroup("counted-by-file")
    assert counts() == [2, 1, 0]
    assert context.statusTracker().getJobIdsForGroup("counted-by-file") == jobs
    context.setLocalProperty("spark.jobGroup.id", None)
