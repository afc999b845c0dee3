"""Refreshing the stored facts and revenue: the tables equal a full build, and only changed months are written."""

import os

import pytest
from pyspark.sql import functions as F

from fareway.operators.loading import file_month
from fareway.plans import refresh
from fareway.plans.facts import FACT_COLUMNS
from fareway.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same, rows_of_spark


def files_by_month(path):
    return {folder: sorted(os.listdir(os.path.join(path, folder))) for folder in os.listdir(path) if "=" in folder}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_refreshed_tables_equal_a_full_build(spark, scratch, folder):
    root, store = os.path.join(data_dir(), folder), os.path.join(scratch, f"refreshed-{folder}")
    assert_same(refresh.refresh_marts_for_month(spark, root, store=store), root, refresh.REFRESH_MARTS_FOR_MONTH_SQL)
    green, yellow, zones = (read_table(spark, root, name) for name in ("green_trips", "yellow_trips", "zones"))
    written = files_by_month(f"{store}/trip_facts")
    assert refresh.refresh_stored_marts(green, yellow, zones, store, "2020-12").count() == 0
    assert files_by_month(f"{store}/trip_facts") == written
    upto = file_month(F.col("filename")) <= "2020-12"
    refresh.build_stored_marts(green.where(upto), yellow.where(upto), zones, f"{store}-full")
    for table, columns in (("trip_facts", FACT_COLUMNS), ("monthly_zone_revenue", None)):
        one, other = (spark.read.parquet(f"{path}/{table}") for path in (store, f"{store}-full"))
        columns = columns or sorted(other.columns)
        assert rows_of_spark(one.select(*columns)) == rows_of_spark(other.select(*columns))


def test_a_replaced_trip_can_empty_its_month(spark, sf001, scratch):
    store = os.path.join(scratch, "emptied")
    green, yellow, zones = (read_table(spark, sf001, name) for name in ("green_trips", "yellow_trips", "zones"))
    known = yellow.where("VendorID is not null").limit(1).withColumns({
        "PULocationID": F.lit(237), "DOLocationID": F.lit(236),
        "tpep_pickup_datetime": F.lit("2030-01-05 10:00:00").cast("timestamp_ntz"), "tpep_dropoff_datetime": F.lit("2030-01-05 11:00:00").cast("timestamp_ntz")})
    known = known.withColumn("filename", F.lit("yellow_tripdata_2020-11.csv"))
    # the kept row is the one with the earlier dropoff, and its zone is unknown
    replacing = known.withColumns({"filename": F.lit("yellow_tripdata_2020-12.csv"), "PULocationID": F.lit(264), "tpep_dropoff_datetime": F.lit("2030-01-05 10:30:00").cast("timestamp_ntz")})
    refresh.build_stored_marts(green.limit(0), known, zones, store)
    report = refresh.refresh_stored_marts(green.limit(0), known.unionByName(replacing), zones, store, "2020-12").collect()
    assert [(r.trips_before, r.trips_after, r.revenue_after) for r in report] == [(1, 0, None)]
    assert spark.read.parquet(f"{store}/trip_facts").count() == spark.read.parquet(f"{store}/monthly_zone_revenue").count() == 0
