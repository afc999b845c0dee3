"""Approximate percentiles obey their rank bound; the model build stores what the queries return."""

import math
import os

import pandas as pd
from pyspark.sql import functions as F

from fareway.operators.relational import valid_fares
from fareway.plans import build, marts
from fareway.plans.facts import trip_facts_table
from fareway.session import work_path
from tests.conftest import data_dir
from tests.oracle import rows_of_spark


def test_approximate_percentiles_stay_within_the_rank_bound(spark):
    root = os.path.join(data_dir(), "sf0.01")
    approx = marts.approx_monthly_fare_percentiles(spark, root).toPandas()
    exact = marts.monthly_fare_percentiles_mart(spark, root).toPandas()
    keys = ["service_type", "trip_year", "trip_month"]
    assert sorted(map(tuple, approx[keys].values.tolist())) == sorted(map(tuple, exact[keys].values.tolist()))
    fares = valid_fares(trip_facts_table(spark, root)).select(*keys, F.col("fare_amount").cast("double")).toPandas()
    groups = {k: sorted(g["fare_amount"]) for k, g in fares.groupby(keys)}
    for _, row in approx.iterrows():
        values = groups[(row.service_type, row.trip_year, row.trip_month)]
        n = len(values)
        for name, p in (("p97", 0.97), ("p95", 0.95), ("p90", 0.90)):
            v = float(row[name])
            assert v in values
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            target = p * n
            assert first - 0.01 * n - 1 <= target <= last + 0.01 * n + 1


def test_build_stores_the_models_and_reports_the_tests(spark):
    root = os.path.join(data_dir(), "sf0.001")
    out = work_path(spark, "warehouse")
    report = build.build_trip_models(spark, root, out).toPandas()
    nodes = dict(zip(report.node, report.kind))
    for table in ("dim_zones", "fact_trips", "fact_fhv_trips", "monthly_zone_revenue", "quarterly_revenue",
                  "monthly_fare_percentiles", "fhv_route_duration_p90"):
        assert nodes[table] == "table"
    assert (report.kind == "test").sum() == 10
    stored = spark.read.parquet(f"{out}/monthly_zone_revenue")
    assert rows_of_spark(stored) == rows_of_spark(marts.monthly_zone_revenue_mart(spark, root))
    rows = dict(zip(report.node, report.rows))
    assert rows["fact_trips"] == trip_facts_table(spark, root).count()
    assert not pd.isna(rows["fact_trips"]) and not math.isnan(float(rows["fact_trips"]))


def test_days_back_prefers_argument_then_setting_then_thirty(spark):
    spark.conf.unset("fareway.days_back")
    assert marts.days_back_setting(spark) == 30
    spark.conf.set("fareway.days_back", "45")
    try:
        assert marts.days_back_setting(spark) == 45
        assert marts.days_back_setting(spark, 7) == 7
    finally:
        spark.conf.unset("fareway.days_back")
