"""Physical plans: filters and column choices reach the Parquet scan, the zone lookups are
broadcast, de-duplication thins repeats before its shuffle, aggregates run a partial phase."""

import datetime as dt
import os

from fareway.operators.loading import rows_of_months
from fareway.plans import analyses, facts, marts, quality_checks, staging
from fareway.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import plan_text


def _root():
    return os.path.join(data_dir(), "sf0.001")


def test_day_filter_is_pushed_to_the_scan(spark):
    plan = plan_text(analyses.trips_on_day_report(spark, _root()))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in plan


def test_only_needed_columns_are_read(spark):
    plan = plan_text(analyses.location_value_counts_report(spark, _root()))
    assert "ReadSchema: struct<PULocationID:int>" in plan


def test_fact_zone_joins_are_broadcast(spark):
    plan = plan_text(facts.trip_facts_table(spark, _root()))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_dedupe_limits_groups_before_the_shuffle(spark):
    plan = plan_text(staging.stage_yellow_trips(spark, _root()))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_staging_does_not_shuffle_unstaged_columns(spark):
    for stage in (staging.stage_green_trips, staging.stage_yellow_trips):
        plan = plan_text(stage(spark, _root()))
        assert "filename" not in plan and "congestion_surcharge" not in plan


def test_mart_aggregates_partially_before_the_shuffle(spark):
    plan = plan_text(marts.monthly_zone_revenue_mart(spark, _root()))
    assert "HashAggregate" in plan and "partial_sum" in plan


def test_time_ranges_of_marts_reach_the_scan(spark):
    growth = plan_text(marts.revenue_growth_yoy(spark, _root()))
    for pickup in ("lpep_pickup_datetime", "tpep_pickup_datetime"):
        assert f"GreaterThanOrEqual({pickup},2019-01-01" in growth and f"LessThan({pickup},2021-01-01" in growth
    slowest = plan_text(marts.nth_slowest_route_report(spark, _root(), 2019, 12))
    assert "GreaterThanOrEqual(pickup_datetime,2019-12-01" in slowest and "LessThan(pickup_datetime,2020-01-01" in slowest
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2020-12-01" in plan_text(marts.recent_trip_facts(spark, _root(), as_of=dt.date(2020, 12, 31)))


def test_months_are_found_by_file_name_in_the_scan(spark):
    trips = rows_of_months(read_table(spark, _root(), "yellow_trips"), ["2019-10", "2019-11"])
    filters = next(line for line in plan_text(trips).splitlines() if "PushedFilters" in line)
    assert "filename" in filters and "2019-10" in filters


def test_data_tests_read_each_staged_model_once(spark):
    plan = plan_text(quality_checks.staging_quality_report(spark, _root(), fail_on_error=False), "simple")
    assert plan.count("- Window [") == 2
