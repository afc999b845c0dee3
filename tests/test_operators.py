"""Relational and quality operators on rows built here, with NULLs and repeated keys."""

import datetime as dt

from pyspark.sql import functions as F

from fareway.operators import quality as Q
from fareway.operators import relational as R
from fareway.plans.quality_checks import staging_test_results
from tests.oracle import plan_text


def test_filter_dates_is_inclusive_of_whole_days(spark):
    t = dt.datetime
    df = spark.createDataFrame(
        [(t(2020, 3, 1, 0, 0, 0),), (t(2020, 3, 15, 23, 59, 59),), (t(2020, 3, 16, 0, 0, 0),), (None,)],
        "ts timestamp_ntz",
    )
    assert R.filter_dates(df, "ts", "2020-03-01", "2020-03-15").count() == 2


def test_dedupe_keeps_first_by_order_with_nulls_last(spark):
    df = spark.createDataFrame([(1, None), (1, 5), (1, 3), (2, None)], "k int, v int")
    got = sorted(R.dedupe(df, ["k"], [F.col("v").asc_nulls_last()]).collect())
    assert [tuple(r) for r in got] == [(1, 3), (2, None)]


def test_nth_per_group_skips_short_groups(spark):
    df = spark.createDataFrame([("a", 3.0), ("a", 1.0), ("a", 2.0), ("b", 1.0)], "g string, v double")
    got = R.nth_per_group(df, ["g"], [F.col("v").desc()], 2).collect()
    assert [tuple(r) for r in got] == [("a", 2.0)]


def test_with_percentile_matches_group_percentile(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), (None, 4.0)], "g string, v double")
    got = {(r.g, r.v): r.p for r in R.with_percentile(df, ["g"], "v", 0.5, "p").collect()}
    assert got[("a", 1.0)] == 2.0 and got[(None, 4.0)] == 4.0


def test_group_percentiles_exact_interpolation(spark):
    df = spark.createDataFrame([("x", 1.01), ("x", 2.02), ("x", 3.07)], "g string, f double")
    row = R.group_percentiles(df, ["g"], "f", {"p97": 0.97, "p90": 0.90}).first()
    assert abs(row.p97 - 3.007) < 1e-9 and abs(row.p90 - 2.86) < 1e-9


def test_union_tagged_and_count_by(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    out = R.count_by(R.union_tagged([(a, "A"), (b, "B")], "t"), ["t"]).collect()
    assert sorted(tuple(r) for r in out) == [("A", 2), ("B", 1)]


def test_bounded_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    big = spark.range(100)
    hinted = R.bounded_broadcast(small, 50).join(spark.range(5), "id")
    assert "broadcast" in plan_text(hinted, "extended").lower()
    unhinted = R.bounded_broadcast(big, 50).join(spark.range(5), "id")
    assert "hint" not in plan_text(unhinted, "extended").lower()


def test_checks_report_failures_and_status(spark):
    df = spark.createDataFrame([(1, 1), (1, 7), (None, 0), (2, None)], "id int, code int")
    parent = spark.createDataFrame([(1,)], "id int")
    assert Q.check_unique(df, "id").count() == 1
    assert Q.check_not_null(df, "id").count() == 1
    assert sorted(r.code for r in Q.check_accepted(df, "code", [1, 2, None]).collect()) == [0, 7]
    assert Q.check_references(df, "id", parent, "id").count() == 1
    report = Q.quality_report(
        [Q.Check("m", "unique", "id", Q.check_unique(df, "id"), "error"),
         Q.Check("m", "not_null", "code", Q.check_not_null(df.where("code is not null"), "code"))]
    )
    got = {(r.test_name, r.failures, r.status) for r in report.collect()}
    assert got == {("unique", 1, "error"), ("not_null", 0, "pass")}


def test_conform_selects_renames_casts_and_adds_constants(spark):
    df = spark.createDataFrame([("7", "2.50", "x")], "a string, b string, c string")
    out = R.conform(df, {"id": "int", "b": "decimal(18,2)"}, renames={"id": "a"}, constants={"service": "green"})
    assert out.columns == ["id", "b", "service"]
    row = out.first()
    assert row.id == 7 and str(row.b) == "2.50" and row.service == "green"


def test_data_tests_of_odd_staged_rows(spark):
    columns = "tripid string, pickup_locationid bigint, dropoff_locationid bigint, payment_type bigint"
    rows = [("a", 1, 1, 1), ("a", 9, 1, 0), ("a", 9, None, 0), ("b", 1, 8, 7), ("b", None, 1, None), (None, 1, 1, 6), (None, 1, 1, 2), ("", 1, 1, 1)]
    zones = spark.createDataFrame([(1,), (1,), (2,)], "locationid int")

    def failures(staged):
        report = staging_test_results("trips", staged, zones, dropoff_severity="error").collect()
        return {(r.test_name, r.column_name): (r.failures, r.status) for r in report}

    assert failures(spark.createDataFrame(rows, columns)) == {
        ("unique", "tripid"): (2, "warn"), ("not_null", "tripid"): (2, "warn"), ("accepted_values", "payment_type"): (2, "warn"),
        ("relationships", "pickup_locationid"): (2, "warn"), ("relationships", "dropoff_locationid"): (1, "error")}
    assert set(failures(spark.createDataFrame([], columns)).values()) == {(0, "pass")}
