"""Column functions on small rows built here, including NULLs and boundary values."""

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from fareway.functions import columns as C
from fareway.plans.analyses import DISTANCE_EDGES, DISTANCE_LABELS


def test_payment_label(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (6,), (0,), (7,), (None,)], "p int")
    got = [r[0] for r in df.select(C.payment_label("p")).collect()]
    assert got == ["Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip", "EMPTY", "EMPTY", "EMPTY"]


def test_bucketize_is_right_closed_with_null_last(spark):
    rows = [(Decimal("1"),), (Decimal("3"),), (Decimal("7"),), (Decimal("10"),), (Decimal("10.01"),), (None,),
            (Decimal("0"),), (Decimal("-2"),)]
    df = spark.createDataFrame(rows, "d decimal(18,2)")
    got = [r[0][0] for r in df.select(C.bucketize("d", DISTANCE_EDGES, DISTANCE_LABELS)).collect()]
    assert got == ["1", "2", "3", "4", "5", "5", "1", "1"]


def test_surrogate_key_separates_values_and_nulls(spark):
    rows = [(1, "23"), (12, "3"), (None, "x"), (1, None)]
    df = spark.createDataFrame(rows, "a int, b string")
    keys = [r[0] for r in df.select(C.surrogate_key("a", "b")).collect()]
    assert len(set(keys)) == 4
    assert all(len(k) == 32 and k == k.lower() for k in keys)


def test_row_fingerprint_is_md5_of_concatenated_text(spark):
    df = spark.createDataFrame([(1, "2019-10-01 00:00:00", None)], "a int, b string, c int")
    got = df.select(C.row_fingerprint(["a", "b", "c"])).first()[0]
    assert bytes(got) == hashlib.md5(b"12019-10-01 00:00:00").digest()


def test_boundaries_crossed_counts_minute_edges(spark):
    t = dt.datetime
    df = spark.createDataFrame(
        [(t(2024, 1, 1, 0, 0, 59), t(2024, 1, 1, 0, 1, 1)), (t(2024, 1, 1, 0, 0, 0), t(2024, 1, 1, 0, 0, 59)),
         (t(2024, 1, 1, 0, 5, 0), t(2024, 1, 1, 0, 2, 30))],
        "a timestamp, b timestamp",
    )
    got = [r[0] for r in df.select(C.boundaries_crossed("a", "b")).collect()]
    assert got == [1, 0, -3]


def test_elapsed_and_hours_allow_negative(spark):
    t = dt.datetime
    df = spark.createDataFrame([(t(2024, 1, 1, 1, 0, 0), t(2024, 1, 1, 0, 30, 0))], "a timestamp, b timestamp")
    secs, hours = df.select(C.elapsed_seconds("a", "b"), C.elapsed_hours("a", "b")).first()
    assert secs == -1800 and hours == -0.5


def test_percent_change_rounds_and_skips_zero_base(spark):
    df = spark.createDataFrame([(80.0, 100.0), (80.0, 0.0), (80.0, None), (1.0, 3.0)], "c double, p double")
    got = [r[0] for r in df.select(C.percent_change("c", "p")).collect()]
    assert got == [-20.0, None, None, -66.67]


def test_epoch_millis_accepts_zero_fraction_and_quotes(spark):
    df = spark.createDataFrame([("1714550409802",), ("1714550409802.0",), ("17.5",), ("abc",), (None,)], "m string")
    got = [r[0] for r in df.select(C.from_epoch_millis("m")).collect()]
    assert got[0] == got[1] == dt.datetime(2024, 5, 1, 8, 0, 9, 802000)
    assert got[2:] == [None, None, None]


def test_concat_label_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([(2020, 1), (None, 2)], "y int, q int")
    got = [r[0] for r in df.select(C.concat_label("y", F.lit("/Q"), "q")).collect()]
    assert got == ["2020/Q1", None]


def test_replace_text_is_case_sensitive(spark):
    df = spark.createDataFrame([("Boro Zone",), ("boro zone",), (None,)], "s string")
    got = [r[0] for r in df.select(C.replace_text("s", "Boro", "Green")).collect()]
    assert got == ["Green Zone", "boro zone", None]


def test_exact_mean_ignores_nulls(spark):
    df = spark.createDataFrame([(Decimal("1.10"),), (Decimal("2.20"),), (None,)], "d decimal(18,2)")
    assert abs(df.agg(C.exact_mean("d")).first()[0] - 1.65) < 1e-12
    empty = spark.createDataFrame([(None,)], "d decimal(18,2)")
    assert empty.agg(C.exact_mean("d")).first()[0] is None
