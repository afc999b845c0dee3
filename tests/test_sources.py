"""Readers and table publishing: inferred CSV types, seeds, views and stored tables."""

import datetime as dt
import os
import tempfile

from fareway.sources.tables import external_table, load_seed, materialize, read_csv, read_csv_inferred, snake_case


def _folder(scratch):
    return tempfile.mkdtemp(dir=scratch)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_inferred_csv_types_and_datetime_columns(spark, scratch):
    folder = _folder(scratch)
    # Made-up trip rows for the test.
    _write(f"{folder}/trips.csv",
           "VendorID,lpep_pickup_datetime,trip_distance,store_and_fwd_flag\n"
           "1,2019-10-01 00:26:02,1.5,N\n2,2019-10-01 01:00:00,,Y\n")
    df = read_csv_inferred(spark, f"{folder}/trips.csv")
    types = dict(df.dtypes)
    assert types["VendorID"] == "int" and types["trip_distance"] == "double"
    assert types["lpep_pickup_datetime"] == "timestamp"
    assert df.orderBy("VendorID").first().lpep_pickup_datetime == dt.datetime(2019, 10, 1, 0, 26, 2)


def test_csv_without_schema_is_text(spark, scratch):
    folder = _folder(scratch)
    _write(f"{folder}/zones.csv", "locationid,zone\n1,A\n2,B\n")
    assert dict(read_csv(spark, f"{folder}/zones.csv").dtypes) == {"locationid": "string", "zone": "string"}


def test_seed_view_and_stored_table(spark, scratch):
    folder = _folder(scratch)
    _write(f"{folder}/zones.csv", "locationid,zone\n1,A\n2,B\n")
    seed = load_seed(spark, f"{folder}/zones.csv", "zone_seed", "locationid int, zone string",
                     table_path=f"{folder}/stored")
    assert seed.count() == 2 and spark.table("zone_seed").count() == 2
    view = materialize(seed.where("locationid = 1"), "one_zone")
    assert spark.table("one_zone").count() == 1 and view.count() == 1
    ext = external_table(spark, "zones_ext", f"{folder}/zones.csv", fmt="csv")
    assert ext.count() == 2


def test_snake_case_names():
    assert snake_case("Trip_Pickup_DateTime") == "trip_pickup_date_time"
    assert snake_case("PULocationID") == "pu_location_id"
    assert snake_case("vendor_name") == "vendor_name"
