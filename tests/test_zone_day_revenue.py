"""The live revenue table against plain Python over the whole log, over several micro-batches and a restart."""

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from fareway.session import work_path
from fareway.sources.tables import read_table
from fareway.streaming import revenue
from fareway.streaming.jobs import Workspace
from fareway.streaming.transforms import decode_green_trips
from tests.conftest import data_dir


def expected_rows(spark, root):
    """Trips and revenue by day and location, from the distinct values that decode as trips."""
    values = {bytes(r["value"]) for r in decode_green_trips(read_table(spark, root, "trip_messages")).where("_ok").select("value").collect()}
    zones = {r["locationid"]: (r["borough"], r["zone"]) for r in read_table(spark, root, "zones").collect()}
    trips = defaultdict(list)
    for value in values:
        trip = json.loads(value)
        day = dt.date.fromisoformat(trip["lpep_pickup_datetime"][:10]) if trip.get("lpep_pickup_datetime") else None
        place = int(trip["PULocationID"]) if trip.get("PULocationID") else None
        trips[day, place].append(Decimal(trip["total_amount"]) if trip.get("total_amount") else None)
    sums = {key: [a for a in amounts if a is not None] for key, amounts in trips.items()}
    return {(*key, *zones.get(key[1], (None, None)), len(trips[key]), sum(known) if known else None) for key, known in sums.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_revenue_of_the_whole_log(spark, folder):
    root = os.path.join(data_dir(), folder)
    rows = revenue.stream_zone_day_revenue(spark, root).collect()
    assert {tuple(r) for r in rows} == expected_rows(spark, root) and len(rows) == len({tuple(r)[:2] for r in rows})


def test_copies_in_later_files_and_a_restart_add_nothing(spark, sf001):
    source, ws = work_path(spark, "revenue-source"), Workspace(work_path(spark, "revenue-restart"))
    log, zones = read_table(spark, sf001, "trip_messages"), read_table(spark, sf001, "zones")

    def run():
        revenue.zone_day_revenue_job(spark, source, zones, ws, max_files=1).awaitTermination()
        return {tuple(r) for r in revenue.zone_day_revenue(spark, ws).collect()}

    log.where("offset % 3 = 0").repartition(2).write.parquet(source)
    first = run()
    log.where("offset % 3 != 1").repartition(2).write.mode("append").parquet(source)  # a third of the log again
    log.where("offset % 3 = 1").coalesce(1).write.mode("append").parquet(source)
    assert first != run() == expected_rows(spark, sf001)
