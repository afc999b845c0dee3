"""Gaps and lateness across the borders of slices, and severities that stop a run."""

import pytest

from fareway.operators.quality import QualityError
from fareway.plans import quality_checks
from fareway.streaming import event_times, jobs
from tests.oracle import assert_same


def test_small_slices_give_the_same_reports(spark, sf001, monkeypatch):
    monkeypatch.setattr(event_times, "SLICE_SECONDS", 7)
    monkeypatch.setattr(event_times, "SLICE_OFFSETS", 3)
    assert_same(event_times.green_trip_session_gaps(spark, sf001), sf001, event_times.GREEN_TRIP_SESSION_GAPS_SQL)
    assert_same(event_times.event_lateness_report(spark, sf001), sf001, event_times.EVENT_LATENESS_REPORT_SQL)


def test_gaps_over_the_limit_separate_the_sessions(spark, sf01):
    sessions = f"SELECT PU_DO, count(*) - 1 AS gaps_over_limit FROM ({jobs.ROUTE_SESSION_STREAKS_SQL}) GROUP BY PU_DO"
    assert_same(event_times.green_trip_session_gaps(spark, sf01).select("PU_DO", "gaps_over_limit"), sf01, sessions)


def test_an_error_stops_the_run(spark, odd):
    assert quality_checks.staging_quality_report(spark, odd).where("status = 'error'").isEmpty()
    with pytest.raises(QualityError, match="fhv_trips.not_null"):
        quality_checks.fhv_quality_report(spark, odd, {"fhv_trips.dispatching_base_num": "error"})
    report = quality_checks.fhv_quality_report(spark, odd, {"stage_fhv_trips.dispatching_base_num": "error"})
    assert {r.status for r in report.where("model = 'stage_fhv_trips' and test_name = 'not_null'").collect()} == {"pass"}
