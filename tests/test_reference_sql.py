"""Each query of the library against its reference SQL run by DuckDB over the same tables.

Runs on the small sample folder and on the odd folder, whose tables hold NULLs, repeated rows
and repeated keys.
"""

import datetime as dt
import os
from functools import partial

import pytest

from fareway.plans import analyses, api, facts, loads, logs, marts, messaging, quality_checks, staging
from fareway.streaming import event_times, jobs
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = {
    "stage_green": (staging.stage_green_trips, staging.STAGE_GREEN_SQL),
    "stage_yellow": (staging.stage_yellow_trips, staging.STAGE_YELLOW_SQL),
    "stage_fhv": (staging.stage_fhv_trips, staging.STAGE_FHV_SQL),
    "zone_dimension": (staging.zone_dimension_table, staging.ZONE_DIMENSION_SQL),
    "trip_facts": (facts.trip_facts_table, facts.TRIP_FACTS_SQL),
    "fhv_facts": (facts.fhv_trip_facts, facts.FHV_FACTS_SQL),
    "fhv_monthly_counts": (facts.fhv_monthly_trip_counts, facts.FHV_MONTHLY_TRIP_COUNTS_SQL),
    "monthly_zone_revenue": (marts.monthly_zone_revenue_mart, marts.MONTHLY_ZONE_REVENUE_SQL),
    "quarterly_revenue": (marts.quarterly_revenue_mart, marts.QUARTERLY_REVENUE_SQL),
    "revenue_growth": (marts.revenue_growth_yoy, marts.REVENUE_GROWTH_YOY_SQL),
    "fare_percentiles": (marts.monthly_fare_percentiles_mart, marts.MONTHLY_FARE_PERCENTILES_SQL),
    "route_p90": (marts.fhv_route_duration_p90, marts.FHV_ROUTE_DURATION_P90_SQL),
    "nth_slowest_route": (marts.nth_slowest_route_report, marts.NTH_SLOWEST_ROUTE_SQL),
    "recent_facts": (partial(marts.recent_trip_facts, as_of=dt.date(2020, 12, 31)), marts.RECENT_TRIP_FACTS_SQL),
    "distance_histogram": (analyses.distance_histogram_report, analyses.DISTANCE_HISTOGRAM_SQL),
    "longest_distance_day": (analyses.longest_distance_day_report, analyses.LONGEST_DISTANCE_DAY_SQL),
    "high_revenue_zones": (analyses.high_revenue_zones_report, analyses.HIGH_REVENUE_ZONES_SQL),
    "largest_tip_dropoff": (analyses.largest_tip_dropoff_report, analyses.LARGEST_TIP_DROPOFF_SQL),
    "longest_trip_hours": (analyses.longest_trip_hours_report, analyses.LONGEST_TRIP_HOURS_SQL),
    "rarest_pickup_zone": (analyses.rarest_pickup_zone_report, analyses.RAREST_PICKUP_ZONE_SQL),
    "trips_on_day": (analyses.trips_on_day_report, analyses.TRIPS_ON_DAY_SQL),
    "zero_fare_trips": (analyses.zero_fare_trips_report, analyses.ZERO_FARE_TRIPS_SQL),
    "distinct_pickups": (analyses.distinct_pickup_locations_report, analyses.DISTINCT_PICKUP_LOCATIONS_SQL),
    "location_value_counts": (analyses.location_value_counts_report, analyses.LOCATION_VALUE_COUNTS_SQL),
    "trips_per_zone": (analyses.trips_per_pickup_zone_report, analyses.TRIPS_PER_PICKUP_ZONE_SQL),
    "daily_trip_counts": (analyses.daily_trip_counts_report, analyses.DAILY_TRIP_COUNTS_SQL),
    "payment_type_counts": (analyses.payment_type_counts_report, analyses.PAYMENT_TYPE_COUNTS_SQL),
    "rows_per_file": (analyses.rows_per_file_report, analyses.ROWS_PER_FILE_SQL),
    "rows_per_year": (analyses.rows_per_service_year_report, analyses.ROWS_PER_SERVICE_YEAR_SQL),
    "staging_quality": (quality_checks.staging_quality_report, quality_checks.STAGING_QUALITY_REPORT_SQL),
    "fhv_quality": (quality_checks.fhv_quality_report, quality_checks.FHV_QUALITY_REPORT_SQL),
    "session_gaps": (event_times.green_trip_session_gaps, event_times.GREEN_TRIP_SESSION_GAPS_SQL),
    "event_lateness": (event_times.event_lateness_report, event_times.EVENT_LATENESS_REPORT_SQL),
    "duplicate_keys": (quality_checks.duplicate_trip_keys_report, quality_checks.DUPLICATE_TRIP_KEYS_SQL),
    "invalid_payments": (quality_checks.invalid_payment_codes_report, quality_checks.INVALID_PAYMENT_CODES_SQL),
    "orphan_zones": (quality_checks.orphan_zone_references_report, quality_checks.ORPHAN_ZONE_REFERENCES_SQL),
    "load_month": (loads.load_trip_month_report, loads.LOAD_TRIP_MONTH_SQL),
    "backfill": (loads.backfill_trip_months_report, loads.BACKFILL_TRIP_MONTHS_SQL),
    "land_raw": (loads.land_raw_month_report, loads.LAND_RAW_MONTH_SQL),
    "distinct_vendors_in_days": (loads.distinct_vendors_in_days_report, loads.DISTINCT_VENDORS_IN_DAYS_SQL),
    "paged_api": (api.paged_api_ingest_report, api.PAGED_API_INGEST_SQL),
    "api_minutes": (api.api_mean_trip_minutes_report, api.API_MEAN_TRIP_MINUTES_SQL),
    "decode_rides": (messaging.decode_ride_csv_messages_report, messaging.DECODE_RIDE_CSV_MESSAGES_SQL),
    "encode_rides": (messaging.encode_ride_csv_messages_report, messaging.ENCODE_RIDE_CSV_MESSAGES_SQL),
    "document_ids": (messaging.extract_document_ids_report, messaging.EXTRACT_DOCUMENT_IDS_SQL),
    "document_validity": (messaging.split_malformed_documents_report, messaging.SPLIT_MALFORMED_DOCUMENTS_SQL),
    "replay_time": (logs.replay_from_time_report, logs.REPLAY_FROM_TIME_SQL),
    "replay_committed": (logs.replay_from_committed_report, logs.REPLAY_FROM_COMMITTED_SQL),
    "latest_per_key": (logs.latest_value_per_key_report, logs.LATEST_VALUE_PER_KEY_SQL),
    "consumer_lag": (logs.consumer_lag_report, logs.CONSUMER_LAG_SQL),
    "counter_events": (jobs.stream_counter_events, jobs.STREAM_COUNTER_EVENTS_SQL),
    "tumbling_counts": (jobs.tumbling_event_counts, jobs.TUMBLING_EVENT_COUNTS_SQL),
    "route_sessions": (jobs.route_session_streaks, jobs.ROUTE_SESSION_STREAKS_SQL),
    "close_sessions": (jobs.close_route_sessions, jobs.CLOSE_ROUTE_SESSIONS_SQL),
    "longest_streak": (jobs.longest_route_streak, jobs.LONGEST_ROUTE_STREAK_SQL),
    "running_counts": (jobs.vendor_running_counts, jobs.VENDOR_RUNNING_COUNTS_SQL),
    "sliding_counts": (jobs.vendor_sliding_counts, jobs.VENDOR_SLIDING_COUNTS_SQL),
    "counts_topic": (jobs.vendor_counts_to_topic, jobs.VENDOR_COUNTS_TO_TOPIC_SQL),
    "distinct_vendors_stream": (jobs.distinct_vendor_count_stream, jobs.DISTINCT_VENDOR_COUNT_STREAM_SQL),
    "triggered_totals": (jobs.count_triggered_totals, jobs.COUNT_TRIGGERED_TOTALS_SQL),
    "landed_documents": (jobs.land_change_documents, jobs.LAND_CHANGE_DOCUMENTS_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_reference_sql(spark, case, folder):
    root = os.path.join(data_dir(), folder)
    fn, sql = CASES[case]
    assert_same(fn(spark, root), root, sql)
