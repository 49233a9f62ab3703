"""Booking jobs against reference SQL over the typed tables, and zone reruns."""

from __future__ import annotations

import pytest

from lakeetl.plans import bookings as b
from tests.oracle import assert_same_rows

CASES = [
    (b.booking_request_curated, b.CURATED_REQUESTS_SQL),
    (b.booking_movement_curated, b.CURATED_MOVEMENTS_SQL),
    (b.airport_curated, b.CURATED_AIRPORTS_SQL),
    (b.booking_request_rejects, b.REQUEST_REJECTS_SQL),
    (b.booking_movement_rejects, b.MOVEMENT_REJECTS_SQL),
    (b.booking_mart, b.BOOKING_MART_SQL),
    (b.booking_orphan_movements, b.ORPHAN_MOVEMENTS_SQL),
    (b.booking_unknown_airports, b.UNKNOWN_AIRPORTS_SQL),
    (b.airport_duplicate_codes, b.DUPLICATE_AIRPORT_CODES_SQL),
    (b.booking_route_summary, b.ROUTE_SUMMARY_SQL),
    (b.booking_latest_status, b.LATEST_STATUS_SQL),
    (b.booking_daily_requests, b.DAILY_REQUESTS_SQL),
    (b.booking_movement_last, b.MOVEMENT_LAST_SQL),
    (b.booking_seats_by_origin_month, b.SEATS_BY_ORIGIN_MONTH_SQL),
    (b.booking_hub_traffic, b.HUB_TRAFFIC_SQL),
    (b.booking_movement_transitions, b.MOVEMENT_TRANSITIONS_SQL),
    (b.booking_rejects_summary, b.REJECTS_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert assert_same_rows(job(spark, sf_dir), sql, sf_dir) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, data_dir, job, sql):
    odd = f"{data_dir}/odd"
    assert_same_rows(job(spark, odd), sql, odd)


def test_zone_jobs_replace_their_previous_dataset(spark, sf_dir):
    first = b.booking_request_curated(spark, sf_dir).count()
    second = b.booking_request_curated(spark, sf_dir)
    assert second.count() == first
    assert b.booking_mart(spark, sf_dir).count() == b.booking_mart(spark, sf_dir).count()
