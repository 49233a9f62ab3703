"""Reports over time against reference SQL, and their operators on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from lakeetl.operators.temporal import exact_median, join_as_of
from lakeetl.plans import bookings, sales, video
from tests.oracle import assert_same_rows

CASES = [
    (sales.sales_profit_as_sold, sales.SALES_PROFIT_AS_SOLD_SQL),
    (sales.sales_daily_monitor, sales.SALES_DAILY_MONITOR_SQL),
    (sales.products_bought_together, sales.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (sales.customer_cohort_retention, sales.CUSTOMER_COHORT_RETENTION_SQL),
    (bookings.booking_conversion, bookings.BOOKING_CONVERSION_SQL),
    (bookings.booking_stage_daily, bookings.BOOKING_STAGE_DAILY_SQL),
    (video.video_region_spread, video.VIDEO_REGION_SPREAD_SQL),
    (video.lake_object_inventory, video.LAKE_OBJECT_INVENTORY_SQL),
    (video.notification_object_paths, video.NOTIFICATION_OBJECT_PATHS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql, folder):
    assert assert_same_rows(job(spark, f"{data_dir}/{folder}"), sql, f"{data_dir}/{folder}") > 0


def test_rows_take_the_version_of_their_day(spark):
    day = dt.date(2020, 1, 1).replace
    versions = spark.createDataFrame(
        [(1, day(day=5), 10, None), (1, day(day=5), 10, 3), (1, day(day=5), 9, 99), (1, day(day=9), 20, 1), (None, day(day=1), 0, 0), (2, None, 5, 5)],
        "k int, since date, price int, cost int")
    rows = spark.createDataFrame([(1, day(day=d)) for d in (1, 5, 8, 9, 31)] + [(1, None), (2, day(day=9)), (None, day(day=9))], "k int, at date")
    expected = {1: None, 5: (10, 3), 8: (10, 3), 9: (20, 1), 31: (20, 1)}
    for before_first in (False, True):
        found = join_as_of(rows, versions, "k", "at", "since", before_first).collect()
        assert len(found) == 8
        prices = {r["at"].day: (r.price, r.cost) if r.since else None for r in found if r.k == 1 and r["at"]}
        assert prices == expected | ({1: (10, 3)} if before_first else {})
        assert all(r.since is None for r in found if r.k != 1 or not r["at"])


def test_median_is_exact(spark):
    values = random.Random(4)
    rows = [(g, values.randrange(-500, 500) * values.choice([1, 0])) for g in ("a", "b", None) for _ in range(101 if g else 60)] + [("c", None), ("d", 7)]
    found = exact_median(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", 10).collect()
    assert dict(map(tuple, found)) == {g: statistics.median(v for h, v in rows if h == g) for g in ("a", "b", None, "d")}
