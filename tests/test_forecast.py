"""The views forecast on held-out days, and its laws on rows made up for the test."""

from __future__ import annotations

import os

import pytest

from lakeetl.plans import forecast
from lakeetl.plans.video import TRENDING_DAY_SQL
from tests.oracle import assert_same_rows

OBSERVED_SQL = f"""
WITH o AS (SELECT video_id, region, {TRENDING_DAY_SQL} AS trending_day, max(views) AS views FROM trending_stats
           WHERE views >= 0 AND video_id <> '#NAME?' GROUP BY ALL HAVING trending_day IS NOT NULL)
SELECT a.*, b.views AS next_views FROM o a LEFT JOIN o b
ON a.video_id = b.video_id AND a.region = b.region AND b.trending_day = a.trending_day + 1 WHERE a.trending_day >= '2024-05-01'
"""


def _stats(spark, rows):
    return spark.createDataFrame(rows, "video_id string, region string, trending_date string, views long")


def _predictions(frame):
    return {(r.video_id, str(r.trending_day)): r.predicted_views for r in frame.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rows(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    found = forecast.video_views_forecast(spark, root)
    assert found.where("predicted_views is null or predicted_views < 0 or isnan(predicted_views)").isEmpty()
    assert_same_rows(found.drop("predicted_views"), OBSERVED_SQL, root)


def test_error_on_later_days(spark, data_dir, tmp_path):
    stats = spark.read.parquet(os.path.join(data_dir, "sf0.1", "trending_stats.parquet"))
    learned = _predictions(forecast.refresh_forecast(stats, str(tmp_path)))
    error = spark.read.parquet(str(tmp_path / "error")).first()
    assert error.rows >= 1000 and error.error < 0.8 * error.unchanged_error
    assert _predictions(forecast.refresh_forecast(stats, str(tmp_path), learn=False)) == learned


def test_later_days_and_repeated_rows_change_no_prediction(spark, tmp_path):
    rows = [(f"v{i}", "ca", f"24.{d:02}.04", (100 + i) * (2 ** (d - 20))) for i in range(30) for d in range(20, 31)]
    rows += [("v1", "ca", f"24.{d:02}.05", 1000 * d) for d in range(1, 8)] + [("new", "ca", "24.02.05", 0), ("#NAME?", "ca", "24.02.05", 5)]
    known = _predictions(forecast.refresh_forecast(_stats(spark, rows), str(tmp_path / "a")))
    assert len(known) == 8
    later = [(v, r, d, n * 50 if d in ("24.06.05", "24.07.05") else n) for v, r, d, n in rows]
    changed = _predictions(forecast.refresh_forecast(_stats(spark, later + rows[::3]), str(tmp_path / "b")))
    assert {k: v for k, v in changed.items() if k[1] < "2024-05-06"} == {k: v for k, v in known.items() if k[1] < "2024-05-06"}


def test_without_earlier_days_views_stay(spark, tmp_path):
    found = forecast.refresh_forecast(_stats(spark, [("a", "ca", "24.02.05", 7), ("a", "ca", "bad", 7), ("b", "ca", "24.02.05", None)]), str(tmp_path))
    assert [r.predicted_views for r in found.collect()] == [pytest.approx(7)]
    assert forecast.refresh_forecast(_stats(spark, []), str(tmp_path)).count() == 0
