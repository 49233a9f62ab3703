"""Video reports against reference SQL, and approximate reports against exact counts."""

from __future__ import annotations

import pytest

from lakeetl.plans import video as v
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (v.trending_with_category, v.TRENDING_WITH_CATEGORY_SQL),
    (v.video_latest_stats, v.VIDEO_LATEST_STATS_SQL),
    (v.video_engagement, v.VIDEO_ENGAGEMENT_SQL),
    (v.channel_top_views, v.CHANNEL_TOP_VIEWS_SQL),
    (v.category_share_by_region, v.CATEGORY_SHARE_BY_REGION_SQL),
    (v.trending_daily_counts, v.TRENDING_DAILY_COUNTS_SQL),
    (v.video_duplicate_rows, v.VIDEO_DUPLICATE_ROWS_SQL),
    (v.tag_frequency, v.TAG_FREQUENCY_SQL),
    (v.stats_unknown_categories, v.STATS_UNKNOWN_CATEGORIES_SQL),
    (v.category_title_conflicts, v.CATEGORY_TITLE_CONFLICTS_SQL),
    (v.publish_to_trend_lag, v.PUBLISH_TO_TREND_LAG_SQL),
    (v.late_row_report, v.LATE_ROW_REPORT_SQL),
    (v.notification_object_paths, v.NOTIFICATION_OBJECT_PATHS_SQL),
    (v.category_files_to_ingest, v.CATEGORY_FILES_TO_INGEST_SQL),
    (v.category_views_by_region, v.CATEGORY_VIEWS_BY_REGION_SQL),
    (v.video_trending_streaks, v.VIDEO_TRENDING_STREAKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert assert_same_rows(job(spark, sf_dir), sql, sf_dir) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, data_dir, job, sql):
    assert_same_rows(job(spark, f"{data_dir}/odd"), sql, f"{data_dir}/odd")


def test_approx_distinct_videos_within_error(spark, sf_dir):
    got = {(r.region, r.month): r.approx_videos for r in v.approx_distinct_videos(spark, sf_dir).collect()}
    _, exact = duck_rows(f"""
        SELECT region, CAST(date_trunc('month', d) AS DATE), count(DISTINCT video_id)
        FROM (SELECT region, video_id, {v.TRENDING_DAY_SQL} AS d FROM trending_stats) WHERE d IS NOT NULL
        GROUP BY 1, 2""", sf_dir)
    assert set(got) == {(r, m) for r, m, _ in exact}
    for region, month, n in exact:
        assert abs(got[(region, month)] - n) <= max(0.05 * n, 2)


def test_approx_view_quantiles_within_rank_error(spark, sf_dir):
    got = {r.category_id: r for r in v.approx_view_quantiles(spark, sf_dir).collect()}
    _, rows = duck_rows("SELECT category_id, list_sort(list(views)) FROM trending_stats "
                        "WHERE views IS NOT NULL GROUP BY 1", sf_dir)
    assert set(got) == {c for c, _ in rows}
    for cat, values in rows:
        n = len(values)
        slack = max(0.01 * n, 1)
        for q, value in ((0.5, got[cat].median_views), (0.9, got[cat].p90_views)):
            lo = sum(1 for x in values if x < value)
            hi = sum(1 for x in values if x <= value)
            assert lo - slack <= q * n <= hi + slack
        assert got[cat].rows == n


def test_heavy_hitters_cover_every_large_channel(spark, sf_dir):
    got = {r.channel_title: r for r in v.approx_channel_heavy_hitters(spark, sf_dir).collect()}
    _, rows = duck_rows("SELECT channel_title, count(*) FROM trending_stats "
                        "WHERE channel_title IS NOT NULL GROUP BY 1", sf_dir)
    total = sum(n for _, n in rows)
    for title, n in rows:
        if n >= 0.01 * total:
            assert title in got
            assert abs(got[title].approx_rows - n) <= 0.001 * total
            assert abs(got[title].approx_share - n / total) <= 0.001
        if n < 0.009 * total:
            assert title not in got


def test_url_decode_edge_cases(spark):
    # Object keys made up for the test: plus signs, escapes, a bare '%', a bad escape.
    keys = ["a+b%3Dc", "100%", "caf%C3%A9.json", "bad%zz1.json", "%FF", "", "x%2"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    from lakeetl.functions.scalars import url_form_decode
    out = [r[0] for r in df.select(url_form_decode("k")).collect()]
    assert out == ["a b=c", "100%", "café.json", "bad%zz1.json", "%FF", "", "x%2"]


def test_tags_split_strips_one_quote_each_side(spark):
    from lakeetl.functions.scalars import split_tags
    df = spark.createDataFrame([('"a"|"b c"|""|"[none]"|x',), ("[none]",), (None,)], "t string")
    assert [r[0] for r in df.select(split_tags("t")).collect()] == [["a", "b c", "x"], [], None]
