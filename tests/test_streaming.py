"""Streaming jobs on small files the tests write; all content is made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import time

import pyarrow as pa
import pytest

from lakeetl.plans import video
from lakeetl.spec import CATEGORY_DOCUMENT_SCHEMA, RAW_STATISTICS_SCHEMA
from lakeetl.streaming import jobs


def _doc(items):
    return json.dumps({"kind": "k", "etag": '"e"', "items": items}, indent=2)


def _item(i, title):
    return {"kind": "c", "etag": f'"t{i}"', "id": str(i),
            "snippet": {"channelId": "ch", "title": title, "assignable": True}}


def _put(path, text, mtime=None):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def test_ingest_on_arrival_once_per_file_across_restarts(spark, tmp_path):
    source, sink, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    os.makedirs(source)
    now = time.time()
    _put(f"{source}/US_category_id.json", _doc([_item(1, "A"), _item(2, "B")]), now)

    def run():
        jobs.ingest_on_arrival(spark, source, CATEGORY_DOCUMENT_SCHEMA, video.flatten_categories, sink, cp)
        return sorted(r.id for r in spark.read.parquet(sink).collect())

    assert run() == ["1", "2"]
    assert run() == ["1", "2"]
    _put(f"{source}/GB_category_id.json", _doc([_item(1, "A"), {"kind": "c", "etag": "x", "id": "3", "snippet": None}]),
         now + 1)
    _put(f"{source}/ES_category_id.json", _doc([]), now + 2)
    assert run() == ["1", "1", "2", "3"]
    row3 = [r for r in spark.read.parquet(sink).collect() if r.id == "3"][0]
    assert row3.snippet_title is None and row3.snippet_channelid is None


def test_unreadable_document_fails_and_is_retried(spark, tmp_path):
    source, sink, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    os.makedirs(source)
    _put(f"{source}/FR_category_id.json", "{ this is not json", time.time())
    with pytest.raises(Exception):
        jobs.ingest_on_arrival(spark, source, CATEGORY_DOCUMENT_SCHEMA, video.flatten_categories, sink, cp)
    _put(f"{source}/FR_category_id.json", _doc([_item(7, "Z")]), time.time() + 1)
    jobs.ingest_on_arrival(spark, source, CATEGORY_DOCUMENT_SCHEMA, video.flatten_categories, sink, cp)
    assert [r.id for r in spark.read.parquet(sink).collect()] == ["7"]


def _stats_rows(spark, rows):
    return spark.createDataFrame(rows, RAW_STATISTICS_SCHEMA)


def _row(video_id, day, region, captured, views=10):
    return (video_id, day, "t", "ch", 1, "2024-01-01T00:00:00.000Z", "[none]", views, 1, 0, 0, "u",
            False, False, False, "d", region, captured)


def test_incremental_run_skips_seen_and_rewritten_files(spark, tmp_path):
    source, sink, cp = str(tmp_path / "raw"), str(tmp_path / "clean"), str(tmp_path / "cp")
    t = dt.datetime(2024, 1, 1, 12)
    _stats_rows(spark, [_row("a", "24.01.01", "ca", t), _row("b", "24.01.01", "de", t)]) \
        .coalesce(1).write.partitionBy("region").parquet(source)

    def run():
        jobs.process_new_data(spark, source, RAW_STATISTICS_SCHEMA, video.cleanse_statistics, sink, cp,
                              partition_by=["region"])
        return sorted((r.video_id, r.region) for r in spark.read.parquet(sink).collect())

    assert run() == [("a", "ca")]
    assert run() == [("a", "ca")]
    _stats_rows(spark, [_row("c", "24.02.01", "us", t), _row("d", "24.02.01", "US", t)]) \
        .coalesce(1).write.mode("append").partitionBy("region").parquet(source)
    assert run() == [("a", "ca"), ("c", "us")]
    # Rewrite the processed ca file in place with other rows: it is not read again.
    ca_dir, us_dir = f"{source}/region=ca", f"{source}/region=us"
    ca_file = [f for f in os.listdir(ca_dir) if f.endswith(".parquet")][0]
    us_file = [f for f in os.listdir(us_dir) if f.endswith(".parquet")][0]
    shutil.copyfile(f"{us_dir}/{us_file}", f"{ca_dir}/{ca_file}")
    os.utime(f"{ca_dir}/{ca_file}", (time.time() + 5, time.time() + 5))
    assert run() == [("a", "ca"), ("c", "us")]


def test_first_rows_keep_the_earliest_row_per_key(spark, tmp_path):
    source, sink, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    t0 = dt.datetime(2024, 1, 1)
    batches = [
        [_row("a", "24.01.01", "ca", t0 + dt.timedelta(hours=2), 5), _row("a", "24.01.01", "ca", t0, 1),
         _row(None, "24.01.01", "ca", t0)],
        [_row("a", "24.01.01", "ca", t0 + dt.timedelta(days=1), 9), _row(None, "24.01.01", "ca", t0),
         _row("b", "24.01.02", "gb", t0 + dt.timedelta(days=1))],
    ]
    for i, rows in enumerate(batches):
        _stats_rows(spark, rows).coalesce(1).write.parquet(f"{source}/part{i}")
        jobs.dedup_trending(spark, f"{source}/part*", RAW_STATISTICS_SCHEMA, sink, cp)
    got = sorted((r.video_id or "", r.views) for r in spark.read.parquet(sink).collect())
    assert got == [("", 10), ("a", 1), ("b", 10)]


def test_first_rows_run_no_python_call_per_key(spark, tmp_path):
    stream = jobs.file_stream(spark, str(tmp_path), RAW_STATISTICS_SCHEMA)
    plan = jobs.first_rows(stream, ["video_id", "region"], "captured_at")._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate" in plan and "FlatMapGroupsInPandasWithState" not in plan


def test_earliest_rows_across_arrow_batches():
    keys = [None if i % 70_001 == 0 else str(i % 70_001) for i in range(180_000)]
    times = [None if i < 70_001 else -i for i in range(180_000)]
    rows = pa.table({"k": keys, "at": pa.array(times, pa.int64()), "i": range(180_000)})
    got = pa.Table.from_batches(jobs._earliest_rows(["k"], "at")(iter(rows.to_batches(max_chunksize=50_000))))
    want = {}
    for i, (k, at) in enumerate(zip(keys, times)):
        if k not in want or at is not None:
            want[k] = i
    assert got.num_rows == 70_001 and dict(zip(got["k"].to_pylist(), got["i"].to_pylist())) == want


def test_ingest_registers_a_table_and_supports_overwrite(spark, tmp_path):
    source = str(tmp_path / "in")
    os.makedirs(source)
    now = time.time()
    _put(f"{source}/US_category_id.json", _doc([_item(1, "A"), _item(2, "B")]), now)
    name = f"cats_{tmp_path.name.replace('-', '_')}"
    jobs.ingest_on_arrival(spark, source, CATEGORY_DOCUMENT_SCHEMA, video.flatten_categories,
                           str(tmp_path / "out"), str(tmp_path / "cp"), table=name)
    assert sorted(r.id for r in spark.table(name).collect()) == ["1", "2"]
    latest = f"latest_{tmp_path.name.replace('-', '_')}"
    jobs.ingest_on_arrival(spark, source, CATEGORY_DOCUMENT_SCHEMA, video.flatten_categories,
                           str(tmp_path / "latest"), str(tmp_path / "cp2"), table=latest, mode="overwrite")
    _put(f"{source}/GB_category_id.json", _doc([_item(9, "Z")]), now + 1)
    jobs.ingest_on_arrival(spark, source, CATEGORY_DOCUMENT_SCHEMA, video.flatten_categories,
                           str(tmp_path / "latest"), str(tmp_path / "cp2"), table=latest, mode="overwrite")
    assert [r.id for r in spark.table(latest).collect()] == ["9"]


def _land(spark, rows, folder, name, mtime):
    path = f"{folder}/{name}"
    _stats_rows(spark, rows).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(f"{path}/{f}", (mtime, mtime))


def test_region_day_totals_equal_the_batch_answer(spark, tmp_path):
    source, sink, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    os.makedirs(source)
    t0, now = dt.datetime(2024, 1, 1, 8), time.time()
    _land(spark, [_row("a", "24.01.01", "ca", t0, 5), _row("b", "24.01.01", "ca", t0, None)], source, "f1", now)
    jobs.region_day_totals(spark, f"{source}/*", RAW_STATISTICS_SCHEMA, sink, cp)
    _land(spark, [_row("a", "24.01.01", "ca", t0 + dt.timedelta(days=9), 7), _row("c", "bad", "gb", t0, 1)],
          source, "f2", now + 1)
    jobs.region_day_totals(spark, f"{source}/*", RAW_STATISTICS_SCHEMA, sink, cp)
    got = {(r.region, r.trending_day): (r.rows, r.total_views, r.last_capture) for r in spark.read.parquet(sink).collect()}
    assert got == {("ca", dt.date(2024, 1, 1)): (3, 12, t0 + dt.timedelta(days=9)), ("gb", None): (1, 1, t0)}


def test_watermarked_counts_close_a_day_and_drop_later_rows(spark, tmp_path):
    source, sink, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    os.makedirs(source)
    t0, now = dt.datetime(2024, 1, 1, 8), time.time()
    _land(spark, [_row("a", "24.01.01", "ca", t0), _row("b", "24.01.01", "ca", t0)], source, "f1", now)
    _land(spark, [_row("c", "24.05.01", "ca", t0 + dt.timedelta(days=4))], source, "f2", now + 1)
    jobs.watermarked_day_counts(spark, f"{source}/*", RAW_STATISTICS_SCHEMA, sink, cp)
    # The day closed in that run; a row for it arriving now is dropped.
    _land(spark, [_row("d", "24.01.01", "ca", t0 + dt.timedelta(days=5))], source, "f3", now + 2)
    jobs.watermarked_day_counts(spark, f"{source}/*", RAW_STATISTICS_SCHEMA, sink, cp)
    got = [(r.region, r.trending_day, r.rows) for r in spark.read.parquet(sink).collect()]
    assert got == [("ca", dt.date(2024, 1, 1), 2)]


def test_a_row_dated_ahead_closes_no_day(spark, tmp_path):
    source, sink, cp, aside = (str(tmp_path / x) for x in ("in", "out", "cp", "aside"))
    os.makedirs(source)
    t0, now = dt.datetime(2024, 1, 1, 8), time.time()
    _land(spark, [_row("a", "24.01.01", "ca", t0), _row("b", "30.01.01", "ca", t0)], source, "f1", now)
    _land(spark, [_row("c", "24.01.01", "ca", t0 + dt.timedelta(hours=1))], source, "f2", now + 1)
    _land(spark, [_row("d", "24.05.01", "ca", t0 + dt.timedelta(days=4))], source, "f3", now + 2)
    jobs.watermarked_day_counts(spark, f"{source}/*", RAW_STATISTICS_SCHEMA, sink, cp, set_aside=aside)
    assert [(r.trending_day, r.rows) for r in spark.read.parquet(sink).collect()] == [(dt.date(2024, 1, 1), 2)]
    assert [r.video_id for r in spark.read.parquet(aside).collect()] == ["b"]
