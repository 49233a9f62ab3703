"""The trending report gives the same table however its files arrive; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from lakeetl.spec import RAW_STATISTICS_SCHEMA
from lakeetl.streaming import video_report

RANDOM = random.Random(6)


def _row(day: int) -> dict:
    names = dict.fromkeys(RAW_STATISTICS_SCHEMA.names)
    date = RANDOM.choice(["24.01.03", "24.15.03", "24.02.04", "24.31.02", "bad"])
    return names | {
        "video_id": RANDOM.choice("abc"), "region": RANDOM.choice(["ca", "gb", "US", "fr"]), "trending_date": date, "title": RANDOM.choice(["x", "y", None]),
        "views": RANDOM.choice([None, 1, 2]), "category_id": RANDOM.choice([1, 2, None]), "captured_at": dt.datetime(2024, 5, day, RANDOM.randrange(2)),
    }


def _land(spark, folder, rows, name):
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], RAW_STATISTICS_SCHEMA).coalesce(1)
    frame.write.mode("append").parquet(folder)
    for i, file in enumerate(sorted(f for f in os.listdir(folder) if f.startswith("part-"))):
        os.rename(f"{folder}/{file}", f"{folder}/{name}-{i}.parquet")


@pytest.fixture()
def docs(spark):
    return spark.sql("SELECT 'CA_category_id.json' AS file_name, array(named_struct('id', '1', 'snippet', named_struct('title', 'Music'))) AS items")


def _expected(rows):
    latest = {}
    for r in rows:
        d = r["trending_date"].split(".")
        if r["region"] not in ("ca", "gb", "us") or len(d) < 3 or d == ["24", "31", "02"]:
            continue
        key = (r["video_id"], r["region"], dt.date(2000 + int(d[0]), int(d[2]), int(d[1])))
        order = [(r[c] is not None, r[c] or 0) for c in ("captured_at", "views", "category_id")] + [(r["title"] is not None, r["title"] or "")]
        latest[key] = max(latest.get(key, (order, r)), (order, r), key=lambda x: x[0])
    titles = {("ca", 1): "Music"}
    return {(*k, r["title"], r["views"], r["category_id"], titles.get((k[1], r["category_id"]))) for k, (_, r) in latest.items()}


def _found(frame):
    rows = frame.collect()
    assert len({(r.video_id, r.region, r.trending_day) for r in rows}) == len(rows)
    return {(r.video_id, r.region, r.trending_day, r.title, r.views, r.category_id, r.category_title) for r in rows}


def test_any_split_into_runs_gives_the_same_report(spark, tmp_path, docs, monkeypatch):
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    files = [[_row(RANDOM.randrange(1, 28)) for _ in range(30)] for _ in range(3)]
    os.makedirs(source)
    assert _found(video_report.refresh_video_report(spark, source, docs, root)) == set()
    _land(spark, source, files[0], "a")
    assert _found(video_report.refresh_video_report(spark, source, docs, root)) == _expected(files[0])

    # The run stops when the merged rows are stored but not yet in the report.
    _land(spark, source, files[1], "b")
    overwrite = video_report._overwrite_partitions

    def stop(rows, path, *keys):
        if path.endswith("/report"):
            raise RuntimeError("made-up crash")
        overwrite(rows, path, *keys)

    monkeypatch.setattr(video_report, "_overwrite_partitions", stop)
    with pytest.raises(Exception, match="made-up crash"):
        video_report.refresh_video_report(spark, source, docs, root)
    monkeypatch.undo()
    _land(spark, source, files[2], "c")
    assert _found(video_report.refresh_video_report(spark, source, docs, root)) == _expected(sum(files, []))
    unreadable = [r for r in sum(files, []) if r["trending_date"] in ("bad", "24.31.02") and r["region"] in ("ca", "gb")]
    assert spark.read.parquet(f"{root}/quarantine").count() == len(unreadable)


def test_other_partitions_are_left_alone(spark, tmp_path, docs):
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    january, march = (_row(1) | {"region": "ca", "trending_date": d} for d in ("24.05.01", "24.05.03"))
    _land(spark, source, [january, march], "a")
    video_report.refresh_video_report(spark, source, docs, root, "video_report_test")
    before = {m: os.listdir(f"{root}/report/region=ca/trending_month={m}") for m in ("2024-01", "2024-03")}
    _land(spark, source, [march | {"video_id": "new"}], "b")
    video_report.refresh_video_report(spark, source, docs, root, "video_report_test")
    after = {m: os.listdir(f"{root}/report/region=ca/trending_month={m}") for m in before}
    assert after["2024-01"] == before["2024-01"] and after["2024-03"] != before["2024-03"]
    assert spark.table("video_report_test").count() == 3
