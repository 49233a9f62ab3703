"""Shared-folder helpers: stable zone folders, fresh folders, materialisation."""

from __future__ import annotations

import os

from lakeetl.session import fresh_dir, materialize, shared_dir, zone_dir


def test_zone_folder_is_stable_per_source(spark):
    assert zone_dir(spark, "bookings", "/data/a") == zone_dir(spark, "bookings", "/data/a/")
    assert zone_dir(spark, "bookings", "/data/a") != zone_dir(spark, "bookings", "/data/b")
    assert zone_dir(spark, "bookings", "/data/a").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_fresh_folders_differ(spark):
    assert fresh_dir(spark, "x") != fresh_dir(spark, "x")


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    out = materialize(df, "counts")
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in df.collect())
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "FileScan parquet" in plan


def test_discard_removes_only_materialized_folders(spark, tmp_path):
    from lakeetl.session import discard, materialize
    stored = materialize(spark.range(3), "numbers")
    folder = stored.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
    spark.range(2).write.parquet(str(tmp_path / "given"))
    given = spark.read.parquet(str(tmp_path / "given"))
    discard(stored, given)
    assert not os.path.exists(folder)
    assert given.count() == 2
