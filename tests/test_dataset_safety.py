"""Writes that must not lose data: append, overwrite and publishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeetl.session import fresh_dir
from lakeetl.sinks.writers import replace_table, write_dataset
from lakeetl.sources.readers import list_data_files


def _rows(spark, *regions):
    return spark.createDataFrame([(i, r) for i, r in enumerate(regions)], "id long, region string")


def test_append_keeps_rows_when_the_registration_is_lost(spark):
    path = fresh_dir(spark, "append")
    write_dataset(_rows(spark, "ca", "gb", "us"), "lost_table", path, "append", ["region"])
    spark.sql("DROP TABLE lost_table")
    write_dataset(_rows(spark, "ca", "gb", "us"), "lost_table", path, "append", ["region"])
    assert spark.table("lost_table").count() == 6


@pytest.mark.parametrize("mode, left", [("overwrite", {"gb"}), ("overwrite_partitions", {"ca", "gb", "us"})])
def test_overwrite_modes_replace_what_they_say(spark, mode, left):
    path, table = fresh_dir(spark, mode), f"table_{mode}"
    write_dataset(_rows(spark, "ca", "gb", "us"), table, path, "append", ["region"])
    write_dataset(_rows(spark, "gb"), table, path, mode, ["region"])
    assert {r.region for r in spark.table(table).collect()} == left


def test_failed_publishing_leaves_the_table(spark):
    source, path = fresh_dir(spark, "source"), fresh_dir(spark, "published")
    schema = spark.range(0).select(F.col("id")).schema
    spark.range(3).write.parquet(source)
    replace_table(spark, source, "published", schema, path)
    bad = fresh_dir(spark, "bad")
    spark.createDataFrame([("7",), ("x",)], "id string").write.parquet(bad)
    with pytest.raises(Exception):
        replace_table(spark, bad, "published", schema, path)
    assert spark.table("published").count() == 3


def test_a_column_missing_from_one_file_leaves_the_table(spark):
    source, path = fresh_dir(spark, "parts"), fresh_dir(spark, "published")
    rows = spark.range(4).withColumn("name", F.lit("x"))
    rows.write.parquet(source)
    replace_table(spark, source, "published_parts", rows.schema, path)
    rows.drop("name").coalesce(1).write.mode("append").parquet(source)
    with pytest.raises(ValueError, match="missing \\['name'\\]"):
        replace_table(spark, source, "published_parts", rows.schema, path)
    assert spark.table("published_parts").count() == 4


def test_a_failed_last_step_leaves_the_table(spark, monkeypatch):
    source, path = fresh_dir(spark, "source"), fresh_dir(spark, "published")
    spark.range(3).write.parquet(source)
    schema = spark.read.parquet(source).schema
    replace_table(spark, source, "published_last", schema, path)
    spark.range(9).write.mode("append").parquet(source)
    sql = type(spark).sql

    def fail(self, text, *args, **kwargs):
        if text.startswith("ALTER"):
            raise RuntimeError("made-up catalog failure")
        return sql(self, text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", fail)
    with pytest.raises(RuntimeError):
        replace_table(spark, source, "published_last", schema, path)
    assert spark.table("published_last").count() == 3
    monkeypatch.undo()
    assert replace_table(spark, source, "published_last", schema, path).count() == 12


def test_a_table_stored_elsewhere_is_not_written(spark):
    write_dataset(_rows(spark, "ca", "gb"), "stored_elsewhere", fresh_dir(spark, "first"), "overwrite")
    other = fresh_dir(spark, "second")
    with pytest.raises(ValueError, match="stored at"):
        write_dataset(_rows(spark, "us"), "stored_elsewhere", other, "overwrite")
    assert spark.table("stored_elsewhere").count() == 2


def test_every_file_is_listed(spark, tmp_path):
    for name in ("a.csv", "_b.csv", "c[1].csv"):
        (tmp_path / name).write_text("x\n")
    (tmp_path / "empty.csv").write_text("")
    listed = list_data_files(spark, str(tmp_path), ".csv").select("file_name").collect()
    assert {r.file_name for r in listed} == {"a.csv", "_b.csv", "c[1].csv", "empty.csv"}
