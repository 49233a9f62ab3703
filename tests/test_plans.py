"""Properties of the physical plans: pruning, pushdown, no Python evaluation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeetl import cli
from lakeetl.plans import bookings, video
from lakeetl.sources.readers import read_partitions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(cli.REPORTS))
def test_reports_evaluate_no_python(spark, sf_dir, name):
    plan = _plan(cli.REPORTS[name](spark, sf_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_region_scan_prunes_partitions(spark, tmp_path):
    path = str(tmp_path / "raw")
    rows = [("v1", "ca"), ("v2", "US"), ("v3", "us"), ("v4", "de")]
    spark.createDataFrame(rows, "video_id string, region string").write.partitionBy("region").parquet(path)
    table = f"raw_{tmp_path.name.replace('-', '_')}"
    spark.sql(f"CREATE TABLE {table} (video_id string, region string) USING parquet "
              f"PARTITIONED BY (region) LOCATION '{path}'")
    spark.catalog.recoverPartitions(table)
    df = read_partitions(spark, table, F.col("region").isin("ca", "gb", "us"))
    plan = _plan(df)
    partition_filters = plan.split("PartitionFilters: ")[1].split("]")[0]
    assert "region" in partition_filters and "IN (ca,gb,us)" in partition_filters
    assert sorted(r.video_id for r in df.collect()) == ["v1", "v3"]


def test_curation_filters_reach_the_scan(spark, sf_dir):
    requests = spark.read.parquet(f"{sf_dir}/booking_requests.parquet")
    plan = _plan(bookings.curate_requests(requests))
    assert "PushedFilters: [IsNotNull(id_request), IsNotNull(request_date)" in plan


def test_reports_read_only_needed_columns(spark, sf_dir):
    plan = _plan(video.trending_daily_counts(spark, sf_dir))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "description" not in read_schema and "title" not in read_schema
    assert "views" in read_schema and "trending_date" in read_schema


def test_small_airport_dimension_is_broadcast(spark, sf_dir):
    mart = bookings.booking_mart_rows(*bookings.curated_tables(spark, sf_dir))
    mart.count()
    plan = mart._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
