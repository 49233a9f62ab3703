"""Recurring refresh of the trending report that analysts query.

Each run takes the statistics files that no earlier run took, and keeps the report at one row per
video, region and trending day: the one captured last.  A late file may thus add
rows to old days or replace them.  The report is partitioned by region and month, and only
partitions with new rows are rewritten.

The root folder holds the ``report``, the ``quarantine`` of rows with unreadable trending dates and the
stream's ``checkpoint``, which is the record of files taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeetl.operators.relational import keep_values
from lakeetl.plans.video import category_titles, with_trending_day
from lakeetl.session import discard, materialize
from lakeetl.sinks.writers import ensure_table
from lakeetl.spec import RAW_STATISTICS_SCHEMA, STATISTICS_REGIONS
from lakeetl.streaming.jobs import file_stream, run_until_done

KEY = ["video_id", "region", "trending_day"]
#: Of several rows of one key the largest in these columns, in this order and with NULL lowest, is the latest.
LATEST = ["captured_at", "views", "likes", "dislikes", "comment_count", "category_id", "title", "channel_title"]
PARTITIONS = ["region", "trending_month"]
STORED = ("video_id string, trending_day date, captured_at timestamp, views bigint, likes bigint, dislikes bigint, comment_count bigint, "
          "category_id bigint, title string, channel_title string, category_title string, region string, trending_month string")
COLUMNS = ["video_id", "region", "trending_day", "title", "channel_title", "category_id", "category_title", "views", "likes", "dislikes", "comment_count"]


def latest_rows(rows: DataFrame) -> DataFrame:
    """One row per video, region and trending day: the one captured last."""
    return rows.groupBy(*KEY).agg(F.max(F.struct(*LATEST)).alias("latest")).select(*KEY, "latest.*")


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _overwrite_partitions(rows: DataFrame, path: str, *keys: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def _merged(arrived: DataFrame, report: str, titles: DataFrame) -> DataFrame:
    """All rows of the partitions that new rows fall into, as they are after the refresh."""
    month = F.date_format("trending_day", "yyyy-MM").alias("trending_month")
    rows = arrived
    if _exists(arrived.sparkSession, report):
        # Other partitions are neither read nor listed for rewriting.
        touched = arrived.select("region", month).distinct()
        stored = arrived.sparkSession.read.schema(STORED).parquet(report).join(touched, PARTITIONS, "left_semi")
        rows = arrived.unionByName(stored.select(*arrived.columns))
    return latest_rows(rows).join(titles, ["region", "category_id"], "left").select("*", month)


def refresh_video_report(spark: SparkSession, source: str, docs: DataFrame, root: str, table: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the report below ``root`` up to date with the statistics files below ``source``.

    ``docs`` are the category documents, which give each row the title of its category in its region.  ``table``
    names a catalog table to register the report as.  The result doesn't depend on how the files are
    spread over runs.  A run that was stopped at any point is made good by the next one: merged partitions
    are stored first, so a replay puts them in place again even if the report was half rewritten.
    """
    report, quarantine, checkpoint = (f"{root.rstrip('/')}/{part}" for part in ("report", "quarantine", "checkpoint"))
    titles = category_titles(docs)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        merged, made = f"{checkpoint}/merged-partitions/{batch_id}", False
        if not _exists(spark, f"{merged}/_SUCCESS"):
            rows = with_trending_day(keep_values(batch, "region", STATISTICS_REGIONS))
            _overwrite_partitions(rows.where("trending_day is null").withColumn("batch_id", F.lit(batch_id)), quarantine, "batch_id")
            arrived = materialize(latest_rows(rows.where("trending_day is not null")), "arrived-statistics")
            _merged(arrived, report, titles).hint("rebalance", *PARTITIONS).write.mode("overwrite").parquet(merged)
            discard(arrived)
            made = True
        _overwrite_partitions(spark.read.schema(STORED).parquet(merged).hint("rebalance", *PARTITIONS), report, *PARTITIONS)
        if made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(merged)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    stream = file_stream(spark, source, RAW_STATISTICS_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    run_until_done(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh))
    if table is not None:
        ensure_table(spark, table, STORED, report, PARTITIONS)
        spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
        spark.catalog.refreshTable(table)
    return video_report(spark, root)


def video_report(spark: SparkSession, root: str) -> DataFrame:
    """The report's rows; none before its first refresh."""
    report = f"{root.rstrip('/')}/report"
    stored = spark.read.schema(STORED).parquet(report) if _exists(spark, report) else spark.createDataFrame([], STORED)
    return stored.select(*COLUMNS)
