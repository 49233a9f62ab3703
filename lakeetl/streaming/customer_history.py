"""Every version of each customer record, kept across repeated deliveries of the customer files.

A file holds the customers as they were on the day in its name, ``<anything>_<yyyymmdd><anything>``.  Files may
come in any order and over any number of runs.  A version lasts until a later file shows other
values; a customer who returns to earlier values gets a new version.

The root folder holds

* ``history``     one folder per refresh, each with the whole table.  It counts once it is complete, so readers never see
                  half a refresh.  Older ones stay for queries that still read them
* ``set-aside``   rows that can't be placed, with the ``reason``
* ``checkpoint``  the stream's record of files taken

Each version remembers the days and files of its records.  That is all a file that arrives late needs to correct the
versions around its day, so files are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeetl.sources.readers import QUOTED_CSV, quoted_schema, source_file_name
from lakeetl.spec import STAR_SPECS
from lakeetl.streaming.jobs import file_stream, run_until_done

KEY, *VALUES = STAR_SPECS["customers"].column_names
COLUMNS = [KEY, "valid_from", "valid_to", *VALUES]
STORED = (f"{KEY} string, valid_from date, valid_to date, {', '.join(f'{c} string' for c in VALUES)}, "
          "records array<struct<day: date, source_file: string>>")


def file_day(name: Column | str) -> Column:
    """The date in the eight digits right after the last ``_`` of a file name, or NULL."""
    return F.try_to_date(F.nullif(F.regexp_extract(name, r"_([0-9]{8})[^_]*$", 1), F.lit("")), "yyyyMMdd")


def placed_rows(rows: DataFrame) -> DataFrame:
    """Add ``day`` and ``reason``, which says why a row has no place in the history, or is NULL."""
    reason = F.when(F.col("bad_record").isNotNull(), "fields").when(F.col("day").isNull(), "no_date").when(F.col(KEY).isNull(), "no_key")
    return rows.withColumn("day", file_day("source_file")).withColumn("reason", reason)


def merge_versions(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The history with the records of ``arrived`` (the customer columns, ``source_file`` and ``day``) added.

    Of several files of one day, the one whose name sorts last counts.  Adding a record again changes
    nothing.  Versions are worked out on days and fingerprints of the values alone; the values themselves are joined once per version.
    """
    fingerprint = F.sha2(F.to_json(F.struct(*VALUES), {"ignoreNullFields": "false"}), 256).alias("fingerprint")
    known = stored.select(KEY, fingerprint, F.inline("records"))
    records = known.unionByName(arrived.select(KEY, fingerprint, "day", "source_file"))
    # A file names a customer once, or in equal rows.
    counted = records.groupBy(KEY, "day").agg(F.max(F.struct("source_file", "fingerprint")).alias("last")).select(KEY, "day", "last.*")
    order = Window.partitionBy(KEY).orderBy("day")
    starts = ~F.col("fingerprint").eqNullSafe(F.lag("fingerprint").over(order))
    numbered = counted.withColumn("starts", starts).withColumn("version", F.sum(F.col("starts").cast("int")).over(order))
    versions = numbered.groupBy(KEY, "version").agg(
        F.first("fingerprint").alias("fingerprint"), F.min("day").alias("valid_from"), F.sort_array(F.collect_list(F.struct("day", "source_file"))).alias("records")
    )
    valid_to = F.date_sub(F.lead("valid_from").over(Window.partitionBy(KEY).orderBy("valid_from")), 1)
    values = stored.select(KEY, *VALUES).unionByName(arrived.select(KEY, *VALUES)).select("*", fingerprint).dropDuplicates([KEY, "fingerprint"])
    return versions.withColumn("valid_to", valid_to).join(values, [KEY, "fingerprint"]).select(*COLUMNS, "records")


def _latest(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Folder of the newest complete history, or of the newest one that an earlier batch than ``before`` wrote."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/history")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    batches = sorted((int(f.getPath().getName().split("-")[1]) for f in files.listStatus(folder) if f.getPath().getName().startswith("batch-")), reverse=True)
    paths = (f"{root}/history/batch-{b}" for b in batches if before is None or b < before)
    return next((p for p in paths if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{p}/_SUCCESS"))), None)


def _stored(spark: SparkSession, path: str | None) -> DataFrame:
    return spark.read.schema(STORED).parquet(path) if path else spark.createDataFrame([], STORED)


def refresh_customer_history(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Add the customer files below ``source`` that no earlier run took, and return the history.

    A run without new files changes nothing.  One that was stopped is repeated by the next run from the
    history before it, so it leaves no trace.
    """
    root = root.rstrip("/")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        rows = placed_rows(batch).persist()
        aside = rows.where("reason is not null").drop("day")
        aside.write.mode("overwrite").parquet(f"{root}/set-aside/batch={batch_id}")
        history = merge_versions(_stored(spark, _latest(spark, root, before=batch_id)), rows.where("reason is null"))
        history.write.mode("overwrite").parquet(f"{root}/history/batch-{batch_id}")
        rows.unpersist()

    # By default a stream passes over files much older than the newest one, but late deliveries count here.
    options = QUOTED_CSV | {"maxFileAge": "36500d"}
    files = file_stream(spark, source, quoted_schema([KEY, *VALUES]), "csv", options)
    stream = files.select(KEY, *VALUES, source_file_name().alias("source_file"), F.col("_corrupt_record").alias("bad_record"))
    run_until_done(stream.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(refresh))
    return customer_history(spark, root)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per version of a customer, with the first and last day it held; the last day of the current one is NULL."""
    return _stored(spark, _latest(spark, root.rstrip("/"))).select(*COLUMNS)


def files_without_date(spark: SparkSession, root: str) -> DataFrame:
    """``source_file`` and ``rows`` of the files that were set aside because their names hold no date."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/set-aside")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], "source_file string, rows long")
    aside = spark.read.schema("source_file string, reason string, batch int").parquet(folder.toString())
    return aside.where("reason = 'no_date'").groupBy("source_file").agg(F.count("*").alias("rows"))
