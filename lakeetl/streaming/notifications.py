"""Notification-driven ingest: flatten each announced category document once.

Storage notifications arrive as a stream.  Each micro-batch decodes its
records, keeps ``ObjectCreated`` events for ``*_category_id.json`` keys,
drops objects an earlier batch already processed, reads the announced
documents that exist and appends their flattened rows.  Announced objects
that cannot be found are written to a failure dataset and skipped.

Each micro-batch writes its rows, its processed keys and its failures under
``batch_id=<n>`` with a partition overwrite, so a replayed batch rewrites
the same partitions instead of adding duplicates.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeetl.plans.video import created_category_objects, flatten_categories, object_paths
from lakeetl.sources.readers import literal_path, read_json_documents
from lakeetl.spec import CATEGORY_DOCUMENT_SCHEMA, CATEGORY_TABLE_SCHEMA, NOTIFICATION_SCHEMA
from lakeetl.streaming.jobs import file_stream, run_until_done

def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(jpath)


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(root))


def _processed_before(spark: SparkSession, processed: str, batch_id: int) -> DataFrame | None:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(processed)
    if not jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        return None
    # A batch that found nothing leaves a folder without a file to infer columns from.
    schema = "bucket string, object_key string, path string, batch_id int"
    return spark.read.schema(schema).parquet(processed).where(F.col("batch_id") < batch_id).select("bucket", "object_key")


def ingest_announced_documents(spark: SparkSession, events_source: str, store_root: str,
                               sink: str, checkpoint: str, max_files_per_trigger: int | None = 1,
                               object_path: str = "{root}/{bucket}/{key}") -> None:
    """Run the notification stream until every landed notification file is handled.

    ``object_path`` maps a bucket and decoded key to a readable path.  The
    category rows go to ``sink/rows``, processed objects to
    ``sink/processed`` and unreadable announcements to ``sink/failed``.
    """
    rows_path, processed_path, failed_path = f"{sink}/rows", f"{sink}/processed", f"{sink}/failed"
    events = file_stream(spark, events_source, NOTIFICATION_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    announced = created_category_objects(object_paths(events)).select("bucket", "object_key")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = batch.distinct()
        done = _processed_before(session, processed_path, batch_id)
        if done is not None:
            fresh = fresh.join(done, ["bucket", "object_key"], "left_anti")
        # The announced object names of one micro-batch: metadata, not rows.
        targets = [(r.bucket, r.object_key, object_path.format(root=store_root, bucket=r.bucket, key=r.object_key))
                   for r in fresh.collect()]
        present = [_exists(session, t[2]) for t in targets]
        found = [t for t, ok in zip(targets, present) if ok]
        missing = [t for t, ok in zip(targets, present) if not ok]
        schema = "bucket string, object_key string, path string"
        if found:
            docs = read_json_documents(session, [literal_path(p) for _, _, p in found], CATEGORY_DOCUMENT_SCHEMA)
            _write_batch(flatten_categories(docs.drop("file_name")), rows_path, batch_id)
        _write_batch(session.createDataFrame(found, schema), processed_path, batch_id)
        _write_batch(session.createDataFrame(missing, schema)
                     .withColumn("error", F.lit("object not found")), failed_path, batch_id)

    writer = announced.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    run_until_done(writer)


def category_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The category table written by ``ingest_announced_documents``."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(f"{sink}/rows")
    if not jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        return spark.createDataFrame([], CATEGORY_TABLE_SCHEMA)
    return spark.read.schema(CATEGORY_TABLE_SCHEMA).parquet(f"{sink}/rows").drop("batch_id")

