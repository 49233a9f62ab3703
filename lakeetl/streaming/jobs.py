"""Structured Streaming jobs over files that land in a folder.

Every job keeps its progress in a checkpoint folder, so a restart resumes
with the files not yet processed and each file is processed exactly once.
Runs use ``trigger(availableNow=True)``: the job processes everything that
has landed, in as many micro-batches as it needs, and then stops, which
suits a scheduler or an arrival event starting it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeetl.functions.scalars import trending_day, utc_date
from lakeetl.sinks.writers import check_replaceable, write_dataset

Transform = Callable[[DataFrame], DataFrame]

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Use the RocksDB state store unless a provider was chosen explicitly.

    Keyed state (seen keys, running totals) grows with the distinct keys of
    the stream; RocksDB keeps it on local disk with checkpointed changelogs
    instead of in executor memory.  The choice is recorded in each query's
    checkpoint, so it only affects queries started from a new checkpoint.
    """
    if spark.conf.get(_STATE_STORE, None) is None:
        spark.conf.set(_STATE_STORE, _ROCKSDB)


def file_stream(spark: SparkSession, source: str, schema: T.StructType, fmt: str = "parquet",
                options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of files landing under ``source`` (explicit schema).

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch.  Folders named ``key=value`` add partition columns when the
    schema lists them.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def run_until_done(writer) -> None:
    """Start a stream that processes what has landed, wait for it, re-raise its error."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_parquet(stream: DataFrame, sink: str, checkpoint: str,
                      partition_by: Sequence[str] = ()) -> None:
    """Append a stream to a Parquet dataset, exactly once per input file.

    The file sink commits each micro-batch in its ``_spark_metadata`` log;
    readers of ``sink`` see only committed files.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_until_done(writer)


def ingest_on_arrival(spark: SparkSession, source: str, schema: T.StructType, transform: Transform,
                      sink: str, checkpoint: str, fmt: str = "json", options: dict | None = None,
                      partition_by: Sequence[str] = (), table: str | None = None,
                      mode: str = "append") -> None:
    """Transform each file as it lands and write the result, one file per micro-batch.

    ``append`` uses the exactly-once file sink; with ``table`` the sink is
    also registered as a catalog table.  ``overwrite`` and
    ``overwrite_partitions`` write each micro-batch to catalog table
    ``table`` through ``foreachBatch`` (a replayed batch rewrites the same
    rows, so replays are harmless).  A file that cannot be read fails the run
    with its error and is not marked processed, so a rerun retries it.
    """
    opts = {"multiLine": True, "mode": "FAILFAST"} if fmt == "json" else {}
    opts.update(options or {})
    stream = transform(file_stream(spark, source, schema, fmt, opts, max_files_per_trigger=1))
    if mode == "append":
        append_to_parquet(stream, sink, checkpoint, partition_by)
        if table is not None and not spark.catalog.tableExists(table):
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{sink}'")
        return
    if table is None:
        raise ValueError(f"write mode {mode!r} needs a catalog table")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_dataset(batch, table, sink, mode, partition_by)

    run_until_done(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))


def process_new_data(spark: SparkSession, source: str, schema: T.StructType, transform: Transform,
                     sink: str, checkpoint: str, fmt: str = "parquet",
                     partition_by: Sequence[str] = (), max_files_per_trigger: int | None = None,
                     options: dict | None = None) -> None:
    """One incremental run: process only files no earlier run processed.

    A file rewritten in place under a processed name is not read again.
    A run with nothing new adds nothing.  ``options`` go to the file source,
    e.g. ``maxFileAge`` or ``cleanSource`` to keep the listing of a large,
    long-lived landing folder small.
    """
    stream = file_stream(spark, source, schema, fmt, options, max_files_per_trigger=max_files_per_trigger)
    append_to_parquet(transform(stream), sink, checkpoint, partition_by)


# -- stateful trending streams ---------------------------------------------------------


def _earliest_rows(keys: Sequence[str], order_col: str):
    """A ``mapInArrow`` function that keeps one row of each key: the smallest ``order_col``, NULL last."""
    def reduce(batches: list[pa.RecordBatch]) -> pa.Table:
        rows = pa.Table.from_batches(batches)
        by_order = pc.sort_indices(rows, sort_keys=[(order_col, "ascending")], null_placement="at_end")
        firsts = (rows.select(keys).take(by_order).append_column("__place", pa.array(np.arange(len(rows))))
                  .group_by(keys).aggregate([("__place", "min")]))
        return rows.take(by_order.take(firsts["__place_min"]))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, kept = [], 0, 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            # Reducing again only once the rows have doubled keeps the work in proportion to the input.
            if size >= max(2 * kept, 100_000):
                held = reduce(held).to_batches()
                size = kept = sum(b.num_rows for b in held)
        if size:
            yield from reduce(held).to_batches(max_chunksize=10_000)
    return emit


def first_rows(stream: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Pass on only the first row of each key ever seen by the stream.

    Within a micro-batch the row with the smallest ``order_col`` wins; the
    seen keys live in the state store, so a restart or a different batch
    size gives the same result when rows arrive in ``order_col`` order.
    NULL key parts compare equal.

    Each task first reduces its share of the micro-batch to one row per key,
    so the built-in de-duplication has no choice left within a batch.  A task
    holds those rows in memory: bound the micro-batch where a backlog is large.
    """
    earliest = stream.repartition(*keys).mapInArrow(_earliest_rows(list(keys), order_col), stream.schema)
    return earliest.dropDuplicates(list(keys))


def dedup_trending(spark: SparkSession, source: str, schema: T.StructType, sink: str,
                   checkpoint: str, max_files_per_trigger: int | None = 1) -> None:
    """Stream raw trending rows and keep the first row of each (video, day, region)."""
    keep_state_on_disk(spark)
    stream = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    append_to_parquet(first_rows(stream, ["video_id", "trending_date", "region"], "captured_at"),
                      sink, checkpoint)


def _overwrite_snapshot(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The complete result of every batch replaces the previous one, so a
        # replayed batch writes the same snapshot again.
        check_replaceable(batch.sparkSession, sink)
        batch.write.mode("overwrite").parquet(sink)
    return write


def region_day_totals(spark: SparkSession, source: str, schema: T.StructType, sink: str,
                      checkpoint: str, max_files_per_trigger: int | None = 1) -> None:
    """Running row and view totals per region and trending day, late rows included.

    The totals live in the state store (one entry per region and day); after
    each micro-batch the whole, small result replaces the snapshot at ``sink``.
    """
    keep_state_on_disk(spark)
    stream = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    totals = (stream.groupBy("region", trending_day("trending_date").alias("trending_day"))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("total_views"),
                   F.max("captured_at").alias("last_capture")))
    writer = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite_snapshot(sink)))
    run_until_done(writer)


def watermarked_day_counts(spark: SparkSession, source: str, schema: T.StructType, sink: str,
                           checkpoint: str, lateness: str = "48 hours",
                           max_files_per_trigger: int | None = 1, set_aside: str | None = None) -> None:
    """Per region and trending day counts that close once the stream has moved
    ``lateness`` past the day's end; rows for a closed day are dropped.

    The event time is the end of the trending day (next day, 00:00 UTC).  A
    day is emitted once, when the watermark passes it, and its state is
    then freed, so the state holds only the open days.  Rows for an emitted
    day are dropped; a row already behind the watermark that arrives while
    its day is still open may still be counted, as Spark guarantees only
    that rows within the lateness limit are kept.

    A row dated after the day it was captured on is wrong, and would close all days before
    its own.  Such rows aren't counted; ``set_aside`` names a Parquet dataset to keep them in.
    """
    keep_state_on_disk(spark)
    stream = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    day = trending_day("trending_date")
    day_end = F.timestamp_micros((F.unix_date(day).cast("long") + 1) * F.lit(86_400_000_000))
    ahead = F.coalesce(day > utc_date("captured_at"), F.lit(False))
    if set_aside is not None:
        append_to_parquet(stream.where(ahead), set_aside, f"{checkpoint}-set-aside")
    events = (stream.where(~ahead).select("region", "views", day_end.alias("day_end"))
              .where(F.col("day_end").isNotNull())
              .withWatermark("day_end", lateness))
    counts = (events.groupBy("region", F.window("day_end", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("total_views")))
    # Windows are aligned to UTC midnight, so a window starts at a day's end.
    window_day = F.floor(F.unix_micros(F.col("w.start")) / F.lit(86_400_000_000)).cast("int")
    out = counts.select("region", F.date_from_unix_date(window_day - 1).alias("trending_day"),
                        "rows", "total_views")
    append_to_parquet(out, sink, checkpoint)
