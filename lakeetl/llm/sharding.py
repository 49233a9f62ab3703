"""Split a collection into shards of nearly equal size, keeping groups whole.

Groups are put in a fixed order and cut into contiguous runs, one per shard,
so that the largest shard is as small as that order allows: a binary search
finds the smallest capacity for which filling shards greedily suffices.

The order is that of 65,536 hash ranges of the group key.  A range holds whole
groups and is the unit that is cut, so only its total size reaches the driver,
however many rows there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeetl.session import table_path

RANGE_BITS = 16
SPLITS = 8192


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which ``shards`` contiguous runs hold all ``sizes``."""
    ends = np.concatenate(([0], np.cumsum(sizes)))

    def suffices(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
        return at == len(sizes)

    low, high = max(int(sizes.max(initial=0)), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if suffices(middle) else (middle + 1, high)
    return low


def cut(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every size: contiguous runs within the smallest capacity.

    Among the cuts that this capacity allows, each takes the one nearest to an
    even share, so that the last shard isn't left with the remainder alone.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = np.concatenate(([0], np.cumsum(sizes)))
    earliest = [len(sizes)]
    for _ in range(shards):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity, side="left")))
    result, at = np.zeros(len(sizes), np.int64), 0
    for shard in range(shards):
        left = shards - shard
        even = int(np.searchsorted(ends, ends[at] + (ends[-1] - ends[at]) / left, side="left"))
        latest = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
        to = min(max(even, earliest[left - 1], at), latest)
        result[at:to] = shard
        at = to
    return result


def assign_shards(df: DataFrame, shards: int, group: Column, size: Column, row_key: Column) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    ``group``: rows with equal values stay in one shard; null is a value of its
    own.  ``size``: a whole number of at least 0; null counts as 0.
    ``row_key``: orders the rows of a group and, when one group holds a large part of
    the table, splits the numbering of its rows over several tasks.  Columns
    already named ``shard`` or ``slot`` are replaced.  Repeated rows each get
    a slot; an empty table gives an empty result.
    """
    spark = df.sparkSession
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    placed = df.select(
        F.struct(*(df[f"`{c}`"] for c in kept)).alias("row"),
        F.shiftrightunsigned(F.xxhash64(group), 64 - RANGE_BITS).cast("int").alias("range"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(row_key).alias("key"),
    )
    ranges = (
        placed.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("n_rows")).toPandas()
        .sort_values("range", ignore_index=True)
    )
    ranges["shard"] = cut(ranges["size"].to_numpy(np.int64), shards)
    most = max(1, int(ranges["n_rows"].sum()) // SPLITS)
    ranges["splits"] = -(-ranges["n_rows"] // most)
    # Bounded by the number of ranges, so it is safe to broadcast.
    layout = F.broadcast(_frame(spark, ranges[["range", "shard", "splits"]]))
    placed = placed.join(layout, "range").withColumn("part", F.pmod("key", "splits"))

    parts = (
        placed.where("splits > 1").groupBy("range", "part").agg(F.count("*").alias("n_rows")).toPandas()
    )
    whole = ranges.loc[ranges["splits"] == 1, ["range", "n_rows"]].assign(part=0)
    parts = pd.concat([whole, parts]).merge(ranges[["range", "shard"]], on="range")
    parts = parts.sort_values(["range", "part"], ignore_index=True)
    parts["before"] = parts.groupby("shard")["n_rows"].cumsum() - parts["n_rows"]
    starts = F.broadcast(_frame(spark, parts[["range", "part", "before"]]))
    within = Window.partitionBy("range", "part").orderBy("key", "size")
    return placed.join(starts, ["range", "part"]).select(
        "row.*",
        F.col("shard").cast("int").alias("shard"),
        (F.col("before") + F.row_number().over(within) - 1).alias("slot"),
    )


def _frame(spark: SparkSession, rows: pd.DataFrame) -> DataFrame:
    schema = ", ".join(f"`{c}` long" for c in rows.columns)
    return spark.createDataFrame(rows.astype("int64"), schema)


def text_size(text: str | Column) -> Column:
    """Bytes a stored text takes: its UTF-8 length plus a 16-byte header."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(16)


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Shard, slot, size and text checksum of every document; equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(table_path(root, "documents")).select(
        "doc_id", text_size("text").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed = assign_shards(documents, shards, F.col("text_hash"), F.col("size"), F.col("doc_id"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
