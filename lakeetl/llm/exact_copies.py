"""Find texts that are equal but for blanks and line breaks, with an extendible-hash index.

The index is a dataset in the shared folder.  Every row has a 64-bit key, the hash of its
text without white space, and lies in the folder of the bucket that owns its range of keys:

1. The directory starts with one bucket.  It doubles as long as a bucket is overfull, which
   halves the range of that bucket only; ``bucket_directory`` works out all doublings at once.
2. Keys that several rows have are read from the buckets.  Only the texts of these rows
   are fetched and compared byte by byte: rows whose texts differ under one key are chained
   as groups of their own.
3. Every row looks up its group.  Groups with a large share of all rows are few, so they are
   sent to the rows; the others meet their rows by key.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeetl.session import discard, materialize, table_path

#: The directory never has more than 2 ** MAX_DEPTH slots.
MAX_DEPTH = 12
#: Rows that a bucket holds before it splits.
BUCKET_ROWS = 1 << 18
#: A group with more than one in HOT of all rows is sent to them, so there are fewer than HOT such groups.
HOT = 1000

EXACT_COPIES_SQL = """
WITH d AS (SELECT doc_id, coalesce(text, '') AS original,
                  regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g') AS body FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, sha256(body) AS text_sha256
FROM d WINDOW w AS (PARTITION BY body ORDER BY length(original) DESC, doc_id)
"""


def without_blanks(text: Column) -> Column:
    """The text without blanks, tabs, line feeds, vertical tabs, form feeds and carriage returns; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _slot() -> Column:
    """The leading bits of the key."""
    return F.shiftrightunsigned("key", 64 - MAX_DEPTH).alias("slot")


def bucket_directory(keys: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The ``bucket`` of each ``slot``, a slot being the leading bits of a ``key``.

    A bucket is named by its depth and leading bits.  It splits while it holds more than
    ``bucket_rows`` rows and has more than one slot.
    """
    slots = keys.groupBy(_slot()).count()
    depths = slots.select("slot", "count", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth"))
    depths = depths.withColumn("range", F.expr(f"shiftright(slot, {MAX_DEPTH} - depth)"))
    rows = F.sum("count").over(Window.partitionBy("depth", "range"))
    fits = depths.withColumn("rows", rows).where((F.col("rows") <= bucket_rows) | (F.col("depth") == MAX_DEPTH))
    return fits.groupBy("slot").agg(F.min(F.struct("depth", "range")).alias("at")).select("slot", F.format_string("depth%d_%d", "at.depth", "at.range").alias("bucket"))


def find_copies(df: DataFrame, row_id: str, text: str = "text", bucket_rows: int = BUCKET_ROWS, key=F.xxhash64) -> DataFrame:
    """One row per row of ``df``: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the most characters in its original text stays, then the one with
    the smallest id, a null id being the largest.  Null, empty and blank texts are equal.  Repeated
    rows each count; those with the id and length of the row that stays are all marked as kept.  ``text_sha256`` is of the text without
    white space.  ``key`` hashes a text; results don't depend on it.  Other columns of ``df``
    play no part.
    """
    rows = df.select(F.col(row_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("original"))
    rows = rows.withColumn("body", without_blanks(F.col("original"))).withColumn("key", key("body").cast("long"))
    directory = materialize(bucket_directory(rows, bucket_rows), "key-directory")
    entries = rows.select("id", "key", F.length("original").alias("length"), F.unhex(F.sha2("body", 256)).alias("digest"), _slot())
    # At most 2 ** MAX_DEPTH rows are sent.
    entries = entries.join(F.broadcast(directory), "slot").drop("slot").hint("rebalance", "bucket")
    index = materialize(entries, "key-index", ["bucket"])
    repeated = materialize(index.groupBy("bucket", "key").count().where("count > 1").select("key"), "repeated-keys")

    met = rows.join(repeated, "key", "left_semi").select("key", "body", F.struct(-F.length("original"), F.col("id").isNull(), "id").alias("place"))
    groups = met.groupBy("key", "body").agg(F.count("*").alias("size"), F.min("place").alias("first"))
    groups = groups.where("size > 1").select("key", F.unhex(F.sha2("body", 256)).alias("digest"), "size", "first")
    groups = materialize(groups, "equal-texts")

    large = groups.where(F.col("size") * HOT > index.count())
    hot = index.join(F.broadcast(large), ["key", "digest"])
    others = index.join(F.broadcast(large.select("key", "digest")), ["key", "digest"], "left_anti").join(groups, ["key", "digest"], "left")
    own = F.struct(-F.col("length"), F.col("id").isNull(), F.col("id"))
    alone = F.col("size").isNull()
    found = hot.unionByName(others).select(
        "id",
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | own.eqNullSafe(F.col("first"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
    discard(directory, repeated)
    return found


def drop_copies(df: DataFrame, row_id: str, text: str = "text") -> DataFrame:
    """The rows of ``df`` that ``find_copies`` keeps, one for each different text."""
    kept = find_copies(df, row_id, text).where("kept").select(F.col("id").alias("kept_id"), "text_sha256").distinct()
    rows = df.select(F.struct(*(df[f"`{c}`"] for c in df.columns)).alias("row"), F.col(row_id).alias("id"), F.sha2(without_blanks(F.col(text)), 256).alias("digest"))
    same = (F.col("digest") == F.col("text_sha256")) & F.col("id").eqNullSafe(F.col("kept_id"))
    longest = Window.partitionBy("digest", "id").orderBy(F.length(f"row.`{text}`").desc(), F.xxhash64("row"))
    numbered = rows.join(kept, same, "left_semi").withColumn("number", F.row_number().over(longest))
    return numbered.where("number = 1").select("row.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal ones, for every document."""
    return find_copies(spark.read.parquet(table_path(root, "documents")), "doc_id").withColumnRenamed("id", "doc_id")
