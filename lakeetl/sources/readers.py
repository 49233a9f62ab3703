"""Readers: delimited text, CSV, JSON documents, Parquet and file listings.

All readers take paths (any URI Spark can read) and return lazy DataFrames.
Schemas are always passed in, so no reader infers types by scanning data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeetl.functions.scalars import percent_decode

# A value that never occurs in text data; set as the CSV reader's null marker
# so that only a bare empty field reads as NULL and a quoted "" stays "".
_NO_NULL_MARKER = "\u0000"
#: Strict quoted CSV with a header line; ``_corrupt_record`` takes records with a wrong number of fields.
QUOTED_CSV = {
    "header": True, "enforceSchema": True, "mode": "PERMISSIVE", "multiLine": True, "escape": '"', "nullValue": _NO_NULL_MARKER,
    "columnNameOfCorruptRecord": "_corrupt_record",
}
_GLOB_CHARS = re.compile(r"([\\\[\]{}*?])")


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def literal_path(path: str) -> str:
    """Escape glob characters so a reader opens exactly this path."""
    return _GLOB_CHARS.sub(r"\\\1", path)


def source_file_name() -> Column:
    """Base name of the file a row came from, percent-decoded."""
    return percent_decode(F.col("_metadata.file_name"))


def read_csv_typed(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                   multi_line: bool = False) -> DataFrame:
    """Lenient CSV with a header line, bound to ``schema`` by position.

    A field that does not parse becomes NULL, a short record is padded with
    NULL and extra fields are ignored; no record is dropped.  A bare empty
    field is NULL and a quoted ``""`` is the empty string.  Quotes are doubled
    inside quoted fields.  Files are split across tasks unless
    ``multi_line`` allows line breaks inside quoted fields, which makes each
    file one task.
    """
    return (spark.read.schema(schema)
            .option("multiLine", multi_line)
            .option("header", True)
            .option("enforceSchema", True)
            .option("mode", "PERMISSIVE")
            .option("escape", '"')
            .option("nullValue", _NO_NULL_MARKER)
            .csv(_paths(path)))


def quoted_schema(columns: Sequence[str]) -> T.StructType:
    """Text ``columns`` and the column for broken records, for use with ``QUOTED_CSV``."""
    return T.StructType([T.StructField(c, T.StringType()) for c in (*columns, "_corrupt_record")])


def read_csv_quoted(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Strict quoted CSV, every field as text, plus ``source_file`` and
    ``bad_record``.

    ``"`` quotes and escapes; quoted fields may hold separators and line
    breaks.  A bare empty field is NULL and ``""`` the empty string.
    ``bad_record`` holds the raw record when its field count is wrong, so a
    caller can fail the load instead of guessing.
    """
    df = spark.read.schema(quoted_schema(columns)).options(**QUOTED_CSV).csv(_paths(paths))
    return df.select(*columns, source_file_name().alias("source_file"),
                     F.col("_corrupt_record").alias("bad_record"))


def unescape_field(field: Column) -> Column:
    """Decode one backslash-escaped field: exactly ``\\N`` is NULL and a
    backslash followed by a character stands for that character."""
    return (F.when(field == r"\N", F.lit(None).cast("string"))
            .otherwise(F.regexp_replace(field, r"\\(.)", "$1")))


def read_delimited_text(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Comma-separated, backslash-escaped text after one skipped header line.

    Per field: exactly ``\\N`` is NULL; a backslash followed by a character
    stands for that character (``\\,`` is a comma inside the field); double
    quotes are data; an empty field is the empty string.  Returns every field
    as text, plus ``source_file`` and ``field_count`` (-1 when the line does
    not split cleanly) for the caller's checks.

    Lines are read as plain text, so any character is data.  The header of
    each file is its first line: the smallest row id within the file's first
    split, found with one small aggregation per file.
    """
    lines = (spark.read.text(_paths(paths))
             .select(F.col("value").alias("line"),
                     F.col("_metadata.file_path").alias("__path"),
                     F.col("_metadata.file_name").alias("__name"),
                     F.col("_metadata.file_block_start").alias("__block"),
                     F.monotonically_increasing_id().alias("__row")))
    headers = (lines.where(F.col("__block") == 0)
               .groupBy("__path").agg(F.min("__row").alias("__row")))
    body = lines.join(headers, ["__path", "__row"], "left_anti")
    fields = F.regexp_extract_all(F.concat(F.col("line"), F.lit(",")),
                                  F.lit(r"((?:[^,\\]|\\.)*+),"), F.lit(1))
    decoded = [unescape_field(F.get(F.col("fields"), i)).alias(name) for i, name in enumerate(columns)]
    return (body.select(fields.alias("fields"), percent_decode(F.col("__name")).alias("source_file"), "line")
            .select(*decoded, "source_file",
                    F.when(F.length(F.array_join("fields", ",")) == F.length("line"),
                           F.size("fields")).otherwise(F.lit(-1)).alias("field_count")))


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read a Parquet zone back; the schema comes from the file footers."""
    return spark.read.parquet(*_paths(path))


def read_partitions(spark: SparkSession, table: str, predicate: Column | str) -> DataFrame:
    """Scan a partitioned catalog table, skipping partitions failing ``predicate``.

    The predicate on partition columns becomes a ``PartitionFilters`` entry,
    so skipped partitions are never listed or opened.
    """
    return spark.table(table).where(predicate)


def read_json_documents(spark: SparkSession, path: str | Sequence[str],
                        schema: T.StructType | None = None) -> DataFrame:
    """One multi-line JSON document per file, plus its ``file_name``.

    A document that does not parse fails the read instead of becoming NULLs.
    """
    reader = spark.read.option("multiLine", True).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(_paths(path))
    return df.select("*", source_file_name().alias("file_name"))


def list_data_files(spark: SparkSession, path: str, suffix: str, recursive: bool = False) -> DataFrame:
    """List files whose name ends in ``suffix`` (case-sensitive).

    Returns ``path``, ``file_name``, ``length`` and ``modified``.  File
    contents are never read.  A missing folder gives an empty listing.
    """
    schema = "path string, file_name string, length bigint, modified timestamp"
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    # The store's own listing: Spark's readers leave out empty files and names
    # that start with an underscore.
    found, files = [], fs.listFiles(jvm_path, recursive)
    root = fs.makeQualified(jvm_path).toString().rstrip("/") + "/"
    while files.hasNext():
        status = files.next()
        name = status.getPath().toString()
        folders = name.removeprefix(root).split("/")[:-1]
        if name.endswith(suffix) and not any(f.startswith(("_", ".")) for f in folders):
            found.append((name, name.rsplit("/", 1)[-1], status.getLen(), status.getModificationTime()))
    listing = spark.createDataFrame(found, "path string, file_name string, length bigint, modified bigint")
    return listing.withColumn("modified", F.timestamp_millis("modified"))
