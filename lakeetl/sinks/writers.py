"""Writers: Parquet zones, partitioned datasets and catalog tables.

Every write is a single Spark job; nothing is collected to the driver except
file names and counts for summaries.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeetl.sources.readers import list_data_files, literal_path

WRITE_MODES = ("append", "overwrite", "overwrite_partitions")


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to overwrite anything but a Parquet dataset.

    An overwrite deletes what is at ``path``.  It is allowed only when the
    folder is missing or empty or holds what a Parquet write leaves: data
    files, ``key=value`` partition folders and hidden or ``_``-prefixed
    metadata.  A mistyped path pointing at other data raises instead.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return
    if fs.isFile(jvm_path):
        raise ValueError(f"refusing to overwrite {path}: it is a file, not a dataset folder")
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isDirectory() and "=" in name:
            continue
        if not status.isDirectory() and name.endswith(".parquet"):
            continue
        raise ValueError(f"refusing to overwrite {path}: it holds {name!r}, which is not part of a dataset")


def write_overwrite(df: DataFrame, path: str) -> str:
    """Replace a Parquet directory, so a rerun gives the same result."""
    check_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return path


def write_compacted(df: DataFrame, path: str, num_files: int | None = None,
                    mode: str = "overwrite") -> str:
    """Write a Parquet directory with a controlled number of files.

    With ``num_files`` the rows are spread round-robin over that many tasks,
    one file each; an overwritten directory gets files without a row if there
    are too few rows.  Without it, a rebalance lets adaptive execution
    pick evenly sized partitions, which avoids funnelling a large dataset
    through one task.
    """
    if mode == "overwrite":
        check_replaceable(df.sparkSession, path)
    if num_files is not None:
        if num_files < 1:
            raise ValueError("num_files must be at least 1")
        shaped = df.repartition(num_files)
    else:
        shaped = df.hint("rebalance")
    shaped.write.mode(mode).option("maxRecordsPerFile", 0).parquet(path)
    if num_files is not None and mode == "overwrite":
        # Tasks without rows leave no file.
        for _ in range(num_files - list_data_files(df.sparkSession, path, ".parquet").count()):
            df.sparkSession.createDataFrame([], df.schema).coalesce(1).write.mode("append").parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str], mode: str = "append") -> str:
    """Write Snappy Parquet under ``key=value`` folders.

    ``mode`` is ``append``, ``overwrite`` (replaces the whole dataset) or
    ``overwrite_partitions`` (replaces only the partitions present in ``df``
    and leaves every other partition untouched).
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    # Rows of one partition value are clustered into few files, and adaptive
    # execution splits a value holding a large share of the rows into evenly
    # sized tasks instead of sending it through one.
    if mode != "append":
        check_replaceable(df.sparkSession, path)
    writer = df.hint("rebalance", *keys).write.partitionBy(*keys).option("compression", "snappy")
    if mode == "overwrite_partitions":
        writer = writer.option("partitionOverwriteMode", "dynamic").mode("overwrite")
    else:
        writer = writer.mode(mode)
    writer.parquet(path)
    return path


def write_dataset(df: DataFrame, table: str, path: str, mode: str = "append",
                  keys: Sequence[str] = ()) -> dict:
    """Write Parquet at ``path``, register it as catalog table ``table`` and
    return a write summary.

    ``mode``: ``append`` adds rows, ``overwrite`` replaces the table,
    ``overwrite_partitions`` replaces only the partitions of ``keys`` present
    in ``df`` (the whole table when there are no keys).  A table registered at
    another folder is an error, as it would not show the rows written.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    spark = df.sparkSession
    location = table_location(spark, table)
    if location is not None and not _same_folder(spark, location, path):
        raise ValueError(f"table {table} is stored at {location}, not at {path}")
    if mode != "append":
        check_replaceable(spark, path)
    # The files are the truth: they are written by path in the requested mode,
    # so a missing or lost registration never decides what is kept.
    writer = df.hint("rebalance", *keys).write.mode("append" if mode == "append" else "overwrite")
    if keys:
        only_present = mode == "overwrite_partitions"
        writer = (writer.partitionBy(*keys)
                  .option("partitionOverwriteMode", "dynamic" if only_present else "static"))
    writer.parquet(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    ensure_table(spark, table, columns, path, [f"`{k}`" for k in keys])
    if keys:
        spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)
    files = list_data_files(spark, path, ".parquet", recursive=True)
    return {
        "table": table,
        "path": path,
        "mode": mode,
        "partition_keys": list(keys),
        "files": files.count(),
    }


def ensure_table(spark: SparkSession, name: str, ddl_columns: str, path: str,
                 partition_by: Sequence[str] = (), recover: bool = True) -> bool:
    """Create a Parquet catalog table from its declared columns if absent.

    Never alters an existing table.  Partitions already stored at ``path``
    become part of a new table unless ``recover`` is off.  Returns True when the table was created.
    """
    if spark.catalog.tableExists(name):
        return False
    partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns}) USING parquet"
              f"{partitioned} LOCATION '{path}'")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if recover and partition_by and folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        spark.catalog.recoverPartitions(name)
    return True


def append_rows(df: DataFrame, table: str) -> None:
    """Bulk-append typed rows to a catalog table; columns are matched by name."""
    target_cols = df.sparkSession.table(table).columns
    df.select(*target_cols).write.insertInto(table)


def table_location(spark: SparkSession, table: str) -> str | None:
    """The folder of a catalog table, or None if there is no such table."""
    if not spark.catalog.tableExists(table):
        return None
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return row.data_type if row else None


def _same_folder(spark: SparkSession, a: str, b: str) -> bool:
    paths = [spark._jvm.org.apache.hadoop.fs.Path(p) for p in (a, b)]
    return len({p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toString() for p in paths}) == 1


def check_columns(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> None:
    """Raise ValueError unless every Parquet file has exactly the columns of ``schema``, in any order.

    Reads only the files' footers, several at a time.  Spark itself fills a column that some
    files lack with NULL, so it can't tell.
    """
    jvm, conf, want = spark._jvm, spark._jsc.hadoopConfiguration(), set(schema.names)

    def problem(path: str) -> str | None:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(path), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            have = {f.getName() for f in reader.getFileMetaData().getSchema().getFields()}
        finally:
            reader.close()
        return None if have == want else f"{path}: missing {sorted(want - have)}, extra {sorted(have - want)}"

    with ThreadPoolExecutor(max_workers=16) as pool:
        problems = [p for p in pool.map(problem, paths) if p]
    if problems:
        raise ValueError("input does not match the table schema: " + "; ".join(problems))


def replace_table(spark: SparkSession, path: str, table: str, schema: T.StructType,
                  table_path: str) -> DataFrame:
    """Full refresh of ``table`` from every Parquet file under ``path``.

    Files are found at any depth and must each have the columns of ``schema``,
    which are matched by name.  The rows are written once, to a new folder
    ``version-<id>`` below ``table_path``; then the table is pointed at it.  A
    failure at any step leaves the table as it was, and readers
    never see half a refresh.  Earlier versions stay for queries still running on them.
    """
    files = [r.path for r in list_data_files(spark, path, ".parquet", recursive=True).select("path").collect()]
    return _publish_files(spark, files, table, schema, table_path)


def _publish_files(spark: SparkSession, files: Sequence[str], table: str, schema: T.StructType, table_path: str) -> DataFrame:
    check_columns(spark, files, schema)
    exists = spark.catalog.tableExists(table)
    if exists and [(f.name, f.dataType) for f in spark.table(table).schema] != [(f.name, f.dataType) for f in schema]:
        raise ValueError(f"table {table} has other columns than the rows to publish")
    version = f"{table_path.rstrip('/')}/version-{uuid.uuid4().hex[:12]}"
    source = spark.read.option("mergeSchema", True).parquet(*(literal_path(f) for f in files))
    source.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema)).write.parquet(version)
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
    else:
        ensure_table(spark, table, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), version)
    return spark.table(table)


def publish_if_present(spark: SparkSession, path: str, table: str, schema: T.StructType,
                       table_path: str) -> bool:
    """Replace ``table`` from the Parquet files under ``path`` if there are any.

    Tests files, not rows: one file with zero rows empties the table, while a
    missing or empty folder leaves the table as it is.  ``path`` is treated as
    a folder, so siblings that merely share its prefix are not read.
    Returns True when the table was replaced.
    """
    files = [r.path for r in list_data_files(spark, path, ".parquet", recursive=True).select("path").collect()]
    if not files:
        return False
    _publish_files(spark, files, table, schema, table_path)
    return True


def record_loaded_files(files: DataFrame, ledger_path: str, load_id: str | None = None) -> None:
    """Append one ledger row per loaded file: lower-case name, table, load time.

    ``files`` has ``file_name`` and ``table_name`` columns.  The ledger rows
    of one call land in a single file, so a reader sees all or none of them.
    ``load_id`` names the load that they belong to.
    """
    (files.select(F.lower("file_name").alias("filename"),
                  F.col("table_name").alias("tablename"),
                  F.current_timestamp().alias("timeloaded"),
                  F.lit(load_id).cast("string").alias("load_id"))
     .coalesce(1)
     .write.mode("append").parquet(ledger_path))
