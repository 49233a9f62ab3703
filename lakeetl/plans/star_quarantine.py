"""Star load that sets bad rows aside instead of refusing the whole delivery.

Like ``lakeetl.plans.star.load_star`` it takes only files that the ledger doesn't
name and loads parents first.  A row that breaks a rule goes to a quarantine dataset with
the first rule it breaks; each rule sees only rows that passed the ones before:

* ``type``          a value breaks its declared type, or the record has a wrong number of fields
* ``null_key``      the primary key is NULL
* ``repeated_key``  several rows of this load have the key; none of them is loaded
* ``stored_key``    an earlier load stored the key
* ``no_parent``     a foreign key names no stored row, whether of an earlier load or of this one

A load is all or nothing.  Its rows, good and bad, lie in partitions of their own that count
only once the ledger names the load, which is the last thing written.  A retry of the same files after a crash
replaces them; nothing is added twice.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeetl.plans.star import (
    LOAD_ID, STAR_TABLES, StarFile, batch_load_id, file_plan, open_star_tables, read_ledger, read_raw, star_table_name, type_rows,
)
from lakeetl.session import discard, materialize
from lakeetl.sinks.writers import record_loaded_files
from lakeetl.spec import STAR_LOAD_ORDER, TableSpec

_QUARANTINE = f"table_name string, source_file string, rule string, columns array<string>, fields map<string,string>, {LOAD_ID} string"


@dataclass
class QuarantineLoad:
    """What one run did: ``files`` has ``file_name``, ``table_name`` and ``status`` (``seen``, ``loaded`` or ``unroutable``)."""

    files: DataFrame
    load_id: str | None


def first_broken_rule(rows: DataFrame, spec: TableSpec, stored: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``rule``, the first rule that a typed row breaks, or NULL.

    ``rows`` has the columns of ``type_rows`` and ``bad_record``; ``stored`` holds the table's earlier
    rows, and ``parents`` by table name the rows that may be referred to.  Keys are unique in both.
    """
    keys = [spec.primary_key] if isinstance(spec.primary_key, str) else list(spec.primary_key)
    null_key = F.greatest(F.lit(False), *(F.col(k).isNull() for k in keys))
    rows = rows.withColumn("rule", F.when((F.size("violations") > 0) | F.col("bad_record").isNotNull(), "type").when(null_key, "null_key"))
    repeated = rows.where("rule is null").groupBy(*keys).count().where("count > 1").select(*keys, F.lit(True).alias("__repeated"))
    rows = rows.join(repeated, keys, "left").join(stored.select(*keys, F.lit(True).alias("__stored")), keys, "left")
    orphan = F.lit(False)
    for i, fk in enumerate(spec.foreign_keys):
        known = parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column), F.lit(True).alias(f"__parent{i}"))
        rows = rows.join(known, fk.column, "left")
        orphan = orphan | (F.col(fk.column).isNotNull() & F.col(f"__parent{i}").isNull())
    later = F.when(F.col("__repeated"), "repeated_key").when(F.col("__stored"), "stored_key").when(orphan, "no_parent")
    return rows.withColumn("rule", F.coalesce("rule", later)).drop("__repeated", "__stored", *(f"__parent{i}" for i in range(len(spec.foreign_keys))))


def _write_partition(rows: DataFrame, path: str, *keys: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def load_star_with_quarantine(spark: SparkSession, folder: str, ledger_path: str, warehouse: str, quarantine: str,
                              database: str | None = None) -> QuarantineLoad:
    """Load the good rows of all new files in ``folder`` into the star tables and set the others aside.

    Files that route to no star table are reported as ``unroutable`` and stay new.  Each file is read once.
    The first load creates the tables and the ledger; a run without new files writes nothing.
    """
    plan = file_plan(spark, folder, read_ledger(spark, ledger_path))
    new = [f for f in plan if f.routable and not f.seen]
    open_star_tables(spark, ledger_path, warehouse, database)
    load_id = batch_load_id(new) if new else None
    if new:
        _load(spark, new, load_id, warehouse, quarantine, database)
        # From here on the load counts.
        loaded = spark.createDataFrame([(f.file_name, f.target) for f in new], "file_name string, table_name string")
        record_loaded_files(loaded, ledger_path, load_id)
        open_star_tables(spark, ledger_path, warehouse, database)
    status = [(f.file_name, f.target if f.routable else None, "unroutable" if not f.routable else "seen" if f.seen else "loaded") for f in plan]
    return QuarantineLoad(spark.createDataFrame(status, "file_name string, table_name string, status string"), load_id)


def _load(spark: SparkSession, new: list[StarFile], load_id: str, warehouse: str, quarantine: str, database: str | None) -> None:
    """Write the rows of one load, parents first, to the load's own partitions."""
    paths = {spec.name: [f.path for f in new if f.target == spec.name] for spec in STAR_LOAD_ORDER}
    with ThreadPoolExecutor(max_workers=len(STAR_LOAD_ORDER)) as pool:
        parsed = {spec.name: pool.submit(materialize, read_raw(spark, paths[spec.name], spec), f"new-{spec.name}")
                  for spec in STAR_LOAD_ORDER if paths[spec.name]}
        parsed = {name: future.result() for name, future in parsed.items()}
    known, written = {}, []
    for spec in STAR_LOAD_ORDER:
        stored = spark.table(star_table_name(database, spec.name)).select(*spec.column_names)
        known[spec.name] = stored
        if spec.name not in parsed:
            continue
        # Quarantined rows keep the text of every field, as a value that breaks its type has no other form.
        fields = F.create_map(*(x for c in spec.column_names for x in (F.lit(c), F.col(c))))
        typed = type_rows(parsed[spec.name], spec, ["bad_record", fields.alias("fields")])
        rows = materialize(first_broken_rule(typed, spec, stored, known), f"checked-{spec.name}")
        written.append(rows)
        good = rows.where("rule is null").select(*spec.column_names)
        known[spec.name] = stored.unionByName(good)
        _write_partition(good.withColumn(LOAD_ID, F.lit(load_id)), f"{warehouse.rstrip('/')}/{spec.name}", LOAD_ID)
        aside = rows.where("rule is not null").select(
            F.lit(spec.name).alias("table_name"), "source_file", "rule", F.col("violations").alias("columns"), "fields", F.lit(load_id).alias(LOAD_ID)
        )
        _write_partition(aside, quarantine, LOAD_ID, "table_name")
    discard(*parsed.values(), *written)


def quarantined_rows(spark: SparkSession, ledger_path: str, quarantine: str) -> DataFrame:
    """Rows set aside by finished loads: table, file, rule, columns with broken values, and the text of every field."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(quarantine)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], _QUARANTINE)
    finished = read_ledger(spark, ledger_path).where(F.col(LOAD_ID).isNotNull()).select(LOAD_ID).distinct()
    return spark.read.schema(_QUARANTINE).parquet(quarantine).join(finished, LOAD_ID, "left_semi")


def load_outcomes(spark: SparkSession, ledger_path: str, quarantine: str, database: str | None = None) -> DataFrame:
    """Rows by ``table_name`` and ``outcome``, ``loaded`` or the rule they broke, over all finished loads."""
    out = quarantined_rows(spark, ledger_path, quarantine).select("table_name", F.col("rule").alias("outcome"))
    for name in STAR_TABLES:
        out = out.unionByName(spark.table(star_table_name(database, name)).select(F.lit(name).alias("table_name"), F.lit("loaded").alias("outcome")))
    return out.groupBy("table_name", "outcome").agg(F.count("*").alias("rows"))
