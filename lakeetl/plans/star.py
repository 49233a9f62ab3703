"""Shop star schema: parse raw shop files, load only unseen files into five
constrained tables (all or nothing), and report on the loaded sales.

Raw shop data arrives as CSV files named ``<Table>_<suffix>.csv``.
Territories and subcategories are backslash-escaped text (``\\N`` is NULL);
customers, products and sales are quoted CSV (a bare empty field is NULL,
``""`` the empty string).  Typing follows each table's declared model in
``lakeetl.spec``; a value breaking its type becomes NULL and its column is
listed in ``violations``.

The load ledger (``filename, tablename, timeloaded``) records every loaded
file under its lower-case name; a file whose lower-case name is recorded is
never loaded again, whatever its content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeetl.functions.scalars import (
    coerce_char, coerce_decimal, coerce_int, month_start, parse_date_mdy, table_from_filename,
)
from lakeetl.operators.keys import foreign_key_violations, primary_key_violations
from lakeetl.sinks.writers import ensure_table, record_loaded_files
from lakeetl.sources.readers import (
    list_data_files, literal_path, read_csv_quoted, read_delimited_text, read_parquet, unescape_field,
)
from lakeetl.session import materialize, table_path
from lakeetl.spec import STAR_LOAD_ORDER, STAR_SPECS, TableSpec
from lakeetl.spec import Column as ColumnSpec

STAR_TABLES = [spec.name for spec in STAR_LOAD_ORDER]
LOAD_ID = "load_id"


class StarLoadError(RuntimeError):
    """A star load was refused; nothing was written."""


# -- typing ---------------------------------------------------------------------


def typed_value(c: Column, sql_type: str) -> Column:
    """Convert one text field to its declared type; NULL when it breaks it."""
    if sql_type == "int":
        return coerce_int(c)
    if sql_type == "date":
        return parse_date_mdy(c)
    if sql_type.startswith("char("):
        return coerce_char(c, int(sql_type[5:-1]))
    if sql_type.startswith("decimal("):
        p, s = sql_type[8:-1].split(",")
        return coerce_decimal(c, int(p), int(s))
    return c


def field_value(col: ColumnSpec, spec: TableSpec) -> Column:
    """Typed value of one field of a raw row; blanks around numbers are allowed in quoted tables only."""
    text = F.col(col.name)
    value = typed_value(text, col.type)
    return F.when(~text.rlike(r"\s"), value) if spec.reader == "escaped" and col.type != "string" else value


def type_rows(raw: DataFrame, spec: TableSpec, keep: Sequence[Column] = ()) -> DataFrame:
    """Typed columns of ``spec`` plus ``source_file``, ``violations`` and what ``keep`` takes from ``raw``.

    ``raw`` holds every column as decoded text under its lower-case name.
    ``violations`` lists, in column order, the columns whose non-NULL text
    broke the declared type; it is empty for a clean row.
    """
    typed, broken = [], []
    for col in spec.columns:
        value = field_value(col, spec)
        typed.append(value.alias(col.name))
        if col.type != "string":
            broken.append(F.when(F.col(col.name).isNotNull() & value.isNull(), F.lit(col.name)))
    violations = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return raw.select(*typed, "source_file", violations.alias("violations"), *keep)


def violation_cells(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per breaking field: ``source_file, column_name, raw_value``."""
    cells = []
    for col in spec.columns:
        if col.type == "string":
            continue
        value = field_value(col, spec)
        cells.append(F.struct(
            (F.col(col.name).isNotNull() & value.isNull()).alias("bad"),
            F.lit(col.name).alias("column_name"),
            F.col(col.name).alias("raw_value"),
        ))
    if not cells:
        return raw.select("source_file", F.lit(None).cast("string").alias("column_name"),
                          F.lit(None).cast("string").alias("raw_value")).where(F.lit(False))
    return (raw.select("source_file", F.inline(F.filter(F.array(*cells), lambda x: x["bad"])))
            .select("source_file", "column_name", "raw_value"))


# -- raw rows ------------------------------------------------------------------------


def read_raw(spark: SparkSession, paths: list[str], spec: TableSpec) -> DataFrame:
    """Decoded text fields of the files of one table, plus ``source_file`` and
    ``bad_record`` (the raw line or record when its field count is wrong)."""
    paths = [literal_path(p) for p in paths]
    if spec.reader == "escaped":
        df = read_delimited_text(spark, paths, spec.column_names)
        n = len(spec.columns)
        return df.select(*spec.column_names, "source_file",
                         F.when(F.col("field_count") != n, F.lit("wrong field count")).alias("bad_record"))
    return read_csv_quoted(spark, paths, spec.column_names)


def raw_from_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Decoded text fields from a table that holds each file field's text.

    Escaped tables still carry the escapes of their files, so they are
    decoded here exactly as the file reader decodes them.
    """
    if spec.reader == "escaped":
        cols = [unescape_field(F.col(c.header)).alias(c.name) for c in spec.columns]
    else:
        cols = [F.col(c.header).alias(c.name) for c in spec.columns]
    return df.select(*cols, "source_file", F.lit(None).cast("string").alias("bad_record"))


def parse_files(spark: SparkSession, paths: list[str], spec: TableSpec) -> DataFrame:
    """Parse the files of one table into typed rows.

    Quoted tables keep every record and list breaking columns in
    ``violations``.  Escaped tables fail with ``StarLoadError`` on any type
    or field-count error and return the typed columns and ``source_file``.
    """
    raw = read_raw(spark, paths, spec)
    typed = type_rows(raw.drop("bad_record"), spec)
    if spec.reader == "quoted":
        return typed
    # Check, then return the same written rows, so the files are parsed once.
    raw = materialize(raw, f"parsed-{spec.name}")
    typed = type_rows(raw.drop("bad_record"), spec)
    broken = (not raw.where(F.col("bad_record").isNotNull()).isEmpty()
              or not typed.where(F.size("violations") > 0).isEmpty())
    if broken:
        bad = violation_cells(raw, spec).limit(5).collect()
        raise StarLoadError(f"{spec.name}: values break their declared types: {bad}")
    return typed.drop("violations")


# -- file discovery and routing ---------------------------------------------------------


def list_star_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, path`` of every ``.csv`` file (case-sensitive) in ``folder``."""
    return list_data_files(spark, folder, ".csv").select("file_name", "path")


def new_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files whose lower-case name is recorded in no ledger row.

    Content, size and time play no part: a changed file under a recorded
    name stays recorded.
    """
    recorded = ledger.select(F.lower("filename").alias("__key")).distinct()
    return (files.withColumn("__key", F.lower("file_name"))
            .join(recorded, "__key", "left_anti").drop("__key"))


def route_files(files: DataFrame) -> DataFrame:
    """Add ``candidate``, ``target``, ``table_name`` and ``routable``.

    A file is a candidate when its lower-case name contains a star table
    name; its target is the name without ``.csv`` and without its last
    ``_`` suffix; it is routable when the target is a star table.
    """
    lower = F.lower("file_name")
    candidate = F.lit(False)
    for name in STAR_TABLES:
        candidate = candidate | lower.contains(name)
    target = table_from_filename("file_name")
    return files.select(
        "*",
        candidate.alias("candidate"),
        target.alias("target"),
        F.when(target.isin(STAR_TABLES), target).alias("table_name"),
        target.isin(STAR_TABLES).alias("routable"),
    )


def files_of_table(routed: DataFrame, table: str) -> DataFrame:
    """Files whose lower-case name contains ``table``, routable or not."""
    return routed.where(F.lower("file_name").contains(table))


@dataclass(frozen=True)
class StarFile:
    """One star file: its routing and whether the ledger records it."""

    file_name: str
    path: str
    target: str
    candidate: bool
    routable: bool
    seen: bool

    def belongs_to(self, table: str) -> bool:
        return table in self.file_name.lower()


def file_plan(spark: SparkSession, folder: str, ledger: DataFrame | None = None) -> list[StarFile]:
    """Every ``.csv`` file in ``folder`` with its routing and ledger state.

    One small job: file names are metadata (a few per batch), so the plan is
    kept on the driver to pick the files each table's scan reads.
    """
    routed = route_files(list_star_files(spark, folder)).withColumn("__key", F.lower("file_name"))
    if ledger is not None:
        recorded = (ledger.select(F.lower("filename").alias("__key")).distinct()
                    .withColumn("__seen", F.lit(True)))
        routed = routed.join(recorded, "__key", "left")
    else:
        routed = routed.withColumn("__seen", F.lit(False))
    rows = routed.select("file_name", "path", "target", "candidate", "routable",
                         F.coalesce("__seen", F.lit(False)).alias("seen")).collect()
    return sorted((StarFile(**r.asDict()) for r in rows), key=lambda f: f.file_name)


# -- reports on the files ---------------------------------------------------------------


def discover_new_files(spark: SparkSession, folder: str, ledger: DataFrame) -> DataFrame:
    """The ``.csv`` files in ``folder`` whose lower-case name no ledger row records."""
    return new_files(list_star_files(spark, folder), ledger).select("file_name")


def file_routing(spark: SparkSession, folder: str, ledger: DataFrame) -> DataFrame:
    """Each new candidate file with its target, its star table (or NULL) and whether it routes."""
    routed = route_files(new_files(list_star_files(spark, folder), ledger))
    return routed.where("candidate").select("file_name", "target", "table_name", "routable")


def reconcile_ledger(spark: SparkSession, folder: str, ledger: DataFrame) -> DataFrame:
    """Ledger against the files present: entries, presence and load times per name."""
    entries = (ledger.groupBy(F.lower("filename").alias("file_key"))
               .agg(F.count(F.lit(1)).alias("ledger_entries"),
                    F.min("timeloaded").alias("first_loaded"),
                    F.max("timeloaded").alias("last_loaded"),
                    F.array_sort(F.collect_set("tablename")).alias("tables")))
    present = (list_star_files(spark, folder).select(F.lower("file_name").alias("file_key"))
               .distinct().withColumn("present", F.lit(True)))
    joined = entries.join(present, "file_key", "full_outer")
    return joined.select(
        "file_key",
        F.coalesce("ledger_entries", F.lit(0)).cast("long").alias("ledger_entries"),
        F.coalesce("present", F.lit(False)).alias("present"),
        "first_loaded", "last_loaded",
        F.coalesce("tables", F.array().cast("array<string>")).alias("tables"),
    )


def parse_table_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Typed rows of every file of one star table in ``folder``."""
    paths = [f.path for f in file_plan(spark, folder) if f.belongs_to(table)]
    return parse_files(spark, paths, STAR_SPECS[table])


def type_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every breaking value in every star file, grouped by file, column and text."""
    plan = file_plan(spark, folder)
    parts = []
    for spec in STAR_LOAD_ORDER:
        paths = [f.path for f in plan if f.belongs_to(spec.name)]
        if paths:
            parts.append(violation_cells(read_raw(spark, paths, spec).drop("bad_record"), spec))
    if not parts:
        return spark.createDataFrame(
            [], "source_file string, table_name string, column_name string, raw_value string, rows bigint")
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    targets = spark.createDataFrame([(f.file_name, f.target) for f in plan], "source_file string, table_name string")
    return (cells.groupBy("source_file", "column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
            .join(F.broadcast(targets), "source_file", "left")
            .select("source_file", "table_name", "column_name", "raw_value", "rows"))


@dataclass
class KeyInputs:
    """Typed batch and stored rows per star table."""

    batch: dict[str, DataFrame]
    stored: dict[str, DataFrame]


def key_inputs_from_files(spark: SparkSession, folder: str, ledger: DataFrame) -> KeyInputs:
    """Batch rows from new routable files; stored rows from recorded files.

    Each table's files are parsed once (all tables side by side) and split
    by file name, so no CSV file is read twice.
    """
    plan = file_plan(spark, folder, ledger)
    mine = {spec.name: [f for f in plan if f.routable and f.target == spec.name] for spec in STAR_LOAD_ORDER}
    with ThreadPoolExecutor(max_workers=len(STAR_LOAD_ORDER)) as pool:
        parsed = {spec.name: pool.submit(materialize, read_raw(spark, [f.path for f in mine[spec.name]], spec),
                                         f"keys-{spec.name}")
                  for spec in STAR_LOAD_ORDER if mine[spec.name]}
        parsed = {name: future.result() for name, future in parsed.items()}
    batch, stored = {}, {}
    for spec in STAR_LOAD_ORDER:
        if spec.name not in parsed:
            batch[spec.name] = stored[spec.name] = _typed_or_empty(spark, [], spec)
            continue
        typed = type_rows(parsed[spec.name].drop("bad_record"), spec)
        batch[spec.name] = typed.where(F.col("source_file").isin([f.file_name for f in mine[spec.name] if not f.seen]))
        stored[spec.name] = typed.where(F.col("source_file").isin([f.file_name for f in mine[spec.name] if f.seen]))
    return KeyInputs(batch, stored)


def _typed_or_empty(spark: SparkSession, paths: list[str], spec: TableSpec) -> DataFrame:
    if paths:
        return type_rows(read_raw(spark, paths, spec).drop("bad_record"), spec)
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in spec.column_names + ["source_file"]))
    return type_rows(empty, spec)


def key_violations(inputs: KeyInputs) -> DataFrame:
    """Primary-key violations of the batch; keys that broke their type are left out."""
    out = None
    for spec in STAR_LOAD_ORDER:
        batch = inputs.batch[spec.name]
        keys = [spec.primary_key] if isinstance(spec.primary_key, str) else list(spec.primary_key)
        # A key part that is NULL because its text broke the type is a type
        # violation, not a NULL key.
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | (F.col(k).isNull() & ~F.array_contains("violations", k))
        v = primary_key_violations(spec.name, batch, spec.primary_key, inputs.stored[spec.name],
                                   key_is_null=null_key)
        out = v if out is None else out.unionByName(v)
    return out


def reference_violations(inputs: KeyInputs) -> DataFrame:
    """Foreign-key values of batch rows with no parent row, stored or new."""
    out = None
    for spec in STAR_LOAD_ORDER:
        for fk in spec.foreign_keys:
            parent_col = fk.parent_column
            parents = (inputs.batch[fk.parent].select(F.col(parent_col).alias("k"))
                       .unionByName(inputs.stored[fk.parent].select(F.col(parent_col).alias("k"))))
            v = foreign_key_violations(spec.name, inputs.batch[spec.name], fk.column, parents)
            out = v if out is None else out.unionByName(v)
    return out


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The load ledger; before the first load there is none, and it has no rows."""
    schema = f"filename string, tablename string, timeloaded timestamp, {LOAD_ID} string"
    folder = spark._jvm.org.apache.hadoop.fs.Path(ledger_path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(ledger_path)


# -- the all-or-nothing load ---------------------------------------------------------

_VIOLATION_SCHEMA = "check string, table_name string, detail string, rows bigint"


@dataclass
class StarLoadResult:
    status: DataFrame
    violations: DataFrame | None
    loaded: bool


def star_table_name(database: str | None, table: str) -> str:
    """Catalog name of a star table, qualified by ``database`` when given."""
    return f"{database}.{table}" if database else table


def open_star_tables(spark: SparkSession, ledger_path: str, warehouse: str, database: str | None = None) -> None:
    """Register the star tables with the rows of every finished load, and only those.

    A load is finished once the ledger names it.  Rows that an interrupted load
    left in the warehouse stay out.  Works from any session: the ledger and the
    warehouse folder decide, not what this session's catalog already knows.
    """
    for spec in STAR_LOAD_ORDER:
        ensure_table(spark, star_table_name(database, spec.name), spec.ddl() + f", {LOAD_ID} string",
                     f"{warehouse.rstrip('/')}/{spec.name}", [LOAD_ID], recover=False)
    loads = (read_ledger(spark, ledger_path)
             .where(F.col(LOAD_ID).isNotNull() & F.col("tablename").isin(STAR_TABLES))
             .groupBy("tablename").agg(F.collect_set(LOAD_ID).alias("ids")))
    for table, ids in loads.collect():
        name = star_table_name(database, table)
        partitions = " ".join(f"PARTITION ({LOAD_ID} = '{i}')" for i in ids)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")
        spark.catalog.refreshTable(name)


@dataclass
class StarBatch:
    """The new files of one load, parsed once, and their own problems."""

    load_id: str
    files: list[StarFile]
    rows: dict[str, DataFrame]
    problems: list[DataFrame]
    flagged: list[DataFrame]


def batch_load_id(files: list[StarFile]) -> str:
    """Identity of a load: a hash of its lower-case file names.

    A retry of the same files gets the same id, so its partition writes
    replace whatever an interrupted attempt left.
    """
    return hashlib.sha1("\n".join(sorted(f.file_name.lower() for f in files)).encode()).hexdigest()[:16]


def parse_batch(spark: SparkSession, new: list[StarFile]) -> StarBatch:
    """Parse each table's new files once and collect routing, field-count and
    type problems.

    The parsed rows are written to the shared folder, so the key checks and
    the final write read them, never the files again.
    """
    rows, problems, flagged = {}, [], []
    unroutable = [("routing", f.file_name, f.target, 1) for f in new if not f.routable]
    if unroutable:
        problems.append(spark.createDataFrame(unroutable, _VIOLATION_SCHEMA))
    paths = {spec.name: [f.path for f in new if f.routable and f.target == spec.name]
             for spec in STAR_LOAD_ORDER}
    # The tables' parse-and-write jobs are independent; submitting them
    # together lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=len(STAR_LOAD_ORDER)) as pool:
        parsed = {spec.name: pool.submit(materialize, read_raw(spark, paths[spec.name], spec),
                                         f"batch-{spec.name}")
                  for spec in STAR_LOAD_ORDER if paths[spec.name]}
        parsed = {name: future.result() for name, future in parsed.items()}
    for spec in STAR_LOAD_ORDER:
        if spec.name not in parsed:
            rows[spec.name] = _typed_or_empty(spark, [], spec)
            continue
        raw = parsed[spec.name]
        rows[spec.name] = type_rows(raw.drop("bad_record"), spec)
        flagged.append(raw.where(F.col("bad_record").isNotNull()).select(F.lit(1).alias("hit")))
        flagged.append(rows[spec.name].where(F.size("violations") > 0).select(F.lit(1).alias("hit")))
        problems.append(raw.where(F.col("bad_record").isNotNull()).groupBy("source_file")
                        .agg(F.count(F.lit(1)).alias("rows"))
                        .select(F.lit("field_count").alias("check"), F.lit(spec.name).alias("table_name"),
                                F.col("source_file").alias("detail"), "rows"))
        problems.append(rows[spec.name].select(F.explode("violations").alias("detail"))
                        .groupBy("detail").agg(F.count(F.lit(1)).alias("rows"))
                        .select(F.lit("type").alias("check"), F.lit(spec.name).alias("table_name"),
                                "detail", "rows"))
    return StarBatch(batch_load_id(new), new, rows, problems, flagged)


def has_row_problems(spark: SparkSession, batch: StarBatch) -> bool:
    """True when a file is unroutable or a parsed row has a wrong field count
    or a type violation; one filter-only job that stops at the first hit."""
    if any(not f.routable for f in batch.files):
        return True
    if not batch.flagged:
        return False
    checks = batch.flagged[0]
    for f in batch.flagged[1:]:
        checks = checks.unionByName(f)
    return not checks.isEmpty()


def validate_batch(batch: StarBatch, stored: dict[str, DataFrame]) -> DataFrame:
    """Every reason to refuse the batch: ``check, table_name, detail, rows``.

    Routing, field-count and type problems, primary keys against the batch
    and ``stored``, and foreign keys against stored and new parents.  Empty
    when the batch may be written.
    """
    inputs = KeyInputs(batch.rows, stored)
    checks = list(batch.problems)
    checks.append(key_violations(inputs).select(
        F.concat(F.lit("primary_key:"), "kind").alias("check"), "table_name",
        F.col("key_value").alias("detail"), "rows"))
    checks.append(reference_violations(inputs).select(
        F.lit("foreign_key").alias("check"), F.col("child_table").alias("table_name"),
        F.concat_ws("=", "fk_column", F.col("fk_value").cast("string")).alias("detail"), "rows"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def write_batch(spark: SparkSession, batch: StarBatch, ledger_path: str, warehouse: str,
                database: str | None = None) -> None:
    """Write a validated batch, parents first, then its ledger rows in one file.

    Each table's rows replace the batch's own ``load_id`` partition, which joins
    the table only after the ledger write.  So a crash before it leaves nothing
    to see, and a retry, with more files or the same, adds no duplicates.
    """
    for spec in STAR_LOAD_ORDER:
        if not any(f.routable and f.target == spec.name for f in batch.files):
            continue
        (batch.rows[spec.name].select(*spec.column_names, F.lit(batch.load_id).alias(LOAD_ID))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(LOAD_ID).parquet(f"{warehouse.rstrip('/')}/{spec.name}"))
    loaded = spark.createDataFrame([(f.file_name, f.target) for f in batch.files],
                                   "file_name string, table_name string")
    record_loaded_files(loaded, ledger_path, batch.load_id)
    open_star_tables(spark, ledger_path, warehouse, database)


def load_star(spark: SparkSession, folder: str, ledger_path: str, warehouse: str,
              database: str | None = None, raise_on_failure: bool = False) -> StarLoadResult:
    """Load unseen star files into the five tables, parents first, all or nothing.

    1. List the ``.csv`` files and drop those whose lower-case name is in
       the ledger (``file_plan``).
    2. Parse each table's new files once (``parse_batch``).
    3. Check routing, types, field counts, primary and foreign keys
       (``validate_batch``); any violation fails the run and nothing is
       written.
    4. Create missing tables from their declared model and write the rows
       and the ledger (``write_batch``).

    The first load creates the ledger.  Returns the status of every file
    (``seen``, ``ignored``, ``loaded`` or ``failed``), with the target table of
    new files, and, on failure, the violations.
    """
    plan = file_plan(spark, folder, read_ledger(spark, ledger_path))
    new = [f for f in plan if f.candidate and not f.seen]
    batch = parse_batch(spark, new)
    open_star_tables(spark, ledger_path, warehouse, database)
    stored = {name: spark.table(star_table_name(database, name)) for name in STAR_TABLES}
    violations = validate_batch(batch, stored)
    # Problems found by plain filters (no shuffle) decide a refusal first;
    # the key checks run only when those find nothing.
    failed = bool(new) and (has_row_problems(spark, batch) or not violations.isEmpty())
    if new and not failed:
        write_batch(spark, batch, ledger_path, warehouse, database)

    def status(f: StarFile) -> str:
        if f.seen:
            return "seen"
        if not f.candidate:
            return "ignored"
        return "failed" if failed else "loaded"

    status_df = spark.createDataFrame(
        [(f.file_name, f.target if f.candidate and not f.seen else None, status(f)) for f in plan],
        "file_name string, table_name string, status string")
    if failed and raise_on_failure:
        raise StarLoadError(f"star load refused: {violations.limit(20).collect()}")
    return StarLoadResult(status_df, violations if failed else None, bool(new) and not failed)


# -- reports on the typed tables ---------------------------------------------------------


def typed_from_table(df: DataFrame, table: str) -> DataFrame:
    """Typed rows with ``violations`` from a table holding each file field's text."""
    spec = STAR_SPECS[table]
    return type_rows(raw_from_table(df, spec).drop("bad_record"), spec)


def one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One clean row per key: from the file whose name sorts last, then the
    smallest remaining row."""
    clean = rows.where(F.size("violations") == 0).drop("violations")
    others = [c for c in clean.columns if c not in (key, "source_file")]
    w = Window.partitionBy(key).orderBy(F.col("source_file").desc(),
                                        *[F.col(c).asc_nulls_first() for c in others])
    return clean.where(F.col(key).isNotNull()).withColumn("__n", F.row_number().over(w)) \
        .where("__n = 1").drop("__n")


def enriched_sales(orders: DataFrame, products: DataFrame, subcategories: DataFrame,
                   customers: DataFrame, territories: DataFrame) -> DataFrame:
    """Each clean order line with its product, subcategory, customer and
    territory attributes; lines whose parents are missing are kept."""
    lines = orders.where(F.size("violations") == 0)
    prod = one_per_key(products, "productkey").select(
        "productkey", "productname", F.col("productsubcategorykey").alias("__subkey"), "productprice")
    sub = one_per_key(subcategories, "productsubcategorykey").select(
        F.col("productsubcategorykey").alias("__subkey"), "subcategoryname")
    cust = one_per_key(customers, "customerkey").select("customerkey", "firstname", "lastname")
    terr = one_per_key(territories, "salesterritorykey").select(
        F.col("salesterritorykey").alias("territorykey"), "region", "country")
    out = (lines.join(prod, "productkey", "left")
           .join(sub, "__subkey", "left")
           .join(cust, "customerkey", "left")
           .join(terr, "territorykey", "left"))
    return out.select(
        "ordernumber", "orderlineitem", "orderdate", "orderquantity", "productkey", "productname",
        "subcategoryname", "productprice", "customerkey", "firstname", "lastname", "territorykey",
        "region", "country",
        (F.col("orderquantity").cast("decimal(10,0)") * F.col("productprice")).alias("revenue"),
    )


def units_by_territory_month(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Clean order lines, orders and units per territory and month, with region and country."""
    lines = orders.where((F.size("violations") == 0) & F.col("orderdate").isNotNull()
                         & F.col("territorykey").isNotNull() & F.col("orderquantity").isNotNull())
    monthly = (lines.groupBy("territorykey", month_start("orderdate").alias("month"))
               .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("ordernumber").alias("orders"),
                    F.sum("orderquantity").cast("long").alias("units")))
    terr = territories.where(F.col("salesterritorykey").isNotNull())
    w = Window.partitionBy("salesterritorykey").orderBy(F.col("source_file").desc(),
                                                        F.col("region").asc_nulls_first(),
                                                        F.col("country").asc_nulls_first())
    names = (terr.withColumn("__n", F.row_number().over(w)).where("__n = 1")
             .select(F.col("salesterritorykey").alias("territorykey"), "region", "country"))
    return (monthly.join(names, "territorykey", "left")
            .select("territorykey", "month", "region", "country", "lines", "orders", "units"))


def order_summary(orders: DataFrame) -> DataFrame:
    """Orders, lines, units and first/last order date per customer from clean order lines."""
    lines = orders.where((F.size("violations") == 0) & F.col("customerkey").isNotNull()
                         & F.col("orderdate").isNotNull() & F.col("orderquantity").isNotNull())
    return (lines.groupBy("customerkey")
            .agg(F.count_distinct("ordernumber").alias("orders"), F.count(F.lit(1)).alias("lines"),
                 F.sum("orderquantity").cast("long").alias("units"),
                 F.min("orderdate").alias("first_order"), F.max("orderdate").alias("last_order")))


def revenue_rank(enriched: DataFrame, top: int = 10) -> DataFrame:
    """Top products by revenue within each subcategory (ties by product key)."""
    per_product = (enriched.where(F.col("revenue").isNotNull() & F.col("productkey").isNotNull())
                   .groupBy("subcategoryname", "productkey")
                   .agg(F.sum("revenue").alias("revenue"), F.max("productname").alias("productname")))
    w = Window.partitionBy("subcategoryname").orderBy(F.col("revenue").desc(), F.col("productkey").asc())
    return (per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("subcategoryname", "rank", "productkey", "productname", "revenue"))


def monthly_subcategory_revenue(enriched: DataFrame) -> DataFrame:
    """Order lines, orders, units and revenue per month and product subcategory.

    Lines without revenue or order date are left out; a NULL subcategory
    (unknown product or subcategory) forms its own group.
    """
    lines = enriched.where(F.col("revenue").isNotNull() & F.col("orderdate").isNotNull())
    return (lines.groupBy(month_start("orderdate").alias("month"), "subcategoryname")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("ordernumber").alias("orders"),
                 F.sum("orderquantity").cast("long").alias("units"), F.sum("revenue").alias("revenue")))


#: The shop table that holds the field text of each star table's files.
SHOP_TABLES = {"territories": "shop_territories", "product_subcategories": "shop_subcategories",
               "customers": "shop_customers", "products": "shop_products", "sales": "shop_orders"}


def shop_rows(spark: SparkSession, tables_root: str, table: str) -> DataFrame:
    """Typed rows of one star table, with ``violations``, from the shop tables."""
    return typed_from_table(read_parquet(spark, table_path(tables_root, SHOP_TABLES[table])), table)


def sales_enriched(spark: SparkSession, tables_root: str) -> DataFrame:
    """Denormalised order lines from the shop tables (field text as in the files)."""
    return enriched_sales(
        shop_rows(spark, tables_root, "sales"),
        shop_rows(spark, tables_root, "products"),
        shop_rows(spark, tables_root, "product_subcategories"),
        shop_rows(spark, tables_root, "customers"),
        shop_rows(spark, tables_root, "territories"),
    )


def sales_units_by_territory_month(spark: SparkSession, tables_root: str) -> DataFrame:
    """Monthly lines, orders and units per sales territory from the shop tables."""
    return units_by_territory_month(shop_rows(spark, tables_root, "sales"),
                                    shop_rows(spark, tables_root, "territories"))


def customer_order_summary(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per-customer orders, lines, units and order date range from the shop tables."""
    return order_summary(shop_rows(spark, tables_root, "sales"))


def product_revenue_rank(spark: SparkSession, tables_root: str) -> DataFrame:
    """Top ten products by revenue within each product subcategory."""
    return revenue_rank(sales_enriched(spark, tables_root))


def sales_monthly_subcategory_revenue(spark: SparkSession, tables_root: str) -> DataFrame:
    """Monthly lines, orders, units and revenue per product subcategory."""
    return monthly_subcategory_revenue(sales_enriched(spark, tables_root))


# -- reference SQL (DuckDB) over the shop tables, used by the tests ----------------------
#
# The shop tables hold each file field's text; these templates type that
# text the way ``typed_value`` does, so the SQL states the same results.

def sql_unescape(x: str) -> str:
    """DuckDB expression decoding one backslash-escaped field."""
    return f"(CASE WHEN {x} = '\\N' THEN NULL ELSE regexp_replace({x}, '\\\\(.)', '\\1', 'g') END)"


def sql_typed(x: str, sql_type: str) -> str:
    """DuckDB expression typing one text field the way ``typed_value`` does."""
    if sql_type == "int":
        return f"(CASE WHEN regexp_matches({x}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({x}) AS INTEGER) END)"
    if sql_type == "date":
        return (f"(CASE WHEN regexp_matches({x}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
                f"THEN CAST(TRY_STRPTIME({x}, '%m/%d/%Y') AS DATE) "
                f"WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
                f"THEN CAST(TRY_STRPTIME({x}, '%Y-%m-%d') AS DATE) END)")
    if sql_type.startswith("char("):
        n = int(sql_type[5:-1])
        return f"(CASE WHEN length(rtrim({x}, ' ')) <= {n} THEN rpad(rtrim({x}, ' '), {n}, ' ') END)"
    if sql_type.startswith("decimal("):
        return (f"(CASE WHEN regexp_matches({x}, '^\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*$') "
                f"THEN TRY_CAST(round(TRY_CAST(trim({x}) AS DECIMAL(38,18)), 2) AS {sql_type.upper()}) END)")
    return x


def sql_field(x: str, col: ColumnSpec, spec: TableSpec) -> str:
    """DuckDB expression typing one text field the way ``field_value`` does."""
    value = sql_typed(x, col.type)
    return f"(CASE WHEN NOT regexp_matches({x}, '\\s') THEN {value} END)" if spec.reader == "escaped" and col.type != "string" else value


def sql_parsed(spec: TableSpec, shop_table: str, with_violations: bool = True) -> str:
    """SELECT of typed rows (plus ``source_file`` and ``violations``) from a shop table."""
    texts = {c.name: (sql_unescape(f'"{c.header}"') if spec.reader == "escaped" else f'"{c.header}"')
             for c in spec.columns}
    cols = [f"{sql_field(texts[c.name], c, spec)} AS {c.name}" for c in spec.columns]
    checks = [f"CASE WHEN {texts[c.name]} IS NOT NULL AND {sql_field(texts[c.name], c, spec)} IS NULL "
              f"THEN '{c.name}' END" for c in spec.columns if c.type != "string"]
    viol = (f", list_filter([{', '.join(checks)}]::VARCHAR[], lambda v: v IS NOT NULL) AS violations"
            if with_violations else "")
    return f"SELECT {', '.join(cols)}, source_file{viol} FROM {shop_table}"


def _sql_one_per_key(spec: TableSpec, shop_table: str, key: str) -> str:
    others = [c for c in spec.column_names if c != key]
    order = ", ".join(["source_file DESC"] + [f"{c} ASC NULLS FIRST" for c in others])
    return (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) rn "
            f"FROM ({sql_parsed(spec, shop_table)}) WHERE len(violations) = 0 AND {key} IS NOT NULL) WHERE rn = 1)")


_ORDERS_SQL = sql_parsed(STAR_SPECS["sales"], "shop_orders")
CLEAN_ORDERS_SQL = f"SELECT * FROM ({_ORDERS_SQL}) WHERE len(violations) = 0"
PRODUCTS_SQL = sql_parsed(STAR_SPECS["products"], "shop_products")
TERRITORIES_SQL = sql_parsed(STAR_SPECS["territories"], "shop_territories")

SALES_ENRICHED_SQL = f"""
SELECT o.ordernumber, o.orderlineitem, o.orderdate, o.orderquantity, o.productkey, p.productname,
       s.subcategoryname, p.productprice, o.customerkey, c.firstname, c.lastname, o.territorykey,
       t.region, t.country, CAST(o.orderquantity AS DECIMAL(10,0)) * p.productprice AS revenue
FROM ({_ORDERS_SQL}) o
LEFT JOIN {_sql_one_per_key(STAR_SPECS["products"], "shop_products", "productkey")} p
       ON p.productkey = o.productkey
LEFT JOIN {_sql_one_per_key(STAR_SPECS["product_subcategories"], "shop_subcategories", "productsubcategorykey")} s
       ON s.productsubcategorykey = p.productsubcategorykey
LEFT JOIN {_sql_one_per_key(STAR_SPECS["customers"], "shop_customers", "customerkey")} c
       ON c.customerkey = o.customerkey
LEFT JOIN {_sql_one_per_key(STAR_SPECS["territories"], "shop_territories", "salesterritorykey")} t
       ON t.salesterritorykey = o.territorykey
WHERE len(o.violations) = 0
"""

SALES_UNITS_BY_TERRITORY_MONTH_SQL = f"""
WITH o AS ({_ORDERS_SQL}),
t AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY salesterritorykey
               ORDER BY source_file DESC, region ASC NULLS FIRST, country ASC NULLS FIRST) rn
        FROM ({sql_parsed(STAR_SPECS["territories"], "shop_territories")})
        WHERE salesterritorykey IS NOT NULL) WHERE rn = 1),
m AS (SELECT territorykey, CAST(date_trunc('month', orderdate) AS DATE) AS month, count(*) AS lines,
             count(DISTINCT ordernumber) AS orders, sum(orderquantity) AS units
      FROM o WHERE len(violations) = 0 AND orderdate IS NOT NULL AND territorykey IS NOT NULL
                   AND orderquantity IS NOT NULL
      GROUP BY 1, 2)
SELECT m.territorykey, m.month, t.region, t.country, m.lines, m.orders, m.units
FROM m LEFT JOIN t ON t.salesterritorykey = m.territorykey
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT customerkey, count(DISTINCT ordernumber) AS orders, count(*) AS lines,
       sum(orderquantity) AS units, min(orderdate) AS first_order, max(orderdate) AS last_order
FROM ({_ORDERS_SQL})
WHERE len(violations) = 0 AND customerkey IS NOT NULL AND orderdate IS NOT NULL
      AND orderquantity IS NOT NULL
GROUP BY customerkey
"""

PRODUCT_REVENUE_RANK_SQL = f"""
WITH e AS ({SALES_ENRICHED_SQL}),
p AS (SELECT subcategoryname, productkey, max(productname) AS productname, sum(revenue) AS revenue
      FROM e WHERE revenue IS NOT NULL AND productkey IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY subcategoryname ORDER BY revenue DESC, productkey ASC) AS rank
      FROM p)
SELECT subcategoryname, CAST(rank AS INTEGER) AS rank, productkey, productname, revenue
FROM r WHERE rank <= 10
"""

SALES_MONTHLY_SUBCATEGORY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', orderdate) AS DATE) AS month, subcategoryname, count(*) AS lines,
       count(DISTINCT ordernumber) AS orders, sum(orderquantity) AS units, sum(revenue) AS revenue
FROM ({SALES_ENRICHED_SQL}) WHERE revenue IS NOT NULL AND orderdate IS NOT NULL
GROUP BY 1, 2
"""
