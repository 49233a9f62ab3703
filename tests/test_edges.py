"""Edge cases of the readers, writers, routing and coercions.

All files, names and values here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeetl.functions.scalars import coerce_char, coerce_decimal, coerce_int, parse_date_mdy, table_from_filename
from lakeetl.plans import star
from lakeetl.sinks.writers import publish_if_present, write_compacted, write_dataset, write_partitioned
from lakeetl.sources.readers import list_data_files, read_csv_quoted, read_csv_typed, read_delimited_text
from lakeetl.spec import BOOKING_MOVEMENT_SCHEMA, GROUP_BOOKING_PUBLISHED_SCHEMA


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_lenient_csv_binds_by_position(spark, tmp_path):
    path = _write(str(tmp_path / "m.csv"),
                  "renamed,b,c,d,e,f\n"
                  "1,2,2024-01-01T10:00:00.123456Z,CREATED,\"a, \"\"q\"\"\",true\n"
                  "x,3,2024-01-02T00:00:00Z,OK\n"
                  "4,5,2024-01-03T00:00:00Z,OK,,false,extra\n"
                  "6,7,not a time,\"\",\"\",maybe\n")
    rows = [tuple(r) for r in read_csv_typed(spark, path, BOOKING_MOVEMENT_SCHEMA).collect()]
    assert rows[0][:2] == (1, 2) and rows[0][3:] == ("CREATED", 'a, "q"', True)
    assert rows[0][2] == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert rows[1][0] is None and rows[1][4:] == (None, None)
    assert rows[2][4:] == (None, False)
    assert rows[3][2] is None and rows[3][3:] == ("", "", None)


def test_quoted_csv_fields(spark, tmp_path):
    path = _write(str(tmp_path / "Customers_1.csv"),
                  'a,b,c\n"a ""b"", c","line\nbreak",""\n,x,\n1,2\n')
    rows = [tuple(r) for r in read_csv_quoted(spark, path, ["a", "b", "c"]).collect()]
    assert rows[0] == ('a "b", c', "line\nbreak", "", "Customers_1.csv", None)
    assert rows[1][:3] == (None, "x", None) and rows[1][4] is None
    assert rows[2][4] is not None


def test_escaped_text_fields(spark, tmp_path):
    path = _write(str(tmp_path / "Territories_1.csv"),
                  'K,A,B\n1,"x",\\N\n2,p\\,q,\n3,a\\\\b,c  \n')
    rows = [tuple(r) for r in read_delimited_text(spark, path, ["k", "a", "b"]).collect()]
    assert rows == [("1", '"x"', None, "Territories_1.csv", 3), ("2", "p,q", "", "Territories_1.csv", 3),
                    ("3", "a\\b", "c  ", "Territories_1.csv", 3)]


@pytest.mark.parametrize("key", ["", " 7 ", "7\t", "x"])
def test_escaped_table_type_error_fails_the_parse(spark, tmp_path, key):
    folder = str(tmp_path / "files")
    _write(f"{folder}/Territories_1.csv", f"SalesTerritoryKey,Region,Country,Continent\n{key},R,C,E\n")
    with pytest.raises(star.StarLoadError):
        star.parse_table_files(spark, folder, "territories")


def test_coercions(spark):
    df = spark.createDataFrame(
        [("1/2/2015", "1.005", " 12 ", "M"), ("2015-01-02", "-1.005", "+5", "ABCD"),
         ("2/30/2015", "123456789.0", "1.5", "AB   "), ("1/2/15", "12,50", "", "")],
        "d string, n string, i string, c string")
    got = [tuple(r) for r in df.select(parse_date_mdy("d"), coerce_decimal("n"), coerce_int("i"),
                                       coerce_char("c", 3)).collect()]
    assert got == [(dt.date(2015, 1, 2), Decimal("1.01"), 12, "M  "),
                   (dt.date(2015, 1, 2), Decimal("-1.01"), 5, None),
                   (None, None, None, "AB "),
                   (None, None, None, "   ")]


def test_routing_targets(spark):
    names = ["Sales_2015.csv", "sales.csv", "Sales_2015_q1.csv", "Product_Subcategories.csv", "Calendar.csv"]
    df = star.route_files(spark.createDataFrame([(n,) for n in names], "file_name string"))
    got = {r.file_name: (r.candidate, r.table_name) for r in df.collect()}
    assert got == {"Sales_2015.csv": (True, "sales"), "sales.csv": (True, "sales"),
                   "Sales_2015_q1.csv": (True, None), "Product_Subcategories.csv": (True, None),
                   "Calendar.csv": (False, None)}
    assert [r[0] for r in spark.createDataFrame([("A_b.csv.csv",)], "n string")
            .select(table_from_filename("n")).collect()] == ["a"]


def test_new_files_compare_lower_case_names(spark, tmp_path):
    folder = str(tmp_path / "files")
    for name in ("SALES_1.csv", "x.CSV", "Sales_2.csv"):
        _write(f"{folder}/{name}", "h\n1\n")
    ledger = spark.createDataFrame([("sales_1.csv", "sales", dt.datetime(2020, 1, 1))],
                                   "filename string, tablename string, timeloaded timestamp")
    got = sorted(r.file_name for r in star.discover_new_files(spark, folder, ledger).collect())
    assert got == ["Sales_2.csv"]


def test_listing_missing_folder_is_empty(spark, tmp_path):
    assert list_data_files(spark, str(tmp_path / "absent"), ".parquet", recursive=True).isEmpty()


def _mart_rows(spark, n):
    row = (1, "ONLINE", "AAA", "BBB", "A name", "B name", 2, "BK", "OK", dt.datetime(2024, 1, 1), 10,
           dt.datetime(2024, 1, 2), "CREATED", None, False)
    return spark.createDataFrame([row] * n, GROUP_BOOKING_PUBLISHED_SCHEMA)


def test_publish_keeps_table_without_files_and_empties_it_for_an_empty_file(spark, tmp_path):
    root = str(tmp_path)
    table, table_path = f"pub_{tmp_path.name.replace('-', '_')}", f"{root}/warehouse"
    _mart_rows(spark, 3).write.parquet(f"{root}/first")
    assert publish_if_present(spark, f"{root}/first", table, GROUP_BOOKING_PUBLISHED_SCHEMA, table_path)
    assert spark.table(table).count() == 3
    assert not publish_if_present(spark, f"{root}/missing", table, GROUP_BOOKING_PUBLISHED_SCHEMA, table_path)
    os.makedirs(f"{root}/emptydir")
    assert not publish_if_present(spark, f"{root}/emptydir", table, GROUP_BOOKING_PUBLISHED_SCHEMA, table_path)
    assert spark.table(table).count() == 3
    _mart_rows(spark, 0).coalesce(1).write.parquet(f"{root}/zero")
    assert publish_if_present(spark, f"{root}/zero", table, GROUP_BOOKING_PUBLISHED_SCHEMA, table_path)
    assert spark.table(table).count() == 0


def test_publish_rejects_extra_column_and_leaves_table(spark, tmp_path):
    root = str(tmp_path)
    table, table_path = f"pub2_{tmp_path.name.replace('-', '_')}", f"{root}/warehouse"
    _mart_rows(spark, 2).write.parquet(f"{root}/good")
    publish_if_present(spark, f"{root}/good", table, GROUP_BOOKING_PUBLISHED_SCHEMA, table_path)
    _mart_rows(spark, 5).withColumn("pos", F.lit("P1")).write.parquet(f"{root}/bad")
    with pytest.raises(ValueError):
        publish_if_present(spark, f"{root}/bad", table, GROUP_BOOKING_PUBLISHED_SCHEMA, table_path)
    assert spark.table(table).count() == 2


def test_write_modes_of_catalog_dataset(spark, tmp_path):
    table = f"cat_{tmp_path.name.replace('-', '_')}"
    df = spark.createDataFrame([("a", "ca"), ("b", "gb")], "v string, region string")
    path = str(tmp_path / "t")
    write_dataset(df, table, path, "append")
    summary = write_dataset(df, table, path, "append")
    assert summary["mode"] == "append" and spark.table(table).count() == 4
    write_dataset(df, table, path, "overwrite")
    assert spark.table(table).count() == 2


def test_partition_overwrite_leaves_other_partitions(spark, tmp_path):
    path = str(tmp_path / "p")
    first = spark.createDataFrame([("a", "ca"), ("b", "gb"), ("c", "us")], "v string, region string")
    write_partitioned(first, path, ["region"], mode="append")
    write_partitioned(spark.createDataFrame([("z", "gb"), ("z", "gb")], "v string, region string"),
                      path, ["region"], mode="overwrite_partitions")
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [("a", "ca"), ("c", "us"), ("z", "gb"), ("z", "gb")]
    assert os.path.isdir(f"{path}/region=gb")


def test_compaction_writes_exactly_n_files(spark, tmp_path):
    df = spark.range(1000).repartition(7)
    for rows, n in ((1000, 1), (1000, 3), (1, 3), (0, 2)):
        out = str(tmp_path / f"c{rows}_{n}")
        write_compacted(df.limit(rows), out, n)
        files = [f for f in os.listdir(out) if f.endswith(".parquet")]
        assert len(files) == n
        assert spark.read.parquet(out).count() == rows


def test_catalog_partition_overwrite_keeps_other_partitions(spark, tmp_path):
    table = f"catp_{tmp_path.name.replace('-', '_')}"
    path = str(tmp_path / "t")
    first = spark.createDataFrame([("a", "ca"), ("b", "gb"), ("c", "us")], "v string, region string")
    write_dataset(first, table, path, "append", keys=("region",))
    write_dataset(spark.createDataFrame([("z", "gb")], "v string, region string"), table, path,
                  "overwrite_partitions", keys=("region",))
    got = sorted(tuple(r) for r in spark.table(table).select("v", "region").collect())
    assert got == [("a", "ca"), ("c", "us"), ("z", "gb")]


def test_partitioned_write_clusters_files_by_key(spark, tmp_path):
    path = str(tmp_path / "p")
    df = spark.range(3000).select((F.col("id") % 3).cast("string").alias("region"), "id").repartition(9)
    write_partitioned(df, path, ["region"], mode="append")
    for region in ("0", "1", "2"):
        files = [f for f in os.listdir(f"{path}/region={region}") if f.endswith(".parquet")]
        assert 1 <= len(files) < 9
    assert spark.read.parquet(path).count() == 3000


def test_escaped_text_headers_dropped_once_per_file_across_splits(spark, tmp_path):
    folder = str(tmp_path / "split")
    body = "".join(f"{i},name \\, {i}\u0001x,\\N\n" for i in range(2000))
    _write(f"{folder}/Territories_1.csv", "K,A,B\n" + body)
    _write(f"{folder}/Territories_2.csv", "K,A,B\n7,only,\n\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_delimited_text(spark, [f"{folder}/Territories_1.csv", f"{folder}/Territories_2.csv"],
                                 ["k", "a", "b"])
        assert df.rdd.getNumPartitions() > 2
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    first = sorted(int(r.k) for r in rows if r.source_file == "Territories_1.csv")
    assert first == list(range(2000))
    assert {r.a for r in rows if r.k == "5"} == {"name , 5\u0001x"}
    second = [(r.k, r.a, r.b, r.field_count) for r in rows if r.source_file == "Territories_2.csv"]
    assert sorted(second, key=str) == sorted([("7", "only", "", 3), ("", None, None, 1)], key=str)


def test_ensure_table_never_alters_and_append_binds_by_name(spark, tmp_path):
    from lakeetl.sinks.writers import append_rows, ensure_table
    table = f"ens_{tmp_path.name.replace('-', '_')}"
    assert ensure_table(spark, table, "k int, name string", str(tmp_path / "t"))
    assert not ensure_table(spark, table, "k int, name string, extra string", str(tmp_path / "t"))
    assert spark.table(table).columns == ["k", "name"]
    append_rows(spark.createDataFrame([("x", 1)], "name string, k int"), table)
    append_rows(spark.createDataFrame([("y", 2)], "name string, k int"), table)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, "x"), (2, "y")]


def test_record_loaded_files_lower_cases_names(spark, tmp_path):
    from lakeetl.sinks.writers import record_loaded_files
    ledger = str(tmp_path / "ledger")
    record_loaded_files(spark.createDataFrame([("Sales_1.CSV", "sales")], "file_name string, table_name string"),
                        ledger)
    rows = spark.read.parquet(ledger).collect()
    assert [(r.filename, r.tablename) for r in rows] == [("sales_1.csv", "sales")]
    assert rows[0].timeloaded is not None


def test_overwrite_refuses_a_folder_that_is_not_a_dataset(spark, tmp_path):
    from lakeetl.sinks.writers import write_overwrite
    folder = str(tmp_path / "notes")
    _write(f"{folder}/readme.txt", "keep me")
    with pytest.raises(ValueError):
        write_overwrite(spark.range(3), folder)
    assert os.path.exists(f"{folder}/readme.txt")
    target = str(tmp_path / "data")
    write_overwrite(spark.range(3), target)
    write_overwrite(spark.range(5), target)
    assert spark.read.parquet(target).count() == 5
