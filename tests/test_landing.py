"""The profile of raw tables against exact counts."""

from __future__ import annotations

import duckdb
import pytest

from lakeetl.plans.landing import RAW_TABLES, landing_profile, profile


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_equals_exact_counts(spark, data_dir, folder):
    found = {(r.table_name, r.column_name): r for r in landing_profile(spark, f"{data_dir}/{folder}").collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    n_columns = 0
    for table in RAW_TABLES:
        source = f"read_parquet('{data_dir}/{folder}/{table}.parquet')"
        for column, kind, *_ in con.execute(f"DESCRIBE SELECT * FROM {source}").fetchall():
            n_columns += 1
            row, c = found[table, column], f'"{column}"'
            blank = f"count(*) FILTER (WHERE regexp_full_match({c}, '[ \\t\\n\\r]*'))" if kind == "VARCHAR" else "0"
            rows, nulls, blanks = con.execute(f"SELECT count(*), count(*) - count({c}), {blank} FROM {source}").fetchone()
            assert (row.rows, row.nulls, row.blanks) == (rows, nulls, blanks), row
            if "STRUCT" in kind:
                assert (row.distinct_values, row.min_value, row.max_value) == (None, None, None)
                continue
            text = "strftime({}, '%Y-%m-%d %H:%M:%S.%f')" if kind.startswith("TIMESTAMP") else "CAST({} AS VARCHAR)"
            ends = ", ".join(text.format(f"{end}({c})") for end in ("min", "max"))
            distinct, *ends = con.execute(f"SELECT count(DISTINCT {c}), {ends} FROM {source}").fetchone()
            assert [row.min_value, row.max_value] == ends, row
            assert abs(row.distinct_values - distinct) <= 0.05 * distinct, row
    assert len(found) == n_columns


def test_empty_table_keeps_its_columns(spark):
    empty = spark.createDataFrame([], "a string, `b.c` date, d array<int>")
    assert [tuple(r) for r in profile(empty, "t").collect()] == [
        ("t", "a", 0, 0, 0, 0, None, None), ("t", "b.c", 0, 0, 0, 0, None, None), ("t", "d", 0, 0, 0, None, None, None)]
