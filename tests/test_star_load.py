"""The all-or-nothing star load on small files the test writes itself.

Names, keys and values below are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from lakeetl.plans import star
from lakeetl.spec import LEDGER_SCHEMA

CLEAN = {
    "Territories_1.csv": "SalesTerritoryKey,Region,Country,Continent\n1,North\\, East,Aland,\\N\n2,\"West\",Bland,Europe\n",
    "Product_Subcategories_1.csv": "ProductSubcategoryKey,SubcategoryName,ProductCategoryKey\n10,Bikes \\\\ Kits,1\n11,Parts   ,2\n",
    "Customers_1.csv": ("CustomerKey,Prefix,FirstName,LastName,BirthDate,MaritalStatus,Gender,EmailAddress,"
                        "AnnualIncome,TotalChildren,EducationLevel,Occupation,HomeOwner\n"
                        "100,MR.,Ann,\"O\"\"Neil\",1/2/1980,M,F,a@x.example,\"$1,000\",2,\"Line one\nline two\",Clerk,Y\n"
                        "101,,Bo,Li,1975-12-30,S  ,M,b@x.example,,,\"\",Manual,N\n"),
    "Products_1.csv": ("ProductKey,ProductSubcategoryKey,ProductSKU,ProductName,ModelName,ProductDescription,"
                       "ProductColor,ProductSize,ProductStyle,ProductCost,ProductPrice\n"
                       "500,10,SKU-1,Road Bike,Road,\"Fast, light\",Red,M,U,1.005,-1.005\n"
                       "501,11,SKU-2,Chain,Chain,,Black,,,2.5,3\n"),
    "Sales_2015-001.csv": ("OrderDate,StockDate,OrderNumber,ProductKey,CustomerKey,TerritoryKey,OrderLineItem,"
                           "OrderQuantity\n1/3/2015,12/30/2014,SO1,500,100,1,1,2\n1/4/2015,1/1/2015,SO2,501,101,2,1,1\n"),
    "Calendar.csv": "Date\n1/1/2015\n",
    "notes.CSV": "x\n1\n",
}


def _write(folder: str, files: dict[str, str]) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)


@pytest.fixture()
def star_env(spark, tmp_path):
    folder, ledger, warehouse = str(tmp_path / "files"), str(tmp_path / "ledger"), str(tmp_path / "warehouse")
    _write(folder, CLEAN)
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(ledger)
    database = "star_" + tmp_path.name.replace("-", "_").lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{warehouse}/catalog'")
    return folder, ledger, warehouse, database


def _counts(spark, database):
    return {t: spark.table(f"{database}.{t}").count() for t in star.STAR_TABLES}


def test_clean_batch_loads_then_rerun_loads_nothing(spark, star_env):
    folder, ledger, warehouse, database = star_env
    result = star.load_star(spark, folder, ledger, warehouse, database)
    status = {r.file_name: (r.table_name, r.status) for r in result.status.collect()}
    assert result.loaded
    assert status["Calendar.csv"] == (None, "ignored")
    assert "notes.CSV" not in status
    assert status["Sales_2015-001.csv"] == ("sales", "loaded")
    assert _counts(spark, database) == {t: 2 for t in star.STAR_TABLES}
    ledger_rows = {(r.filename, r.tablename) for r in spark.read.parquet(ledger).collect()}
    assert ("sales_2015-001.csv", "sales") in ledger_rows and len(ledger_rows) == 5

    customers = {r.customerkey: r for r in spark.table(f"{database}.customers").collect()}
    assert customers[100].lastname == "O\"Neil" and customers[100].educationlevel == "Line one\nline two"
    assert customers[101].prefix is None and customers[101].educationlevel == ""
    assert customers[100].maritalstatus == "M  " and customers[101].maritalstatus == "S  "
    products = {r.productkey: r for r in spark.table(f"{database}.products").collect()}
    assert str(products[500].productcost) == "1.01" and str(products[500].productprice) == "-1.01"
    terr = {r.salesterritorykey: r for r in spark.table(f"{database}.territories").collect()}
    assert terr[1].region == "North, East" and terr[1].continent is None and terr[2].region == '"West"'

    again = star.load_star(spark, folder, ledger, warehouse, database)
    assert not again.loaded
    assert {r.status for r in again.status.collect()} <= {"seen", "ignored"}
    assert _counts(spark, database) == {t: 2 for t in star.STAR_TABLES}


def test_bad_row_in_last_table_writes_nothing(spark, star_env):
    folder, ledger, warehouse, database = star_env
    _write(folder, {"Sales_2016-001.csv": "OrderDate,StockDate,OrderNumber,ProductKey,CustomerKey,TerritoryKey,"
                                          "OrderLineItem,OrderQuantity\n2/30/2016,1/1/2016,SO9,999,100,1,1,x\n"})
    result = star.load_star(spark, folder, ledger, warehouse, database)
    assert not result.loaded
    assert {r.status for r in result.status.collect() if r.table_name in star.STAR_TABLES} == {"failed"}
    checks = {(r.check, r.table_name, r.detail) for r in result.violations.collect()}
    assert ("type", "sales", "orderdate") in checks and ("type", "sales", "orderquantity") in checks
    assert ("foreign_key", "sales", "productkey=999") in checks
    assert _counts(spark, database) == {t: 0 for t in star.STAR_TABLES}
    assert spark.read.parquet(ledger).count() == 0


def test_unroutable_file_fails_the_run(spark, star_env):
    folder, ledger, warehouse, database = star_env
    _write(folder, {"Sales_2015_q1-001.csv": "OrderDate\n1/1/2015\n"})
    result = star.load_star(spark, folder, ledger, warehouse, database)
    assert not result.loaded
    assert ("routing", "Sales_2015_q1-001.csv") in {(r.check, r.table_name) for r in result.violations.collect()}


def test_retry_after_crash_before_ledger_adds_no_duplicates(spark, star_env, monkeypatch):
    folder, ledger, warehouse, database = star_env

    def crash(*args, **kwargs):
        raise RuntimeError("crash before the ledger write")

    monkeypatch.setattr(star, "record_loaded_files", crash)
    with pytest.raises(RuntimeError):
        star.load_star(spark, folder, ledger, warehouse, database)
    monkeypatch.undo()
    result = star.load_star(spark, folder, ledger, warehouse, database)
    assert result.loaded
    assert _counts(spark, database) == {t: 2 for t in star.STAR_TABLES}


SECOND_SALES = {"Sales_2016-001.csv": ("OrderDate,StockDate,OrderNumber,ProductKey,CustomerKey,TerritoryKey,OrderLineItem,"
                                       "OrderQuantity\n1/3/2016,12/30/2015,SO3,501,100,2,1,4\n")}


def test_second_load_from_another_catalog_finds_stored_parents(spark, star_env):
    folder, ledger, warehouse, database = star_env
    assert star.load_star(spark, folder, ledger, warehouse, database).loaded
    _write(folder, SECOND_SALES)
    # A database without any table stands for a session that has just started.
    spark.sql(f"CREATE DATABASE {database}_later LOCATION '{warehouse}/later'")
    result = star.load_star(spark, folder, ledger, warehouse, f"{database}_later")
    assert result.loaded
    assert _counts(spark, f"{database}_later") == {t: 3 if t == "sales" else 2 for t in star.STAR_TABLES}


def test_crash_leaves_nothing_to_see_and_a_retry_with_more_files_loads(spark, star_env, monkeypatch):
    folder, ledger, warehouse, database = star_env

    def crash(*args, **kwargs):
        raise RuntimeError("crash before the ledger write")

    monkeypatch.setattr(star, "record_loaded_files", crash)
    with pytest.raises(RuntimeError):
        star.load_star(spark, folder, ledger, warehouse, database)
    monkeypatch.undo()
    assert _counts(spark, database) == {t: 0 for t in star.STAR_TABLES}
    _write(folder, SECOND_SALES)
    assert star.load_star(spark, folder, ledger, warehouse, database).loaded
    assert _counts(spark, database) == {t: 3 if t == "sales" else 2 for t in star.STAR_TABLES}


def test_primary_key_kinds(spark):
    from lakeetl.operators.keys import primary_key_violations
    batch = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    stored = spark.createDataFrame([(2,), (3,)], "k int")
    got = {(r.key_value, r.kind, r.rows) for r in primary_key_violations("t", batch, "k", stored).collect()}
    assert got == {(None, "null", 1), ("1", "repeated", 2), ("2", "stored", 1)}


def test_foreign_keys_accept_null_and_same_batch_parent(spark):
    from lakeetl.operators.keys import foreign_key_violations
    child = spark.createDataFrame([(1,), (None,), (7,), (7,)], "p int")
    parents = spark.createDataFrame([(1,)], "k int")
    got = [tuple(r) for r in foreign_key_violations("sales", child, "p", parents).collect()]
    assert got == [("sales", "p", 7, 2)]


def test_composite_primary_key(spark):
    from lakeetl.operators.keys import primary_key_violations
    batch = spark.createDataFrame([("SO1", 1), ("SO1", 2), ("SO1", 2), ("SO2", None)], "o string, line int")
    stored = spark.createDataFrame([("SO1", 1)], "o string, line int")
    got = {(r.key_value, r.kind, r.rows)
           for r in primary_key_violations("sales", batch, ("o", "line"), stored).collect()}
    assert got == {(None, "null", 1), ("SO1|2", "repeated", 2), ("SO1|1", "stored", 1)}
    by_order = {(r.key_value, r.kind) for r in primary_key_violations("sales", batch, "o").collect()}
    assert by_order == {("SO1", "repeated")}
