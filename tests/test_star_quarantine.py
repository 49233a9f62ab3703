"""The star load that sets bad rows aside, on small files made up for the test."""

from __future__ import annotations

import os

import pytest

from lakeetl import cli
from lakeetl.plans import star_quarantine as q

TERRITORIES = "SalesTerritoryKey,Region,Country,Continent\n"
SUBCATEGORIES = "ProductSubcategoryKey,SubcategoryName,ProductCategoryKey\n"
PRODUCTS = ("ProductKey,ProductSubcategoryKey,ProductSKU,ProductName,ModelName,ProductDescription,ProductColor,ProductSize,ProductStyle,"
            "ProductCost,ProductPrice\n")
FIRST = {
    "Territories_1.csv": TERRITORIES + "1,A,B,C\n\\N,A,B,C\n2,A,B,C\n2,A,B,C\nx,A,B,C\n3,A,B\n",
    "Product_Subcategories_1.csv": SUBCATEGORIES + "10,S,1\n",
    "Products_1[a].csv": PRODUCTS + "500,10,K,N,M,D,R,S,U,1,2\n501,99,K,N,M,D,R,S,U,1,2\n502,,K,N,M,D,R,S,U,1,2\n503,99,K,N,M,D,R,S,U,1,NA\n",
    "Calendar_1.csv": "Date\n1/1/2015\n",
}
SECOND = {"Territories_2.csv": TERRITORIES + "1,new,B,C\n2,A,B,C\n", "Products_2.csv": PRODUCTS + "501,10,K,N,M,D,R,S,U,1,2\n"}
AFTER_FIRST = {
    ("territories", "loaded"): 1, ("territories", "null_key"): 1, ("territories", "repeated_key"): 2, ("territories", "type"): 2,
    ("product_subcategories", "loaded"): 1, ("products", "loaded"): 2, ("products", "no_parent"): 1, ("products", "type"): 1,
}
AFTER_SECOND = AFTER_FIRST | {("territories", "loaded"): 2, ("territories", "stored_key"): 1, ("products", "loaded"): 3}


@pytest.fixture()
def shop(spark, tmp_path):
    paths = [str(tmp_path / part) for part in ("files", "ledger", "tables", "quarantine")]
    os.makedirs(paths[0])
    database = "aside_" + tmp_path.name.replace("-", "_").lower()
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/catalog'")

    def outcomes():
        return {(r.table_name, r.outcome): r.rows for r in q.load_outcomes(spark, paths[1], paths[3], database).collect()}

    return paths, database, outcomes


def _deliver(folder, files):
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write(text)


def test_loads_set_rows_aside_and_add_nothing_twice(spark, shop, monkeypatch):
    paths, database, outcomes = shop
    _deliver(paths[0], FIRST)
    files = {r.file_name: (r.table_name, r.status) for r in q.load_star_with_quarantine(spark, *paths, database).files.collect()}
    assert files["Products_1[a].csv"] == ("products", "loaded") and files["Calendar_1.csv"] == (None, "unroutable")
    assert outcomes() == AFTER_FIRST
    broken = q.quarantined_rows(spark, paths[1], paths[3]).where("table_name = 'products' and rule = 'type'").first()
    assert broken["columns"] == ["productprice"] and broken.fields["productprice"] == "NA"

    _deliver(paths[0], SECOND)
    record = q.record_loaded_files

    def crash(*args):
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(q, "record_loaded_files", crash)
    with pytest.raises(RuntimeError, match="made-up crash"):
        q.load_star_with_quarantine(spark, *paths, database)
    assert outcomes() == AFTER_FIRST
    monkeypatch.setattr(q, "record_loaded_files", record)
    for _ in range(2):
        q.load_star_with_quarantine(spark, *paths, database)
        assert outcomes() == AFTER_SECOND
    assert q.load_star_with_quarantine(spark, *paths, database).load_id is None


def test_command(spark, shop):
    paths, database, outcomes = shop
    _deliver(paths[0], FIRST)
    options = [x for name, path in zip(("--files", "--ledger", "--warehouse", "--quarantine"), paths) for x in (name, path)]
    assert cli.main(["load-star", *options, "--database", database]) == 0
    assert outcomes() == AFTER_FIRST
