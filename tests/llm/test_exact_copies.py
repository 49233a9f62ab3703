"""Exact copies compared with SQL and, on small made-up texts, with brute force."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from lakeetl.llm import exact_copies
from tests.oracle import assert_same_rows

ROWS = [
    (1, "a b"), (2, "ab"), (3, " a\tb\n"), (4, "a b c"), (5, None), (6, ""), (7, " \x0b\x0c\r"), (8, "é b"), (9, "éb"),
    (10, "x" * 300_000), (11, "x " * 300_000), (12, "a b"), (None, "ab "), (4, "a b c"), (13, "ABC"),
    *[(100 + i, "hot text") for i in range(60)],
]


def expected(rows):
    bodies = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in rows]
    out = []
    for (i, text), body in zip(rows, bodies):
        group = [(-len(t or ""), j is None, j or 0, j) for (j, t), b in zip(rows, bodies) if b == body]
        first = min(group)
        out.append((i, first[3], len(group), (-len(text or ""), i) == (first[0], first[3]), hashlib.sha256(body.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def docs(spark):
    frame = spark.createDataFrame(ROWS, "doc_id long, text string")
    return frame.withColumns({c: F.lit("x") for c in ("key", "id", "row", "size", "slot", "bucket", "body", "digest")})


@pytest.mark.parametrize("key", [F.xxhash64, F.length, lambda body: F.lit(-1)], ids=["hash", "colliding", "constant"])
def test_groups_equal_brute_force(docs, monkeypatch, key):
    monkeypatch.setattr(exact_copies, "HOT", 4)
    found = exact_copies.find_copies(docs, "doc_id", bucket_rows=5, key=key)
    assert sorted(map(tuple, found.collect()), key=str) == expected(ROWS)


def test_overfull_buckets_split(spark):
    keys = spark.range(4000).select(F.xxhash64("id").alias("key"))
    buckets = exact_copies.bucket_directory(keys.unionByName(spark.range(900).select(F.lit(7).cast("long").alias("key"))), 300)
    slots = keys.select(F.shiftrightunsigned("key", 64 - exact_copies.MAX_DEPTH).alias("slot"))
    sizes = [n for _, n in slots.join(buckets, "slot").groupBy("bucket").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 300 and len(sizes) < 60
    assert buckets.count() == buckets.select("slot").distinct().count()


def test_one_row_of_each_text_stays(docs, spark):
    kept = exact_copies.drop_copies(docs, "doc_id")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [3, 4, 7, 8, 11, 12, 13, 100]
    nothing = spark.createDataFrame([], docs.schema)
    assert exact_copies.drop_copies(nothing, "doc_id").count() == exact_copies.find_copies(nothing, "doc_id").count() == 0


def test_documents_equal_sql(spark, sf_dir):
    assert assert_same_rows(exact_copies.document_copies(spark, sf_dir), exact_copies.EXACT_COPIES_SQL, sf_dir) > 0
