"""Rearranged texts compared with a plain regular expression; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lakeetl.llm import infilling

RANDOM = random.Random(3)
SHARED = "".join(RANDOM.choice("abcdefgh XYZ.,\n0é漢🙂") for _ in range(3000))
ROWS = [
    (0, None), (1, ""), (2, "a"), (3, "  "), (4, "word"), (5, "with <P> marker"), (6, "half <S"), (7, "<" * 50), (8, "x" * 70_000),
    (9, "🙂" * 900), (None, SHARED), (10, SHARED), (10, SHARED), (-5, SHARED[7:] + "<"), (11, "tail " * 300_000),
    *[(i, SHARED[i % 40 :][: i * 17 % 2900]) for i in range(100, 260)],
]


def expected(i, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    a, b, c = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return i, len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return i, len(tokens), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return i, len(tokens), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


@pytest.mark.parametrize("memory", [infilling.MEMORY_BYTES, 0])
def test_outputs_equal_brute_force(spark, monkeypatch, memory):
    monkeypatch.setattr(infilling, "MEMORY_BYTES", memory)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("id", "cut", "form", "output", "order")})
    found = infilling.fill_in_middle(docs, "doc_id").withColumn("restored", infilling.restore(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:-1] for r in found), key=str) == sorted((expected(*row) for row in ROWS), key=str)
    assert sorted(r.restored for r in found) == sorted(t or "" for _, t in ROWS)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_shared_passages_share_chunks():
    known = infilling.Summaries()
    long = "".join(RANDOM.choice("abcdef ") for _ in range(40_000)).encode()
    for text in (long, b"other start " + long, long[5000:]):
        ends = [0, *infilling.chunk_ends(infilling.np.frombuffer(text, "uint8")).tolist(), len(text)]
        for low, high in zip(ends, ends[1:]):
            if low < high:
                known[text[low:high]]
    assert known.held < 1.1 * len(long)


def test_empty_table(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string"), "doc_id").count() == 0


def test_documents_are_restored(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = infilling.document_infilling(spark, sf_dir)
    wrong = found.join(docs, "doc_id").where(F.col("restored_sha256") != F.sha2(F.coalesce("text", F.lit("")), 256))
    assert found.count() == docs.count() and wrong.isEmpty()
