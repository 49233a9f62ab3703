"""Source distances compared with a dense sum over all terms; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeetl.llm import divergence

RANDOM = random.Random(8)
NAMES = ["tree", "River", "stone", "été", "漢字", "cloud", "ÄPFEL", "x"]
COPY = "the same text, River by River"
ROWS = [
    *[(RANDOM.choice("ab"), f"s{RANDOM.randrange(4)}", " ".join(RANDOM.choices(NAMES, range(1, 9), k=RANDOM.randrange(30)))) for _ in range(150)],
    *[("a", s, COPY) for s in ("s0", "s0", "s1", "s9", "hot")], *[("a", "hot", COPY)] * 40,
    ("a", None, "tree"), (None, None, None), (None, "s1", "rare"), (None, "s2", "words"), ("a", "silent", "123 _ `[{"), ("a", "silent", None),
    ("b", "long", "stone_tree " * 50_000), ("b", "s0", ""),
]


def expected(rows, least, top):
    rows = [tuple(x or "" for x in r) for r in rows]
    out = []
    for lang in {r[0] for r in rows}:
        counts, documents = {s: Counter() for x, s, _ in rows if x == lang}, Counter()
        for _, source, text in (r for r in rows if r[0] == lang):
            terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
            counts[source].update(terms)
            documents.update(set(terms))
        kept = sorted(t for t, n in documents.items() if n >= least)

        def frequencies(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def distance(p, q):
            return (p - q) ** 2 // (p + q)

        q = frequencies(sum(counts.values(), Counter()))
        p = {s: frequencies(c) for s, c in counts.items()}
        for s in counts:
            pairs = sorted((-sum(distance(p[s][t], p[o][t]) for t in kept), o.encode()) for o in counts if o != s)
            terms = sorted((-distance(p[s][t], q[t]), t.encode()) for t in kept if counts[s][t] and p[s][t] > q[t])
            for part, found in (("pair", pairs), ("term", terms[:top])):
                out += [(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(10, 10), (1, 3), (10**6, 10)])
def test_distances_equal_brute_force(spark, least, top):
    docs = spark.createDataFrame(ROWS, "lang string, source string, text string").withColumns({c: F.lit("x") for c in ("term", "count", "total", "none", "p")})
    assert sorted(map(tuple, divergence.compare_sources(docs, least, top).collect())) == expected(ROWS, least, top)


def test_empty_table(spark):
    assert divergence.compare_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_documents_equal_brute_force(spark, sf_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("lang", "source", "text").collect()]
    found = sorted(map(tuple, divergence.document_divergence(spark, sf_dir).collect()))
    assert found == expected(rows, divergence.MIN_DOCUMENTS, divergence.TOP_TERMS)
