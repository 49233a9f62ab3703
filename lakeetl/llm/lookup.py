"""Fixed-size membership tables and connected components, shared by the operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeetl.session import discard, materialize

TABLE_BITS = 24


def membership_table(hashes: DataFrame) -> np.ndarray:
    """A bit table (2 MB at any input size) that marks the leading bits of a column of hashes.

    It lets tasks skip nearly everything that can't match; what it lets through still needs a join.
    """
    column = hashes.columns[0]
    slots = hashes.select(F.shiftrightunsigned(column, 64 - TABLE_BITS).cast("int").alias("slot")).distinct()
    marked = np.zeros(1 << TABLE_BITS, bool)
    marked[slots.toArrow().column("slot").to_numpy()] = True
    return np.packbits(marked)


def may_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``hashes`` a membership table may hold."""
    slot = (hashes.view(np.uint64) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return (table[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 > 0


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` is connected with, from links (``a``, ``b``).

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are linked to the smallest node around it.  The number of rounds grows
    with the logarithm of the longest path.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        stored = links
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        smaller = links.join(least, "a")
        links = smaller.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(least.withColumnRenamed("root", "b"))
        links = materialize(links.where("a <> b").distinct(), "links")
        discard(stored)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
