"""Joins and statistics over time that plain equality joins and group-bys don't give."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str, before_first: bool = False) -> DataFrame:
    """Join each row with the version of its ``key`` that was valid at its time.

    ``versions`` has ``key``, ``valid_from`` and value columns, which are added to ``rows``.  A row takes the
    latest version not after ``at``.  If all start later it takes the earliest with ``before_first``, else NULLs, as
    do rows with a NULL or unknown key or a NULL time.  Of versions with equal start the one with
    the largest values, compared column by column with NULL lowest, counts.

    The versions of a key travel as one sorted array, so this is an equality join that
    keeps every row once: no range join, and no sorting of the rows by time.
    """
    values = [c for c in versions.columns if c not in (key, valid_from)]
    started = versions.where(F.col(key).isNotNull() & F.col(valid_from).isNotNull())
    different = started.groupBy(key, valid_from).agg(F.max(F.struct(*values)).alias("__values"))
    history = different.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(valid_from, "__values"))).alias("__history"))
    begun = F.try_element_at(F.filter("__history", lambda v: v[valid_from] <= F.col(at)), F.lit(-1))
    found = F.when(F.col(at).isNotNull(), F.coalesce(begun, F.get("__history", F.lit(0))) if before_first else begun)
    joined = rows.join(history, key, "left").withColumn("__found", F.when(F.size("__history") > 0, found))
    return joined.select(
        *rows.columns, F.col(f"__found.{valid_from}").alias(valid_from), *(F.col(f"__found.__values.{c}").alias(c) for c in values)
    )


def dense_days(keys: DataFrame, first: str, last: str, day: str = "day") -> DataFrame:
    """Every day from ``first`` to ``last``, both included, for every row of ``keys``."""
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return keys.select(F.explode(days).alias(day), *keys.columns)


def exact_median(rows: DataFrame, keys: Sequence[str], value: str, width: int) -> DataFrame:
    """``keys`` and ``median``, the exact median of an integer column; NULL values don't count.

    Values are first counted in bins of ``width``, which tells the bins that hold the middle values.
    Only the rows of these bins are sorted, so no task gets all values of a large group.  With an even number of values it is
    the mean of the two in the middle.
    """
    binned = rows.where(F.col(value).isNotNull()).select(*keys, value, F.floor(F.col(value) / width).alias("__bin"))
    counts = binned.groupBy(*keys, "__bin").agg(F.count("*").alias("__n"))
    group = Window.partitionBy(*keys)
    before = F.sum("__n").over(group.orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1))
    ranked = counts.withColumns({"__before": F.coalesce(before, F.lit(0)), "__all": F.sum("__n").over(group)})
    low, high = F.expr("(__all - 1) div 2"), F.expr("__all div 2")
    middle = ranked.where((F.col("__before") <= high) & (F.col("__before") + F.col("__n") > low)).drop("__n")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"m.{c}")) for c in (*keys, "__bin")]
    near = binned.alias("r").join(middle.alias("m"), same).select("r.*", "__before", "__all")
    rank = F.col("__before") + F.row_number().over(Window.partitionBy(*keys, "__bin").orderBy(value)) - 1
    return near.withColumn("__rank", rank).where(F.col("__rank").between(low, high)).groupBy(*keys).agg(F.avg(value).alias("median"))
