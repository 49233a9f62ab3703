"""Key constraints as Spark jobs: primary-key and foreign-key violations.

Spark's catalog does not enforce keys, so a load computes the violations of
its batch before writing anything.  Results are small DataFrames of
offending key values with counts; keys themselves are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(table_name: str, batch: DataFrame, key: str | Sequence[str],
                           stored: DataFrame | None = None, key_is_null=None) -> DataFrame:
    """``(table_name, key_value, kind, rows)`` for a batch of typed rows.

    * ``null``     - batch rows with a NULL key column (``key_is_null``
                     overrides the test, e.g. to leave out keys that failed
                     their type)
    * ``repeated`` - a key on two or more batch rows
    * ``stored``   - a batch key already present in ``stored``

    ``key`` is one column or several (a composite key, shown as its parts
    joined by ``|``).  ``rows`` counts the batch rows with that key; a key can
    be reported under both ``repeated`` and ``stored``.  One aggregation per
    batch key, then a semi-join against the stored keys.
    """
    cols = [key] if isinstance(key, str) else list(key)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    null_test = any_null if key_is_null is None else key_is_null
    key_expr = (F.col(cols[0]).alias("k") if len(cols) == 1
                else F.struct(*[F.col(c) for c in cols]).alias("k"))
    key_text = (F.col("k").cast("string") if len(cols) == 1
                else F.concat_ws("|", *[F.col("k").getField(c).cast("string") for c in cols]))
    nulls = (batch.where(null_test)
             .groupBy().agg(F.count(F.lit(1)).alias("rows"))
             .where(F.col("rows") > 0)
             .select(F.lit(None).cast("string").alias("key_value"), F.lit("null").alias("kind"), "rows"))
    per_key = (batch.where(~any_null)
               .groupBy(key_expr).agg(F.count(F.lit(1)).alias("rows")))
    repeated = per_key.where(F.col("rows") >= 2).select(
        key_text.alias("key_value"), F.lit("repeated").alias("kind"), "rows")
    out = nulls.unionByName(repeated)
    if stored is not None:
        stored_keys = stored.where(~any_null).select(key_expr).distinct()
        clash = per_key.join(stored_keys, "k", "left_semi").select(
            key_text.alias("key_value"), F.lit("stored").alias("kind"), "rows")
        out = out.unionByName(clash)
    return out.select(F.lit(table_name).alias("table_name"), "key_value", "kind", "rows")


def foreign_key_violations(child_table: str, child: DataFrame, column: str,
                           parent_keys: DataFrame) -> DataFrame:
    """``(child_table, fk_column, fk_value, rows)`` for child values with no parent.

    NULL child values are not checked.  ``parent_keys`` has one column ``k``;
    it should already include parents arriving in the same batch.
    """
    return (child.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("k")).agg(F.count(F.lit(1)).alias("rows"))
            .join(parent_keys.where(F.col("k").isNotNull()).distinct(), "k", "left_anti")
            .select(F.lit(child_table).alias("child_table"), F.lit(column).alias("fk_column"),
                    F.col("k").alias("fk_value"), "rows"))
