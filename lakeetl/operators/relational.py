"""Projections, row rules, joins and latest-row selection.

Thin, composable wrappers: each returns a lazy ``DataFrame`` so a pipeline
stays one Catalyst plan and filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# -- projections ---------------------------------------------------------------


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep and order columns."""
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, e.g. to give a column a role."""
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def apply_mapping(df: DataFrame, mappings: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Select, rename and cast in one step; unlisted columns are dropped.

    Each mapping is ``(source, source_type, target, target_type)``.  Values
    that do not fit the target type become NULL.
    """
    out = []
    for src, src_type, dst, dst_type in mappings:
        c = F.col(src)
        out.append((c if src_type == dst_type else c.try_cast(dst_type)).alias(dst))
    return df.select(*out)


# -- row rules -------------------------------------------------------------------


def not_null_rule(*cols: str) -> Column:
    """True when every listed column is set."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def max_length_rule(col: str, n: int) -> Column:
    """True for strings of at most ``n`` characters, untrimmed; NULL fails."""
    return F.coalesce(F.length(col) <= n, F.lit(False))


def min_value_rule(col: str, lo) -> Column:
    """True for values of at least ``lo``; NULL fails."""
    return F.coalesce(F.col(col) >= F.lit(lo), F.lit(False))


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.where(not_null_rule(*cols))


def require_max_length(df: DataFrame, col: str, n: int) -> DataFrame:
    return df.where(max_length_rule(col, n))


def require_min_value(df: DataFrame, col: str, lo) -> DataFrame:
    return df.where(min_value_rule(col, lo))


def keep_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Case-sensitive membership test."""
    return df.where(F.col(col).isin(list(values)))


def all_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    cond = F.lit(True)
    for _, ok in rules:
        cond = cond & ok
    return cond


def first_broken_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule a row breaks, in the given order; NULL if none."""
    expr = None
    for name, ok in rules:
        expr = F.when(~ok, F.lit(name)) if expr is None else expr.when(~ok, F.lit(name))
    return expr


def split_by_rules(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(kept rows, rejected rows with a ``reason`` column).

    Together the two outputs hold every input row exactly once.
    """
    keep = all_rules(rules)
    return df.where(keep), df.where(~keep).withColumn("reason", first_broken_rule(rules))


# -- joins ----------------------------------------------------------------------


def join_detail(header: DataFrame, detail: DataFrame, key: str) -> DataFrame:
    """Inner one-to-many equi-join; unmatched rows on either side vanish."""
    return header.join(detail, key, "inner")


def join_roles(fact: DataFrame, dim: DataFrame, dim_key: str,
               roles: Mapping[str, str], dim_columns: Mapping[str, str]) -> DataFrame:
    """Inner-join ``dim`` once per role.

    ``roles`` maps a role name to the fact column holding the dimension key;
    ``dim_columns`` maps a dimension column to an output prefix, giving
    ``<prefix>_<role>`` columns.  Unknown keys drop the fact row; a key listed
    n times multiplies it by n.  The dimension side is left to the planner:
    adaptive execution broadcasts it when its measured size is small.
    """
    out = fact
    for role, fact_col in roles.items():
        side = dim.select(F.col(dim_key).alias(f"__key_{role}"),
                          *[F.col(c).alias(f"{prefix}_{role}") for c, prefix in dim_columns.items()])
        out = out.join(side, out[fact_col] == side[f"__key_{role}"], "inner").drop(f"__key_{role}")
    return out


def anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key matches no row of ``right``, columns in order."""
    return left.join(right, on, "left_anti").select(*left.columns)


# -- latest row per key -------------------------------------------------------------


def desc_nulls_last_key(c: Column | str, kind: str = "timestamp") -> Column:
    """Sort key turning 'latest first, NULL last' into an ascending order."""
    c = F.col(c) if isinstance(c, str) else c
    if kind == "timestamp":
        v = -F.unix_micros(c)
    elif kind == "date":
        v = -F.unix_date(c).cast("long")
    else:
        v = -c.cast("long")
    return F.coalesce(v, F.lit(2**63 - 1))


def pick_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the row whose ``order`` struct is smallest.

    Runs as one hash aggregation with ``min_by`` (no sort, no window), so the
    work per key is a running comparison and partial aggregation happens on
    the map side.  Ties on the whole order pick any one row.  ``extra`` are
    more aggregate columns computed in the same pass.
    """
    value_cols = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*value_cols), F.struct(*order)).alias("__row")
    agg = df.groupBy(*keys).agg(picked, *extra)
    extra_names = [c for c in agg.columns if c not in keys and c != "__row"]
    return agg.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in value_cols], *extra_names)
