"""Flattening nested documents: arrays to rows, structs to columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeetl.functions.scalars import sanitize_name


def explode_records(df: DataFrame, array_col: str) -> DataFrame:
    """One row per element of an array of structs; the other columns go.

    An empty or NULL array gives no row.
    """
    return df.select(F.inline(F.col(array_col)))


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Turn nested struct fields into top-level columns named by their path.

    ``snippet.title`` becomes a column named ``snippet<sep>title``; a NULL
    struct gives NULL in each of its columns.  Arrays stay whole.  The schema
    is walked on the driver; the data moves in one ``select``.
    """
    cols = []

    def walk(dtype: T.DataType, path: list[str]) -> None:
        if isinstance(dtype, T.StructType) and path:
            for f in dtype.fields:
                walk(f.dataType, path + [f.name])
            return
        expr = F.col(f"`{path[0]}`")
        for name in path[1:]:
            expr = expr.getField(name)
        cols.append(expr.alias(sep.join(path)))

    for f in df.schema.fields:
        walk(f.dataType, [f.name])
    return df.select(*cols)


def sanitize_names(df: DataFrame) -> DataFrame:
    """Lower-case column names and replace other symbols by ``_``.

    Raises ``ValueError`` when two columns would get the same name.
    """
    names = [sanitize_name(n) for n in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"column names collide after sanitizing: {dupes}")
    return df.toDF(*names)
