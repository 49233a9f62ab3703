"""A profile of the raw tables as they land, to notice a broken delivery before jobs read it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType, TimestampType

from lakeetl.session import table_path

#: Every raw table that the jobs of this library read.
RAW_TABLES = [
    "booking_requests", "booking_movements", "airports",
    "shop_territories", "shop_subcategories", "shop_products", "shop_customers", "shop_orders", "file_ledger",
    "trending_stats", "category_docs", "object_events",
]
#: Distinct values are estimated with sketches of 2 to this power cells, for a standard error below one per cent.
SKETCH_SIZE = 14


def _as_text(value: Column, kind: DataType) -> Column:
    if isinstance(kind, TimestampType):
        return F.date_format(F.to_utc_timestamp(value, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return value.cast("string")


def _distinct(value: Column) -> Column:
    # Sketches leave out empty texts, so every value gets a character in front.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), value.cast("string")), F.lit(SKETCH_SIZE)))


def profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: rows, NULLs, blank texts, distinct values and the range of values as text.

    All columns are aggregated in one pass that shuffles one row per task.  ``distinct_values`` is an estimate; it
    and the range are NULL for nested columns.  An empty table has its columns listed with zeros.
    """
    columns = []
    for field in table.schema:
        value, kind = F.col(f"`{field.name}`"), field.dataType
        nested = isinstance(kind, (ArrayType, MapType, StructType))
        blank = F.length(F.btrim(value, F.lit(" \t\n\r"))) == 0 if isinstance(kind, StringType) else F.lit(False)
        columns.append(F.struct(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("rows"),
            F.count_if(value.isNull()).alias("nulls"), F.count_if(blank).alias("blanks"),
            (F.lit(None).cast("long") if nested else _distinct(value)).alias("distinct_values"),
            *((F.lit(None).cast("string") if nested else _as_text(end(value), kind)).alias(f"{end.__name__}_value") for end in (F.min, F.max)),
        ))
    return table.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def landing_profile(spark: SparkSession, tables_root: str) -> DataFrame:
    """The profile of every raw table's columns."""
    return reduce(DataFrame.unionByName, (profile(spark.read.parquet(table_path(tables_root, t)), t) for t in RAW_TABLES))
