"""Declared models of every table the pipelines read or write.

A ``TableSpec`` holds what a relational DDL would: column names and types,
the reader that parses the table's files, the primary key and the foreign
keys.  Spark's catalog cannot enforce keys, so the key checks in
``lakeetl.operators.keys`` read them from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Group bookings: the three CSV files, bound by position.

BOOKING_REQUEST_SCHEMA = T.StructType([
    T.StructField("id_request", T.LongType()),
    T.StructField("pos", T.StringType()),
    T.StructField("office_type", T.StringType()),
    T.StructField("airport_origin", T.StringType()),
    T.StructField("airport_destination", T.StringType()),
    T.StructField("flight_date", T.DateType()),
    T.StructField("seats", T.IntegerType()),
    T.StructField("booking", T.StringType()),
    T.StructField("request_status", T.StringType()),
    T.StructField("request_date", T.TimestampType()),
    T.StructField("sent_date", T.TimestampType()),
])

BOOKING_MOVEMENT_SCHEMA = T.StructType([
    T.StructField("id_request_movement", T.LongType()),
    T.StructField("id_request", T.LongType()),
    T.StructField("movement_date", T.TimestampType()),
    T.StructField("movement", T.StringType()),
    T.StructField("comments", T.StringType()),
    T.StructField("movement_error_flag", T.BooleanType()),
])

AIRPORT_SCHEMA = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("IATA", "ICAO", "NAME", "COUNTRY", "ELEVATION", "LATITUDE", "LONGITUDE", "WIKIPEDIA")
])

# The mart's column order; the published warehouse table widens the three
# integer columns to 64 bits.
GROUP_BOOKING_COLUMNS = [
    "id_request", "office_type", "iata_code_origin", "iata_code_destination",
    "airport_name_origin", "airport_name_destination", "seats", "booking",
    "request_status", "request_date", "id_request_movement", "movement_date",
    "movement", "comments", "movement_error_flag",
]

GROUP_BOOKING_PUBLISHED_SCHEMA = T.StructType([
    T.StructField("id_request", T.LongType()),
    T.StructField("office_type", T.StringType()),
    T.StructField("iata_code_origin", T.StringType()),
    T.StructField("iata_code_destination", T.StringType()),
    T.StructField("airport_name_origin", T.StringType()),
    T.StructField("airport_name_destination", T.StringType()),
    T.StructField("seats", T.LongType()),
    T.StructField("booking", T.StringType()),
    T.StructField("request_status", T.StringType()),
    T.StructField("request_date", T.TimestampType()),
    T.StructField("id_request_movement", T.LongType()),
    T.StructField("movement_date", T.TimestampType()),
    T.StructField("movement", T.StringType()),
    T.StructField("comments", T.StringType()),
    T.StructField("movement_error_flag", T.BooleanType()),
])

# ---------------------------------------------------------------------------
# Shop star schema.


@dataclass(frozen=True)
class Column:
    """One declared column: lower-case name, SQL type and raw header name."""

    name: str
    type: str
    header: str


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """Declared model of one star table.

    ``reader`` is ``"escaped"`` for backslash-escaped text files and
    ``"quoted"`` for RFC-4180 style CSV.  Escaped tables fail the load on a
    type error; quoted tables report every breaking value.  ``primary_key``
    is one column or a tuple of columns; sales are keyed on the order number
    alone by default, so an order with two lines is a violation, and
    ``dataclasses.replace(SALES, primary_key=("ordernumber", "orderlineitem"))``
    keys them per line instead.
    """

    name: str
    columns: tuple[Column, ...]
    reader: str
    primary_key: str | tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def ddl(self) -> str:
        """Column list of a ``CREATE TABLE`` for this table."""
        return ", ".join(f"{c.name} {_storage_type(c.type)}" for c in self.columns)


def _storage_type(sql_type: str) -> str:
    # CHAR(n) values are padded before storage; Parquet keeps them as text.
    return "string" if sql_type.startswith("char") else sql_type


def _cols(*triples: tuple[str, str]) -> tuple[Column, ...]:
    return tuple(Column(header.lower(), typ, header) for header, typ in triples)


TERRITORIES = TableSpec(
    name="territories",
    columns=_cols(("SalesTerritoryKey", "int"), ("Region", "string"), ("Country", "string"),
                  ("Continent", "string")),
    reader="escaped",
    primary_key="salesterritorykey",
)

PRODUCT_SUBCATEGORIES = TableSpec(
    name="product_subcategories",
    columns=_cols(("ProductSubcategoryKey", "int"), ("SubcategoryName", "string"),
                  ("ProductCategoryKey", "int")),
    reader="escaped",
    primary_key="productsubcategorykey",
)

CUSTOMERS = TableSpec(
    name="customers",
    columns=_cols(("CustomerKey", "int"), ("Prefix", "string"), ("FirstName", "string"),
                  ("LastName", "string"), ("BirthDate", "date"), ("MaritalStatus", "char(3)"),
                  ("Gender", "char(3)"), ("EmailAddress", "string"), ("AnnualIncome", "string"),
                  ("TotalChildren", "int"), ("EducationLevel", "string"), ("Occupation", "string"),
                  ("HomeOwner", "char(3)")),
    reader="quoted",
    primary_key="customerkey",
)

PRODUCTS = TableSpec(
    name="products",
    columns=_cols(("ProductKey", "int"), ("ProductSubcategoryKey", "int"), ("ProductSKU", "string"),
                  ("ProductName", "string"), ("ModelName", "string"),
                  ("ProductDescription", "string"), ("ProductColor", "string"),
                  ("ProductSize", "string"), ("ProductStyle", "string"),
                  ("ProductCost", "decimal(10,2)"), ("ProductPrice", "decimal(10,2)")),
    reader="quoted",
    primary_key="productkey",
    foreign_keys=(ForeignKey("productsubcategorykey", "product_subcategories", "productsubcategorykey"),),
)

SALES = TableSpec(
    name="sales",
    columns=_cols(("OrderDate", "date"), ("StockDate", "date"), ("OrderNumber", "string"),
                  ("ProductKey", "int"), ("CustomerKey", "int"), ("TerritoryKey", "int"),
                  ("OrderLineItem", "int"), ("OrderQuantity", "int")),
    reader="quoted",
    primary_key="ordernumber",
    foreign_keys=(
        ForeignKey("productkey", "products", "productkey"),
        ForeignKey("customerkey", "customers", "customerkey"),
        ForeignKey("territorykey", "territories", "salesterritorykey"),
    ),
)

# Parents first: the order in which a run loads the star tables.
STAR_LOAD_ORDER = (TERRITORIES, PRODUCT_SUBCATEGORIES, CUSTOMERS, PRODUCTS, SALES)
STAR_SPECS = {spec.name: spec for spec in STAR_LOAD_ORDER}

LEDGER_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("tablename", T.StringType()),
    T.StructField("timeloaded", T.TimestampType()),
])

# ---------------------------------------------------------------------------
# Video trending statistics.

# The 17 mapped columns of the cleansed statistics: (name, type).
STATISTICS_MAPPING = [
    ("video_id", "string"), ("trending_date", "string"), ("title", "string"),
    ("channel_title", "string"), ("category_id", "bigint"), ("publish_time", "string"),
    ("tags", "string"), ("views", "bigint"), ("likes", "bigint"), ("dislikes", "bigint"),
    ("comment_count", "bigint"), ("thumbnail_link", "string"), ("comments_disabled", "boolean"),
    ("ratings_disabled", "boolean"), ("video_error_or_removed", "boolean"),
    ("description", "string"), ("region", "string"),
]

_SIMPLE_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "boolean": T.BooleanType()}

RAW_STATISTICS_SCHEMA = T.StructType(
    [T.StructField(n, _SIMPLE_TYPES[t]) for n, t in STATISTICS_MAPPING]
    + [T.StructField("captured_at", T.TimestampType())]
)

CLEANSED_STATISTICS_SCHEMA = T.StructType(
    [T.StructField(n, _SIMPLE_TYPES[t]) for n, t in STATISTICS_MAPPING]
)

CATEGORY_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("snippet", T.StructType([
            T.StructField("channelId", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("assignable", T.BooleanType()),
        ])),
    ]))),
])

CATEGORY_TABLE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("snippet_channelid", T.StringType()),
    T.StructField("snippet_title", T.StringType()),
    T.StructField("snippet_assignable", T.BooleanType()),
])

NOTIFICATION_SCHEMA = T.StructType([
    T.StructField("notice_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("Records", T.ArrayType(T.StructType([
        T.StructField("eventName", T.StringType()),
        T.StructField("eventTime", T.TimestampType()),
        T.StructField("s3", T.StructType([
            T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
            T.StructField("object", T.StructType([
                T.StructField("key", T.StringType()),
                T.StructField("size", T.LongType()),
            ])),
        ])),
    ]))),
])

# Regions the statistics cleanse keeps.
STATISTICS_REGIONS = ("ca", "gb", "us")
