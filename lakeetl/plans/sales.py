"""Sales reports that need history: prices in force, a dense calendar, cohorts and baskets.

Each job takes ``(spark, tables_root)`` and reads the shop tables, which hold the field text of the
shop's files.  Lines that break a declared type are left out of every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeetl.functions.scalars import month_start
from lakeetl.operators.temporal import dense_days, join_as_of
from lakeetl.plans.star import PRODUCTS_SQL, TERRITORIES_SQL, CLEAN_ORDERS_SQL, SALES_ENRICHED_SQL, one_per_key, shop_rows

#: The shop's calendar.
FIRST_DAY, LAST_DAY = "2015-01-01", "2017-06-30"


def clean_lines(orders: DataFrame) -> DataFrame:
    """Order lines whose values all have their declared types."""
    return orders.where(F.size("violations") == 0).drop("violations")


# -- profit at the price in force ---------------------------------------------------------


def product_versions(products: DataFrame) -> DataFrame:
    """Price and cost of each product from the day that ends its file's name, ``<yyyymmdd>.csv``; other files have no versions."""
    day = F.try_to_date(F.nullif(F.regexp_extract("source_file", r"([0-9]{8})\.csv$", 1), F.lit("")), "yyyyMMdd")
    return clean_lines(products).select("productkey", day.alias("valid_from"), "productprice", "productcost").where("valid_from is not null")


def profit_as_sold(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every clean order line with the product version in force on its order date, its revenue and profit.

    Lines older than all versions take the first one.  Lines without a date or a known product stay, with NULLs.
    """
    lines = clean_lines(orders).select("ordernumber", "orderlineitem", "orderdate", "productkey", "orderquantity")
    priced = join_as_of(lines, product_versions(products), "productkey", "orderdate", "valid_from", before_first=True)
    quantity = F.col("orderquantity").cast("decimal(10,0)")
    return priced.select(
        "*", (quantity * F.col("productprice")).alias("revenue"), (quantity * (F.col("productprice") - F.col("productcost"))).alias("profit")
    )


def sales_profit_as_sold(spark: SparkSession, tables_root: str) -> DataFrame:
    """Revenue and profit of every order line at the price and cost in force on its order date."""
    return profit_as_sold(shop_rows(spark, tables_root, "sales"), shop_rows(spark, tables_root, "products"))


# -- daily sales over the whole calendar -----------------------------------------------------


def daily_monitor(orders: DataFrame, products: DataFrame, territories: DataFrame, first: str = FIRST_DAY, last: str = LAST_DAY) -> DataFrame:
    """Orders and revenue by day and territory, days without sales included.

    ``revenue_28d`` covers the day and the 27 before it; ``revenue_28d_year_ago`` is its value 364 days earlier, the
    same day of the week.  A line counts with its product's latest price, and not at all without one.
    """
    prices = one_per_key(products, "productkey").select("productkey", "productprice")
    lines = clean_lines(orders).join(prices, "productkey").withColumn("revenue", F.col("orderquantity").cast("decimal(10,0)") * F.col("productprice"))
    lines = lines.where(F.col("revenue").isNotNull() & F.col("orderdate").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    sold = lines.groupBy(F.col("orderdate").alias("day"), "territorykey").agg(F.count_distinct("ordernumber").alias("orders"), F.sum("revenue").alias("revenue"))
    known = territories.where("salesterritorykey is not null").select(F.col("salesterritorykey").alias("territorykey")).distinct()
    days = dense_days(known, first, last).join(sold, ["day", "territorykey"], "left")
    days = days.select("day", "territorykey", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), F.coalesce("revenue", F.lit(0).cast("decimal(31,2)")).alias("revenue"))
    # One row for every day, so days can be counted as rows.
    by_day = Window.partitionBy("territorykey").orderBy("day")
    recent = days.withColumn("revenue_28d", F.sum("revenue").over(by_day.rowsBetween(-27, 0)))
    return recent.withColumn("revenue_28d_year_ago", F.lag("revenue_28d", 364).over(by_day))


def sales_daily_monitor(spark: SparkSession, tables_root: str) -> DataFrame:
    """Daily orders and revenue per territory with a four-week total and its value a year before."""
    return daily_monitor(*(shop_rows(spark, tables_root, t) for t in ("sales", "products", "territories")))


# -- baskets ---------------------------------------------------------------------------------------


def bought_together(orders: DataFrame) -> DataFrame:
    """Pairs of products in the same order: how many orders hold both, and how much more often than chance (``lift``).

    Repeated products in an order count once.  Pairs are joined and counted within each map
    task first, so an order is never gathered in one place and a very large one is split like any skewed join key.
    """
    held = clean_lines(orders).where("productkey is not null and ordernumber is not null").select("ordernumber", "productkey").distinct()
    single = held.groupBy("productkey").agg(F.count("*").alias("n"))
    a, b = (held.select("ordernumber", F.col("productkey").alias(c)) for c in ("product_a", "product_b"))
    pairs = a.join(b, "ordernumber").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("productkey").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    every = held.select(F.count_distinct("ordernumber")).scalar()
    lift = F.col("orders").cast("double") * every / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("product_a", "product_b", "orders", lift.alias("lift"))


def products_bought_together(spark: SparkSession, tables_root: str) -> DataFrame:
    """Products that customers buy in the same order, and how much more often than chance."""
    return bought_together(shop_rows(spark, tables_root, "sales"))


# -- cohorts ---------------------------------------------------------------------------------------


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each month's new customers who order in each later month; repeated lines change nothing."""
    lines = clean_lines(orders).where("customerkey is not null and orderdate is not null")
    # A customer has one row for each active month, however many lines.
    active = lines.select("customerkey", month_start("orderdate").alias("month")).distinct()
    first = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customerkey")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = first.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def customer_cohort_retention(spark: SparkSession, tables_root: str) -> DataFrame:
    """Share of each month's new customers who order again in later months."""
    return cohort_retention(shop_rows(spark, tables_root, "sales"))


# -- reference SQL (DuckDB) over the shop tables, used by the tests ----------------------------------

SALES_PROFIT_AS_SOLD_SQL = f"""
WITH v AS (SELECT productkey, valid_from, productprice, productcost FROM (
        SELECT *, row_number() OVER (PARTITION BY productkey, valid_from ORDER BY productprice DESC NULLS LAST, productcost DESC NULLS LAST) AS n
        FROM (SELECT *, CAST(try_strptime(nullif(regexp_extract(source_file, '([0-9]{{8}})\\.csv$', 1), ''), '%Y%m%d') AS DATE) AS valid_from
              FROM ({PRODUCTS_SQL}) WHERE len(violations) = 0) WHERE valid_from IS NOT NULL) WHERE n = 1),
o AS (SELECT *, row_number() OVER () AS line FROM ({CLEAN_ORDERS_SQL})),
m AS (SELECT o.line, v.*, row_number() OVER (PARTITION BY o.line ORDER BY v.valid_from > o.orderdate,
             CASE WHEN v.valid_from <= o.orderdate THEN o.orderdate - v.valid_from ELSE v.valid_from - o.orderdate END) AS n
      FROM o JOIN v ON v.productkey = o.productkey AND o.orderdate IS NOT NULL)
SELECT o.ordernumber, o.orderlineitem, o.orderdate, o.productkey, o.orderquantity, m.valid_from, m.productprice, m.productcost,
       CAST(o.orderquantity AS DECIMAL(10,0)) * m.productprice AS revenue,
       CAST(o.orderquantity AS DECIMAL(10,0)) * (m.productprice - m.productcost) AS profit
FROM o LEFT JOIN m ON m.line = o.line AND m.n = 1
"""

SALES_DAILY_MONITOR_SQL = f"""
WITH s AS (SELECT orderdate, territorykey, count(DISTINCT ordernumber) AS orders, sum(revenue) AS revenue
           FROM ({SALES_ENRICHED_SQL}) WHERE revenue IS NOT NULL GROUP BY 1, 2),
g AS (SELECT CAST(d AS DATE) AS day, t AS territorykey
      FROM range(DATE '{FIRST_DAY}', DATE '{LAST_DAY}' + 1, INTERVAL 1 DAY) r(d),
           (SELECT DISTINCT salesterritorykey AS t FROM ({TERRITORIES_SQL}) WHERE salesterritorykey IS NOT NULL)),
f AS (SELECT g.day, g.territorykey, coalesce(s.orders, 0) AS orders, coalesce(s.revenue, 0) AS revenue
      FROM g LEFT JOIN s ON s.orderdate = g.day AND s.territorykey = g.territorykey),
r AS (SELECT *, sum(revenue) OVER (PARTITION BY territorykey ORDER BY day RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS revenue_28d FROM f)
SELECT r.*, y.revenue_28d AS revenue_28d_year_ago FROM r LEFT JOIN r y ON y.territorykey = r.territorykey AND y.day = r.day - 364
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH h AS (SELECT DISTINCT ordernumber, productkey FROM ({CLEAN_ORDERS_SQL}) WHERE productkey IS NOT NULL),
n AS (SELECT productkey, count(*) AS n FROM h GROUP BY 1)
SELECT a.productkey AS product_a, b.productkey AS product_b, count(*) AS orders,
       count(*) * (SELECT count(DISTINCT ordernumber) FROM h)::DOUBLE / (any_value(x.n) * any_value(y.n)) AS lift
FROM h a JOIN h b ON a.ordernumber = b.ordernumber AND a.productkey < b.productkey
JOIN n x ON x.productkey = a.productkey JOIN n y ON y.productkey = b.productkey GROUP BY 1, 2
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH l AS (SELECT customerkey, orderdate, min(orderdate) OVER (PARTITION BY customerkey) AS first
           FROM ({CLEAN_ORDERS_SQL}) WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL),
c AS (SELECT CAST(date_trunc('month', first) AS DATE) AS cohort_month,
             CAST(date_diff('month', date_trunc('month', first), date_trunc('month', orderdate)) AS INTEGER) AS months_since,
             count(DISTINCT customerkey) AS customers FROM l GROUP BY 1, 2),
z AS (SELECT CAST(date_trunc('month', first) AS DATE) AS cohort_month, count(DISTINCT customerkey) AS cohort_size FROM l GROUP BY 1)
SELECT cohort_month, months_since, customers, cohort_size, customers / cohort_size AS retention FROM c JOIN z USING (cohort_month)
"""
