"""Reports over the order book: backlog per day, sales per category, suppliers' record at order time.

Each public function takes ``(spark, folder)``. The ``*_SQL`` constants state the same results in plain SQL
over the raw tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.functions import iso_date
from tillage.operators.catalogue import clean_catalogue
from tillage.operators.deliveries import line_features
from tillage.operators.timelines import backlog_by_day, past_late_shares
from tillage.plans.catalogue import CLEAN_PRODUCTS_SQL
from tillage.plans.deliveries import CURRENT_ORDER_LINES_SQL, USABLE_LINES_SQL, current_order_lines, order_tables
from tillage.sources import read_table


def _order_dates(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_table(spark, folder, "purchase_orders")
    return orders.select(F.col("o_orderkey").alias("l_orderkey"), iso_date("o_orderdate").alias("ordered"))


def order_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """For every day, the order lines customers were still waiting for, and those of them that were overdue."""
    lines = current_order_lines(spark, folder).select(
        "l_orderkey", iso_date("l_commitdate").alias("promised"), iso_date("l_receiptdate").alias("received"))
    return backlog_by_day(lines.join(_order_dates(spark, folder).where("ordered IS NOT NULL"), "l_orderkey"))


def product_categories(products: DataFrame) -> DataFrame:
    """One row per ``ProductId`` of the cleaned ``products``: its Category, null where its records disagree."""
    agreed = (F.count("Category") == F.count(F.lit(1))) & (F.min("Category") == F.max("Category"))
    return products.groupBy("ProductId").agg(F.when(agreed, F.min("Category")).alias("Category"))


def category_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and net sales per catalogue category and order month; what is unknown has null in its place."""
    lines = current_order_lines(spark, folder).select(
        "l_orderkey", F.col("l_partkey").alias("ProductId"),
        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("net"))
    categories = product_categories(clean_catalogue(read_table(spark, folder, "products")))
    placed = lines.join(_order_dates(spark, folder), "l_orderkey", "left").join(categories, "ProductId", "left")
    return placed.groupBy("Category", F.trunc("ordered", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net").alias("net_sales"))


def late_order_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelled order, its suppliers' share of late lines as known when the order was placed."""
    lines, *others = order_tables(spark, folder)
    dated = lines.withColumn("received", iso_date("l_receiptdate"))
    return past_late_shares(line_features(dated, *others, carry=("received",)))


# ------------------------------------------------------------ expected results

_ISO_DATE_SQL = "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({x} AS DATE) END"

ORDER_BACKLOG_BY_DAY_SQL = f"""
WITH dated AS (
  SELECT {_ISO_DATE_SQL.format(x='o_orderdate')} AS ordered, {_ISO_DATE_SQL.format(x='l_commitdate')} AS promised,
         {_ISO_DATE_SQL.format(x='l_receiptdate')} AS received
  FROM ({CURRENT_ORDER_LINES_SQL}) JOIN purchase_orders ON l_orderkey = o_orderkey),
lines AS (SELECT * FROM dated WHERE ordered IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(ordered), max(ordered), INTERVAL 1 DAY)) AS DATE) AS day FROM lines)
SELECT day, count(ordered) AS open_lines, count(*) FILTER (WHERE promised < day) AS overdue_lines
FROM days LEFT JOIN lines ON ordered <= day AND (received > day OR received IS NULL)
GROUP BY day
"""

CATEGORY_MONTHLY_SALES_SQL = f"""
WITH categories AS (
  SELECT ProductId, CASE WHEN count(DISTINCT Category) = 1 AND count(Category) = count(*) THEN any_value(Category) END AS Category
  FROM ({CLEAN_PRODUCTS_SQL}) GROUP BY ProductId)
SELECT Category, CAST(date_trunc('month', {_ISO_DATE_SQL.format(x='o_orderdate')}) AS DATE) AS order_month,
       count(*) AS lines, sum(l_extendedprice * (1 - l_discount)) AS net_sales
FROM ({CURRENT_ORDER_LINES_SQL}) LEFT JOIN purchase_orders ON l_orderkey = o_orderkey
LEFT JOIN categories ON l_partkey = ProductId
GROUP BY ALL
"""

_RECEIVED_LINES_SQL = USABLE_LINES_SQL.replace("SELECT o.o_orderkey,", "SELECT l.receipt_d AS received, o.o_orderkey,", 1)

LATE_ORDER_HISTORY_FEATURES_SQL = f"""
WITH lines AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM ({_RECEIVED_LINES_SQL})),
shares AS (
  SELECT l.line, any_value(l.o_orderkey) AS o_orderkey, avg(p.is_late) AS share
  FROM lines l LEFT JOIN lines p
    ON p.l_suppkey = l.l_suppkey AND p.o_orderkey <> l.o_orderkey AND p.received < l.o_orderdate
  GROUP BY l.line)
SELECT o_orderkey, count(share) AS lines_with_past, avg(share) AS supplier_past_late_share
FROM shares GROUP BY o_orderkey
"""
