"""Product catalogue queries and the catalogue cleaning job.

Each public query takes ``(spark, folder)`` and reads ``products`` from
``folder`` with its declared schema. ``run_catalogue_job`` is the batch job:
it writes the cleaned rows, the category summary and the quarantined rows.
The ``*_SQL`` constants state the same results in plain SQL over the raw
table; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillage.operators.catalogue import (
    availability_by_category,
    brand_inventory,
    cast_failures,
    category_summary,
    clean_catalogue,
    quality_report,
    rank_by_size,
)
from tillage.operators.duplicates import repeated_keys
from tillage.runtime import scratch_dir
from tillage.sources import read_csv, read_table, write_csv
from tillage.sources.schemas import CLEAN_PRODUCTS, PRODUCTS


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products")


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue record cleaned and enriched."""
    return clean_catalogue(_raw(spark, folder))


def product_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned category: records and rounded means, numbered largest first."""
    return rank_by_size(category_summary(clean_catalogue(_raw(spark, folder))))


def product_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row of counts validating the raw catalogue."""
    return quality_report(_raw(spark, folder))


def product_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose price or stock text is present but cannot be read as a number."""
    return cast_failures(_raw(spark, folder))


def product_availability_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned category: records, sellable records and their share."""
    return availability_by_category(clean_catalogue(_raw(spark, folder)))


def brand_inventory_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned brand: records, stock units and inventory value."""
    return brand_inventory(clean_catalogue(_raw(spark, folder)))


def product_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids delivered on more than one record, with how many distinct records."""
    return repeated_keys(_raw(spark, folder), ["ProductId"])


def catalogue_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned catalogue written as CSV to a new folder and read back with its schema."""
    target = scratch_dir(spark, "catalogue-csv")
    write_csv(clean_catalogue(_raw(spark, folder)), target)
    return read_csv(spark, target, CLEAN_PRODUCTS, multi_line=True)


def run_catalogue_job(spark: SparkSession, input_path: str, output_path: str,
                      input_format: str = "parquet", multi_line: bool = False) -> None:
    """Clean a catalogue and write ``full/``, ``summary/`` and ``rejected/`` under ``output_path``.

    ``full/`` holds every cleaned record (written in parallel), ``summary/``
    one CSV file of the category summary in position order, ``rejected/`` the
    records with unreadable price or stock. Each folder is replaced. CSV input may have its columns in
    any order, lack ``ProductId`` and hold further columns, which are kept; ``multi_line`` allows
    line breaks in its values.
    """
    if input_format == "csv":
        raw = read_csv(spark, input_path, PRODUCTS, multi_line)
    else:
        raw = spark.read.schema(PRODUCTS).parquet(input_path)
    out = output_path.rstrip("/")
    clean = clean_catalogue(raw)
    write_csv(clean, f"{out}/full")
    summary = rank_by_size(category_summary(clean))
    write_csv(summary, f"{out}/summary", single_file=True, order_by=["position"])
    write_csv(cast_failures(raw), f"{out}/rejected")


# ------------------------------------------------------ expected-result SQL

_PRICE_SQL = (
    "CASE WHEN Price IS NULL THEN 0.0 ELSE try_cast(nullif(regexp_extract(Price, "
    r"'^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) END"
)
_STOCK_NUMBER_SQL = (
    "try_cast(nullif(regexp_extract(Stock, "
    r"'^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE)"
)
_STOCK_SQL = (
    f"CASE WHEN Stock IS NULL THEN 0 WHEN trunc({_STOCK_NUMBER_SQL}) BETWEEN -2147483648 "
    f"AND 2147483647 THEN CAST(trunc({_STOCK_NUMBER_SQL}) AS INTEGER) END"
)

# Cleaned catalogue; rounding goes through the shortest decimal text, half away from zero.
CLEAN_PRODUCTS_SQL = f"""
SELECT ProductId, Name, Brand, Category, Price, Stock, Availability,
       CAST(round(CAST(CAST(Price * Stock AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE)
         AS InventoryValue,
       coalesce(Availability IN ('in_stock', 'pre_order'), false) AS IsAvailable
FROM (SELECT ProductId, trim(Name, ' ') AS Name, upper(trim(Brand, ' ')) AS Brand,
             upper(trim(Category, ' ')) AS Category, {_PRICE_SQL} AS Price,
             {_STOCK_SQL} AS Stock, Availability
      FROM products)
"""

_ROUND2 = "CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE)"

PRODUCT_CATEGORY_SUMMARY_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY TotalProducts DESC, Category ASC NULLS LAST)
               AS INTEGER) AS position
FROM (SELECT Category, count(*) AS TotalProducts,
             {_ROUND2.format(x='avg(Price)')} AS AvgPrice,
             {_ROUND2.format(x='avg(Stock)')} AS AvgStock,
             {_ROUND2.format(x='avg(InventoryValue)')} AS AvgInventoryValue
      FROM ({CLEAN_PRODUCTS_SQL}) GROUP BY Category)
"""

PRODUCT_QUALITY_REPORT_SQL = f"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE Price IS NULL) AS null_price,
       count(*) FILTER (WHERE Price IS NOT NULL AND ({_PRICE_SQL}) IS NULL) AS bad_price,
       count(*) FILTER (WHERE Stock IS NULL) AS null_stock,
       count(*) FILTER (WHERE Stock IS NOT NULL AND ({_STOCK_SQL}) IS NULL) AS bad_stock,
       count(*) FILTER (WHERE Category IS NULL) AS null_category,
       count(*) FILTER (WHERE NOT coalesce(Availability IN ('in_stock', 'pre_order'), false))
         AS unavailable,
       count(*) FILTER (WHERE Availability IS NOT NULL
         AND Availability NOT IN ('in_stock', 'pre_order')
         AND replace(lower(regexp_replace(Availability, '^\\s+|\\s+$', '', 'g')), ' ', '_')
             IN ('in_stock', 'pre_order')) AS near_miss_availability
FROM products
"""

PRODUCT_CAST_FAILURES_SQL = f"""
SELECT ProductId, Price, Stock, bad_price, bad_stock FROM (
  SELECT ProductId, Price, Stock,
         Price IS NOT NULL AND ({_PRICE_SQL}) IS NULL AS bad_price,
         Stock IS NOT NULL AND ({_STOCK_SQL}) IS NULL AS bad_stock
  FROM products)
WHERE bad_price OR bad_stock
"""

PRODUCT_AVAILABILITY_BY_CATEGORY_SQL = f"""
SELECT Category, count(*) AS products, count(*) FILTER (WHERE IsAvailable) AS available,
       count(*) FILTER (WHERE IsAvailable) / count(*) AS available_share
FROM ({CLEAN_PRODUCTS_SQL}) GROUP BY Category
"""

BRAND_INVENTORY_VALUE_SQL = f"""
SELECT Brand, count(*) AS products, CAST(sum(Stock) AS BIGINT) AS total_stock,
       sum(InventoryValue) AS total_inventory_value
FROM ({CLEAN_PRODUCTS_SQL}) GROUP BY Brand
"""

PRODUCT_ID_CONFLICTS_SQL = """
SELECT ProductId, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT ProductId, count(*) AS copies FROM products
      GROUP BY ProductId, Name, Brand, Category, Price, Stock, Availability)
GROUP BY ProductId HAVING sum(copies) >= 2
"""
