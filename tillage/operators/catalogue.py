"""Product catalogue cleaning and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.functions import (
    clean_text,
    default_then_parse,
    is_member,
    lenient_double,
    lenient_int,
    round_half_away,
)
from tillage.operators.positions import number_rows

# Availability values that mean a record can be sold.
SELLABLE = ("in_stock", "pre_order")


def clean_price(raw: Column | str = "Price") -> Column:
    """Missing price becomes 0.0; present text is read leniently (unreadable gives null)."""
    return default_then_parse(raw, 0.0, lenient_double)


def clean_stock(raw: Column | str = "Stock") -> Column:
    """Missing stock becomes 0; present text is read and truncated to a 32-bit integer."""
    return default_then_parse(raw, 0, lenient_int)


def clean_catalogue(raw: DataFrame) -> DataFrame:
    """Clean and enrich every record, keeping every row and any extra columns.

    ``Name`` loses outer spaces; ``Brand`` and ``Category`` lose outer spaces
    and are upper-cased; ``Price`` and ``Stock`` are defaulted, then read as
    numbers; ``InventoryValue`` is their product to 2 places; ``IsAvailable``
    is true exactly for ``in_stock`` and ``pre_order``. One projection, no
    shuffle.
    """
    cleaned = raw.withColumns({
        "Name": clean_text("Name"),
        "Brand": clean_text("Brand", upper=True),
        "Category": clean_text("Category", upper=True),
        "Price": clean_price("Price"),
        "Stock": clean_stock("Stock"),
    })
    return cleaned.withColumns({
        "InventoryValue": round_half_away(F.col("Price") * F.col("Stock"), 2),
        "IsAvailable": is_member("Availability", SELLABLE),
    })


def _exact_mean(column: str) -> Column:
    """Mean rounded half away from zero to 2 places, from an exact decimal sum.

    A group with a value beyond 18 digits before the point, or not a number, falls back to a double sum.
    """
    exact = F.col(column).cast("double").try_cast("decimal(28,10)")
    fits = F.count(exact) == F.count(column)
    return F.when(fits, F.round(F.try_avg(exact), 2).cast("double")).otherwise(round_half_away(F.avg(column), 2))


def category_summary(clean: DataFrame) -> DataFrame:
    """Per category (null its own group): records and rounded mean price, stock, value."""
    return clean.groupBy("Category").agg(
        F.count(F.lit(1)).alias("TotalProducts"),
        _exact_mean("Price").alias("AvgPrice"),
        _exact_mean("Stock").alias("AvgStock"),
        _exact_mean("InventoryValue").alias("AvgInventoryValue"),
    )


def rank_by_size(summary: DataFrame) -> DataFrame:
    """Number categories: largest first, ties by name, the null category last among its ties."""
    return number_rows(
        summary, [F.col("TotalProducts").desc(), F.col("Category").asc_nulls_last()]
    )


def near_miss(raw: Column | str, targets=SELLABLE) -> Column:
    """True when text is not one of ``targets`` but becomes one after removing outer
    white space, lower-casing and turning inner spaces into underscores."""
    c = F.col(raw) if isinstance(raw, str) else raw
    folded = F.regexp_replace(F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")), " ", "_")
    return c.isNotNull() & ~c.isin(list(targets)) & folded.isin(list(targets))


def quality_report(raw: DataFrame) -> DataFrame:
    """One row of raw-catalogue counts, all from a single aggregation."""
    price, stock = F.col("Price"), F.col("Stock")
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(price.isNull()).alias("null_price"),
        F.count_if(price.isNotNull() & lenient_double(price).isNull()).alias("bad_price"),
        F.count_if(stock.isNull()).alias("null_stock"),
        F.count_if(stock.isNotNull() & lenient_int(stock).isNull()).alias("bad_stock"),
        F.count_if(F.col("Category").isNull()).alias("null_category"),
        F.count_if(~is_member("Availability", SELLABLE)).alias("unavailable"),
        F.count_if(near_miss("Availability")).alias("near_miss_availability"),
    )


def cast_failures(raw: DataFrame) -> DataFrame:
    """Records whose price or stock text is present but unreadable, raw texts kept."""
    price, stock = F.col("Price"), F.col("Stock")
    flagged = raw.select(
        *(c for c in ("ProductId", "Price", "Stock") if c in raw.columns),
        (price.isNotNull() & lenient_double(price).isNull()).alias("bad_price"),
        (stock.isNotNull() & lenient_int(stock).isNull()).alias("bad_stock"),
    )
    return flagged.filter(F.col("bad_price") | F.col("bad_stock"))


def availability_by_category(clean: DataFrame) -> DataFrame:
    """Per category: records, available ones and the available share."""
    out = clean.groupBy("Category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("IsAvailable")).alias("available"),
    )
    return out.withColumn("available_share", F.col("available") / F.col("products"))


def brand_inventory(clean: DataFrame) -> DataFrame:
    """Per brand: records, total stock units and total inventory value (not re-rounded)."""
    return clean.groupBy("Brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum(F.col("Stock").cast("long")).alias("total_stock"),
        F.sum("InventoryValue").alias("total_inventory_value"),
    )
