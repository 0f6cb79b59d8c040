"""Delimited text sources and sinks: lossless round trips on awkward values."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tillage.plans import catalogue, deliveries, housing
from tillage.sources import (
    read_table,
)
from tillage.sources.schemas import CLEAN_PRODUCTS, HOUSING_FEATURES, ORDER_LINES


def multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def awkward_catalogue(spark):
    # Made-up records whose text exercises quoting: commas, quotes, line breaks,
    # outer and inner white space, tabs, backslashes, Unicode, empty and null.
    rows = [
        (1, 'Widget, "deluxe"', "ACME", "TOOLS", 1.5, 2, "in_stock", 3.0, True),
        (2, "  padded  ", " ", "", 0.0, 0, "", 0.0, False),
        (3, "line\nbreak\r\nand more", None, None, None, None, None, None, False),
        (4, "tab\there\\", "\\\"", "漢字 é", -1.25, -3, " pre_order", 3.75, False),
        (5, "", "quote\"inside", "a,b", 1.0e20, 2147483647, "in_stock", 1.0e20, True),
        (6, None, "", " ", 0.1, 1, None, 0.1, False),
    ]
    return spark.createDataFrame(rows, CLEAN_PRODUCTS)


def test_catalogue_round_trip_query(spark, odd):
    back = catalogue.catalogue_csv_round_trip(spark, odd)
    assert multiset(back) == multiset(catalogue.clean_products(spark, odd))


def test_housing_round_trip_is_bit_equal(spark, odd):
    back = housing.housing_csv_round_trip(spark, odd)
    assert back.schema == HOUSING_FEATURES
    assert multiset(back) == multiset(housing.housing_features(spark, odd))


def test_tbl_round_trip(spark, odd):
    back = deliveries.order_lines_tbl_round_trip(spark, odd)
    assert back.schema == ORDER_LINES
    src = read_table(spark, odd, "order_lines")
    # The format cannot tell an empty text from a missing one.
    blank_to_null = src.select(*[
        F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in src.schema.fields
    ])
    assert multiset(back) == multiset(blank_to_null)
