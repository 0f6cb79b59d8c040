"""Delimited text is read by header name, and values without a written form are refused."""

from __future__ import annotations

import pytest

from tillage.functions.dates import iso_date
from tillage.operators.catalogue import category_summary


def test_date_with_line_break_is_no_date(spark):
    df = spark.createDataFrame([("2021-03-05",), ("2021-03-05\n",)], "t string")
    assert [r[0] is None for r in df.select(iso_date("t")).collect()] == [False, True]


def test_mean_of_a_tie_rounds_away_from_zero(spark):
    rows = [("A", 0.01, 1, 1.0), ("A", 2.32, 2, 1.0), ("B", 1e300, 1, 2.5), ("C", None, None, None)]
    df = spark.createDataFrame(rows, "Category string, Price double, Stock int, InventoryValue double")
    got = {r.Category: r for r in category_summary(df).collect()}
    assert (got["A"].AvgPrice, got["A"].AvgStock) == (1.17, 1.5)
    assert got["B"].AvgPrice == 1e300 and got["C"].AvgPrice is None


def test_empty_order_book(spark, tmp_path):
    from tillage.plans.deliveries import late_order_majority_baseline, late_order_stage_counts
    from tillage.sources.schemas import TABLES

    for name in ("order_lines", "purchase_orders", "supplier_accounts", "customer_accounts"):
        spark.createDataFrame([], TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert {tuple(r) for r in late_order_stage_counts(spark, str(tmp_path)).collect()} == {
        (stage, 0) for stage in ("lines_loaded", "lines_joined", "lines_usable", "orders")}
    assert [r.accuracy for r in late_order_majority_baseline(spark, str(tmp_path)).collect()] == [None]
