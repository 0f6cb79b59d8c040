"""Merged order lines, open orders and the yearly test of the late-order model, on made-up rows."""

from __future__ import annotations

import datetime
import random

import pytest

from test_late_order_rows import LINES, rows, write_book
from tillage.operators.deliveries import ORDER_FEATURES
from tillage.plans import deliveries, delivery_forecasts


def test_open_orders_have_no_received_line(spark, tmp_path):
    book = write_book(spark, tmp_path, LINES + [(6, 1, 200, 4.0, "2021-01-06", None), (6, 2, 100, 2.0, "2021-01-08", "?"), (1, 3, 100, 9.0, "2021-01-08", None)])
    got = delivery_forecasts.open_orders(*deliveries.order_tables(spark, book))
    # Order 5 has only one usable promise, and its receipt date does not exist.
    assert rows(got) == [(5, 1.0, 2.0, 0.0), (6, 6.0, 6.0, 0.5)]


def made_up_orders(spark, years):
    rng = random.Random(4)
    made = [(float(rng.randint(1, 50)), float(rng.randint(5, 90)), rng.random(), late(rng), datetime.date(year, 5, 1))
            for year, n, late in years for _ in range(n)]
    return spark.createDataFrame(made, ", ".join(f"{c} double" for c in ORDER_FEATURES) + ", is_late int, o_orderdate date")


def test_backtest_with_single_classes(spark):
    orders = made_up_orders(spark, [(2018, 30, lambda r: 1), (2019, 40, lambda r: r.randint(0, 1)), (2021, 10, lambda r: 0)])
    first, second = delivery_forecasts.yearly_backtest(orders).orderBy("order_year").collect()
    assert (first["order_year"], first["train_orders"], first["test_orders"]) == (2019, 30, 40)
    assert first["auc"] == 0.5 and first["accuracy"] == pytest.approx(first["late_orders"] / 40)
    assert (second["order_year"], second["train_orders"], second["late_orders"], second["auc"]) == (2021, 70, 0, None)
    assert delivery_forecasts.yearly_backtest(orders.limit(0)).count() == 0
