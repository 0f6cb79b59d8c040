"""Late-order queries on a small made-up order book with the expected rows typed out."""

from __future__ import annotations

import pytest

from tillage.plans import deliveries
from tillage.sources import schemas

ORDERS = [(1, 10), (2, 10), (3, None), (4, 20), (5, 10), (6, 10)]
CUSTOMERS = [(10, 1), (20, None)]
SUPPLIERS = [(100, 1), (200, 2)]
# Order, line number, supplier, quantity, promised date, received date; every order is of 2021-01-01.
LINES = [
    (1, 1, 100, 5.0, "2021-01-11", "2021-01-12"),
    (1, 2, 200, 3.0, "2021-01-21", "2021-01-21"),
    (2, 1, 200, 2.0, "2020-12-30", "2021-01-02"),
    (2, 1, 200, 2.0, "2020-12-30", "2021-01-02"),
    (2, 2, 100, 1.0, "2021-01-03", "2021-01-01"),
    (3, 1, 100, 1.0, "2021-01-03", "2021-01-04"),
    (4, 1, 100, 1.0, "2021-01-03", "2021-01-04"),
    (5, 1, 100, 1.0, "2021-01-03", "2021-02-30"),
    (5, 2, 100, 1.0, "2021-01-03\n", "2021-01-04"),
    (5, 3, 100, None, "2021-01-03", "2021-01-04"),
    (6, 1, 999, 1.0, "2021-01-03", "2021-01-04"),
    (77, 1, 100, 1.0, "2021-01-03", "2021-01-04"),
]


def write_book(spark, folder, lines) -> str:
    tables = {
        "purchase_orders": (schemas.PURCHASE_ORDERS, [
            {"o_orderkey": o, "o_custkey": c, "o_orderdate": "2021-01-01"} for o, c in ORDERS]),
        "customer_accounts": (schemas.CUSTOMER_ACCOUNTS, [{"c_custkey": c, "c_nationkey": n} for c, n in CUSTOMERS]),
        "supplier_accounts": (schemas.SUPPLIER_ACCOUNTS, [{"s_suppkey": s, "s_nationkey": n} for s, n in SUPPLIERS]),
        "order_lines": (schemas.ORDER_LINES, [
            dict(zip(("l_orderkey", "l_linenumber", "l_suppkey", "l_quantity", "l_commitdate", "l_receiptdate"), line))
            for line in lines]),
    }
    for name, (schema, rows) in tables.items():
        full = [tuple(r.get(c) for c in schema.names) for r in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_expected_rows(spark, tmp_path):
    book = write_book(spark, tmp_path, LINES)
    assert rows(deliveries.late_order_features(spark, book)) == [
        (1, 8.0, 15.0, 0.5, 0.5, 0),
        (2, 5.0, pytest.approx(-2 / 3), pytest.approx(2 / 3), pytest.approx(2 / 3), 1),
    ]
    assert rows(deliveries.late_order_class_counts(spark, book)) == [(0, 1), (1, 1)]
    assert rows(deliveries.customer_late_orders(spark, book)) == [(10, 2, 1)]
    assert dict(rows(deliveries.late_order_stage_counts(spark, book))) == {
        "lines_loaded": 12, "lines_joined": 9, "lines_usable": 5, "orders": 2}
    assert rows(deliveries.repeated_order_lines(spark, book)) == [(2, 1, 2, 1)]


def test_no_lines(spark, tmp_path):
    book = write_book(spark, tmp_path, [])
    assert rows(deliveries.late_order_features(spark, book)) == []
    assert dict(rows(deliveries.late_order_stage_counts(spark, book))) == {
        "lines_loaded": 0, "lines_joined": 0, "lines_usable": 0, "orders": 0}
