"""A hot supplier and a hot customer: with broadcasts off and a low skew
threshold, adaptive execution splits the skewed join partitions, and the
results still equal the expected-result SQL."""

from __future__ import annotations

import contextlib
import io
import random

import duckdb

from helpers import normalise
from tillage.operators.deliveries import line_features, order_features, order_rollup
from tillage.plans import deliveries
from tillage.sources.schemas import (
    CUSTOMER_ACCOUNTS, ORDER_LINES, PURCHASE_ORDERS, SUPPLIER_ACCOUNTS,
)


def skewed_tables(spark):
    # Made-up order book: supplier 1 ships a third of all lines, customer 7
    # places a third of orders; a few rows carry junk dates or missing values.
    rnd = random.Random(7)
    customers = [(c, f"c{c}", None, c % 5 if c % 11 else None, None, 1.0, None, None)
                 for c in range(1, 41)]
    suppliers = [(s, f"s{s}", None, s % 5, None, 1.0, None) for s in range(1, 31)]
    orders, lines = [], []
    for o in range(1, 1201):
        cust = 7 if o % 3 == 0 else rnd.randint(1, 45)
        day = 1 + o % 27
        orders.append((o, cust, "F", 10.0, f"2021-03-{day:02d}" if o % 97 else "N/A",
                       "1-URGENT", "clerk", 0, None))
        for n in range(1, rnd.randint(2, 7)):
            supp = 1 if rnd.random() < 1 / 3 else rnd.randint(2, 32)
            commit = f"2021-04-{rnd.randint(1, 28):02d}"
            receipt = f"2021-04-{rnd.randint(1, 30):02d}" if rnd.random() > 0.02 else ""
            quantity = float(rnd.randint(1, 50)) if n % 13 else None
            if o == 11 and n == 1:
                quantity = float("nan")  # made-up unreadable quantity, kept as the value it is
            lines.append((o, 1, supp, n, quantity,
                          1.0, 0.0, 0.0, "N", "O", "2021-03-30", commit, receipt,
                          "NONE", "AIR", "x"))
    return (spark.createDataFrame(lines, ORDER_LINES), spark.createDataFrame(orders, PURCHASE_ORDERS),
            spark.createDataFrame(suppliers, SUPPLIER_ACCOUNTS),
            spark.createDataFrame(customers, CUSTOMER_ACCOUNTS))


def test_skewed_joins_are_split_and_exact(spark):
    tables = skewed_tables(spark)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        result = order_rollup(line_features(*tables))
        rows = result.collect()
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            result.explain()
        final_plan = out.getvalue()
        combined_rows = order_features(*tables).collect()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "isFinalPlan=true" in final_plan
    assert "skew=true" in final_plan

    con = duckdb.connect()
    for name, df in zip(("order_lines", "purchase_orders", "supplier_accounts",
                         "customer_accounts"), tables):
        con.register(name, df.toArrow())
    want = con.execute(deliveries.LATE_ORDER_FEATURES_SQL).fetchall()
    assert normalise(rows, 9) == normalise(want, 9)
    assert normalise(combined_rows, 9) == normalise(want, 9)
