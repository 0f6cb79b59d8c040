"""Order-book reports against their expected-result SQL and on typed-out rows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, duck
from test_late_order_rows import rows
from tillage.operators.timelines import backlog_by_day, past_late_shares
from test_order_versions import made_up_orders
from tillage.plans import deliveries, delivery_forecasts, delivery_models, order_reports


def day(n):
    return None if n is None else datetime.date(2021, 1, n)


@pytest.mark.parametrize("which", ["odd", "sf001"])
@pytest.mark.parametrize("name", ["order_backlog_by_day", "late_order_history_features"])
def test_matches_expected_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(getattr(order_reports, name)(spark, folder), folder, getattr(order_reports, f"{name.upper()}_SQL"), places=9)


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_category_sales_match_expected_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r[:2]: r[2:] for r in map(tuple, order_reports.category_monthly_sales(spark, folder).collect())}
    want = {r[:2]: r[2:] for r in duck(folder).execute(order_reports.CATEGORY_MONTHLY_SALES_SQL).fetchall()}
    assert got.keys() == want.keys()
    for key, (lines, sales) in want.items():
        assert got[key] == (lines, None if sales is None else pytest.approx(sales, rel=1e-9))
    assert sum(n for n, _ in got.values()) == deliveries.current_order_lines(spark, folder).count()


def test_backlog_of_a_few_lines(spark):
    # Ordered, promised, received: on time; late; never received; received at once; promised before it was ordered.
    lines = [(1, 3, 3), (1, 2, 5), (2, None, None), (6, 6, 6), (4, 1, 6)]
    made = spark.createDataFrame([tuple(map(day, r)) for r in lines], "ordered date, promised date, received date")
    assert rows(backlog_by_day(made)) == [
        (day(1), 2, 0), (day(2), 3, 0), (day(3), 2, 1), (day(4), 3, 2), (day(5), 2, 1), (day(6), 1, 0)]
    assert backlog_by_day(made.limit(0)).isEmpty()


def test_past_leaves_out_the_order_itself_and_the_same_day(spark):
    lines = [(1, 7, 1, 2, 1), (2, 7, 1, 3, 0), (3, 7, 3, 2, 1), (3, 7, 3, 9, 1), (4, 7, 4, 9, 0), (4, 8, 4, 9, 0)]
    made = spark.createDataFrame(
        [(o, s, day(placed), day(received), late) for o, s, placed, received, late in lines],
        "o_orderkey long, l_suppkey long, o_orderdate date, received date, is_late int")
    assert rows(past_late_shares(made)) == [
        (1, 0, None), (2, 0, None), (3, 2, 1.0), (4, 1, pytest.approx(2 / 3))]


def test_history_is_judged_on_the_latest_year(spark):
    orders = made_up_orders(spark, [(2018, 60, lambda r: r.randint(0, 1)), (2019, 60, lambda r: r.randint(0, 1)), (2021, 40, lambda r: r.randint(0, 1))])
    # Made up: a record that mostly gives the label away.
    told = orders.withColumn("past", F.when(F.col("total_volume") % 5 == 0, 0.5).otherwise(F.col("is_late") * 0.6 + 0.2))
    without, with_history = delivery_forecasts.compare_with_history(told, "past").collect()
    assert without[:3] == ("Without history", 120, 40) and with_history[:3] == ("With history", 120, 40)
    assert with_history["auc"] > 0.9 > without["auc"]
    one_year = told.where("o_orderdate > '2020-01-01'")
    assert delivery_forecasts.compare_with_history(one_year, "past").isEmpty()
    assert delivery_forecasts.compare_with_history(told.limit(0), "past").isEmpty()
    one_class = told.where("o_orderdate > '2020-01-01' OR is_late = 1")
    assert [r["auc"] for r in delivery_forecasts.compare_with_history(one_class, "past").collect()] == [0.5, 0.5]


def test_history_models_of_the_order_book(spark, sf001):
    got = delivery_forecasts.late_order_history_models(spark, sf001).collect()
    assert [r["model"] for r in got] == ["Without history", "With history"]
    assert len({(r["train_orders"], r["test_orders"]) for r in got}) == 1


def test_prediction_files_keep_every_value(spark, sf0001):
    got = delivery_models.late_order_prediction_files(spark, sf0001)
    for name, exported in (("Logistic Regression", delivery_models.late_order_lr_predictions),
                           ("Random Forest", delivery_models.late_order_rf_predictions)):
        assert rows(got.where(F.col("model") == name).drop("model")) == rows(exported(spark, sf0001))
