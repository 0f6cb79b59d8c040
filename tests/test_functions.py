"""Column functions on small hand-made inputs, including the awkward cases."""

from __future__ import annotations

import math

import pytest

from tillage.functions import (
    after_flag,
    bucketize,
    clean_text,
    guarded_ratio,
    haversine_km,
    is_member,
    iso_date,
    lenient_double,
    lenient_int,
    mismatch_flag,
    round_half_away,
    threshold_label,
)
from tillage.operators.catalogue import clean_price, clean_stock, near_miss
from tillage.operators.housing import (
    AGE_BOUNDS, AGE_LABELS, INCOME_BOUNDS, INCOME_LABELS, VALUE_BOUNDS, VALUE_LABELS,
)


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def column(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_clean_text(spark):
    df = one_col(spark, [" acme ", None, "\tx y\t", "straße"], "string")
    assert column(df, clean_text("v", upper=True)) == ["ACME", None, "\tX Y\t", "STRASSE"]
    assert column(df, clean_text("v")) == ["acme", None, "\tx y\t", "straße"]


def test_lenient_numbers(spark):
    texts = ["1.5", " 12 ", "1e3", "-2.7", "2.7", "+3", ".5", "1.", "x", "", "N/A", "12,50",
             "$19.99", "1.2.3", "NaN", "Infinity", "1.5d", "0x10", "99999999999", None]
    df = one_col(spark, texts, "string")
    doubles = column(df, lenient_double("v"))
    assert doubles[:8] == [1.5, 12.0, 1000.0, -2.7, 2.7, 3.0, 0.5, 1.0]
    assert doubles[8:18] == [None] * 10
    assert doubles[18] == 99999999999.0 and doubles[19] is None
    ints = column(df, lenient_int("v"))
    assert ints[:8] == [1, 12, 1000, -2, 2, 3, 0, 1]
    assert ints[18] is None  # beyond 32 bits


def test_price_and_stock_defaults(spark):
    df = spark.createDataFrame([(None, None), ("x", "many"), ("1.5", "2.7"), ("", "")],
                               "p string, s string")
    assert column(df, clean_price("p")) == [0.0, None, 1.5, None]
    assert column(df, clean_stock("s")) == [0, None, 2, None]


def test_round_half_away(spark):
    df = one_col(spark, [1.005, 2.675, -1.005, 0.125], "double")
    assert column(df, round_half_away("v", 2)) == [1.01, 2.68, -1.01, 0.13]


def test_membership_and_near_miss(spark):
    df = one_col(spark, ["pre_order", "IN_STOCK", " pre_order", None, "In Stock ", "discontinued"],
                 "string")
    assert column(df, is_member("v", ["in_stock", "pre_order"])) == [
        True, False, False, False, False, False]
    assert column(df, near_miss("v")) == [False, True, True, False, True, False]


def test_iso_date(spark):
    df = one_col(spark, ["2021-03-05", "2023-02-30", "2021-3-5", "2021", "31/12/2021", "",
                         "N/A", "0000-00-00", "2021-13-01", " 2021-03-05", None], "string")
    got = [str(d) if d else None for d in column(df, iso_date("v"))]
    assert got == ["2021-03-05"] + [None] * 10


def test_flags(spark):
    df = spark.createDataFrame(
        [("2021-01-01", "2021-01-02", 1, 1), ("2021-01-02", "2021-01-02", 1, 2),
         ("2021-01-03", "2021-01-02", None, None), (None, "2021-01-02", 3, 3)],
        "r string, c string, a int, b int")
    d = df.select(iso_date("r").alias("r"), iso_date("c").alias("c"), "a", "b")
    assert column(d, after_flag("r", "c")) == [0, 0, 1, None]
    assert column(d, mismatch_flag("a", "b")) == [0, 1, 1, 0]
    r = one_col(spark, [0.5, 2 / 3, 0.4], "double")
    assert column(r, threshold_label("v")) == [0, 1, 0]


def test_guarded_ratio(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (1.0, -2.0), (None, 0.0), (None, 2.0),
                                (3.0, 2.0)], "n double, d double")
    assert column(df, guarded_ratio("n", "d")) == [0.0, 0.0, 0.0, 0.0, None, 1.5]


def test_buckets(spark):
    age = one_col(spark, [14.0, 15.0, 35.0, None, float("nan")], "double")
    assert column(age, bucketize("v", AGE_BOUNDS, AGE_LABELS)) == [
        "novo", "estabelecido", "maduro", "maduro", "maduro"]
    income = one_col(spark, [2.99, 3.0, 5.0, 7.0], "double")
    assert column(income, bucketize("v", INCOME_BOUNDS, INCOME_LABELS)) == [
        "baixa", "media_baixa", "media_alta", "alta"]
    value = one_col(spark, [99999.0, 100000.0, 400000.0, 500001.0], "double")
    assert column(value, bucketize("v", VALUE_BOUNDS, VALUE_LABELS)) == [
        "0_ate_100k", "1_100k_a_150k", "5_acima_400k", "5_acima_400k"]
    with pytest.raises(ValueError):
        bucketize("v", (1,), ("a",))


def test_haversine(spark):
    df = spark.createDataFrame([(34.0522, -118.2437), (35.0522, -118.2437), (None, -118.0),
                                (-34.0522, 61.7563)], "lat double, lon double")
    d = column(df, haversine_km("lat", "lon", 34.0522, -118.2437))
    assert d[0] == 0.0
    assert d[1] == pytest.approx(111.194927, abs=1e-6)
    assert d[2] is None
    # Near the antipode, rounding differs between machines.
    assert d[3] == pytest.approx(math.pi * 6371.0, abs=0.001)
