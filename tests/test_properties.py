"""Property tests: the Spark expressions agree with plain-Python statements of
the same rules on generated inputs."""

from __future__ import annotations

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillage.functions import iso_date, lenient_double, lenient_int
from tillage.operators.deliveries import joined_lines
from tillage.operators.splitting import keyed_split
from tillage.plans import deliveries
from tillage.sources import read_table

NUMBER = re.compile(r"^[ \t\n\r\f\v]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\r\f\v]*$")


def python_double(text):
    m = NUMBER.match(text) if text is not None else None
    return float(m.group(1)) if m else None


def python_int(text):
    value = python_double(text)
    if value is None or value != value or abs(value) == float("inf"):
        return None
    truncated = int(value)
    return truncated if -2**31 <= truncated <= 2**31 - 1 else None


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return datetime.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


number_texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.-+eE ,$x\t", max_size=12),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
    st.integers(min_value=-2**40, max_value=2**40).map(str),
    st.sampled_from(["NaN", "Infinity", "1.5d", "0x1F", "", " ", "1e3", "-2.7", " 12 ", "."]),
)

date_texts = st.one_of(
    st.none(),
    st.dates(min_value=datetime.date(1000, 1, 1)).map(lambda d: d.isoformat()),
    st.text(alphabet="0123456789-/ ", max_size=11),
    st.sampled_from(["2023-02-30", "2021-13-01", "0000-00-00", "31/12/2021", "2021-3-5",
                     "2024-02-29", "2023-02-29", "N/A", "unknown"]),
)

SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(number_texts, min_size=1, max_size=40))
def test_lenient_numbers_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(lenient_double("v").alias("d"), lenient_int("v").alias("i")).collect()
    for text, row in zip(texts, got):
        assert row.d == python_double(text)
        assert row.i == python_int(text)


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_dates_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(iso_date("v")).collect()]
    assert got == [python_date(t) for t in texts]


def test_keyed_split_is_balanced_and_stable(spark):
    keys = spark.range(0, 40000, numPartitions=13).select(
        (F.col("id") * 2654435761 % 10**12).alias("k"), (F.col("id") % 2).alias("flag"))
    once = keyed_split(keys, "k")
    again = keyed_split(keys.repartition(5), "k")
    a = {r.k: r.split for r in once.collect()}
    b = {r.k: r.split for r in again.collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert abs(share - 0.8) < 0.01
    by_flag = once.groupBy("flag").agg(F.avg((F.col("split") == "train").cast("double")).alias("s"))
    shares = [r.s for r in by_flag.collect()]
    assert max(shares) - min(shares) < 0.02


def test_joined_lines_counts_the_joined_stage(spark, odd):
    tables = deliveries.order_tables(spark, odd)
    stages = {r.stage: r.rows for r in deliveries.late_order_stage_counts(spark, odd).collect()}
    assert joined_lines(*tables).count() == stages["lines_joined"]
    assert read_table(spark, odd, "order_lines").count() == stages["lines_loaded"]


def test_fate_counts_equal_per_line_fates(spark, odd):
    from tillage.operators.deliveries import fate_counts, line_fates

    tables = deliveries.order_tables(spark, odd)
    per_line = {r.reason: r.n for r in line_fates(*tables).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert {r.reason: r.lines for r in fate_counts(*tables).collect()} == per_line


values = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, -0.0, 3.0, 15.0, 35.0]),
                   st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))


def python_ratio(num, den):
    # Spark orders NaN above every number, so a NaN divisor counts as positive.
    positive = den is not None and (den != den or den > 0)
    if not positive:
        return 0.0
    return None if num is None else num / den


def python_bucket(v, bounds, labels):
    if v is None or v != v:
        return labels[-1]
    for bound, label in zip(bounds, labels):
        if v < bound:
            return label
    return labels[-1]


@SETTINGS
@given(st.lists(st.tuples(values, values), min_size=1, max_size=40))
def test_guarded_ratio_and_buckets_follow_the_rule(spark, pairs):
    from tillage.functions import bucketize, guarded_ratio
    from tillage.operators.housing import AGE_BOUNDS, AGE_LABELS

    df = spark.createDataFrame(pairs, "n double, d double")
    got = df.select(guarded_ratio("n", "d").alias("r"),
                    bucketize("d", AGE_BOUNDS, AGE_LABELS).alias("b")).collect()
    for (num, den), row in zip(pairs, got):
        want = python_ratio(num, den)
        if want is None or row.r is None:
            assert row.r is None and want is None
        elif want != want:
            assert row.r != row.r
        else:
            assert row.r == want
        assert row.b == python_bucket(den, AGE_BOUNDS, AGE_LABELS)
