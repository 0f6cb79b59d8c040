"""Physical plans: no Python in the hot path, no cartesian products, filters and
column pruning reach the scans, and the per-order rollup reuses the join's
partitioning."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tillage.operators.positions import number_rows
from tillage.plans import catalogue, deliveries, housing


def plan_text(df, mode: str = "formatted") -> str:
    """What ``explain`` prints for the physical plan."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("fn", [catalogue.clean_products, catalogue.product_category_summary,
                                deliveries.late_order_features, deliveries.late_order_join_losses,
                                housing.housing_features, housing.housing_band_shares])
def test_no_python_or_cartesian(spark, sf0001, fn):
    text = plan_text(fn(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_line_scan_is_pruned_and_filtered(spark, sf0001):
    formatted = plan_text(deliveries.late_line_features(spark, sf0001))
    assert "PushedFilters: [IsNotNull(l_quantity)" in formatted
    line_scan = [b for b in formatted.split("\n\n") if "order_lines.parquet" in b][0]
    assert "l_comment" not in line_scan and "l_shipinstruct" not in line_scan


def test_lines_are_combined_per_order_before_the_order_join(spark, sf0001):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "-1")
    try:
        text = plan_text(deliveries.late_order_features(spark, sf0001))
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    tree = [line.strip("+-: ").split(" (")[0] for line in text.split("\n\n")[0].splitlines()]
    # Lines shuffle by supplier for the supplier join, then as partially combined rows
    # by order and supplier nation, and once more by order key for the order join; orders
    # join customers (two exchanges) and then move by order key. The final aggregation
    # reuses the partitioning of the order join: seven exchanges in all.
    assert tree.count("Exchange") == 7
    # Lines meet their order only after they are combined, and nothing gathers a list per order.
    combined = tree.index("HashAggregate", tree.index("SortMergeJoin Inner"))
    assert tree[combined + 1:combined + 3] == ["Exchange", "HashAggregate"]
    assert "collect_list" not in text


def test_number_rows_matches_sorting(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g"))
    numbered = number_rows(df, [F.col("g").desc(), F.col("k")])
    got = [(r.g, r.k, r.position) for r in numbered.collect()]
    want = sorted(((g, k) for g, k, _ in got), key=lambda t: (-t[0], t[1]))
    assert sorted(got, key=lambda t: t[2]) == [(g, k, i + 1) for i, (g, k) in enumerate(want)]
