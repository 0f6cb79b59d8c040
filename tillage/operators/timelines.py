"""What was open or known on a given day, from running totals of daily changes.

Rows are counted per day first, map-side, so running totals only ever order one row per calendar day (and
group), however many rows fall on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def backlog_by_day(lines: DataFrame) -> DataFrame:
    """Per calendar day between the first and last ``ordered`` date: lines open, and lines overdue.

    ``lines`` has the dates ``ordered`` (never null), ``promised`` and ``received``. A line is open from the day it is ordered until
    the day before it is received, for good if ``received`` is null. It is overdue on the open days after
    ``promised``, never if that is null. An empty table gives no days.
    """
    ordered, received = F.col("ordered"), F.col("received")
    overdue = F.when(F.col("promised").isNotNull(), F.greatest(ordered, F.date_add("promised", 1)))

    def change(starts, column):
        lasts = starts.isNotNull() & (received.isNull() | (received > starts))
        return [F.struct(F.when(lasts, day).alias("day"), *(F.lit(n if c == column else 0).alias(c) for c in ("open", "overdue")))
                for day, n in ((starts, 1), (received, -1))]

    changes = lines.select(F.inline(F.array(*change(ordered, "open"), *change(overdue, "overdue")))).where("day IS NOT NULL")
    daily = changes.groupBy("day").agg(F.sum("open").alias("open"), F.sum("overdue").alias("overdue"))
    span = lines.agg(F.min("ordered").alias("first"), F.max("ordered").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(daily, "day", "left").select(
        "day", *(F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(f"{c}_lines") for c in ("open", "overdue")))


def past_late_shares(lines: DataFrame) -> DataFrame:
    """Per order: how late its suppliers' lines had been when it was placed.

    ``lines`` has ``o_orderkey``, ``l_suppkey``, ``o_orderdate``, ``received`` and ``is_late``. A line's past is its supplier's lines
    of other orders received before the line's order date. ``lines_with_past`` counts the order's lines that have one;
    ``supplier_past_late_share`` is the mean of their shares of late lines, null if there are none.
    """
    one, own_past = F.lit(1), F.col("received") < F.col("o_orderdate")
    placed = lines.groupBy("o_orderkey", "l_suppkey", F.col("o_orderdate").alias("day")).agg(
        F.count(one).alias("lines"), F.count(F.when(own_past, one)).alias("own"),
        F.sum(F.when(own_past, F.col("is_late")).otherwise(0)).alias("own_late"))
    receipts = lines.groupBy("l_suppkey", F.col("received").alias("day")).agg(F.count(one).alias("n"), F.sum("is_late").alias("late"))
    asked = lines.select("l_suppkey", F.col("o_orderdate").alias("day")).distinct()
    before = Window.partitionBy("l_suppkey").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = asked.join(receipts, ["l_suppkey", "day"], "full").select(
        "l_suppkey", "day", F.sum("n").over(before).alias("past"), F.sum("late").over(before).alias("past_late"))
    past = F.coalesce("past", F.lit(0)) - F.col("own")
    share = F.when(past > 0, (F.coalesce("past_late", F.lit(0)) - F.col("own_late")) / past)
    shares = placed.join(known, ["l_suppkey", "day"]).select("o_orderkey", "lines", share.alias("share"))
    counted = F.sum(F.when(F.col("share").isNotNull(), F.col("lines")).otherwise(0))
    return shares.groupBy("o_orderkey").agg(
        counted.alias("lines_with_past"),
        F.try_divide(F.sum(F.col("share") * F.col("lines")), counted).alias("supplier_past_late_share"))
