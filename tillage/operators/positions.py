"""Numbering rows in a global order without funnelling them through one task.

A ``row_number()`` window with no partition moves every row to a single
task. Instead the rows are sorted with a range-partitioned ``orderBy``,
written once to the shared checkpoint folder (so the partition layout stays
fixed even if a later stage is retried), counted per partition, and offset
by the counts of the partitions before them. Only the per-partition counts,
one row per partition, are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillage.runtime import scratch_root

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add ``name``: 1 for the first row in ``order``, 2 for the next, and so on.

    ``order`` must make the order total (no ties) for the numbers to be
    repeatable.
    """
    scratch_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local",
        F.monotonically_increasing_id()
        - F.shiftleft(F.spark_partition_id().cast("long"), _PARTITION_SHIFT),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a proven size bound, so a single-task window and
    # a broadcast are safe here.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + F.col("_local") + 1).cast("int")
    return numbered.withColumn(name, position).drop("_part", "_local", "_offset")
