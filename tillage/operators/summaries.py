"""Grouped counts, rates and shares.

Every aggregate here is decomposable (count, sum, mean), so Spark combines
rows map-side before the shuffle: a key that holds a third of all rows
still sends one partial row per task, not a third of the data to one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rate_by(
    df: DataFrame,
    keys: Sequence[str | Column],
    flag: str,
    total_name: str = "lines",
    hits_name: str = "late_lines",
    share_name: str | None = "late_share",
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per group: rows, rows whose 0/1 ``flag`` is 1, and their share."""
    aggs = [F.count(F.lit(1)).alias(total_name), F.sum(F.col(flag)).cast("long").alias(hits_name)]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    out = df.groupBy(*keys).agg(*aggs)
    if share_name:
        out = out.withColumn(share_name, F.col(hits_name) / F.col(total_name))
        ordered = [c for c in out.columns if c not in (extra or {})]
        out = out.select(*ordered, *(extra or {}).keys())
    return out


def class_counts(df: DataFrame, label: str, count_name: str = "n") -> DataFrame:
    """Rows per label value."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias(count_name))


def class_shares(df: DataFrame, label: str, count_name: str = "n", pct_name: str = "pct",
                 places: int = 1) -> DataFrame:
    """Rows per label and their percentage of all rows, rounded half away from zero.

    The total comes from the grouped counts, one row per class, so the window
    over them is tiny.
    """
    counts = class_counts(df, label, count_name)
    total = F.sum(count_name).over(Window.partitionBy(F.lit(1)))
    return counts.withColumn(pct_name, F.round(F.col(count_name) * 100.0 / total, places))


def row_counts(stages: Mapping[str, DataFrame], stage_name: str = "stage",
               count_name: str = "rows") -> DataFrame:
    """One row per named stage with its row count, in the order given."""
    parts = [
        df.agg(F.count(F.lit(1)).alias(count_name)).select(
            F.lit(stage).alias(stage_name), F.col(count_name)
        )
        for stage, df in stages.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stack_counts(row: DataFrame, labels: Mapping[str, str], label_name: str,
                 count_name: str) -> DataFrame:
    """Turn a one-row frame of counts into one row per count (label, value)."""
    pairs = ", ".join(f"'{label}', `{column}`" for label, column in labels.items())
    return row.selectExpr(f"stack({len(labels)}, {pairs}) AS (`{label_name}`, `{count_name}`)")
