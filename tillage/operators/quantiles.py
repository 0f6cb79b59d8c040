"""Grouped approximate quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] = ("p25", "p50", "p75"),
    accuracy: int = 10000,
) -> DataFrame:
    """Per group, values of ``value`` at the given ranks.

    ``percentile_approx`` keeps a mergeable sketch per task and merges them,
    so a large group is never sorted in one place. Each result is an actual
    value of the group whose rank is within ``1/accuracy`` of the requested
    rank, and keeps the input type.
    """
    q = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    out = df.groupBy(*keys).agg(q.alias("_q"))
    return out.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
