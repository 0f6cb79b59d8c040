"""Labelled buckets over a numeric column."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucketize(c: Column | str, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the first bucket whose upper bound exceeds the value.

    Buckets are closed below and open above. ``labels`` has one more entry
    than ``bounds``; the last label takes everything at or above the last
    bound, and also null and NaN (Spark orders NaN above every number).
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("bucketize needs exactly one more label than bounds")
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for bound, label in zip(bounds, labels):
        expr = (F if expr is None else expr).when(col < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
