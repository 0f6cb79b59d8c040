"""Train/test splits.

``DataFrame.randomSplit`` draws per row after a per-partition sort, so the
same seed gives different splits on different partitionings. The keyed
split hashes ``seed:key`` instead: a key lands on the same side on every
run, in any engine that has MD5, and all rows sharing a key stay together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _hex_bound(weight: float) -> str:
    """First 32-bit hash value (8 hex digits) that falls on the test side."""
    return format(min(math.ceil(weight * 2**32), 2**32 - 1), "08x")


def split_side(key: Column | str, train_weight: float = 0.8, seed: int = 42,
               train: str = "train", test: str = "test") -> Column:
    """``train`` when the first 8 hex digits of ``md5('<seed>:<key>')`` lie below
    ``train_weight`` of the 32-bit range, else ``test``. A weight of 1 leaves nothing to test."""
    if train_weight >= 1:
        return F.lit(train)
    k = F.col(key) if isinstance(key, str) else key
    digest = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string"))), 1, 8)
    return F.when(digest < F.lit(_hex_bound(train_weight)), F.lit(train)).otherwise(F.lit(test))


def keyed_split(df: DataFrame, key: str, weights=(0.8, 0.2), seed: int = 42,
                column: str = "split") -> DataFrame:
    """Add ``column`` ('train' or 'test') from the key and the seed alone."""
    share = weights[0] / float(sum(weights))
    return df.withColumn(column, split_side(key, share, seed))


def split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42, key: str | None = None):
    """Return ``(train, test)``; keyed when ``key`` is given, else ``randomSplit``."""
    if key is None:
        train, test = df.randomSplit(list(weights), seed=seed)
        return train, test
    tagged = keyed_split(df, key, weights, seed, column="_side")
    train = tagged.filter(F.col("_side") == "train").drop("_side")
    test = tagged.filter(F.col("_side") == "test").drop("_side")
    return train, test
