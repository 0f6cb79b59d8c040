"""Helpers shared by the corpus operators: reading tables, cutting lineage, joins to small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.runtime import scratch_root

#: A table of at most this many rows may be broadcast.
BROADCAST_ROWS = 100_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the session's shared checkpoint folder."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def join_small(big: DataFrame, small: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys``; ``small`` is broadcast if it has at most ``BROADCAST_ROWS`` rows.

    A larger ``small`` is joined by a shuffle, whose hot keys adaptive execution splits.
    ``small`` should be cheap to count, such as the result of :func:`cut`.
    """
    if small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        small = F.broadcast(small)
    return big.join(small, keys, how)


def text_bytes(docs: DataFrame) -> int:
    """Bytes of text in ``docs``; 0 if it is empty."""
    return docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
