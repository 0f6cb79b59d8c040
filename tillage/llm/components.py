"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.llm.tables import cut, join_small


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of every node in ``edges`` (a, b); no other nodes.

    Large-star and small-star steps alternate: each node's greater neighbours, then its lesser ones,
    are linked to its least neighbour, until every component is a star. The number of rounds
    grows with the logarithm of the longest path. A node's neighbours are only ever reduced
    to their minimum, so none of them has to fit in one task.
    """
    edges = cut(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = cut(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")))
        large = cut(join_small(both.where("b > a"), least, ["a"], "inner").select(
            F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct())
        least = cut(large.groupBy("a").agg(F.min("b").alias("least")))
        small = join_small(large, least, ["a"], "inner").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = cut(small.where("a != b").unionAll(least.select("a", F.col("least").alias("b"))).distinct())
        new = _state(edges)
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = new
