"""Merging repeated deliveries of the same record into its current version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_versions(df: DataFrame, keys: Sequence[str], newest: Column) -> tuple[DataFrame, DataFrame]:
    """(current, undecided) versions of the records of ``df``, which ``keys`` name.

    Equal rows are one version. The current version is the one with the greatest ``newest``, any value being greater
    than null; a record with a single version needs none. If several versions share the greatest value, or none of
    several has one, all versions of the record are undecided. ``current`` has one row per decided record, with
    all columns and the number of ``versions``; ``undecided`` has the distinct rows of all others.

    Most records are delivered once. The others are found from the keys alone, and only their rows are compared. All
    counts are combined map-side, so a record may have any number of versions.
    """
    keys, columns = list(keys), df.columns
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1").drop("_copies")
    once = df.join(repeated, keys, "left_anti").select(*columns, F.lit(1).cast("long").alias("versions"))
    versions = df.join(repeated, keys, "left_semi").select(*columns).distinct().withColumn("_newest", newest)
    last = versions.groupBy(*keys, "_newest").agg(F.count(F.lit(1)).alias("_n")).groupBy(*keys).agg(
        F.sum("_n").alias("versions"), F.max(F.struct("_newest", "_n")).alias("_last"))
    judged = versions.join(last, keys)
    single = F.col("versions") == 1
    decided = single | (F.col("_last._newest").isNotNull() & (F.col("_last._n") == 1))
    current = judged.where(single | (decided & (F.col("_newest") == F.col("_last._newest"))))
    return once.unionByName(current.select(*columns, "versions")), judged.where(~decided).select(*columns)
