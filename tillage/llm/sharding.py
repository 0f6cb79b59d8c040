"""Sharding by extendible hashing: every shard is a prefix of hash bits and fits a byte limit.

A directory maps hash prefixes to shards. It starts from one shard for everything; only a
shard whose documents exceed the limit is split on the next hash bit. As many bits as the largest
shard should need are summed in one aggregation, and only prefixes that are still too large at its
end go on to the next bits.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.tables import cut, join_small, table

SHARD_BYTES = 64 * 1024 * 1024
HASH_BITS = 64
#: Bits looked at beyond those that part a shard evenly into shards of the byte limit.
SPARE_BITS = 1


def _leading(bits: Column | int) -> Column:
    """The first ``bits`` bits of the hash as text of 0s and 1s."""
    return F.substring(F.lpad(F.bin("hash"), HASH_BITS, "0"), F.lit(1), F.lit(bits))


def _sized(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: document id, bytes of text and the 64-bit hash that places it."""
    return docs.select(
        "doc_id", F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64("doc_id").alias("hash"),
    )


def _directory(sizes: DataFrame, limit: int) -> DataFrame:
    """Shards of ``sizes`` (hash, n_bytes): prefix, depth, documents and bytes."""
    parts = []
    open_rows, start = sizes, 0
    largest = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    while True:
        # What is left after an even split is rare, so the depth at least doubles then.
        end = min(HASH_BITS, start + max(start, ceil(log2(max(1.0, largest / limit))) + SPARE_BITS))
        cells = cut(open_rows.groupBy(_leading(end).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_docs")))
        prefixes = cells.select(
            F.explode(F.sequence(F.lit(start), F.lit(end))).alias("depth"), "cell", "n_bytes", "n_docs",
        ).groupBy("depth", F.expr("substring(cell, 1, depth)").alias("prefix")).agg(
            F.sum("n_bytes").alias("shard_bytes"), F.sum("n_docs").alias("shard_docs"))
        # A prefix is final if it fits, cannot be parted further, or holds one document, and no shorter one is.
        final = (F.col("shard_bytes") <= limit) | (F.col("shard_docs") == 1) | (F.col("depth") == HASH_BITS)
        prefixes = cut(prefixes.withColumn("final", final))
        parent = prefixes.where(~F.col("final")).select(
            (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        settled = prefixes.where("final").withColumn("parent", F.expr("substring(prefix, 1, depth - 1)"))
        shards = settled.join(parent, ["depth", "parent"], "left_semi")
        if start == 0:
            shards = shards.unionByName(settled.where("depth = 0"))
        parts.append(shards.drop("parent", "final"))
        large = prefixes.where((F.col("depth") == end) & ~F.col("final"))
        largest = large.agg(F.max("shard_bytes")).first()[0]
        if largest is None:
            return cut(reduce(DataFrame.unionAll, parts))
        open_rows = join_small(
            open_rows.withColumn("cell", _leading(end)), large.select(F.col("prefix").alias("cell")), ["cell"], "left_semi").drop("cell")
        start = end


def shard_directory(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The shards of ``docs`` (doc_id, text): prefix, depth, shard_bytes, shard_docs.

    No shard exceeds ``limit`` bytes of text unless it holds a single document or
    rows of one ``doc_id`` only, which no hash bit can part. An empty table has no shards.
    """
    return _directory(cut(_sized(docs)), limit)


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, its ``shard`` and that shard's documents and bytes.

    A shard is named by its hash prefix (empty if one shard holds everything). Null and
    empty texts weigh 0 bytes, a null ``doc_id`` is hashed like any other value, and
    further columns are ignored. See :func:`shard_directory` for the limit.
    """
    sizes = cut(_sized(docs))
    shards = _directory(sizes, limit)
    depths = [r[0] for r in shards.select("depth").distinct().collect()]
    # One join per row: it looks up each depth in use, of which there are at most 65.
    keyed = sizes.withColumn("prefix", F.explode(F.array(*[_leading(d) for d in sorted(depths)]))) if depths else (
        sizes.withColumn("prefix", F.lit("")))
    return join_small(keyed, shards, ["prefix"], "inner").select(
        "doc_id", "n_bytes", F.col("prefix").alias("shard"), "shard_docs", "shard_bytes")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` as Parquet to the new folder ``path``, one subfolder ``shard=<prefix>`` each.

    ``doc_id`` must be unique. Rows of one shard are written by one task, as its size is bounded.
    """
    places = assign_shards(docs, limit).select("doc_id", F.concat(F.lit("s"), F.col("shard")).alias("shard"))
    placed = docs.drop("shard").join(places, "doc_id")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, with no shard above 64 MB of text."""
    return assign_shards(table(spark, folder, "documents"))
