"""Packing of sequences into batches with little padding.

Texts are cut into sequences of at most ``MAX_TOKENS`` tokens. Dynamic programming over the global
length histogram chooses the bucket boundaries with the least total padding; within each bucket,
sequences form batches under a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillage.llm.tables import cut, table

MAX_TOKENS = 2048
BUCKETS = 8
BATCH_TOKENS = 65_536
#: Sequences that are numbered together; a bucket with more is dealt into several lots.
LOT_ROWS = 5_000


def approximate_tokens(text: Column) -> Column:
    """Words and single punctuation marks of ``text``, the units that tokenizers start from."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))


def bucket_bounds(histogram: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """At most ``buckets`` upper bounds that minimise the total padding of ``histogram``.

    ``histogram`` maps a length to its number of sequences. Each sequence is padded to the smallest
    bound not below its length. ``best[j]`` is the least padded size of the ``j`` shortest lengths.
    """
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[n] for n in lengths.tolist()], np.float64)
    below = np.concatenate([[0.0], np.cumsum(counts)])
    best = np.full(len(lengths) + 1, np.inf)
    best[0] = 0.0
    cuts = []
    for _ in range(min(buckets, len(lengths))):
        step, came = best.copy(), np.arange(len(best))
        for j in range(1, len(best)):
            sizes = best[:j] + (below[j] - below[:j]) * lengths[j - 1]
            i = int(np.argmin(sizes))
            if sizes[i] < step[j]:
                step[j], came[j] = sizes[i], i
        cuts.append(came)
        best = step
    bounds, j = [], len(lengths)
    for came in reversed(cuts):
        if came[j] != j:
            bounds.append(int(lengths[j - 1]))
            j = int(came[j])
    return bounds[::-1]


def sequences(docs: DataFrame, n_tokens: Column, max_tokens: int) -> DataFrame:
    """Per text, its runs of at most ``max_tokens`` tokens: doc_id, part, first_token, n_tokens."""
    lengths = docs.select("doc_id", F.coalesce(n_tokens, F.lit(0)).cast("long").alias("total"))
    parts = lengths.where("total > 0").select(
        "doc_id", "total", F.explode(F.sequence(F.lit(0), F.expr(f"(total - 1) div {max_tokens}"))).alias("part"))
    first = F.col("part") * max_tokens
    return parts.select("doc_id", F.col("part").cast("long"), first.cast("long").alias("first_token"),
                        F.least(F.col("total") - first, F.lit(max_tokens)).cast("long").alias("n_tokens"))


def pack(docs: DataFrame, n_tokens: Column | None = None, max_tokens: int = MAX_TOKENS, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Batches of the texts of ``docs``: one row per sequence, with its place.

    Columns: doc_id, part, first_token, n_tokens, ``bucket`` (the length that the sequence is padded
    to), ``lot``, ``batch`` and ``slot``; (bucket, lot, batch) names a batch, whose padded size is at
    most ``batch_tokens`` (a single longer sequence fills one alone). ``n_tokens`` counts the tokens
    of a row; by default :func:`approximate_tokens` of its text. Null and empty texts have no
    sequence. Repeated rows are packed as often as they occur; further columns are ignored.
    The histogram that reaches the driver has at most ``max_tokens`` rows.
    """
    size = approximate_tokens(F.col("text").cast("string")) if n_tokens is None else n_tokens
    runs = cut(sequences(docs, size, max_tokens))
    histogram = {r["n_tokens"]: r["count"] for r in runs.groupBy("n_tokens").count().collect()}
    bounds = bucket_bounds(histogram, buckets)
    bucket, lots, lower = F.lit(max_tokens), F.lit(1), 0
    for bound in reversed(bounds):
        bucket = F.when(F.col("n_tokens") <= bound, bound).otherwise(bucket)
    for bound in bounds:
        held = sum(n for length, n in histogram.items() if lower < length <= bound)
        lots = F.when(F.col("bucket") == bound, -(-held // LOT_ROWS)).otherwise(lots)
        lower = bound
    placed = runs.withColumn("bucket", bucket.cast("long")).withColumn(
        "lot", F.pmod(F.xxhash64("doc_id", "part"), lots.cast("long")))
    order = Window.partitionBy("bucket", "lot").orderBy("doc_id", "part", "n_tokens")
    capacity = F.greatest(F.lit(1), F.expr(f"{batch_tokens} div bucket"))
    return placed.withColumn("place", F.row_number().over(order) - 1).select(
        "doc_id", "part", "first_token", "n_tokens", "bucket", "lot",
        F.floor(F.col("place") / capacity).alias("batch"), (F.col("place") % capacity).alias("slot"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into sequences and packed into batches of 65,536 tokens."""
    return pack(table(spark, folder, "documents"))
