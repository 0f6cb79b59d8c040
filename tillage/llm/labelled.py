"""Labelled documents for fitting text classifiers, kept apart from a held-out fifth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: Column | str = "doc_id") -> Column:
    """The fold 0 to 4 of a document: crc32 of its id as text, modulo 5. Fold 0 is held out."""
    return F.crc32(F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit("-1"))) % FOLDS


def training_sample(docs: DataFrame, labels: DataFrame, column: str, rows: int) -> DataFrame:
    """About ``rows`` labelled documents outside the held-out fold: doc_id, text, ``label`` 0 or 1.

    Which documents are taken depends on a hash of their id alone. Null labels are
    ignored, and so is a document with two different labels. The label side is
    bounded by ``rows`` and therefore broadcast.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1) & (fold() != 0)).groupBy("doc_id").agg(
        F.min(column).cast("int").alias("label"), F.max(column).cast("int").alias("other")
    ).where("label = other").drop("other")
    total = known.count()
    if total > rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * rows / total))
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(known), "doc_id")
