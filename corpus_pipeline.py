"""The corpus pipeline: from raw documents to packed training batches, stage by stage.

Every stage takes (spark, docs, folder) and works on all that the one before it kept. Its result
is written as Parquet and read again as the next stage's documents, so that a failure never
repeats finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillage.llm import decontamination, near_duplicates, packing, quality_classifier, quality_rules
from tillage.llm.tables import table
from tillage.runtime import scratch_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones, accepts."""
    return quality_classifier.keep_good(docs, table(spark, folder, "labels"))


def keep_regular_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and the thresholds of their language and source."""
    return quality_rules.keep_regular(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of exact and near copies."""
    return near_duplicates.keep_one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every sequence of every remaining document in the training batches."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("quality rules", keep_regular_texts),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder`` and return the packed batches."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
