"""A keyed result table kept current by a streaming aggregation.

A stateful aggregation in ``update`` mode emits, per micro-batch, the new
values of the keys that batch touched. Each batch is written to its own
folder ``batches/_batch=<id>``, replacing that folder if the batch is
replayed after a failure, so a batch is never counted twice. Reading takes,
per key, the row of the highest batch: the latest complete result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch"


def batch_writer(folder: str):
    """A ``foreachBatch`` function writing each batch to ``folder/batches/_batch=<id>``."""
    root = folder.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batches/{BATCH_COLUMN}={batch_id}")

    return write


def latest_versions(spark: SparkSession, folder: str, keys: Sequence[str],
                    columns: Sequence[str], empty: DataFrame | None = None) -> DataFrame:
    """Per key, the values written by the latest batch; ``columns`` gives the output order.

    ``empty`` is returned (in ``columns`` order) when no batch has been
    written yet.
    """
    root = folder.rstrip("/")
    if empty is not None and not written_any(spark, root):
        return empty.select(*columns)
    values = [c for c in columns if c not in keys]
    # One aggregation: max_by keeps one candidate per key and task before the
    # shuffle, so a frequently updated key stays cheap.
    latest = spark.read.parquet(f"{root}/batches").groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_latest")
    )
    return latest.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c)
                           for c in columns])


def written_any(spark: SparkSession, folder: str) -> bool:
    """Whether any batch has been written under ``folder``."""
    try:
        spark.read.parquet(f"{folder.rstrip('/')}/batches").schema
    except AnalysisException:
        return False
    return True
