"""Late-delivery tables kept current while order lines stream in.

Order lines arrive as Parquet files; orders, suppliers and customers are
static tables joined to every micro-batch. The per-order state holds the
sums and counts behind the means, so a line that arrives long after its
order's other lines (or after newer orders) still updates its own order.
There is no watermark: late lines must never be dropped, so state grows
with the number of orders. For large order books, use the RocksDB state
store (``use_rocksdb_state``), which keeps state on local disk with
checkpoints in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from tillage.operators.deliveries import (
    ORDER_FEATURES,
    line_features,
    lines_with_sides,
    order_rollup,
    order_side,
    supplier_side,
)
from tillage.plans.deliveries import SUPPLIER_LATE_RATES_SQL
from tillage.runtime import scratch_dir
from tillage.sources import read_table
from tillage.sources.schemas import ORDER_LINES, TABLES
from tillage.sources.tables import stream_location
from tillage.streaming.versions import batch_writer, latest_versions

ORDER_COLUMNS = ("o_orderkey", *ORDER_FEATURES, "late_ratio", "is_late")
SUPPLIER_COLUMNS = ("l_suppkey", "lines", "late_lines")

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, _ROCKSDB)


class Dimensions:
    """The static sides of the order-line stream, prepared once for every micro-batch.

    Without this, each micro-batch would re-read orders, customers and
    suppliers and shuffle them again to meet the batch's lines. Here the
    supplier rows are hash-partitioned by supplier key and the order rows
    (orders joined to their customer's nation) by order key, both into the
    session's shuffle-partition count, persisted and materialised. A
    micro-batch then shuffles only its own lines to meet them, and the
    per-order state reuses the order-key partitioning. Call ``release`` when
    the streams are stopped.
    """

    def __init__(self, spark: SparkSession, orders: DataFrame, suppliers: DataFrame,
                 customers: DataFrame):
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.supplier_rows = supplier_side(suppliers).repartition(partitions, "s_suppkey").persist(
            StorageLevel.MEMORY_AND_DISK)
        self.order_rows = order_side(orders, customers).repartition(partitions, "o_orderkey").persist(
            StorageLevel.MEMORY_AND_DISK)
        self.supplier_rows.count()
        self.order_rows.count()

    def release(self) -> None:
        self.supplier_rows.unpersist()
        self.order_rows.unpersist()


def _line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None,
                 glob: str | None = None):
    reader = spark.readStream.schema(ORDER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def _start(result: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = result.writeStream.outputMode("update").foreachBatch(batch_writer(output)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_order_features_stream(spark: SparkSession, source: str, dims: Dimensions,
                                output: str, checkpoint: str,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True,
                                glob: str | None = None) -> StreamingQuery:
    """Maintain the labelled per-order table in ``output`` as line files arrive in ``source``."""
    usable = lines_with_sides(_line_stream(spark, source, max_files_per_trigger, glob),
                              dims.supplier_rows, dims.order_rows)
    return _start(order_rollup(usable), output, checkpoint, available_now)


def start_supplier_counts_stream(spark: SparkSession, source: str, dims: Dimensions,
                                 output: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True,
                                 glob: str | None = None) -> StreamingQuery:
    """Maintain usable and late line counts per supplier in ``output``."""
    usable = lines_with_sides(_line_stream(spark, source, max_files_per_trigger, glob),
                              dims.supplier_rows, dims.order_rows)
    counts = usable.groupBy("l_suppkey").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("is_late").cast("long").alias("late_lines")
    )
    return _start(counts, output, checkpoint, available_now)


def _no_lines(spark: SparkSession) -> DataFrame:
    empty = spark.createDataFrame([], ORDER_LINES)
    return line_features(empty, *(spark.createDataFrame([], TABLES[t]) for t in (
        "purchase_orders", "supplier_accounts", "customer_accounts")))


def read_order_features(spark: SparkSession, output: str) -> DataFrame:
    """The latest row of every order written by ``start_order_features_stream``."""
    return latest_versions(spark, output, ["o_orderkey"], ORDER_COLUMNS,
                           order_rollup(_no_lines(spark)))


def read_supplier_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest counts of every supplier written by ``start_supplier_counts_stream``."""
    empty = _no_lines(spark).groupBy("l_suppkey").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("is_late").cast("long").alias("late_lines"))
    return latest_versions(spark, output, ["l_suppkey"], SUPPLIER_COLUMNS, empty)


def prepare_dimensions(spark: SparkSession, folder: str) -> Dimensions:
    """The static sides from the order tables of ``folder``."""
    return Dimensions(spark, read_table(spark, folder, "purchase_orders"),
                      read_table(spark, folder, "supplier_accounts"),
                      read_table(spark, folder, "customer_accounts"))


def late_order_features_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``order_lines`` of ``folder`` into the per-order table; return its latest state."""
    run = scratch_dir(spark, "order-features-stream")
    source, glob = stream_location(folder, "order_lines")
    dims = prepare_dimensions(spark, folder)
    try:
        start_order_features_stream(
            spark, source, dims, f"{run}/out", f"{run}/checkpoint", glob=glob,
        ).awaitTermination()
    finally:
        dims.release()
    return read_order_features(spark, f"{run}/out")


def supplier_late_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``order_lines`` of ``folder`` into per-supplier counts; return their latest state."""
    run = scratch_dir(spark, "supplier-counts-stream")
    source, glob = stream_location(folder, "order_lines")
    dims = prepare_dimensions(spark, folder)
    try:
        start_supplier_counts_stream(
            spark, source, dims, f"{run}/out", f"{run}/checkpoint", glob=glob,
        ).awaitTermination()
    finally:
        dims.release()
    return read_supplier_counts(spark, f"{run}/out")


# Expected-result SQL of the streamed supplier counts: the batch rates' counts.
SUPPLIER_LATE_COUNTS_STREAM_SQL = f"""
SELECT l_suppkey, lines, late_lines FROM ({SUPPLIER_LATE_RATES_SQL})
"""
