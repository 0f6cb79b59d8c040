"""Catalogue cleaning and the category summary as streaming queries.

Records arrive as Parquet files in a folder. Cleaning is stateless and
appends to a Parquet folder (the file sink's log makes the output
exactly-once). The category summary keeps per-category state and writes the
updated categories of every micro-batch (see ``versions``). Both resume
from their checkpoint folder after a stop.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillage.operators.catalogue import category_summary, clean_catalogue
from tillage.plans.catalogue import PRODUCT_CATEGORY_SUMMARY_SQL
from tillage.runtime import scratch_dir
from tillage.sources.schemas import PRODUCTS
from tillage.sources.tables import stream_location
from tillage.streaming.versions import batch_writer, latest_versions

SUMMARY_COLUMNS = ("Category", "TotalProducts", "AvgPrice", "AvgStock", "AvgInventoryValue")


def _records(spark: SparkSession, source: str, max_files_per_trigger: int | None,
             glob: str | None = None):
    reader = spark.readStream.schema(PRODUCTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def start_clean_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True, glob: str | None = None) -> StreamingQuery:
    """Clean records as files arrive in ``source`` and append them to ``output``.

    ``available_now`` processes what is there (in one or more micro-batches)
    and stops; otherwise the query keeps running.
    """
    cleaned = clean_catalogue(_records(spark, source, max_files_per_trigger, glob))
    writer = cleaned.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def start_summary_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True, glob: str | None = None) -> StreamingQuery:
    """Keep the per-category summary of arriving records current in ``output``.

    Read the result with ``read_summary``.
    """
    summary = category_summary(clean_catalogue(_records(spark, source, max_files_per_trigger, glob)))
    writer = summary.writeStream.outputMode("update").foreachBatch(batch_writer(output)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _no_records(spark: SparkSession):
    return spark.createDataFrame([], PRODUCTS)


def read_summary(spark: SparkSession, output: str):
    """The latest summary row of every category written by ``start_summary_stream``."""
    empty = category_summary(clean_catalogue(_no_records(spark)))
    return latest_versions(spark, output, ["Category"], SUMMARY_COLUMNS, empty)


def clean_products_stream(spark: SparkSession, folder: str):
    """Stream the ``products`` table of ``folder`` through cleaning; return the appended rows."""
    run = scratch_dir(spark, "clean-products-stream")
    source, glob = stream_location(folder, "products")
    query = start_clean_stream(spark, source, f"{run}/out", f"{run}/checkpoint", glob=glob)
    query.awaitTermination()
    try:
        return spark.read.parquet(f"{run}/out")
    except AnalysisException:
        # No row arrived, so the sink wrote nothing.
        return clean_catalogue(_no_records(spark))


def product_category_summary_stream(spark: SparkSession, folder: str):
    """Stream the ``products`` table of ``folder`` into the category summary; return it."""
    run = scratch_dir(spark, "category-summary-stream")
    source, glob = stream_location(folder, "products")
    query = start_summary_stream(spark, source, f"{run}/out", f"{run}/checkpoint", glob=glob)
    query.awaitTermination()
    return read_summary(spark, f"{run}/out")


# Expected-result SQL of the streamed summary: the batch summary without its position.
CATEGORY_SUMMARY_STREAM_SQL = f"""
SELECT Category, TotalProducts, AvgPrice, AvgStock, AvgInventoryValue
FROM ({PRODUCT_CATEGORY_SUMMARY_SQL})
"""
