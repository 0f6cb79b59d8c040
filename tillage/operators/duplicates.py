"""Keys delivered on more than one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row of ``df``; equal for rows that grouping by all columns would put together."""
    # Adding 0.0 makes negative zero equal to zero, as grouping does.
    values = [
        (F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else F.col(f.name)).alias(f.name)
        for f in df.schema.fields
    ]
    return F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)


def repeated_keys(df: DataFrame, keys: Sequence[str], rows_name: str = "rows", versions_name: str = "versions") -> DataFrame:
    """Per key that occurs on two or more rows: how many rows, how many distinct rows.

    Rows are compared on every column, nulls equal to nulls (grouping semantics). Only keys and a
    digest of each row are shuffled. Exact repeats collapse map-side first, then the per-key
    totals combine map-side again, so a hot key never lands whole in one task.
    """
    distinct_rows = df.select(*keys, row_digest(df).alias("_row")).groupBy(*keys, "_row").agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(*keys).agg(
        F.sum("_copies").alias(rows_name), F.count(F.lit(1)).alias(versions_name)
    )
    return per_key.filter(F.col(rows_name) >= 2)
