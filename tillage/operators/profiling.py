"""Column profiles in one pass over a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def missing_nan_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: nulls, NaNs and exact zeros (the last two are 0 for text).

    All counts come from one aggregation; the result is one row per column.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, name in enumerate(columns):
        c = F.col(name)
        numeric = isinstance(types[name], T.NumericType)
        floating = isinstance(types[name], (T.DoubleType, T.FloatType))
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append((F.count_if(F.isnan(c)) if floating else F.lit(0).cast("long")).alias(f"x{i}"))
        aggs.append((F.count_if(c == 0) if numeric else F.lit(0).cast("long")).alias(f"z{i}"))
    row = df.agg(*aggs)
    triples = ", ".join(f"'{name}', n{i}, x{i}, z{i}" for i, name in enumerate(columns))
    return row.selectExpr(
        f"stack({len(columns)}, {triples}) AS (column_name, nulls, nans, zeros)"
    )


def date_text_quality(df: DataFrame, columns: Sequence[str], parse) -> DataFrame:
    """Per text date column: rows, null texts and present texts ``parse`` cannot read."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(columns):
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(c.isNotNull() & parse(c).isNull()).alias(f"u{i}"))
    row = df.agg(*aggs)
    triples = ", ".join(f"'{name}', rows, n{i}, u{i}" for i, name in enumerate(columns))
    return row.selectExpr(
        f"stack({len(columns)}, {triples}) AS (date_column, rows, null_text, unreadable)"
    )
