"""Reading the input tables of a folder with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table as Parquet with its declared schema.

    Parquet keeps column pruning and predicate pushdown, so a job that uses
    five of sixteen columns reads only those five.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def table_state(spark: SparkSession, folder: str, names: Sequence[str]) -> tuple:
    """Digest of the names, sizes and times of change of the tables' files; it changes with the data."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [table_path(folder, n) for n in names])
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum(digest)).first())


def stream_location(folder: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter for reading table ``name`` as a file stream.

    A file stream watches a folder. A table stored as one folder of part
    files is watched as is; a table stored as a single local file is watched
    through its parent folder, filtered to that file name.
    """
    path = table_path(folder, name)
    local = path[len("file://"):] if path.startswith("file://") else path
    if "://" not in local and os.path.isfile(local):
        return os.path.dirname(local), os.path.basename(local)
    return path, None
