"""Features as numbers of bins, at most 32 per feature, as tree learners compare them."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 32
#: The edges of the bins are quantiles of about this many rows; with fewer, of all. Every row is used for training.
EDGE_ROWS = 50_000


def bin_edges(df: DataFrame, features: str, values: Column, count: int) -> list[np.ndarray | None]:
    """Per feature of the vector column ``features`` the upper ends of its bins but the last; None for a category.

    ``values`` is that column as an array, and ``count`` the number of rows.
    """
    field = df.schema[features].metadata["ml_attr"]
    nominal = {a["idx"]: len(a["vals"]) for a in field["attrs"].get("nominal", ())}
    if max(nominal.values(), default=0) > BINS:
        raise ValueError(f"a category has more than {BINS} values")
    every = max(1, count // EDGE_ROWS)
    seen = np.array([r[0] for r in df.select(values).where(F.pmod(F.xxhash64(values), F.lit(every)) == 0).collect()])
    places = np.arange(1, BINS) / BINS
    return [None if f in nominal else np.unique(np.quantile(seen[:, f], places, method="lower"))
            for f in range(field["num_attrs"])]


def binned(edges: list[np.ndarray | None]):
    """A column function that packs the bins of a row's features into bytes; categories have no edges."""
    @F.arrow_udf("binary")
    def pack(values: pa.Array) -> pa.Array:
        rows = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), len(edges))
        bins = np.stack([rows[:, f] if e is None else np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)], axis=1)
        ends = np.arange(len(rows) + 1, dtype=np.int32) * len(edges)
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(bins.astype(np.uint8).tobytes())])
    return pack


def matrix(blobs: Iterable[bytes], width: int) -> np.ndarray:
    """Packed rows of ``width`` bytes as one array."""
    return np.frombuffer(b"".join(blobs), np.uint8).reshape(-1, width)
