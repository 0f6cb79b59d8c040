"""Repeated keys on small made-up rows with the expected counts typed out."""

from __future__ import annotations

from tillage.operators.duplicates import repeated_keys


def test_rows_and_versions_per_key(spark):
    nan = float("nan")
    rows = [
        (1, "a", 1.0), (1, "a", 1.0), (1, "b", 1.0),
        (2, None, 0.0), (2, None, -0.0), (2, "null", 0.0), (2, "", 0.0),
        (3, "x", nan), (3, "x", nan), (3, "x", None), (3, "NaN", None),
        (4, "alone", 1.0),
        (None, 'q","value":2', 1.0), (None, "q", 1.0),
    ]
    df = spark.createDataFrame(rows, "key int, text string, value double").repartition(5)
    got = {(r.key, r.rows, r.versions) for r in repeated_keys(df, ["key"]).collect()}
    assert got == {(1, 3, 2), (2, 4, 3), (3, 4, 3), (None, 2, 2)}
    assert repeated_keys(df.limit(0), ["key"]).count() == 0
