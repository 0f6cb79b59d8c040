"""The pipeline over a small real table and over one with odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_shrink(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        if name != "packing":
            assert docs.columns == columns
            assert 0 < docs.count() <= left
            left = docs.count()
    assert docs.select("doc_id").distinct().count() == left
