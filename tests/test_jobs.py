"""The batch jobs end to end, through the command-line entry, on small inputs."""

from __future__ import annotations

import os
import tempfile

import pytest

from tillage.__main__ import main
from tillage.plans import catalogue, deliveries, housing
from tillage.sources import read_table
from tillage.sources.tables import table_path


def multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def no_stop(monkeypatch, spark):
    # The jobs stop their session when done; keep the shared test session alive.
    monkeypatch.setattr(type(spark), "stop", lambda self: None)


def test_stream_jobs(spark, odd, no_stop):
    import pyarrow.parquet as pq

    from tillage.streaming import catalogue as catalogue_stream
    from tillage.streaming import deliveries as delivery_stream

    run = tempfile.mkdtemp(prefix="job-streams-")
    products_in, lines_in = os.path.join(run, "products"), os.path.join(run, "lines")
    os.makedirs(products_in)
    os.makedirs(lines_in)
    for source, target in ((table_path(odd, "products"), products_in),
                           (table_path(odd, "order_lines"), lines_in)):
        table = pq.read_table(source)
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), os.path.join(target, "a.parquet"))
        pq.write_table(table.slice(half), os.path.join(target, "b.parquet"))
    out = os.path.join(run, "out")
    main(["stream-products", "--input", products_in, "--output", out,
          "--checkpoint", os.path.join(run, "ckpt-products")])
    assert multiset(spark.read.parquet(f"{out}/clean")) == multiset(
        catalogue.clean_products(spark, odd))
    summary = catalogue_stream.read_summary(spark, f"{out}/summary")
    assert summary.count() == catalogue.product_category_summary(spark, odd).count()
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    try:
        main(["stream-orders", "--input", lines_in, "--tables", odd, "--output", out,
              "--checkpoint", os.path.join(run, "ckpt-orders")])
        assert spark.conf.get(provider).endswith("RocksDBStateStoreProvider")
    finally:
        if before is None:
            spark.conf.unset(provider)
        else:
            spark.conf.set(provider, before)
    orders = delivery_stream.read_order_features(spark, f"{out}/orders")
    assert multiset(orders) == multiset(deliveries.late_order_features(spark, odd))
    suppliers = delivery_stream.read_supplier_counts(spark, f"{out}/suppliers")
    want = deliveries.supplier_late_rates(spark, odd).select("l_suppkey", "lines", "late_lines")
    assert multiset(suppliers) == multiset(want)


def test_housing_model_job(spark, sf0001, no_stop):
    out = tempfile.mkdtemp(prefix="job-housing-models-")
    main(["housing-models", "--input", sf0001, "--output", out])
    metrics = spark.read.option("header", True).csv(f"{out}/metrics").collect()
    assert {r.model for r in metrics} == {"Random Forest", "GBT (One-vs-Rest)"}
    stages = {r.stage: int(r.rows) for r in
              spark.read.option("header", True).csv(f"{out}/stage_counts").collect()}
    assert stages["train"] + stages["test"] == stages["complete"]
    bands = spark.read.option("header", True).csv(f"{out}/train_band_counts").collect()
    assert sum(int(r.block_groups) for r in bands) == stages["train"]
    for folder in ("rf_predictions", "ovr_predictions"):
        assert spark.read.option("header", True).csv(f"{out}/{folder}").count() <= stages["test"]
