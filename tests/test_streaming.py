"""Streaming jobs: several arrivals, late lines and a restart from saved progress
must give exactly the batch result."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from tillage.plans import catalogue, deliveries
from tillage.sources import read_table
from tillage.sources.tables import table_path
from tillage.streaming import catalogue as catalogue_stream
from tillage.streaming import deliveries as delivery_stream


def multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def land(table_file: str, landing: str, first: int, last: int, parts: int) -> None:
    """Copy chunks ``first..last-1`` of ``parts`` equal slices of a table, in file order,
    into ``landing`` as separate files with increasing modification times."""
    table = pq.read_table(table_file)
    size = -(-table.num_rows // parts)
    for i in range(first, last):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def test_clean_stream_over_several_files_with_restart(spark, odd):
    run = tempfile.mkdtemp(prefix="stream-clean-")
    landing, out, ckpt = (os.path.join(run, x) for x in ("in", "out", "ckpt"))
    os.makedirs(landing)
    src = table_path(odd, "products")
    land(src, landing, 0, 2, 5)
    catalogue_stream.start_clean_stream(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    land(src, landing, 2, 5, 5)
    catalogue_stream.start_clean_stream(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(out)
    assert multiset(got) == multiset(catalogue.clean_products(spark, odd))


def test_summary_stream_with_restart(spark, odd):
    run = tempfile.mkdtemp(prefix="stream-summary-")
    landing, out, ckpt = (os.path.join(run, x) for x in ("in", "out", "ckpt"))
    os.makedirs(landing)
    src = table_path(odd, "products")
    land(src, landing, 0, 3, 4)
    catalogue_stream.start_summary_stream(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    land(src, landing, 3, 4, 4)
    catalogue_stream.start_summary_stream(spark, landing, out, ckpt, max_files_per_trigger=2).awaitTermination()
    got = catalogue_stream.read_summary(spark, out)
    want = catalogue.product_category_summary(spark, odd).drop("position")
    assert multiset(got) == multiset(want)


def test_order_stream_counts_late_lines_once(spark, odd):
    run = tempfile.mkdtemp(prefix="stream-orders-")
    landing, out, ckpt = (os.path.join(run, x) for x in ("in", "out", "ckpt"))
    os.makedirs(landing)
    src = table_path(odd, "order_lines")
    dims = delivery_stream.Dimensions(spark, *[
        read_table(spark, odd, t)
        for t in ("purchase_orders", "supplier_accounts", "customer_accounts")])
    # The last slice holds the lines that arrive after newer ones.
    land(src, landing, 0, 4, 6)
    delivery_stream.start_order_features_stream(
        spark, landing, dims, out, ckpt, max_files_per_trigger=2).awaitTermination()
    land(src, landing, 4, 6, 6)
    delivery_stream.start_order_features_stream(
        spark, landing, dims, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = delivery_stream.read_order_features(spark, out)
    assert multiset(got) == multiset(deliveries.late_order_features(spark, odd))

    counts_out, counts_ckpt = os.path.join(run, "counts"), os.path.join(run, "counts-ckpt")
    delivery_stream.start_supplier_counts_stream(
        spark, landing, dims, counts_out, counts_ckpt, max_files_per_trigger=3).awaitTermination()
    got = delivery_stream.read_supplier_counts(spark, counts_out)
    want = deliveries.supplier_late_rates(spark, odd).select("l_suppkey", "lines", "late_lines")
    assert multiset(got) == multiset(want)
    dims.release()


def test_registered_streams_equal_batch(spark, sf0001):
    assert multiset(catalogue_stream.clean_products_stream(spark, sf0001)) == multiset(
        catalogue.clean_products(spark, sf0001))
    assert multiset(delivery_stream.late_order_features_stream(spark, sf0001)) == multiset(
        deliveries.late_order_features(spark, sf0001))


def test_empty_source_gives_empty_results(spark):
    run = tempfile.mkdtemp(prefix="stream-empty-")
    landing = os.path.join(run, "in")
    os.makedirs(landing)
    catalogue_stream.start_summary_stream(
        spark, landing, os.path.join(run, "out"), os.path.join(run, "ckpt")).awaitTermination()
    summary = catalogue_stream.read_summary(spark, os.path.join(run, "out"))
    assert summary.count() == 0
    assert summary.columns == list(catalogue_stream.SUMMARY_COLUMNS)
    assert delivery_stream.read_order_features(spark, os.path.join(run, "none")).count() == 0


def test_many_batches_keep_the_latest_versions(spark, odd):
    run = tempfile.mkdtemp(prefix="stream-batches-")
    landing, out, ckpt = (os.path.join(run, x) for x in ("in", "out", "ckpt"))
    os.makedirs(landing)
    land(table_path(odd, "products"), landing, 0, 11, 11)
    catalogue_stream.start_summary_stream(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    assert os.listdir(out) == ["batches"]
    got = catalogue_stream.read_summary(spark, out)
    want = catalogue.product_category_summary(spark, odd).drop("position")
    assert multiset(got) == multiset(want)


def test_micro_batches_do_not_reshuffle_the_static_sides(spark, sf0001):
    import contextlib
    import io

    from tillage.sources.tables import stream_location

    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "-1")
    run = tempfile.mkdtemp(prefix="stream-plan-")
    dims = delivery_stream.prepare_dimensions(spark, sf0001)
    try:
        source, glob = stream_location(sf0001, "order_lines")
        query = delivery_stream.start_order_features_stream(
            spark, source, dims, os.path.join(run, "out"), os.path.join(run, "ckpt"), glob=glob)
        query.awaitTermination()
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            query.explain()
        plan = out.getvalue()
    finally:
        dims.release()
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    assert plan.count("InMemoryTableScan") == 2
    # Only the batch's lines move to meet the persisted sides; the sides keep the
    # partitioning they were persisted with.
    assert "Exchange hashpartitioning(l_orderkey" in plan
    assert not any("ENSURE_REQUIREMENTS" in line and "hashpartitioning(o_orderkey" in line
                   for line in plan.splitlines())
