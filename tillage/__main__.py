"""Run a job from the command line, taking input and output locations.

    spark-submit --py-files tillage.zip tillage/__main__.py <job> --input IN --output OUT
    python -m tillage <job> --input IN --output OUT

Jobs:
  clean-products   catalogue file(s) -> OUT/full, OUT/summary, OUT/rejected
  merge-lines      folder with order_lines -> OUT/order_lines.parquet, OUT/quarantine
  late-orders      folder of order tables -> OUT/agg_df, predictions, metrics, counts
  late-risk        folder of order tables -> OUT/model, OUT/open_orders
  housing-features block-group file(s) -> OUT (CSV feature table)
  housing-models   folder with block_groups -> OUT/metrics, predictions, counts
  stream-products  watch a folder of catalogue files -> OUT/clean (append) and
                   OUT/summary (latest per category), progress in the checkpoint folder
  stream-orders    watch a folder of order-line files; static tables from --tables
                   -> OUT/orders (latest per order) and OUT/suppliers (latest
                   per supplier), progress in the checkpoint folder

The session is the caller's (cluster, memory, shuffle partitions); only the
application name is set here.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tillage.plans.catalogue import run_catalogue_job
from tillage.plans.deliveries import run_merge_lines_job
from tillage.plans.delivery_forecasts import run_late_risk_job
from tillage.plans.delivery_models import run_late_order_job
from tillage.plans.housing import run_housing_feature_job
from tillage.plans.housing_models import run_housing_model_job
from tillage.runtime import scratch_root
from tillage.streaming import catalogue as catalogue_stream
from tillage.streaming import deliveries as delivery_stream


#: Input formats of each job; the others read Parquet only.
FORMATS = {
    "clean-products": ("parquet", "csv"),
    "merge-lines": ("parquet", "csv", "tbl"),
    "late-orders": ("parquet", "csv", "tbl"),
    "late-risk": ("parquet", "csv", "tbl"),
    "housing-features": ("parquet", "csv"),
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tillage")
    p.add_argument("job", choices=["clean-products", "merge-lines", "late-orders", "late-risk", "housing-features",
                                   "housing-models", "stream-products", "stream-orders"])
    p.add_argument("--input", required=True, help="input file or folder")
    p.add_argument("--output", required=True, help="output folder (replaced)")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv", "tbl"],
                   help="input format: parquet, csv (header) or tbl (pipe-delimited)")
    p.add_argument("--multi-line", action="store_true", help="CSV values may hold line breaks")
    p.add_argument("--tables", help="folder of the static order tables (stream-orders)")
    p.add_argument("--checkpoint", help="stream progress folder (default under spark.checkpoint.dir)")
    p.add_argument("--continuous", action="store_true",
                   help="keep a stream running instead of processing what is there and stopping")
    p.add_argument("--max-files-per-trigger", type=int, default=None,
                   help="at most this many new files per stream micro-batch")
    return p


def main(argv=None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.format not in FORMATS.get(args.job, ("parquet",)):
        parser.error(f"{args.job} does not read {args.format}")
    spark = SparkSession.builder.appName(f"tillage {args.job}").getOrCreate()
    available_now = not args.continuous
    if args.job == "clean-products":
        run_catalogue_job(spark, args.input, args.output, args.format, args.multi_line)
    elif args.job == "merge-lines":
        run_merge_lines_job(spark, args.input, args.output, args.format)
    elif args.job == "late-risk":
        run_late_risk_job(spark, args.input, args.output, args.format)
    elif args.job == "late-orders":
        run_late_order_job(spark, args.input, args.output, args.format)
    elif args.job == "housing-features":
        run_housing_feature_job(spark, args.input, args.output, args.format, args.multi_line)
    elif args.job == "housing-models":
        run_housing_model_job(spark, args.input, args.output)
    elif args.job == "stream-products":
        ckpt = args.checkpoint or f"{scratch_root(spark)}/stream-products"
        clean = catalogue_stream.start_clean_stream(
            spark, args.input, f"{args.output}/clean", f"{ckpt}/clean",
            max_files_per_trigger=args.max_files_per_trigger, available_now=available_now)
        summary = catalogue_stream.start_summary_stream(
            spark, args.input, f"{args.output}/summary", f"{ckpt}/summary",
            max_files_per_trigger=args.max_files_per_trigger, available_now=available_now)
        clean.awaitTermination()
        summary.awaitTermination()
    elif args.job == "stream-orders":
        if not args.tables:
            raise SystemExit("stream-orders needs --tables")
        delivery_stream.use_rocksdb_state(spark)
        ckpt = args.checkpoint or f"{scratch_root(spark)}/stream-orders"
        dims = delivery_stream.prepare_dimensions(spark, args.tables)
        try:
            orders = delivery_stream.start_order_features_stream(
                spark, args.input, dims, f"{args.output}/orders", f"{ckpt}/orders",
                max_files_per_trigger=args.max_files_per_trigger, available_now=available_now,
            )
            suppliers = delivery_stream.start_supplier_counts_stream(
                spark, args.input, dims, f"{args.output}/suppliers", f"{ckpt}/suppliers",
                max_files_per_trigger=args.max_files_per_trigger, available_now=available_now,
            )
            orders.awaitTermination()
            suppliers.awaitTermination()
        finally:
            dims.release()
    spark.stop()


if __name__ == "__main__":
    main()
