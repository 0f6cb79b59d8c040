"""The late-order model in use: tested year by year, and applied to orders that are still open."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tillage.operators import learning
from tillage.operators.deliveries import ORDER_FEATURES, open_orders, order_features
from tillage.operators.evaluation import auc_roc, class_metrics, confusion
from tillage.plans.deliveries import labelled_orders, order_tables
from tillage.plans.delivery_models import LABEL, LOGISTIC, learners, read_order_tables
from tillage.plans.order_reports import late_order_history_features
from tillage.runtime import scratch_dir
from tillage.sources import write_csv

BACKTEST_COLUMNS = "order_year int, train_orders long, test_orders long, late_orders long, auc double"


def _scored(train: DataFrame, test: DataFrame, known: int, known_late: int) -> DataFrame:
    """Label, prediction and score of the ``test`` rows by the logistic model of the ``known`` rows of ``train``.

    If all of these have one class, every row is predicted as that class, with equal scores.
    """
    if known_late in (0, known):
        return test.select(LABEL, F.lit(float(known_late > 0)).alias("prediction"), F.lit(0.0).alias("score"))
    model = learners()[LOGISTIC].fit(train)
    return model.transform(test).select(LABEL, "prediction", vector_to_array("rawPrediction")[1].alias("score"))


def yearly_backtest(orders: DataFrame) -> DataFrame:
    """The logistic model judged on each year's ``orders`` (features, label, o_orderdate) after learning from all earlier years.

    One row per year but the first: numbers of orders, ROC area (null if the year has one class only), accuracy and
    weighted F1. Earlier years with a single class predict that class for every order, with equal scores.
    """
    prepared = learning.assembler(ORDER_FEATURES).transform(
        orders.withColumn("order_year", F.year("o_orderdate"))).select("order_year", LABEL, "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = sorted(tuple(r) for r in prepared.groupBy("order_year").agg(F.count("*"), F.sum(LABEL)).collect())
        sizes = [(year, sum(n for y, n, _ in counts if y < year), sum(late for y, _, late in counts if y < year), n, late)
                 for year, n, late in counts[1:]]

        def scored(year: int, known: int, known_late: int) -> DataFrame:
            of_year = F.col("order_year")
            judged = _scored(prepared.where(of_year < year), prepared.where(of_year == year), known, known_late)
            return judged.select(F.lit(year).alias("order_year"), "*")

        with ThreadPoolExecutor(max_workers=max(1, len(sizes))) as pool:
            years = list(pool.map(lambda s: scored(*s[:3]), sizes))
            areas = list(pool.map(lambda x: auc_roc(x[0], LABEL, "score") if 0 < x[1][4] < x[1][3] else None, zip(years, sizes)))
        spark = orders.sparkSession
        rows = [(year, known, n, late, area) for (year, known, _, n, late), area in zip(sizes, areas)]
        every = reduce(DataFrame.unionAll, years, prepared.limit(0).selectExpr("order_year", LABEL, "0D AS prediction", "0D AS score"))
        judged = class_metrics(confusion(every, LABEL, group=["order_year"]), LABEL, group=["order_year"])
        metrics = [tuple(r) for r in judged.select("order_year", "accuracy", "f1").collect()]
        return spark.createDataFrame(rows, BACKTEST_COLUMNS).join(
            spark.createDataFrame(metrics, "order_year int, accuracy double, f1 double"), "order_year")
    finally:
        prepared.unpersist()


def late_order_yearly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per order year, how well a model of all earlier years predicts its late orders."""
    return yearly_backtest(labelled_orders(spark, folder, carry=("o_orderdate",)))


def compare_with_history(orders: DataFrame, history: str) -> DataFrame:
    """The logistic model with and without the feature ``history``, judged on the latest year of ``orders``.

    ``orders`` has the usual features, label and ``o_orderdate``; those without ``history`` are left out. Both models learn
    from all earlier years. One row per model: numbers of orders, ROC area (null if the latest year has one class only),
    accuracy and weighted F1. No rows if all orders fall in one year.
    """
    models = {"Without history": ORDER_FEATURES, "With history": (*ORDER_FEATURES, history)}
    prepared = orders.withColumn("order_year", F.year("o_orderdate"))
    for name, features in models.items():
        prepared = learning.assembler(features, name).transform(prepared)
    prepared = prepared.select("order_year", LABEL, *models).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        *earlier, latest = sorted(
            tuple(r) for r in prepared.groupBy("order_year").agg(F.count("*"), F.sum(LABEL)).collect()) or [(None, 0, 0)]
        year, n, late = latest
        known, known_late = sum(e[1] for e in earlier), sum(e[2] for e in earlier)
        rows = []
        for name in models if earlier else ():
            rows_of = prepared.select("order_year", LABEL, F.col(name).alias("features"))
            judged = _scored(rows_of.where(F.col("order_year") < year), rows_of.where(F.col("order_year") == year), known, known_late)
            area = auc_roc(judged, LABEL, "score") if 0 < late < n else None
            metrics = class_metrics(confusion(judged, LABEL), LABEL).first()
            rows.append((name, known, n, area, metrics["accuracy"], metrics["f1"]))
        return orders.sparkSession.createDataFrame(
            rows, "model string, train_orders long, test_orders long, auc double, accuracy double, f1 double")
    finally:
        prepared.unpersist()


def late_order_history_models(spark: SparkSession, folder: str) -> DataFrame:
    """Whether suppliers' past lateness improves the late-order model, judged on the latest year's orders."""
    past = late_order_history_features(spark, folder).where("supplier_past_late_share IS NOT NULL")
    orders = labelled_orders(spark, folder, carry=("o_orderdate",)).join(past, "o_orderkey")
    return compare_with_history(orders, "supplier_past_late_share")


def save_late_model(orders: DataFrame, path: str) -> None:
    """Fit the logistic model to all labelled ``orders``, to convergence, and save it to ``path``, replacing an earlier one."""
    held = orders.select(*ORDER_FEATURES, LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        learner = learning.logistic(LABEL, max_iter=1000, tol=1e-12)
        Pipeline(stages=[learning.assembler(ORDER_FEATURES), learner]).fit(held).write().overwrite().save(path)
    finally:
        held.unpersist()


def late_risk(waiting: DataFrame, model_path: str) -> DataFrame:
    """The orders ``waiting`` with the ``late_probability`` that the model saved in ``model_path`` gives them."""
    scored = PipelineModel.load(model_path).transform(waiting)
    return scored.select("o_orderkey", *ORDER_FEATURES, vector_to_array("probability")[1].alias("late_probability"))


def open_order_late_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Every order of which nothing has been received yet, with its probability of being late."""
    model_path = scratch_dir(spark, "late-model")
    save_late_model(labelled_orders(spark, folder), model_path)
    return late_risk(open_orders(*order_tables(spark, folder)), model_path)


def run_late_risk_job(spark: SparkSession, input_folder: str, output_folder: str, input_format: str = "parquet") -> None:
    """Write ``model/``, fitted to all labelled orders, and ``open_orders/``, the open ones with their risk as CSV.

    Both folders under ``output_folder`` are replaced.
    """
    out, tables = output_folder.rstrip("/"), read_order_tables(spark, input_folder, input_format)
    save_late_model(order_features(*tables), f"{out}/model")
    write_csv(late_risk(open_orders(*tables), f"{out}/model"), f"{out}/open_orders")
