"""Late-order models: logistic regression and a random forest on per-order features.

Orders are split by a hash of their key (80/20, seed 42), so the split does
not depend on partitioning. Both models are fitted on training orders only;
each at most once per session and state of the input files, when a query first needs it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tillage.operators import learning
from tillage.operators.deliveries import ORDER_FEATURES, fate_counts, order_features
from tillage.operators.evaluation import auc_roc, class_metrics, confusion
from tillage.operators.splitting import split
from tillage.operators.summaries import class_counts, row_counts
from tillage.plans.deliveries import (
    SPLIT_SEED,
    TRAIN_WEIGHT,
    labelled_orders,
    order_tables,
)
from tillage.runtime import scratch_dir
from tillage.sources import flatten_probabilities, read_csv, read_tbl, write_csv, write_predictions
from tillage.sources.schemas import LATE_PREDICTIONS, TABLES
from tillage.sources.tables import table_state

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"
LABEL = "is_late"

INPUT_TABLES = ("order_lines", "purchase_orders", "supplier_accounts", "customer_accounts")

# Per (application, folder): state of the input files, fitted models and their persisted test scores.
_FITTED: dict[tuple[str, str], dict] = {}


def split_orders(orders: DataFrame):
    """(train, test) of labelled orders by key hash."""
    return split(orders, (TRAIN_WEIGHT, 1 - TRAIN_WEIGHT), SPLIT_SEED, key="o_orderkey")


def learners() -> dict[str, object]:
    """The two late-order learners at the job's settings."""
    return {
        LOGISTIC: learning.logistic(LABEL, max_iter=50),
        FOREST: learning.forest(LABEL, trees=20, depth=10, seed=42),
    }


def fit_models(train: DataFrame, only: tuple[str, ...] | None = None) -> dict[str, PipelineModel]:
    """Assemble the three features and fit the learners (all, or those in ``only``) on ``train``."""
    prep = Pipeline(stages=[learning.assembler(ORDER_FEATURES)])
    chosen = {n: l for n, l in learners().items() if only is None or n in only}
    return learning.fit_prepared(train, prep, chosen, key="o_orderkey")


_SCORE_COLUMNS = ("o_orderkey", LABEL, "rawPrediction", "probability", "prediction")


def _trained(spark: SparkSession, folder: str, names: tuple[str, ...] = (LOGISTIC, FOREST)):
    """The named models fitted on the training orders, and their scores on the test
    orders (persisted for the session). Each model is fitted at most once per
    session and folder, and only when a query needs it."""
    key, tables = (spark.sparkContext.applicationId, folder), table_state(spark, folder, INPUT_TABLES)
    state = _FITTED.get(key)
    if state is None or state["tables"] != tables:
        for old in state["scores"].values() if state else ():
            old.unpersist()
        state = _FITTED[key] = {"tables": tables, "models": {}, "scores": {}}
    missing = tuple(n for n in names if n not in state["models"])
    if missing:
        orders = labelled_orders(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
        train, test = split_orders(orders)
        for name, model in fit_models(train, only=missing).items():
            scored = learning.score(model, test).select(*_SCORE_COLUMNS).persist(
                StorageLevel.MEMORY_AND_DISK)
            scored.count()
            state["models"][name] = model
            state["scores"][name] = scored
        orders.unpersist()
    return ({n: state["models"][n] for n in names}, {n: state["scores"][n] for n in names})


def fitted_models(spark: SparkSession, folder: str,
                  names: tuple[str, ...] = (LOGISTIC, FOREST)) -> dict[str, PipelineModel]:
    """The named models fitted on the training orders of ``folder``."""
    return _trained(spark, folder, names)[0]


def scored_test_orders(spark: SparkSession, folder: str,
                       names: tuple[str, ...] = (LOGISTIC, FOREST)) -> dict[str, DataFrame]:
    """The named models' scores on the test orders."""
    return _trained(spark, folder, names)[1]


def model_metrics(scored: dict[str, DataFrame]) -> DataFrame:
    """One row per model: exact ROC area, accuracy and support-weighted F1."""
    spark = next(iter(scored.values())).sparkSession
    aucs = spark.createDataFrame(
        [(name, auc_roc(df, LABEL, "rawPrediction", bins=0)) for name, df in scored.items()],
        "model string, auc double",
    )
    conf = _confusion(scored)
    metrics = class_metrics(conf, LABEL, "prediction", group=["model"], count_name="orders")
    return aucs.join(metrics, "model").select("model", "auc", "accuracy", "f1")


def _confusion(scored: dict[str, DataFrame]) -> DataFrame:
    parts = [
        confusion(df.select(F.lit(name).alias("model"), LABEL, "prediction"), LABEL,
                  group=["model"], count_name="orders")
        for name, df in scored.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def late_order_models(spark: SparkSession, folder: str) -> DataFrame:
    """Both models compared on held-out orders by ROC area, accuracy and weighted F1."""
    return model_metrics(scored_test_orders(spark, folder))


def _predictions(spark: SparkSession, folder: str, name: str) -> DataFrame:
    scored = scored_test_orders(spark, folder, (name,))[name]
    return flatten_probabilities(scored, ["o_orderkey", LABEL, "prediction"], 2)


def late_order_lr_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic-regression predictions and class probabilities for each test order."""
    return _predictions(spark, folder, LOGISTIC)


def late_order_rf_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest predictions and class probabilities for each test order."""
    return _predictions(spark, folder, FOREST)


def late_order_prediction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Both models' predictions for the test orders, exported as a folder of CSV files each and read back."""
    target = scratch_dir(spark, "late-predictions")
    exports = []
    for number, (name, scored) in enumerate(scored_test_orders(spark, folder).items()):
        write_predictions(scored, f"{target}/{number}", "o_orderkey", LABEL)
        exports.append(read_csv(spark, f"{target}/{number}", LATE_PREDICTIONS).select(F.lit(name).alias("model"), "*"))
    return exports[0].unionByName(exports[1])


def probability_calibration(scored: DataFrame, label: str = LABEL, bins: int = 10) -> DataFrame:
    """Per probability bin of width ``1/bins``: rows, mean predicted probability of
    class 1 and the observed share of class 1. A well calibrated model has the
    two close in every bin."""
    p1 = vector_to_array("probability")[1]
    binned = scored.select(
        F.least(F.floor(p1 * bins), F.lit(bins - 1)).cast("int").alias("bin"),
        p1.alias("_p"), F.col(label).alias("_y"),
    )
    out = binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("_p").alias("mean_probability"),
        F.avg("_y").alias("late_share"),
    )
    return out.select(
        "bin", (F.col("bin") / bins).alias("lower"), ((F.col("bin") + 1) / bins).alias("upper"),
        "orders", "mean_probability", "late_share",
    )


def late_order_lr_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibration of the logistic model on held-out orders, in ten probability bins."""
    return probability_calibration(scored_test_orders(spark, folder, (LOGISTIC,))[LOGISTIC])


def late_order_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Test orders per (model, true label, prediction)."""
    return _confusion(scored_test_orders(spark, folder))


def late_order_forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity-based feature importances of the late-order forest."""
    rf = fitted_models(spark, folder, (FOREST,))[FOREST].stages[-1]
    rows = learning.feature_importances(rf, ORDER_FEATURES)
    return spark.createDataFrame(rows, "feature string, importance double")


def logistic_coefficients(orders: DataFrame) -> list[tuple[str, float]]:
    """Maximum-likelihood logistic fit of ``is_late`` on the three features (no penalty).

    Fitted to convergence, not to the 50-iteration cap of the comparison
    model; coefficients are in the original feature units and a constant
    feature gets 0.
    """
    prepared = learning.assembler(ORDER_FEATURES).transform(orders).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        model = learning.logistic(LABEL, max_iter=1000, tol=1e-12, regParam=0.0).fit(prepared)
    finally:
        prepared.unpersist()
    rows = [("intercept", float(model.intercept))]
    rows += [(f, float(w)) for f, w in zip(ORDER_FEATURES, model.coefficients.toArray())]
    return rows


def late_order_logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and feature weights of a logistic fit on all labelled orders."""
    rows = logistic_coefficients(labelled_orders(spark, folder))
    return spark.createDataFrame(rows, "term string, coefficient double")


def read_order_tables(spark: SparkSession, folder: str, input_format: str):
    """The four order-book tables, from Parquet or from delimited text."""
    if input_format != "parquet":
        read = {"tbl": read_tbl, "csv": read_csv}[input_format]
        return tuple(read(spark, f"{folder.rstrip('/')}/{n}.{input_format}", TABLES[n]) for n in INPUT_TABLES)
    return order_tables(spark, folder)


def run_late_order_job(spark: SparkSession, input_folder: str, output_folder: str,
                       input_format: str = "parquet") -> None:
    """Build the per-order table, fit both models and write every output.

    Writes under ``output_folder`` (each folder replaced, so a rerun after a
    stop replaces everything): ``agg_df/`` the per-order table,
    ``stage_counts/`` rows per stage including the split sizes,
    ``class_counts/``, ``lr_predictions/``, ``rf_predictions/`` and
    ``metrics/``.
    """
    out = output_folder.rstrip("/")
    lines, orders, suppliers, customers = read_order_tables(spark, input_folder, input_format)
    fates = {r.reason: r.lines for r in fate_counts(lines, orders, suppliers, customers).collect()}
    per_order = order_features(lines, orders, suppliers, customers).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        write_csv(per_order, f"{out}/agg_df")
        train, test = split_orders(per_order)
        line_stages = spark.createDataFrame(
            [("lines_loaded", sum(fates.values())),
             ("lines_joined", fates.get("incomplete", 0) + fates.get("kept", 0)),
             ("lines_usable", fates.get("kept", 0))],
            "stage string, rows bigint",
        )
        write_csv(
            line_stages.unionByName(row_counts({"orders": per_order, "train": train, "test": test})),
            f"{out}/stage_counts", single_file=True,
        )
        write_csv(class_counts(per_order, LABEL, "orders"), f"{out}/class_counts", single_file=True)
        models = fit_models(train)
        scored = {name: learning.score(m, test) for name, m in models.items()}
        for name, folder in ((LOGISTIC, "lr_predictions"), (FOREST, "rf_predictions")):
            write_predictions(scored[name], f"{out}/{folder}", "o_orderkey", LABEL)
        write_csv(model_metrics(scored), f"{out}/metrics", single_file=True)
    finally:
        per_order.unpersist()
