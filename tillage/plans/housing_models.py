"""Housing value-band models: a random forest and one-vs-rest boosted trees.

Complete block groups are split by a hash of ``block_id`` (80/20, seed 42),
so repeated rows of a block stay on one side. Category and band indexes are
fitted on training rows only; both learners share that preparation. Each model
is fitted at most once per session and state of the input files, when a query first
needs it, then serves every query below.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tillage.operators import learning
from tillage.operators.deep_forest import DeepForest
from tillage.operators.evaluation import class_metrics, confusion
from tillage.operators.housing import CATEGORICAL_FEATURES, NUMERIC_FEATURES, derive_features
from tillage.operators.splitting import split
from tillage.operators.summaries import class_counts, row_counts
from tillage.plans.housing import MODEL_INPUTS, SPLIT_SEED, TRAIN_WEIGHT, complete_block_groups
from tillage.sources import read_table, write_csv
from tillage.sources.tables import table_state

FOREST = "Random Forest"
BOOSTED = "GBT (One-vs-Rest)"

INPUT_TABLES = ("block_groups",)

# Per (application, folder): state of the input files, fitted models and their persisted test predictions.
_FITTED: dict[tuple[str, str], dict] = {}


def split_blocks(features: DataFrame):
    """(train, test) of complete block groups by block-id hash."""
    return split(features, (TRAIN_WEIGHT, 1 - TRAIN_WEIGHT), SPLIT_SEED, key="block_id")


def learners() -> dict[str, object]:
    """The two value-band learners at the job's settings."""
    return {
        FOREST: DeepForest("label", trees=100, depth=20, seed=42, subsample=0.8),
        BOOSTED: learning.one_vs_rest(
            learning.boosted("label", iters=60, depth=6, step=0.05, subsample=0.8, seed=42), "label"),
    }


def fit_models(train: DataFrame, only: tuple[str, ...] | None = None) -> dict[str, PipelineModel]:
    """Fit the shared preparation and the learners (all, or those in ``only``) on ``train``."""
    prep = learning.preparation_pipeline(CATEGORICAL_FEATURES, "faixa_valor", MODEL_INPUTS)
    chosen = {n: l for n, l in learners().items() if only is None or n in only}
    return learning.fit_prepared(train, prep, chosen, key="block_id")


def _fitted(spark: SparkSession, folder: str) -> dict:
    """What is fitted and scored so far for the present state of the input files."""
    key, tables = (spark.sparkContext.applicationId, folder), table_state(spark, folder, INPUT_TABLES)
    state = _FITTED.get(key)
    if state is None or state["tables"] != tables:
        for old in state["predictions"].values() if state else ():
            old.unpersist()
        state = _FITTED[key] = {"tables": tables, "models": {}, "predictions": {}}
    return state


def fitted_models(spark: SparkSession, folder: str,
                  names: tuple[str, ...] = (FOREST, BOOSTED)) -> dict[str, PipelineModel]:
    """The named models fitted on the training blocks of ``folder``.

    Each is fitted at most once per session and state of the input files, and only when a query needs it.
    """
    models = _fitted(spark, folder)["models"]
    missing = tuple(n for n in names if n not in models)
    if missing:
        train, _ = split_blocks(complete_block_groups(spark, folder))
        train.persist(StorageLevel.MEMORY_AND_DISK)
        models.update(fit_models(train, only=missing))
        train.unpersist()
    return {n: models[n] for n in names}


def band_names(model: PipelineModel) -> list[str]:
    """Band name of each class label, from the fitted band indexer."""
    return list(model.stages[1].labels)


def decoded_predictions(model: PipelineModel, test: DataFrame) -> DataFrame:
    """block_id, true band, predicted band (decoded name), and the label and prediction indexes."""
    scored = learning.score(model, test)
    decoder = learning.decode(band_names(model), "prediction", "predicted_band")
    return decoder.transform(scored).select(
        "block_id", "faixa_valor", "predicted_band", "label", "prediction"
    )


def test_predictions(spark: SparkSession, folder: str,
                     names: tuple[str, ...] = (FOREST, BOOSTED)) -> dict[str, DataFrame]:
    """The named models' decoded predictions on the test blocks, persisted for the session when first needed."""
    models, predictions = fitted_models(spark, folder, names), _fitted(spark, folder)["predictions"]
    for name in names:
        if name not in predictions:
            _, test = split_blocks(complete_block_groups(spark, folder))
            predictions[name] = decoded_predictions(models[name], test).persist(StorageLevel.MEMORY_AND_DISK)
            predictions[name].count()
    return {n: predictions[n] for n in names}


def model_metrics(predictions: dict[str, DataFrame]) -> DataFrame:
    """Accuracy and support-weighted F1, precision and recall per model."""
    conf = _stack(predictions, ["label", "prediction"])
    conf = confusion(conf, "label", "prediction", group=["model"])
    return class_metrics(conf, "label", "prediction", group=["model"]).select(
        "model", "accuracy", "f1", "precision", "recall"
    )


def _stack(predictions: dict[str, DataFrame], cols) -> DataFrame:
    parts = [df.select(F.lit(name).alias("model"), *cols) for name, df in predictions.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def housing_models(spark: SparkSession, folder: str) -> DataFrame:
    """Both value-band models compared on held-out block groups."""
    return model_metrics(test_predictions(spark, folder))


def housing_rf_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The forest's decoded band for each held-out block group."""
    preds = test_predictions(spark, folder, (FOREST,))[FOREST]
    return preds.select("block_id", "faixa_valor", "predicted_band")


def housing_ovr_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The one-vs-rest boosted trees' decoded band for each held-out block group."""
    preds = test_predictions(spark, folder, (BOOSTED,))[BOOSTED]
    return preds.select("block_id", "faixa_valor", "predicted_band")


def housing_ovr_class_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Raw score of every band's own boosted model for each held-out block, copies of a block once."""
    model = fitted_models(spark, folder, (BOOSTED,))[BOOSTED]
    _, test = split_blocks(complete_block_groups(spark, folder).dropDuplicates(["block_id"]))
    scores = vector_to_array("rawPrediction")
    bands = [F.struct(F.lit(band).alias("band"), scores[label].alias("score")) for label, band in enumerate(band_names(model))]
    return learning.score(model, test).select("block_id", "faixa_valor", F.inline(F.array(*bands)))


def blocks_without_value(raw: DataFrame) -> DataFrame:
    """Each block group without a house value, once, with the features of the models; none of those is missing."""
    inputs = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    missing = F.col("median_house_value").isNull() | F.isnan("median_house_value")
    return derive_features(raw.where(missing)).select("block_id", *inputs).dropna().dropDuplicates(["block_id"])


def predicted_bands(model: PipelineModel, blocks: DataFrame) -> DataFrame:
    """The band that ``model`` gives each of ``blocks``, which need no band of their own, and its probability."""
    categories, _, inputs, learner = model.stages
    scored = PipelineModel([categories, inputs, learner]).transform(blocks)
    chosen = F.get(vector_to_array("probability"), F.col("prediction").cast("int"))
    return learning.decode(band_names(model), "prediction", "predicted_band").transform(scored).select(
        "block_id", "predicted_band", chosen.alias("probability"))


def housing_missing_value_bands(spark: SparkSession, folder: str) -> DataFrame:
    """The forest's band for every block group whose house value is missing."""
    forest = fitted_models(spark, folder, (FOREST,))[FOREST]
    return predicted_bands(forest, blocks_without_value(read_table(spark, folder, "block_groups")))


def housing_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out block groups per (model, true band, predicted band)."""
    stacked = _stack(test_predictions(spark, folder), ["faixa_valor", "predicted_band"])
    return confusion(stacked, "faixa_valor", "predicted_band", group=["model"],
                     count_name="block_groups")


def housing_forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity-based importances of the forest's sixteen inputs."""
    rf = fitted_models(spark, folder, (FOREST,))[FOREST].stages[-1]
    names = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    return spark.createDataFrame(learning.feature_importances(rf, names),
                                 "feature string, importance double")


def run_housing_model_job(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Fit both models and write ``metrics/``, ``stage_counts/``, ``train_band_counts/``,
    ``rf_predictions/``, ``ovr_predictions/`` and ``missing_value_bands/`` (the forest's bands for
    blocks without a value) under ``output_folder`` (each replaced)."""
    out = output_folder.rstrip("/")
    features = complete_block_groups(spark, input_folder)
    train, test = split_blocks(features)
    write_csv(row_counts({"complete": features, "train": train, "test": test}),
              f"{out}/stage_counts", single_file=True)
    write_csv(class_counts(train, "faixa_valor", "block_groups"), f"{out}/train_band_counts",
              single_file=True)
    models = fit_models(train)
    predictions = {name: decoded_predictions(m, test).persist(StorageLevel.MEMORY_AND_DISK)
                   for name, m in models.items()}
    try:
        write_csv(predictions[FOREST].select("block_id", "faixa_valor", "predicted_band"),
                  f"{out}/rf_predictions")
        write_csv(predictions[BOOSTED].select("block_id", "faixa_valor", "predicted_band"),
                  f"{out}/ovr_predictions")
        write_csv(model_metrics(predictions), f"{out}/metrics", single_file=True)
        write_csv(predicted_bands(models[FOREST], blocks_without_value(read_table(spark, input_folder, "block_groups"))),
                  f"{out}/missing_value_bands")
    finally:
        for df in predictions.values():
            df.unpersist()
