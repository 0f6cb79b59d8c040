"""Feature preparation, learners, fitting and scoring with Spark MLlib.

Learners take the jobs' settings as defaults; every other parameter is left
at Spark's default. All training is distributed by MLlib; the driver
only holds fitted models.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.storagelevel import StorageLevel

from tillage.operators.boosted_trees import OneVsRestTrees
from tillage.runtime import scratch_root

#: Training rows are dealt into this many partitions at least, and into more of this size.
LEAST_PARTITIONS = 8
PARTITION_ROWS = 100_000
#: Memory for the histograms of the tree nodes that are split in one pass over the data.
TREE_MEMORY_MB = 1024

def category_indexer(columns: Sequence[str], suffix: str = "_index") -> StringIndexer:
    """Index categorical columns by training frequency (commonest 0, ties alphabetical).

    Unseen and null values get one extra index, the number of known values.
    The indexed columns carry nominal metadata, so trees treat them as
    categories.
    """
    return StringIndexer(
        inputCols=list(columns), outputCols=[f"{c}{suffix}" for c in columns],
        handleInvalid="keep", stringOrderType="frequencyDesc",
    )


def label_indexer(column: str, output: str = "label") -> StringIndexer:
    """Index the class column the same way; rows with an unseen or null class are dropped."""
    return StringIndexer(inputCol=column, outputCol=output, handleInvalid="skip",
                         stringOrderType="frequencyDesc")


def assembler(columns: Sequence[str], output: str = "features") -> VectorAssembler:
    """Pack columns into one vector in the order given; rows with null or NaN are dropped."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="skip")


def preparation_pipeline(categorical: Sequence[str], label_column: str | None,
                         inputs: Sequence[str], label: str = "label") -> Pipeline:
    """Indexers for categories (and the class column, if any), then the assembler."""
    stages = [category_indexer(categorical)] if categorical else []
    if label_column:
        stages.append(label_indexer(label_column, label))
    stages.append(assembler(inputs))
    return Pipeline(stages=stages)


def logistic(label: str, max_iter: int = 50, features: str = "features", **params) -> LogisticRegression:
    """Logistic regression: no regularisation, with intercept, threshold 0.5."""
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter, **params)


def forest(label: str, trees: int = 20, depth: int = 10, seed: int = 42,
           subsample: float = 1.0, subset: str = "auto", features: str = "features") -> RandomForestClassifier:
    """Random forest (Gini, 32 bins, bootstrap).

    Node ids of the training rows are cached between levels (and
    checkpointed every 10 levels), so deep trees do not walk every row
    from the root on each pass; this changes speed, not the trees.
    """
    return RandomForestClassifier(
        featuresCol=features, labelCol=label, numTrees=trees, maxDepth=depth, seed=seed,
        subsamplingRate=subsample, featureSubsetStrategy=subset, cacheNodeIds=True,
        maxMemoryInMB=TREE_MEMORY_MB,
    )


def boosted(label: str, iters: int = 60, depth: int = 6, step: float = 0.05,
            subsample: float = 0.8, seed: int = 42, features: str = "features") -> GBTClassifier:
    """Binary gradient-boosted trees with logistic loss."""
    return GBTClassifier(
        featuresCol=features, labelCol=label, maxIter=iters, maxDepth=depth, stepSize=step,
        subsamplingRate=subsample, seed=seed,
    )


def one_vs_rest(base: Estimator, label: str, parallelism: int = 1,
                features: str = "features") -> OneVsRest:
    """One binary model per class; the class with the highest raw score wins.

    ``parallelism`` fits that many classes at once (each fit is itself a
    distributed job). Boosted trees of all classes always grow together, with
    the iterations, depth, step, row share and seed of ``base``.
    """
    if isinstance(base, GBTClassifier):
        return OneVsRestTrees(label, base.getMaxIter(), base.getMaxDepth(), base.getStepSize(),
                              base.getSubsamplingRate(), base.getSeed(), features)
    return OneVsRest(classifier=base, labelCol=label, featuresCol=features,
                     parallelism=parallelism)


def deal(df: DataFrame, key: str, least: int = LEAST_PARTITIONS) -> DataFrame:
    """``df`` dealt by ``key`` into partitions that hold the same rows in the same order on any cluster.

    Tree learners sample rows by partition and position. The number of partitions depends on the
    number of rows alone, and each partition is sorted by all columns.
    """
    partitions = max(least, -(-df.count() // PARTITION_ROWS))
    return df.repartition(partitions, key).sortWithinPartitions(key, *(c for c in df.columns if c != key))


def fit_prepared(train: DataFrame, preparation: Pipeline, learners: dict[str, Estimator],
                 key: str) -> dict[str, PipelineModel]:
    """Fit the preparation once on ``train``, then every learner on the prepared rows.

    The rows are dealt by ``key`` (see :func:`deal`), so a fit does not depend on the number of cores.
    Their features and label are persisted while the learners run and released afterwards.
    The learners are independent, so they are fitted at the same
    time from driver threads; each fit is itself distributed. Tree learners
    checkpoint their intermediate data every 10 iterations to the shared
    checkpoint folder, so a lost executor costs at most those iterations.
    Each result is one ``PipelineModel`` (preparation plus learner) that
    scores raw rows.
    """
    scratch_root(train.sparkSession)
    dealt = deal(train, key)
    prep = preparation.fit(train)
    columns = sorted({c for l in learners.values() for c in (l.getFeaturesCol(), l.getLabelCol())})
    spread = prep.transform(dealt).select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=max(1, len(learners))) as pool:
            futures = {name: pool.submit(learner.fit, spread) for name, learner in learners.items()}
            fitted = {name: future.result() for name, future in futures.items()}
        return {name: PipelineModel(stages=[*prep.stages, fitted[name]]) for name in learners}
    finally:
        spread.unpersist()


def score(model: Transformer, df: DataFrame) -> DataFrame:
    """Apply a fitted pipeline to rows."""
    return model.transform(df)


def decode(labels: Sequence[str], input_col: str = "prediction",
           output_col: str = "predicted_label") -> IndexToString:
    """Turn predicted class indexes back into class names."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=list(labels))


def feature_importances(model, names: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, importance) pairs of a fitted tree ensemble, in input order."""
    values = model.featureImportances.toArray()
    return [(name, float(values[i])) for i, name in enumerate(names)]
