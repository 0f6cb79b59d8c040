"""Boosted trees of all classes grown together: against one binary model per class, and alike in one task and in many."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tillage.operators import learning
from tillage.operators.boosted_trees import CALL_ROWS, OneVsRestTrees, added, halved


@pytest.fixture(scope="module")
def prepared(spark):
    rng = random.Random(4)
    rows = [(i, float(rng.randrange(9)), float(rng.randrange(7)), rng.choice("aaabbcde")) for i in range(2000)]
    rows = [(*r, float(rng.choices((0, 1, 2), (1 + r[1], 1 + 2 * r[2], 9 if r[3] in "bd" else 2))[0])) for r in rows]
    df = spark.createDataFrame(rows, "id long, x double, y double, kind string, label double")
    df = StringIndexer(inputCol="kind", outputCol="k").fit(df).transform(df)
    return VectorAssembler(inputCols=["x", "y", "k"], outputCol="features").transform(df).repartition(3, "id").cache()


def scores(model, df):
    rows = model.transform(df).select("id", "prediction", vector_to_array("rawPrediction").alias("s")).orderBy("id").collect()
    return np.array([r.s for r in rows]), [r.prediction for r in rows]


def test_scores_are_those_of_one_binary_model_per_class(prepared):
    base = learning.boosted("label", iters=6, depth=3, step=0.3, subsample=1.0)
    got, predicted = scores(learning.one_vs_rest(base, "label").fit(prepared), prepared)
    assert got.shape == (2000, 3) and predicted == got.argmax(1).tolist()
    for c in range(3):
        binary = prepared.withColumn("label", (F.col("label") == c).cast("double"))
        model = GBTClassifier(maxIter=6, maxDepth=3, stepSize=0.3, subsamplingRate=1.0, seed=1).fit(binary)
        assert got[:, c] == pytest.approx(scores(model, binary)[0][:, 1], abs=1e-5)


def test_one_task_per_class_grows_the_same_trees_as_all_together(prepared):
    apart, together = (OneVsRestTrees("label", 12, 3, 0.3, 0.8, 42, task_rows=n).fit(prepared) for n in (2000, 1999))
    assert np.array_equal(scores(apart, prepared)[0], scores(together, prepared)[0])
    assert apart.transform(prepared.limit(0)).count() == 0


def test_only_the_smaller_child_of_a_node_is_added_up(monkeypatch):
    rng, rows = np.random.default_rng(3), 3 * CALL_ROWS
    bins, place = rng.integers(0, 32, (4, rows), np.uint8), rng.integers(0, 4, rows)
    steps, taken = np.where(rng.random(rows) < 0.9, 2.0**26, -(2.0**26) + 1), rng.random(rows) < 0.8
    feature, left_bits = np.array([0, 3, 1, 2]), np.array([2**20 - 1, 2**32 - 1, 0b1011, 2**31])
    total, seen = added(bins[:, taken], place[taken], steps[taken], 4), []
    monkeypatch.setattr("tillage.operators.boosted_trees.added", lambda b, *rest: seen.append(b.shape[1]) or added(b, *rest))
    child = 2 * place + 1 - (left_bits[place] >> bins[feature[place], np.arange(rows)] & 1)
    got = halved(bins, place, taken, steps, total, feature, left_bits, last=False)
    assert np.array_equal(place, child)
    sizes = np.bincount(child[taken], minlength=8)
    assert sum(seen) == sizes.reshape(4, 2).min(1).sum()
    for f, column in enumerate(bins):
        cell = (child * 32 + column)[taken]
        assert np.array_equal(got[:, f], [np.bincount(cell, minlength=256), np.bincount(cell, steps[taken], 256)])
