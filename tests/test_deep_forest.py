"""Forests grown in branches: against all cuts tried one by one, and alike however many branches there are."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from tillage.operators import deep_forest
from tillage.operators.deep_forest import DeepForest, DeepForestModel, grow, reach, tally
from tillage.plans import housing_models
from tillage.sources import read_table


def impurity_fall(groups):
    def gini(rows):
        return len(rows) - sum(rows.count(c) ** 2 for c in set(rows)) / max(len(rows), 1)
    return gini([y for g in groups for y in g]) - sum(map(gini, groups))


def falls(bins, label):
    cuts = itertools.product(range(bins.shape[1]), range(8))
    return {(f, cut): impurity_fall([list(label[bins[:, f] <= cut]), list(label[bins[:, f] > cut])]) for f, cut in cuts}


def test_first_split_is_the_best_of_all_and_none_helps_in_a_leaf():
    rng = np.random.default_rng(5)
    bins = np.unique(rng.integers(0, 9, (400, 3)), axis=0)
    label = (bins[:, 1] > 4) * 1 + (rng.random(len(bins)) < 0.2)
    (feature, left_bits, child), shares, _ = grow(bins, label, np.ones(len(bins), int), 3, 20, set())
    found = falls(bins, label)
    assert found[feature[0], int(left_bits[0]).bit_length() - 1] == pytest.approx(max(found.values()))
    leaf = child[reach((feature, left_bits, child), bins)]
    for n, share in enumerate(shares):
        rows = leaf == n
        assert share == pytest.approx(np.bincount(label[rows], minlength=3) / rows.sum())
        assert max(falls(bins[rows], label[rows]).values()) < 1e-9


@pytest.mark.parametrize("nodes", [2, 900, 2**24])
def test_rows_are_counted_alike_in_few_and_in_many_nodes(nodes):
    rng = np.random.default_rng(6)
    node, bins, label, weight = (rng.integers(low, high, 2000) for low, high in ((0, nodes), (0, 32), (0, 3), (1, 9)))
    wanted = {}
    for n, b, c, w in zip(*(part.tolist() for part in (node, bins, label, weight))):
        wanted.setdefault((n, b), [0, 0, 0])[c] += w
    got = tally(node, bins.astype(np.uint8), label, weight, 3)
    assert [((n, b), c) for n, b, c in zip(*(part.tolist() for part in got))] == sorted(wanted.items())


def test_importance_is_the_fall_of_impurity_of_the_features_that_split():
    bins = np.random.default_rng(8).integers(0, 9, (300, 3))
    label = (bins[:, 2] > 3).astype(int)
    gains = grow(bins, label, np.ones(300, int), 2, 20, set())[2]
    assert gains == pytest.approx([0, 0, falls(bins, label)[2, 3]])


def test_trees_are_alike_whether_features_are_compared_together_or_apart(monkeypatch):
    rng = np.random.default_rng(9)
    bins, label, weight = rng.integers(0, 9, (500, 5)).astype(np.uint8), rng.integers(0, 3, 500), rng.integers(1, 4, 500)
    trees = []
    for values in (1, 1500, 10**6):
        monkeypatch.setattr(deep_forest, "TOGETHER_ROWS", values)
        parts, shares, gains = grow(bins, label, weight, 3, 20, {1, 4})
        trees.append([part.tolist() for part in (*parts, shares, gains)])
    assert trees[0] == trees[1] == trees[2] and len(trees[0][0]) > 100


@pytest.fixture(scope="module")
def prepared(spark):
    rng = random.Random(3)
    rows = [(rng.random(), rng.gauss(0, 1), rng.choice("abcde")) for _ in range(3000)]
    df = spark.createDataFrame([(*r, float((r[0] > 0.5) + (r[2] in "bd"))) for r in rows], "x double, y double, kind string, label double")
    df = StringIndexer(inputCol="kind", outputCol="k").fit(df).transform(df)
    return VectorAssembler(inputCols=["x", "y", "k"], outputCol="features").transform(df).repartition(4, "x").cache()


def test_branches_change_nothing(prepared):
    whole, parted = (DeepForest("label", 5, 12, 42, 0.8, branch_rows=n).fit(prepared) for n in (10**6, 150))
    assert whole.branches.count() == 5 and parted.branches.count() > 20
    assert np.allclose(whole.featureImportances.toArray(), parted.featureImportances.toArray())
    got = [sorted((r.x, r.prediction, tuple(r.probability)) for r in m.transform(prepared).collect()) for m in (whole, parted)]
    assert got[0] == got[1] and len(got[0]) == 3000
    assert np.mean([r.prediction == r.label for r in whole.transform(prepared).collect()]) > 0.97
    assert whole.transform(prepared.limit(0)).count() == 0


def test_blocks_without_a_value_are_scored_by_the_branches(spark, sf0001):
    forest = housing_models.fitted_models(spark, sf0001, (housing_models.FOREST,))[housing_models.FOREST]
    assert isinstance(forest.stages[-1], DeepForestModel)
    blocks = read_table(spark, sf0001, "block_groups").limit(50).withColumn("median_house_value", F.lit(None).cast("double"))
    blocks = housing_models.blocks_without_value(blocks)
    got = housing_models.predicted_bands(forest, blocks).collect()
    assert sorted(r.block_id for r in got) == sorted(r.block_id for r in blocks.collect()) and got
    bands = housing_models.band_names(forest)
    assert all(r.predicted_band in bands and 1 / len(bands) - 1e-9 <= r.probability <= 1 for r in got)


def test_blocks_without_a_value_need_no_scores_of_held_out_blocks(spark, tmp_path, sf0001):
    read_table(spark, sf0001, "block_groups").limit(150).write.parquet(f"{tmp_path}/block_groups.parquet")
    housing_models.housing_missing_value_bands(spark, str(tmp_path)).collect()
    state = housing_models._FITTED[spark.sparkContext.applicationId, str(tmp_path)]
    assert list(state["models"]) == [housing_models.FOREST] and not state["predictions"]
