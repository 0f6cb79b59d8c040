"""Models and metrics: invariants of the trained models, metrics against Spark's
evaluators and brute force, and the logistic fit against a Newton solve."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tillage.operators import learning
from tillage.operators.evaluation import auc_roc, class_metrics, confusion
from tillage.plans import deliveries, delivery_models, housing, housing_models
from tillage.sources import read_table


def test_class_metrics_match_spark_evaluator(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (0, 3), (1, 1), (1, 0), (2, 1)]
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "label double, prediction double")
    m = class_metrics(confusion(df, "label"), "label").first()
    for name, metric in (("accuracy", "accuracy"), ("f1", "f1"),
                         ("precision", "weightedPrecision"), ("recall", "weightedRecall")):
        ev = MulticlassClassificationEvaluator(metricName=metric).evaluate(df)
        assert m[name] == pytest.approx(ev, abs=1e-12)
    assert (round(m.accuracy, 6), round(m.f1, 6), round(m.precision, 6)) == (0.428571, 0.440816, 0.47619)


def test_exact_auc_counts_ties_half(spark):
    rows = [(0.1, 0), (0.4, 0), (0.8, 0), (0.4, 1), (0.8, 1), (0.9, 1)]
    df = spark.createDataFrame(rows, "s double, y int")
    assert auc_roc(df, "y", "s", bins=0) == pytest.approx(7 / 9, abs=1e-12)


def test_binned_feature_auc_is_close_to_exact(spark, sf001):
    exact = dict(deliveries.late_order_feature_auc(spark, sf001).collect())
    binned = dict(deliveries.late_order_feature_auc_binned(spark, sf001).collect())
    for feature, value in exact.items():
        assert 0.0 <= binned[feature] <= 1.0
        assert binned[feature] == pytest.approx(value, abs=0.01)


def test_quantiles_are_actual_values_within_rank_error(spark, odd):
    got = deliveries.late_lead_time_quantiles(spark, odd).collect()
    lines = deliveries.late_line_features(spark, odd).select("is_late", "expected_lead_time")
    values = {}
    for r in lines.collect():
        values.setdefault(r.is_late, []).append(r.expected_lead_time)
    for row in got:
        v = np.sort(np.array(values[row.is_late]))
        n = len(v)
        assert row.p25 <= row.p50 <= row.p75
        for q, x in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            lo, hi = np.searchsorted(v, x, "left"), np.searchsorted(v, x, "right")
            assert hi > lo  # an actual value
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def newton_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Unpenalised logistic maximum likelihood by Newton's method (intercept first)."""
    a = np.column_stack([np.ones(len(y)), x])
    w = np.zeros(a.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-a @ w))
        grad = a.T @ (y - p)
        hess = (a * (p * (1 - p))[:, None]).T @ a
        step = np.linalg.solve(hess, grad)
        w += step
        if np.max(np.abs(step)) < 1e-13:
            break
    return w


def test_logistic_coefficients_are_the_maximum_likelihood(spark, sf001):
    got = dict(delivery_models.late_order_logistic_coefficients(spark, sf001).collect())
    orders = deliveries.late_order_features(spark, sf001).toPandas()
    x = orders[["total_volume", "avg_expected_lead_time", "avg_logistic_distance"]].to_numpy()
    w = newton_logistic(x, orders["is_late"].to_numpy().astype(float))
    for term, exact in zip(["intercept", "total_volume", "avg_expected_lead_time",
                            "avg_logistic_distance"], w):
        assert got[term] == pytest.approx(exact, rel=1e-3, abs=1e-6)


def test_late_order_models(spark, sf001):
    orders = deliveries.late_order_features(spark, sf001)
    split = deliveries.late_order_split(spark, sf001)
    test_keys = {r[0] for r in split.filter("split = 'test'").select("o_orderkey").collect()}
    metrics = {r.model: r for r in delivery_models.late_order_models(spark, sf001).collect()}
    assert set(metrics) == {"Logistic Regression", "Random Forest"}
    baseline = deliveries.late_order_majority_baseline(spark, sf001).first()
    for name, fn in (("Logistic Regression", delivery_models.late_order_lr_predictions),
                     ("Random Forest", delivery_models.late_order_rf_predictions)):
        pred = fn(spark, sf001)
        rows = pred.collect()
        assert {r.o_orderkey for r in rows} == test_keys and len(rows) == len(test_keys)
        for r in rows:
            assert r.probability_0 + r.probability_1 == pytest.approx(1.0, abs=1e-9)
            if r.probability_1 != r.probability_0:
                assert r.prediction == (1.0 if r.probability_1 > r.probability_0 else 0.0)
        accuracy = sum(r.prediction == r.is_late for r in rows) / len(rows)
        m = metrics[name]
        assert m.accuracy == pytest.approx(accuracy, abs=1e-12)
        assert all(0.0 <= v <= 1.0 for v in (m.auc, m.accuracy, m.f1))
        assert m.accuracy > baseline.accuracy - 0.02
    conf = delivery_models.late_order_confusion(spark, sf001)
    per_model = {r.model: r.n for r in conf.groupBy("model").agg(F.sum("orders").alias("n")).collect()}
    assert per_model == {"Logistic Regression": len(test_keys), "Random Forest": len(test_keys)}
    imp = [r.importance for r in delivery_models.late_order_forest_importance(spark, sf001).collect()]
    assert len(imp) == 3 and sum(imp) == pytest.approx(1.0, abs=1e-9)
    assert "late_ratio" not in delivery_models.ORDER_FEATURES


def test_housing_models(spark, sf0001):
    features = housing.housing_features(spark, sf0001)
    split = housing.housing_split(spark, sf0001)
    trained = features.join(split.filter("split = 'train'"), "block_id").select("faixa_valor").distinct()
    n_known = features.join(split.filter("split = 'test'").distinct(), "block_id").join(trained, "faixa_valor").count()
    metrics = {r.model: r for r in housing_models.housing_models(spark, sf0001).collect()}
    assert set(metrics) == {"Random Forest", "GBT (One-vs-Rest)"}
    bands = {r.faixa_valor for r in features.select("faixa_valor").distinct().collect()}
    for name, fn in (("Random Forest", housing_models.housing_rf_predictions),
                     ("GBT (One-vs-Rest)", housing_models.housing_ovr_predictions)):
        rows = fn(spark, sf0001).collect()
        assert len(rows) == n_known
        assert {r.predicted_band for r in rows} <= bands
        m = metrics[name]
        assert m.accuracy == pytest.approx(sum(r.faixa_valor == r.predicted_band for r in rows) / len(rows))
        assert m.recall == pytest.approx(m.accuracy, abs=1e-12)
        assert all(0.0 <= v <= 1.0 for v in (m.accuracy, m.f1, m.precision, m.recall))
    imp = housing_models.housing_forest_importance(spark, sf0001).collect()
    assert len(imp) == 16 and sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert not {"median_house_value", "faixa_valor"} & {r.feature for r in imp}
    conf = housing_models.housing_confusion(spark, sf0001)
    counted = {r.model: r.n for r in conf.groupBy("model").agg(F.sum("block_groups").alias("n")).collect()}
    assert counted == {"Random Forest": n_known, "GBT (One-vs-Rest)": n_known}


def test_best_class_score_is_the_prediction(spark, sf0001):
    predicted = {r.block_id: r for r in housing_models.housing_ovr_predictions(spark, sf0001).collect()}
    scores = {}
    for r in housing_models.housing_ovr_class_scores(spark, sf0001).collect():
        scores.setdefault(r.block_id, {})[r.band] = r.score
    assert set(scores) == set(predicted)
    for block, row in predicted.items():
        assert row.faixa_valor in scores[block]
        assert max(scores[block], key=scores[block].get) == row.predicted_band


def test_training_rows_do_not_depend_on_their_partitions(spark):
    rows = spark.range(500).select((F.col("id") % 90).alias("k"), (F.col("id") * 7919 % 1000).alias("x"))
    parts = [learning.deal(rows.repartition(n), "k").rdd.glom().collect() for n in (1, 3, 11)]
    assert parts[0] == parts[1] == parts[2]
    assert len(parts[0]) == learning.LEAST_PARTITIONS


def test_models_follow_their_data(spark, sf0001, tmp_path):
    tables = delivery_models.INPUT_TABLES
    for name in tables:
        read_table(spark, sf0001, name).write.parquet(f"{tmp_path}/{name}.parquet")
    models = (delivery_models.LOGISTIC,)
    first = delivery_models.fitted_models(spark, str(tmp_path), models)
    assert delivery_models.fitted_models(spark, str(tmp_path), models) == first
    more = read_table(spark, sf0001, "order_lines").where("l_orderkey % 2 = 0")
    more.write.mode("append").parquet(f"{tmp_path}/order_lines.parquet")
    assert delivery_models.fitted_models(spark, str(tmp_path), models) != first


def test_distance_quantiles_within_rank_error(spark, odd):
    values = {}
    for r in housing.housing_features(spark, odd).select("faixa_valor", "distancia_LA").collect():
        values.setdefault(r.faixa_valor, []).append(r.distancia_LA)
    rows = housing.housing_distance_quantiles(spark, odd).collect()
    assert {r.faixa_valor for r in rows} == set(values)
    for r in rows:
        v = np.sort(values[r.faixa_valor])
        for q, x in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            low, high = np.searchsorted(v, x, "left"), np.searchsorted(v, x, "right")
            assert low < high and low - 0.01 * len(v) - 1 <= q * len(v) <= high + 0.01 * len(v) + 1


def test_housing_model_inputs(spark, odd):
    inputs = housing.housing_model_inputs(spark, odd)
    labels = {r.faixa_valor: r.label for r in housing.housing_label_index(spark, odd).collect()}
    features = housing.housing_features(spark, odd)
    assert inputs.count() == features.count()
    row = inputs.first()
    assert len(row.features) == 16
    joined = inputs.join(features.select("block_id", "faixa_valor", "housing_median_age").distinct(),
                         "block_id").collect()
    for r in joined:
        assert r.label == labels[r.faixa_valor]
        assert r.features[0] == r.housing_median_age


def test_lr_calibration_matches_predictions(spark, sf001):
    cal = {r.bin: r for r in delivery_models.late_order_lr_calibration(spark, sf001).collect()}
    rows = delivery_models.late_order_lr_predictions(spark, sf001).collect()
    groups = {}
    for r in rows:
        groups.setdefault(min(int(r.probability_1 * 10), 9), []).append(r)
    assert set(cal) == set(groups)
    for b, members in groups.items():
        assert cal[b].orders == len(members)
        assert cal[b].mean_probability == pytest.approx(
            sum(m.probability_1 for m in members) / len(members), abs=1e-12)
        assert cal[b].late_share == pytest.approx(
            sum(m.is_late for m in members) / len(members), abs=1e-12)
        assert cal[b].lower <= cal[b].mean_probability <= cal[b].upper
