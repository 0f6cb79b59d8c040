"""Model evaluation on held-out rows.

Accuracy and the support-weighted precision, recall and F1 all come from one
confusion aggregate (at most classes² rows), instead of one pass over the
scored rows per metric. For class k: ``P_k = tp_k / predicted_k``,
``R_k = tp_k / support_k``, weights ``support_k / N``; a zero denominator
gives 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(scored: DataFrame, label: str, prediction: str = "prediction",
              group: Sequence[str] = (), count_name: str = "n") -> DataFrame:
    """Rows per (group..., true label, prediction)."""
    return scored.groupBy(*group, label, prediction).agg(F.count(F.lit(1)).alias(count_name))


def class_metrics(conf: DataFrame, label: str, prediction: str = "prediction",
                  group: Sequence[str] = (), count_name: str = "n") -> DataFrame:
    """Accuracy, weighted F1, precision and recall per group from confusion counts."""
    g = list(group)
    lab = F.col(label).cast("double")
    pred = F.col(prediction).cast("double")
    per_label = conf.groupBy(*g, lab.alias("_class")).agg(
        F.sum(count_name).alias("_support"),
        F.sum(F.when(lab == pred, F.col(count_name)).otherwise(0)).alias("_tp"),
    )
    per_pred = conf.groupBy(*g, pred.alias("_class")).agg(F.sum(count_name).alias("_predicted"))
    k = per_label.join(per_pred, [*g, "_class"], "left")
    p = F.when(F.col("_predicted") > 0, F.col("_tp") / F.col("_predicted")).otherwise(0.0)
    r = F.col("_tp") / F.col("_support")
    k = k.withColumns({"_p": p, "_r": r})
    f1 = F.when(F.col("_p") + F.col("_r") > 0,
                2 * F.col("_p") * F.col("_r") / (F.col("_p") + F.col("_r"))).otherwise(0.0)
    k = k.withColumn("_f1", f1)
    n = F.sum("_support")
    return k.groupBy(*g).agg(
        (F.sum("_tp") / n).alias("accuracy"),
        (F.sum(F.col("_f1") * F.col("_support")) / n).alias("f1"),
        (F.sum(F.col("_p") * F.col("_support")) / n).alias("precision"),
        (F.sum(F.col("_r") * F.col("_support")) / n).alias("recall"),
    )


def auc_roc(scored: DataFrame, label: str, score: str = "rawPrediction", bins: int = 0) -> float:
    """Area under the ROC curve of ``score`` for a 0/1 label.

    Spark groups equal scores and sorts them across the cluster. ``bins=0``
    is exact (ties count half); a positive ``bins`` draws the curve through
    at most that many thresholds.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=bins
    )
    return float(evaluator.evaluate(scored.withColumn(label, F.col(label).cast("double"))))
