"""Text quality classifier: naive Bayes features with a linear support vector machine.

A text is described by the n-grams that occur in it: words, pairs of words, and runs of four
characters of its skeleton, which is the text without lower-case letters (it shows capitals,
punctuation, digits and spacing). Each indicator is scaled by the log ratio of its counts in the two
classes; a linear hinge-loss model is fitted to them by dual coordinate descent, and its margin is
mapped to a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.labelled import fold, training_sample
from tillage.llm.tables import cut, table

#: The classifier is fitted to about this many labelled documents, and to this many n-grams at most.
TRAINING_DOCUMENTS = 8_000
VOCABULARY = 50_000
MIN_DOCUMENTS = 5
KEEP_SCORE = 0.3
#: N-grams counted in a task's memory before they are passed on.
COUNTED_NGRAMS = 200_000

_CAPITALS_TO_A = bytes(0x41 if 0x41 <= b <= 0x5A else b for b in range(256))
_LOWER = bytes(b for b in range(256) if 0x61 <= b <= 0x7A or b >= 0x80)


def ngrams(text: str) -> set:
    """The n-grams that occur in ``text``: words, pairs of words, and runs of skeleton characters.

    Skeleton runs are tuples of character codes; ``(n,)`` with a negative ``n`` tells that
    some word occurs at least ``-n`` times more in a row.
    """
    words = text.split()
    found = set(words)
    found.update(zip(words, words[1:]))
    again = bytes(map(eq, words, words[1:]))
    found.update((-n,) for n in (1, 3, 9) if b"\x01" * n in again)
    bones = text.encode("utf-8", "surrogatepass").translate(_CAPITALS_TO_A, _LOWER)
    found.update(zip(bones, bones[1:], bones[2:], bones[3:]))
    return found


def descend(rows: list[np.ndarray], values: np.ndarray, labels: np.ndarray, cost: float = 1.0,
            epochs: int = 20, seed: int = 7) -> np.ndarray:
    """Weights of the hinge-loss model of ``rows`` (feature numbers), by dual coordinate descent.

    ``values`` holds each feature's value where it is present; ``labels`` are 1 and -1. Rows are
    scaled to unit length. Each step solves one row's dual variable exactly within [0, cost].
    """
    random = np.random.default_rng(seed)
    weights = np.zeros(len(values))
    scaled = []
    for r in rows:
        x = values[r]
        norm = np.sqrt(x @ x)
        scaled.append(x / norm if norm else x)
    dual = np.zeros(len(rows))
    for _ in range(epochs):
        moved = 0.0
        for i in random.permutation(len(rows)):
            r, x, y = rows[i], scaled[i], labels[i]
            if not len(r):
                continue
            new = min(cost, max(0.0, dual[i] + 1.0 - y * (weights[r] @ x)))
            if step := new - dual[i]:
                weights[r] += step * y * x
                dual[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights


def margins(rows: list[np.ndarray], values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each row's margin, the row scaled to unit length."""
    return np.array([
        (values[r] @ weights[r]) / max(np.sqrt(values[r] @ values[r]), 1e-12) if len(r) else 0.0 for r in rows])


def logistic_link(margin: np.ndarray, positive: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and intercept that map margins to the probability of the positive class (Newton's method).

    Targets are smoothed by the class counts, which keeps the slope finite on separable data.
    """
    n1 = float(positive.sum())
    n0 = len(positive) - n1
    target = np.where(positive, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.column_stack([margin, np.ones(len(margin))])
    ab = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ ab, -35, 35)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (target - p) - 1e-6 * ab)
        ab += np.clip(step, -10, 10)
        if np.abs(step).max() < 1e-8:
            break
    return float(ab[0]), float(ab[1])


class TextModel:
    """A fitted classifier: weight per n-gram (with its scale), slope and intercept of the score."""

    def __init__(self, scales: dict, weights: dict, slope: float, intercept: float):
        self.scales, self.weights, self.slope, self.intercept = scales, weights, slope, intercept

    def score(self, text: str | None) -> float:
        """Probability of the positive class; a null text counts as empty."""
        known = self.weights.keys() & ngrams(text or "")
        size = sum(self.scales[g] for g in known)
        margin = sum(self.weights[g] for g in known) / size ** 0.5 if size else 0.0
        return 1 / (1 + float(np.exp(-(self.slope * margin + self.intercept))))


def _encoded(gram) -> str:
    """An n-gram as text, with a first character for its kind."""
    if isinstance(gram, str):
        return "w" + gram
    return ("p" + " ".join(gram)) if isinstance(gram[0], str) else "s" + ",".join(map(str, gram))


def _decoded(text: str):
    kind, rest = text[0], text[1:]
    return rest if kind == "w" else tuple(rest.split()) if kind == "p" else tuple(map(int, rest.split(",")))


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class per n-gram, summed over as many texts as fit in ``COUNTED_NGRAMS``."""
    counts = (Counter(), Counter())

    def flush() -> pa.RecordBatch:
        grams = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array([_encoded(g) for g in grams], pa.string())]
        columns += [pa.array([c[g] for g in grams], pa.int64()) for c in counts]
        for c in counts:
            c.clear()
        return pa.RecordBatch.from_arrays(columns, ["gram", "negative", "positive"])

    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
            counts[label].update(ngrams(text.as_py()))
            if len(counts[0]) + len(counts[1]) > COUNTED_NGRAMS:
                yield flush()
    yield flush()


def _numbered(numbers: dict):
    """Maps texts to the sorted numbers of their known n-grams."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [sorted(numbers[g] for g in numbers.keys() & ngrams(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.string()), batch.column("label"), pa.array(known, pa.list_(pa.int32()))],
                ["doc_id", "label", "grams"])

    return rows


def fit_text_classifier(docs: DataFrame, labels: DataFrame, column: str,
                        training_documents: int = TRAINING_DOCUMENTS) -> TextModel:
    """Fit the classifier to ``column`` (0 or 1) of ``labels``, outside the held-out fold.

    About ``training_documents`` labelled documents are used, a bounded sample that is small
    enough for the driver. Four in five of them fit the weights; the rest set the link from
    margin to probability. Without labelled documents, every text scores 0.5.
    """
    sample = cut(training_sample(docs, labels, column, training_documents))
    counts = sample.select("text", "label").mapInArrow(
        _class_counts, "gram string, negative long, positive long"
    ).groupBy("gram").agg(F.sum("negative").alias("negative"), F.sum("positive").alias("positive"))
    seen = F.col("negative") + F.col("positive")
    vocabulary = counts.where(seen >= MIN_DOCUMENTS).orderBy(seen.desc(), "gram").limit(VOCABULARY).toPandas()
    if not len(vocabulary):
        return TextModel({}, {}, 0.0, 0.0)
    grams = [_decoded(g) for g in vocabulary["gram"]]
    rows = sample.mapInArrow(_numbered({g: i for i, g in enumerate(grams)}),
                             "doc_id string, label int, grams array<int>").toPandas().sort_values("doc_id")
    positive = (rows["label"] == 1).to_numpy()
    numbers = [np.asarray(g, np.int64) for g in rows["grams"]]
    ratio = (np.log((vocabulary["positive"] + 1) / (positive.sum() + 2))
             - np.log((vocabulary["negative"] + 1) / ((~positive).sum() + 2))).to_numpy()
    linked = np.arange(len(rows)) % 5 == 0
    fitted = np.flatnonzero(~linked) if len(rows) >= 50 else np.arange(len(rows))
    weights = descend([numbers[i] for i in fitted], ratio, np.where(positive[fitted], 1.0, -1.0))
    linked = np.flatnonzero(linked) if len(rows) >= 50 else fitted
    slope, intercept = logistic_link(margins([numbers[i] for i in linked], ratio, weights), positive[linked])
    return TextModel(dict(zip(grams, (ratio ** 2).tolist())), dict(zip(grams, (ratio * weights).tolist())), slope, intercept)


def text_score(spark: SparkSession, model: TextModel):
    """A column function that scores texts from 0 to 1; null texts are scored as empty ones.

    The model has a bounded number of n-grams and is sent to the executors once.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return lambda text: score(F.col(text).cast("string"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's quality score, whether it is in the held-out fold, and whether it is kept.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality; further columns are ignored and no other
    column enters a score. See :func:`fit_text_classifier` and :func:`text_score` for nulls.
    """
    score = text_score(docs.sparkSession, fit_text_classifier(docs, labels, "quality"))
    return docs.select("doc_id", (fold() == 0).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score at least ``KEEP_SCORE``, with all their columns."""
    score = text_score(docs.sparkSession, fit_text_classifier(docs, labels, "quality"))
    return docs.where(score("text") >= KEEP_SCORE)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
