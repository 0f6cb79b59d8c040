"""Toxicity classifier: boosted trees over a few dense features, with calibrated probabilities.

The lexicon consists of word stems that mark toxic texts among the labelled documents. The features are the
density of its words, how often they stand near a second-person pronoun, and the rates of
capitals, exclamation and obfuscated words. Isotonic regression turns tree scores into probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.decontamination import words_of
from tillage.llm.labelled import fold, training_sample
from tillage.llm.tables import cut, table

TRAINING_DOCUMENTS = 8_000
TOXIC_SCORE = 0.5
STEM_LENGTHS = range(3, 13)
MAX_STEMS = 5_000
#: How much likelier (in natural logs) a stem's labels must be than under the overall toxic rate.
EVIDENCE = 9.0
#: Characters between a lexicon word and a pronoun that still count as near.
NEAR = 40

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you", "your", "yours", "yourself", "u", "ur",
    "du", "dich", "dir", "dein", "deine", "ihr", "euch", "euer",
    "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos",
    "tú", "ti", "tus", "usted", "ustedes", "vosotros",
)
_OBFUSCATED = re.compile(r"[A-Za-z][*@$#!0-9]+[A-Za-z]|(.)\1\1\1")
_CAPITALS = bytes(range(0x41, 0x5B))


def _stems(text: str) -> set[str]:
    """Beginnings and wholes of the words of ``text``; a whole word ends in a space."""
    words = {w.decode("utf-8", "replace") for w in words_of(text)}
    return {w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)} | {w + " " for w in words}


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            counts[label].update(_stems(text))
    toxic = list(counts[1])
    yield pa.RecordBatch.from_arrays(
        [pa.array(toxic, pa.string()), pa.array([counts[0][s] for s in toxic], pa.int64()),
         pa.array([counts[1][s] for s in toxic], pa.int64())], ["stem", "clean", "toxic"])


def toxic_stems(sample: DataFrame) -> list[str]:
    """Stems whose texts in ``sample`` (text, label) are mostly toxic beyond chance.

    A stem is left out if a shorter one covers it.
    """
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < share < 1:
        return []
    # The sample is bounded, so one task can count its stems.
    found = sample.select("text", "label").repartition(1).mapInArrow(_stem_counts, "stem string, clean long, toxic long")
    rate = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    clean_part = F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - rate) / (1 - share))).otherwise(0.0)
    evidence = F.col("toxic") * F.log(rate / share) + clean_part
    marked = found.where((rate > max(0.5, share)) & (evidence > EVIDENCE)).orderBy(evidence.desc(), "stem").limit(MAX_STEMS)
    stems: set[str] = set()
    for (stem,) in sorted(marked.select("stem").collect(), key=lambda r: (len(r[0]), r[0])):
        if not any(stem[:n] in stems for n in range(1, len(stem))):
            stems.add(stem)
    return sorted(stems)


def text_features(text: str | None, lexicon: ahocorasick.Automaton) -> list[float]:
    """The dense features of one text; a null text counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = words_of(text)
    line = (b" " + b" ".join(words) + b" ").decode("utf-8", "replace")
    hits, persons = [], []
    for end, (kind, stem) in lexicon.iter(line):
        (persons if kind else hits).append(end if kind else (end, stem))
    near, k = 0, 0
    for end, _ in hits:
        while k < len(persons) and persons[k] < end - NEAR:
            k += 1
        near += k < len(persons) and persons[k] <= end + NEAR
    n, size = len(words) or 1, len(raw) or 1
    return [
        100 * len(hits) / n, float(len(hits)), float(len({s for _, s in hits})), 100 * near / n, float(near),
        100 * len(persons) / n, (size - len(raw.translate(None, _CAPITALS))) / size if raw else 0.0,
        100 * (text.count("!") + text.count("?")) / n,
        100 * sum(1 for _ in _OBFUSCATED.finditer(text)) / n, math.log(n),
    ]


def _features(stems: list[str]):
    """A column function that gives texts' features under a lexicon of ``stems``."""
    built = []

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        if not built:
            lexicon = ahocorasick.Automaton()
            for stem in stems:
                lexicon.add_word(" " + stem, (0, stem))
            for word in SECOND_PERSON:
                lexicon.add_word(f" {word} ", (1, word))
            lexicon.make_automaton()
            built.append(lexicon)
        return pa.array([text_features(t.as_py(), built[0]) for t in texts], pa.list_(pa.float64()))

    return lambda text: array_to_vector(features(F.col(text).cast("string")))


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Per row of ``docs``: doc_id, ``held_out``, ``score`` (0 to 1, higher is more toxic), ``predicted``.

    ``labels`` has doc_id and toxic. About ``training_documents`` labelled documents outside the held-out fold are used, a
    bounded sample; every fifth of them calibrates the scores. Null and empty texts are scored like any
    text without words. If the labels hold one class only, its share is every document's score.
    Further columns are ignored and no other column enters a score.
    """
    sample = cut(training_sample(docs, labels, "toxic", training_documents))
    # Without labels the score is 0.
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    known = docs.select("doc_id", (fold() == 0).alias("held_out"), "text")
    if not 0 < share < 1:
        scored = known.withColumn("score", F.lit(float(share)))
    else:
        features = _features(toxic_stems(sample))
        rows = cut(sample.select("doc_id", F.col("label").cast("double"), features("text").alias("features"))
                   .repartition(2, "doc_id").sortWithinPartitions("doc_id"))
        spare = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
        trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, seed=7).fit(rows.where(~spare))

        def rated(rows: DataFrame) -> DataFrame:
            return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1]).drop(
                "features", "rawPrediction", "probability", "prediction")

        held = rated(rows.where(spare))
        link = IsotonicRegression(featuresCol="raw").fit(rated(rows) if held.isEmpty() else held)
        scored = link.transform(rated(known.select("doc_id", "held_out", features("text").alias("features"))))
        scored = scored.withColumn("score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")))
        scored = scored.select("doc_id", "held_out", "score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
