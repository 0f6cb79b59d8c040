"""Held-out accuracy of the classifiers on made-up texts, and their behaviour on odd tables."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tillage.llm.quality_classifier import descend, keep_good, quality_scores
from tillage.llm.toxicity import toxicity_scores


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: bad ones are dotted with marks, toxic ones hold words of an invented stem."""
    chance = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(chance.choices("abcdeilmnorstu", k=chance.randrange(2, 9))) for _ in range(80)]
        bad, toxic = i % 6 == 0, i % 7 == 0
        if toxic:
            for _ in range(4):
                words[chance.randrange(80)] = "zgrub" + chance.choice(["", "s", "ed", "ing"])
        rows.append((i, " ".join(w + "$$$" if bad else w for w in words), 0.5))
        labels.append((i, int(not bad) if i % 50 else None, int(toxic)))
    rows += [(1000, None, 0.5), (1001, "", 0.5), (1001, "", 0.5)]
    return (spark.createDataFrame(rows, "doc_id long, text string, score double"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("score, truth", [
    (quality_scores, lambda i: i % 6 != 0), (toxicity_scores, lambda i: i % 7 == 0)])
def test_held_out_accuracy(corpus, score, truth):
    got = score(*corpus).collect()
    assert len(got) == 603
    assert all(0 <= r.score <= 1 for r in got)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 600]
    assert np.mean([r.predicted == truth(r.doc_id) for r in held]) > 0.95


@pytest.mark.parametrize("score", [quality_scores, toxicity_scores])
def test_without_labels_or_documents(corpus, score):
    docs, labels = corpus
    assert len({r.score for r in score(docs, labels.limit(0)).collect()}) == 1
    assert score(docs.limit(0), labels).count() == 0


def test_filter_keeps_columns(corpus):
    kept = keep_good(*corpus)
    assert kept.columns == ["doc_id", "text", "score"]
    assert kept.where("doc_id % 6 = 0 and doc_id < 600").count() < 10


def test_descent_separates():
    rows = [np.array([i % 2, 2]) for i in range(20)]
    labels = np.array([1.0 if i % 2 else -1.0 for i in range(20)])
    weights = descend(rows, np.ones(3), labels)
    assert weights[1] > 0 > weights[0]
