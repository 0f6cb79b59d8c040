"""Language-model scores against a word-by-word computation."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tillage.llm import language_model

# Made up for the test: repeats, a copy, texts without words.
TEXTS = ["the cat sat on the mat", "the cat ate", "The cat, the dog!", "a b a b a b", "", None, "...", "dog",
         "the cat sat on the mat", "été à la mer", "à la mer", "on the mat the cat sat", "sat on a mat", "b a b a"]


def expected(texts):
    words = ["".join(c if c.isalnum() else " " for c in (t or "").lower()).split() for t in texts]
    grams = [Counter(tuple(w[i:i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)) for w in words]
    corpus = sum(grams, Counter())
    total = sum(map(len, words))

    def score(i, gram):
        elsewhere = corpus[gram] - grams[i][gram]
        if len(gram) == 1:
            return max(elsewhere, 0.5) / max(total - len(words[i]), 1)
        if elsewhere:
            return elsewhere / (corpus[gram[:-1]] - grams[i][gram[:-1]])
        return 0.4 * score(i, gram[1:])

    return [(len(w), sum(math.log(score(i, tuple(w[max(0, k - 2):k + 1]))) for k in range(len(w))))
            for i, w in enumerate(words)]


@pytest.mark.parametrize("block_bytes", [8_000_000, 20])
def test_scores_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'x' as n_words")
    got = {r.doc_id: r for r in language_model.backoff_scores(docs).collect()}
    for i, (n, score) in enumerate(expected(TEXTS)):
        assert got[i].n_words == n
        assert got[i].log_score == pytest.approx(score, abs=1e-9)
        assert got[i].mean_log_score == (pytest.approx(score / n) if n else None)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.backoff_scores(docs).count() == 0


def test_many_texts_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(language_model, "MOST_PARTITIONS", 3)
    draw = random.Random(5)
    texts = [" ".join(draw.choices("abcdefghij", [10, 8, 6, 5, 4, 3, 2, 1, 1, 1], k=draw.randint(0, 60))) for _ in range(300)]
    texts.append("a b c " * 3_000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.log_score for r in language_model.backoff_scores(docs).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx([score for _, score in expected(texts)])
