"""Benchmark passages in documents against a direct search."""

from __future__ import annotations

import hashlib
import re

import pytest

from tillage.llm import decontamination
from tillage.llm.decontamination import contamination_report, drop_contaminated

ITEM = "One two three four five six seven eight nine ten eleven, twelve?"
# Made up for the test: passages in other case and punctuation, overlaps, short items, odd texts.
ITEMS = [("10", ITEM), ("9", "Short question"), ("8", None), ("7", "..."), ("6", "été à la mer"), ("9", "Short question")]
TEXTS = [
    "x " + ITEM.upper() + " y", "one two three four five six seven eight nine", "a short, QUESTION! short question",
    "two three four five six seven eight nine ten eleven " * 2, "shorter question", "", None, "Été à la mer", "été à la mer!",
    "one two three four five six seven eight nine tenth", "long " * 30_000 + ITEM,
]


def brute_force(text):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, items = words(text), set(), set()
    for item, body in ITEMS:
        w = words(body)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for k in range(len(doc) - n + 1):
                if doc[k:k + n] == w[i:i + n]:
                    hit.update(range(k, k + n))
                    items.add(item)
    return len(doc), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)


def test_report_equals_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 as n_words")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    got = {r.doc_id: r for r in contamination_report(docs, items).collect()}
    for i, text in enumerate(TEXTS):
        assert tuple(got[i])[1:6] == brute_force(text)
    assert TEXTS[0][got[0].spans[0].start:got[0].spans[0].end] == ITEM.upper()[:-1]
    kept = {r.doc_id for r in drop_contaminated(docs, items).collect()}
    assert kept == {i for i, text in enumerate(TEXTS) if not brute_force(text)[4]}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert contamination_report(none, items).count() == 0
    assert contamination_report(docs, items).first().contaminated is False


def test_repeated_rows_and_overlapping_passages(spark):
    words = ["w%d" % i for i in range(40)]
    items = spark.createDataFrame([(i, " ".join(words[4 * i:4 * i + 14])) for i in range(6)], "item_id int, text string")
    docs = spark.createDataFrame([(1, " ".join(words))] * 3, "doc_id long, text string")
    rows = decontamination.benchmark_hits(docs, items).collect()
    end = len(" ".join(words[:34]))
    assert [[tuple(s) for s in r.spans] for r in rows] == [[(0, end)]] * 3
    assert rows[0].hit_words == list(range(34)) and rows[0]["items"] == list("012345")


def test_too_large_a_benchmark_is_refused(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", 10)
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    with pytest.raises(ValueError, match="at most"):
        contamination_report(docs, spark.createDataFrame([(1, "more than ten bytes")], "item_id long, text string"))
