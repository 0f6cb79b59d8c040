"""Quality counts against a direct computation, and adaptive verdicts on made-up groups."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tillage.llm.quality_rules import judged, keep_regular, text_counts


def direct_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab#é  \x1c \n\t\r", max_size=60))
def test_counts_equal_direct_computation(text):
    assert text_counts(text)[:5] == direct_counts(text)


def made_up(i, kind):
    words = [f"w{(i * 7919 + k * 104729) % 9973}" for k in range(60 + i % 40)]
    return " ".join(w + "###" for w in words) if kind == "junk" else " ".join(words)


def test_adaptive_verdicts(spark):
    # Made-up texts: source b writes symbols throughout, so they are normal there and odd in source a.
    rows = [(i, made_up(i, "junk" if i % 20 == 0 else ""), "en", "a", 1) for i in range(200)]
    rows += [(1000 + i, made_up(i, "junk"), None, "b", 1) for i in range(200)]
    rows += [(2000, None, "en", "a", 1), (2001, "", None, None, 1), (2002, "too short", "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int")
    got = {r.doc_id: r for r in judged(docs).collect()}
    assert len(got) == len(rows)
    for i in range(200):
        assert got[i].kept == (i % 20 != 0)
        assert got[1000 + i].kept
    assert all(got[i].base_failed and not got[i].kept for i in (2000, 2001, 2002))
    kept = keep_regular(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}
    assert judged(docs.limit(0)).count() == 0
