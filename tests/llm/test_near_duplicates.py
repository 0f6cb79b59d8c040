"""Near-duplicate groups against all-pairs Jaccard similarity, and components against union-find."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillage.llm import near_duplicates
from tillage.llm.components import components
from tillage.llm.near_duplicates import (
    duplicate_groups, highest_similarities, keep_one_of_each, signatures, similarity, weighted_shingles,
)


def grouped(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_paths_stars_and_loops(spark):
    chance = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7)]
    edges += [(chance.randrange(200, 400), chance.randrange(200, 400)) for _ in range(120)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    linked = [(a, b) for a, b in edges if a != b]
    assert got == grouped({n for e in linked for n in e}, linked)


def texts():
    """Made-up texts: groups of edited copies, exact copies in other case, and unrelated ones."""
    chance, out = random.Random(2), []
    word = lambda: f"w{chance.randrange(3000)}"
    for group in range(12):
        base = [word() for _ in range(150)]
        for copy in range(1 + group):
            edited = base[:]
            for _ in range(copy % 4):
                edited[chance.randrange(150)] = word()
            out.append(" ".join(edited).upper() if copy % 5 == 4 else " ".join(edited))
    return out + ["", None, " ", "!!!", "!!!", "two words", "Two, words", "a " * 40_000, "a " * 40_000]


def test_groups_equal_all_pairs(spark):
    rows = texts()
    shingles = []
    for t in rows:
        w = "".join(c if c.isalnum() else " " for c in (t or "").lower()).split() or ([t] if t and t.strip() else [])
        shingles.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    edges = [(i, j) for i in range(len(rows)) for j in range(i)
             if shingles[i] and len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j])]
    want = grouped(range(len(rows)), edges)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").selectExpr("*", "0 as group_id")
    assert {r.doc_id: r.group_id for r in duplicate_groups(docs).collect()} == want
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())
    assert duplicate_groups(docs.limit(0)).count() == 0


def test_copies_are_found_among_texts_that_share_a_long_passage(spark):
    """Made-up texts: all share 160 words, and only each text and its edited copy are similar enough."""
    chance = random.Random(3)
    word = lambda: f"w{chance.randrange(100_000)}"
    passage = [word() for _ in range(160)]
    rows = []
    for n in range(60):
        own = [word() for _ in range(45)]
        rows += [(2 * n, " ".join(passage + own)), (2 * n + 1, " ".join(passage + own + [word()]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in duplicate_groups(docs).collect()} == {n: n - n % 2 for n, _ in rows}


def test_one_of_several_equal_rows_is_kept(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (2, "other words", "b"), (3, text, "c"), (4, None, "d"), (4, None, "d")],
                                 "doc_id long, text string, source string")
    assert sorted(r.doc_id for r in keep_one_of_each(docs).collect()) == [1, 2, 4]


def test_two_thousand_loose_copies(spark):
    """Made-up texts: copies of one text, each with five words replaced."""
    chance, rows, changed = random.Random(4), [], []
    for n in range(2000):
        copy = [f"w{i}" for i in range(300)]
        places = chance.sample(range(300), 5)
        for place in places:
            copy[place] = f"x{n}x{place}"
        rows.append((n, " ".join(copy)))
        # One bit for each of the 296 shingles that this copy does not share with the text.
        changed.append(sum(1 << i for i in range(296) if any(i <= p < i + 5 for p in places)))
    shared = lambda i, j: 296 - (changed[i] | changed[j]).bit_count()
    links = [(i, j) for i in range(2000) for j in range(i) if 1.8 * shared(i, j) >= 0.8 * 592]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in duplicate_groups(docs).collect()} == grouped(range(2000), links)


def all_pairs(rows):
    """Groups of texts without repeated shingles by plain Jaccard similarity."""
    shingles = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in rows)]
    return grouped(range(len(rows)), [(i, j) for i in range(len(rows)) for j in range(i)
                                      if len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j])])


@pytest.mark.parametrize("block_bytes", [2_000_000, 400_000])
def test_no_link_is_lost_in_a_crowd_of_looser_copies(spark, monkeypatch, block_bytes):
    """Made-up texts: copies of one text, each with five words replaced; few pairs are similar enough."""
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block_bytes)
    chance, rows = random.Random(4), []
    for n in range(300):
        copy = [f"w{i}" for i in range(300)]
        for place in chance.sample(range(300), 5):
            copy[place] = f"x{n}x{place}"
        rows.append(" ".join(copy))
    want = all_pairs(rows)
    assert len(set(want.values())) == 267
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in duplicate_groups(docs).collect()} == want


def test_highest_similarities_are_never_too_low():
    """Made-up texts with repeated passages, whose shingles weigh more than one."""
    chance = random.Random(5)
    rows = []
    for n in range(30):
        words = [f"w{i}" for i in range(80)]
        start = chance.randrange(60)
        words += words[start:start + chance.randrange(20)] * chance.randrange(4) + [f"x{n}"] * (n % 3)
        rows.append(" ".join(words))
    places = np.arange(len(rows))
    highest = highest_similarities(*weighted_shingles([t.encode().split() for t in rows]), places[:10], places[10:])
    exact = np.array([[similarity(a, b) for b in rows[10:]] for a in rows[:10]])
    assert (highest >= exact - 1e-5).all()
    assert np.abs(highest - exact).mean() < 0.1


def test_registers_estimate_the_similarity():
    words = [b"%d" % i for i in range(2000)]
    a, b = words[:1200], words[300:1500] + words[:20] * 3
    exact = similarity(b" ".join(a).decode(), b" ".join(b).decode())
    agree = [np.equal(*signatures(*weighted_shingles([[p + w for w in t] for t in (a, b)]), 2)).mean()
             for p in (b"x%d" % i for i in range(30))]
    assert np.mean(agree) == pytest.approx(exact, abs=0.03)
