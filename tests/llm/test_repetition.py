"""Periodic runs of words against a brute-force search."""

import random
import re

import pytest

from tillage.llm.repetition import periodic_runs, repetition_report


def brute_force(words):
    """Every run: for each period, each stretch that repeats it, unless a smaller period does as well."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            part = words[at:at + length]
            smaller = any(part[p:] == part[:-p] for p in range(1, period))
            if end > at and length >= max(24, 3 * period) and not smaller:
                found.append((at, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_text(rng):
    """Made-up words, some of them in loops that may meet or overlap."""
    words = []
    for _ in range(rng.randint(1, 6)):
        loop = [rng.choice(rng.choice(["ab", "abc", "abcdefgh"])) for _ in range(rng.randint(1, 9))]
        words += (loop * 60)[:rng.randint(1, 60)]
        words += [rng.choice("uvwxyzab") for _ in range(rng.randint(0, 6))]
    return " ".join(words)


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(5)
    texts = [made_up_text(rng) for _ in range(300)] + [
        None, "", " \n ", "once", "a b " * 30, "\tgo  on\n" * 12, " ".join(f"w{i % 4000}" for i in range(30_000))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    return texts, {r["doc_id"]: r for r in periodic_runs(docs).collect()}, repetition_report(docs)


def test_runs_equal_brute_force(found):
    texts, rows, _ = found
    for i, text in enumerate(texts[:-1]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = brute_force(words)
        assert [tuple(r) for r in rows[i]["runs"]] == expected
        repeated = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert rows[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in repeated)
        assert rows[i]["n_words"] == len(words)


def test_long_text_with_a_long_period(found):
    texts, rows, _ = found
    last = rows[len(texts) - 1]
    assert [tuple(r) for r in last["runs"]] == [(0, 30_000, 4000)]
    assert last["collapsed"].split() == [f"w{i}" for i in range(4000)]


def test_report_names_the_run_with_most_periods(found):
    texts, rows, report = found
    for row in report.collect():
        runs = [tuple(r) for r in rows[row["doc_id"]]["runs"]]
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert (row["start"], row["length"], row["period"]) == best
        assert row["n_runs"] == len(runs) and (row["exponent_milli"] is None) == (not runs)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "go on " * 20)] * 3, "doc_id long, text string")
    assert [len(r["runs"]) for r in periodic_runs(docs).collect()] == [1, 1, 1]
    assert repetition_report(docs.limit(0)).count() == 0
