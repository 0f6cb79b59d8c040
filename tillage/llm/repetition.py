"""Stretches of text that repeat themselves: runs of words with a fixed period.

A text is split at words that occur too rarely to belong to a run, and its parts are split again by their own
counts until nothing changes. Only what is left is compared with itself at a distance (a lag).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillage.llm.words import chunks, split_words

#: A run has at least this many words, and at least so many periods.
RUN_WORDS, RUN_PERIODS = 24, 3

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = T.StructType().add("n_words", T.LongType()).add("runs", T.ArrayType(
    T.StructType().add("start", T.LongType()).add("length", T.LongType()).add("period", T.LongType()))).add("collapsed", T.StringType())


def frequent_segments(words: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of every stretch that can hold a run, in any order.

    ``words`` are numbers, those of one text together, and ``owner`` tells the texts apart. In a run every word
    occurs once a period, so a word with fewer occurrences in its segment than ``RUN_PERIODS`` splits it.
    """
    place, segment = np.arange(len(words)), owner
    while len(place):
        keys = segment.astype(np.int64) * (int(words.max()) + 1) + words[place]
        _, kind, times = np.unique(keys, return_inverse=True, return_counts=True)
        frequent = times[kind] >= RUN_PERIODS
        whole = np.bincount(segment, ~frequent) == 0
        settled = np.flatnonzero(whole[segment])
        if len(settled):
            starts = settled[np.append(True, np.diff(segment[settled]) != 0)]
            ends = settled[np.append(np.diff(segment[settled]) != 0, True)]
            yield from zip(place[starts].tolist(), (place[ends] + 1).tolist())
        left = np.flatnonzero(frequent & ~whole[segment])
        place, segment = place[left], segment[left]
        breaks = np.append(False, (np.diff(place) != 1) | (np.diff(segment) != 0))[:len(place)]
        segment = np.cumsum(breaks)
        long = (np.bincount(segment, minlength=1) >= RUN_WORDS)[segment]
        place, segment = place[long], segment[long]
        segment = np.unique(segment, return_inverse=True)[1]


def segment_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in ``words``, in order of period.

    A run of period q repeats q words right after them from any of its first q words on. So for all lags from
    2^k to 2^(k+1) it is enough to look at every 2^k-th word, and only lags that pass are scanned in full.
    """
    n = len(words)
    codes = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)
    powers = np.cumprod(np.append(np.uint64(1), np.full(n, 0xD1342543DE82EF95, np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum((codes ^ (codes >> np.uint64(29))) * powers[:n]))

    def alike(a: np.ndarray, lag: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``a`` on may be those ``lag`` further on; never false if they are."""
        return (sums[a + size] - sums[a]) * powers[lag] == sums[a + lag + size] - sums[a + lag]

    found: list[tuple[int, int, int]] = []
    periods: list[int] = []
    step = 1
    while RUN_PERIODS * step <= n:
        lags = np.arange(step, min(2 * step, n // RUN_PERIODS + 1))
        at, lag = (x.ravel() for x in np.meshgrid(np.arange(0, n, step), lags, indexing="ij"))
        fits = at + 2 * lag <= n
        at, lag = at[fits], lag[fits]
        same = words[at] == words[at + lag]
        at, lag = at[same], lag[same]
        same = alike(at, lag, lag)
        at, lag = at[same], lag[same]
        for period in periods:
            # Multiples of a period are no periods of their own.
            new = (lag % period != 0) | ~alike(at, np.full(len(at), period), 2 * lag - period)
            at, lag = at[new], lag[new]
        for q in np.unique(lag).tolist():
            equal = np.concatenate([[False], words[q:] == words[:-q], [False]])
            starts, ends = np.flatnonzero(np.diff(equal)).reshape(-1, 2).T
            for start, end in zip(starts.tolist(), (ends + q).tolist()):
                part = words[start:end]
                if len(part) >= max(RUN_WORDS, RUN_PERIODS * q) and not any(
                        q % p == 0 and np.array_equal(part[p:], part[:-p]) for p in periods if p < q):
                    found.append((start, len(part), q))
                    if q not in periods:
                        periods.append(q)
        step *= 2
    return found


def _described(texts: pa.Array) -> pa.StructArray:
    """Words, runs and collapsed text of each of a few texts."""
    lists = split_words(texts)
    words, offsets = lists.flatten(), lists.offsets.to_numpy()
    codes = words.dictionary_encode().indices.to_numpy() if len(words) else np.zeros(0, np.int32)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    runs: list[list[dict]] = [[] for _ in range(len(texts))]
    kept = np.ones(len(words), bool)
    for start, end in frequent_segments(codes, owner):
        for at, length, period in segment_runs(codes[start:end]):
            first = start + at
            runs[owner[first]].append({"start": first - int(offsets[owner[first]]), "length": length, "period": period})
            kept[first + period:first + length] = False
    for own in runs:
        own.sort(key=lambda r: (r["start"], r["period"]))
    left = np.append(0, np.cumsum(kept))[offsets]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(offsets), pa.int64()), pa.array(runs, pa.list_(_RUN)), collapsed], ["n_words", "runs", "collapsed"])


@F.arrow_udf(_FOUND)
def _find(texts: pa.Array) -> pa.Array:
    parts = [_described(part) for part in chunks(texts)] or [_described(texts)]
    return pa.concat_arrays(parts)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_words``, its ``runs`` and its ``collapsed`` text.

    A run (start, length, period, counted in words) is a stretch in which words one period apart are equal, with at
    least 24 words and three periods, that no neighbouring word prolongs. Its period is the smallest one. Runs are
    ordered by start, then period, and may overlap. ``collapsed`` joins by single spaces the words that no run
    repeats, so every run is left with its first period. Words stand between ASCII white space. Null, empty and
    blank texts have no words and no runs, repeated rows are treated alike, and further columns are ignored.
    """
    return docs.select("doc_id", _find(F.col("text").cast("string")).alias("found")).select("doc_id", "found.*")


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``, the number of runs, the run with most periods, and digests of runs and collapsed text.

    Of runs with equally many periods (length / period), the first counts. ``exponent_milli`` is that number in thousandths.
    """
    nothing = F.lit(None).cast("struct<start: long, length: long, period: long>")
    strongest = F.aggregate("runs", nothing, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), strongest.alias("best"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "best.*", F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
             "runs_sha256", "collapsed_sha256")
