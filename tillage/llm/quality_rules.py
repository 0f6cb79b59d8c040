"""Rule-based text quality: fixed base rules, then thresholds that adapt to each language and source.

Counts are taken per text. The share of symbols, of capitals and of repeated lines and the
mean word length are then summarised per (language, source) in mergeable quantile
sketches; a document is dropped if a measure lies far outside the middle half of its own
group. A fixed tolerance keeps groups of near-identical measures from rejecting documents over
tiny differences.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillage.llm.tables import cut, join_small, table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: How far a measure may lie from the quartiles: interquartile ranges, plus an absolute tolerance.
FENCE_RANGES = 3.0
TOLERANCE = {"symbol_share": 0.02, "capital_share": 0.15, "dup_line_share": 0.2, "word_length": 2.0}
#: Measures that are also too low when far below the first quartile.
TWO_SIDED = ("word_length",)

_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def repeated_words(words: list) -> int:
    """Words lying in a three-word window that occurs at least twice, its first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    total, covered = 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            total += i + 3 - max(covered, i)
            covered = i + 3
    return total


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; all 0 for a null or empty one.

    Words are runs of anything but space, tab, line feed, vertical tab, form feed and return.
    """
    if not text:
        return (0,) * len(COUNTS)
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    seen: set[bytes] = set()
    lines = dup = 0
    for line in raw.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            dup += line in seen
            seen.add(line)
    size = len(raw)
    return (
        len(words),
        len(text) - (size - len(raw.translate(None, _SPACE))),
        size - len(raw.translate(None, _SYMBOLS)),
        dup,
        repeated_words(words),
        lines,
        size - len(raw.translate(None, _CAPITALS)),
    )


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def _counts(texts: pa.Array) -> pa.Array:
    rows = [text_counts(t.as_py()) for t in texts]
    return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(COUNTS))], COUNTS)


# Spark may repeat a deterministic function where a filter is pushed below it.
_counts = _counts.asNondeterministic()


def _share(part: str, whole: Column) -> Column:
    return F.coalesce(F.try_divide(F.col(f"counts.{part}"), whole), F.lit(0.0))


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``counts``, ``base_failed`` and ``measures``, the values with adaptive thresholds."""
    n_words, word_chars = F.col("counts.n_words"), F.col("counts.word_chars")
    return docs.withColumn("counts", _counts(F.col("text").cast("string"))).withColumns({
        "base_failed": (n_words < MIN_WORDS) | (100 * F.col("counts.n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
        "measures": F.struct(
            _share("n_symbols", word_chars).alias("symbol_share"),
            _share("n_capitals", word_chars).alias("capital_share"),
            # Ten lines are added, so that one repeated line does not condemn a short text.
            _share("n_dup_lines", F.col("counts.n_lines") + 10).alias("dup_line_share"),
            _share("word_chars", n_words).alias("word_length"),
        ),
    })


def _group_key(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def thresholds(measures: DataFrame) -> DataFrame:
    """Per (lang, source): lowest and highest accepted value of each measure.

    Only documents that pass the base rules enter the sketches. Spark merges the
    partial sketches, so a hot source is never gathered in one task.
    """
    quartiles = [F.percentile_approx(f"measures.{m}", [0.25, 0.75], 1000).alias(m) for m in TOLERANCE]
    groups = measures.where(~F.col("base_failed")).groupBy("lang", "source").agg(*quartiles)
    limits = []
    for m, slack in TOLERANCE.items():
        low, high = F.col(m)[0], F.col(m)[1]
        reach = (high - low) * FENCE_RANGES + slack
        least = low - reach if m in TWO_SIDED else F.lit(0.0)
        limits.append(F.struct(least.alias("min"), (high + reach).alias("max")).alias(m))
    return groups.select("lang", "source", F.struct(*limits).alias("limits"))


def _within_limits(measures: Column, limits: Column) -> Column:
    """Whether all measures lie within their group's limits; false if the group has none."""
    inside = F.lit(True)
    for m in TOLERANCE:
        inside &= measures[m].between(limits[m]["min"], limits[m]["max"])
    return F.coalesce(inside, F.lit(False))


def judged(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text, lang, source): counts, ``base_failed``, ``kept``.

    A null text counts as empty and fails the base rules. A null language or source
    forms a group with the empty string. Further columns of ``docs`` are ignored;
    repeated rows are judged alike. An empty input gives an empty result.
    """
    texts = docs.select("doc_id", "text", _group_key("lang"), _group_key("source"))
    measured = cut(_measured(texts).drop("text"))
    limited = join_small(measured, cut(thresholds(measured)), ["lang", "source"])
    kept = ~F.col("base_failed") & _within_limits(F.col("measures"), F.col("limits"))
    return limited.select("doc_id", *(f"counts.{c}" for c in COUNTS[:5]), "base_failed", kept.alias("kept"), "measures.*")


def keep_regular(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judged` keeps, with all their columns.

    Texts are counted a second time instead of being shuffled to meet their verdicts.
    """
    texts = docs.select("text", _group_key("lang"), _group_key("source"))
    limits = cut(thresholds(_measured(texts).drop("text")).withColumnsRenamed({"lang": "_lang", "source": "_source"}))
    rows = _measured(docs.select(F.struct("*").alias("_row"), "text", _group_key("lang").alias("_lang"),
                                 _group_key("source").alias("_source")))
    return join_small(rows, limits, ["_lang", "_source"]).where(
        ~F.col("base_failed") & _within_limits(F.col("measures"), F.col("limits"))).select("_row.*")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts and whether the base and adaptive rules keep it."""
    return judged(table(spark, folder, "documents"))
