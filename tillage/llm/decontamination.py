"""Benchmark decontamination: find passages of test items inside documents.

A passage is ten consecutive words of an item. The items are cut into blocks of five words, one of which lies in
every passage, and all blocks form one Aho-Corasick automaton. Each document is normalised and scanned once; blocks
that it holds are extended to both sides, and hits are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import hashlib
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.tables import table, text_bytes

WINDOW_WORDS, BLOCK_WORDS = 10, 5
#: Most text that a benchmark may have, as every Python worker holds its automaton, some fifty times as large.
BENCHMARK_BYTES = 16_000_000

#: Bytes of a word (digits, a-z, anything beyond ASCII) map to themselves, A-Z to a-z, the rest to a space.
_FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SCAN = pa.struct([
    ("n_words", pa.int64()),
    ("hit_words", pa.list_(pa.int64())),
    ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])
_SCAN_DDL = "n_words: long, hit_words: array<long>, items: array<string>, spans: array<struct<start: long, end: long>>"
_built: dict = {}


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of ``text`` in UTF-8; a null text has none."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []


def _padded(words: list[bytes]) -> str:
    """Words between single spaces, one character per byte, so that only whole words match."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


class Passages:
    """The automaton of benchmark items (id, text). An item of fewer words than a passage must occur as a whole."""

    def __init__(self, items: list[tuple[str, str | None]]):
        self.items = [(item, words) for item, text in items if (words := words_of(text))]
        blocks: dict[str, list[tuple[int, int, int]]] = {}
        for number, (_, words) in enumerate(self.items):
            size = BLOCK_WORDS if len(words) >= WINDOW_WORDS else len(words)
            for i in range(0, len(words) - size + 1, size):
                blocks.setdefault(_padded(words[i:i + size]), []).append((number, i, size))
        self.machine = ahocorasick.Automaton()
        for block, places in blocks.items():
            self.machine.add_word(block, places)
        if blocks:
            self.machine.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[int], list[str], list[dict]]:
        """Number of words, positions of hit words, ids of items found, and hit spans in ``text``.

        Spans are half-open ranges of characters of the original text, one per run of hit words.
        """
        words = words_of(text)
        line = _padded(words)
        found = list(self.machine.iter(line)) if words and len(self.machine) else []
        if not found:
            return len(words), [], [], []
        spaces = np.cumsum(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        hits = np.zeros(len(words), bool)
        items: set[str] = set()
        seen: dict[tuple[int, int], int] = {}
        for at, places in found:
            after = int(spaces[at]) - 1
            for number, place, size in places:
                # The words of this item that lie ``shift`` further on in the document.
                shift = after - size - place
                if seen.get((number, shift), 0) >= after:
                    continue
                item, passage = self.items[number]
                start, end = after - size, after
                while start > max(0, shift) and words[start - 1] == passage[start - 1 - shift]:
                    start -= 1
                while end < min(len(words), shift + len(passage)) and words[end] == passage[end - shift]:
                    end += 1
                seen[number, shift] = end
                if end - start >= min(WINDOW_WORDS, len(passage)):
                    hits[start:end] = True
                    items.add(item)
        if not items:
            return len(words), [], [], []
        hit = np.flatnonzero(hits)
        offsets = [m.span() for m in _WORD.finditer(text)]
        runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
        spans = [{"start": offsets[r[0]][0], "end": offsets[r[-1]][1]} for r in runs]
        return len(words), hit.tolist(), sorted(items), spans


def _passages(items: list[tuple[str, str | None]], key: str) -> Passages:
    """The automaton of ``items``, built once per Python worker."""
    if key not in _built:
        _built.clear()
        _built[key] = Passages(items)
    return _built[key]


def _scanner(items: DataFrame):
    """A column function that scans texts for passages of ``items``, whose text must not exceed ``BENCHMARK_BYTES``."""
    items = items.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string"), F.col("text").cast("string"))
    if (size := text_bytes(items)) > BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; one automaton takes {BENCHMARK_BYTES} at most")
    known = sorted(tuple(r) for r in items.distinct().collect())
    key = hashlib.sha256(repr(known).encode()).hexdigest()

    @F.arrow_udf(_SCAN_DDL)
    def scan(texts: pa.Array) -> pa.Array:
        passages = _passages(known, key)
        rows = [passages.scan(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], field.type) for i, field in enumerate(_SCAN)], [f.name for f in _SCAN])

    return scan


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_words``, ``hit_words`` (positions), ``items`` found and ``spans`` hit.

    ``items`` has item_id and text. Null and empty texts have no words and no hits; null item ids are ignored; repeated
    items count once; further columns are ignored. Nothing is shuffled: the items, at most ``BENCHMARK_BYTES`` of
    text, go to every Python worker. A larger benchmark is refused.
    """
    scan = _scanner(items)
    return docs.select("doc_id", scan(F.col("text").cast("string")).alias("scan")).select("doc_id", "scan.*")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any passage of ``items``, with all their columns."""
    return docs.where(F.size(_scanner(items)(F.col("text").cast("string"))["hit_words"]) == 0)


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, words hit, items found with a digest of their ids, and the hit spans."""
    return benchmark_hits(docs, items).select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"), "spans",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document checked for passages of the benchmark's questions and answers."""
    return contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
