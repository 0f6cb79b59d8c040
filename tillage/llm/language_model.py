"""Language-model scores of texts by stupid backoff, with counts from the whole corpus.

A word scores the share of the occurrences of the two words before it that it follows. If no other text has
the three words together, it scores a discounted share of the occurrences of the one word before it, and
then of all words. A text's own occurrences are always subtracted, so that it never vouches for itself.

Texts are dealt into blocks. Each block explodes its texts into n-grams and sends them to the count table,
which is partitioned by hash; the counts come back to the block, where they are joined to the n-grams and
summed per document. Words and pairs go first. Three words can only occur elsewhere if both their pairs do,
so the second trip leaves all other triples out without changing a score. N-grams of one block and hash
bucket travel in one row, eight bytes each, with repeats inside the block already counted together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.decontamination import words_of
from tillage.llm.tables import table, text_bytes

BLOCK_BYTES = 8_000_000
#: Shuffles have at most this many partitions; beyond it a task works through several blocks in turn.
MOST_PARTITIONS = 20_000
BACKOFF = 0.4
#: A word that no other text has counts as half an occurrence.
UNSEEN = 0.5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "block long, bucket long, others binary"


def _before(values: np.ndarray) -> np.ndarray:
    """Each position's predecessor; 0 for the first."""
    return np.concatenate([np.zeros(min(len(values), 1), values.dtype), values[:-1]])


def _extend(grams: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Odd hashes of n-grams that are each one word longer."""
    mixed = (grams * _ODD) ^ (words + (grams >> np.uint64(29)))
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) | np.uint64(1)


class Grams:
    """N-gram occurrences of a block: ``distinct`` hashes in order and the ``times`` each occurs.

    The first is the empty n-gram, 0, which every one of the block's ``n_words`` words is an occurrence of.
    """

    def __init__(self, owner: np.ndarray, hashes: np.ndarray, n_words: int):
        distinct, number, times = np.unique(hashes, return_inverse=True, return_counts=True)
        self.owner, self.number = owner, number + 1
        self.distinct = np.concatenate([np.zeros(1, np.uint64), distinct])
        self.times = np.concatenate([[n_words], times]).astype(np.int64)

    def elsewhere(self, others: np.ndarray) -> np.ndarray:
        """How often other texts have each occurrence's n-gram, given the counts of ``others``, outside the block."""
        _, back, own = np.unique(
            self.owner * len(self.distinct) + self.number, return_inverse=True, return_counts=True)
        return (others + self.times)[self.number] - own[back]


class Block:
    """The words of several texts, and their words and pairs as ``short`` n-grams."""

    def __init__(self, texts: list[str | None]):
        words = [words_of(t) for t in texts]
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.n = int(self.sizes.sum())
        word = np.fromiter((xxhash.xxh3_64_intdigest(w) for t in words for w in t), np.uint64, self.n) | np.uint64(1)
        self.owner = np.repeat(np.arange(len(texts)), self.sizes)
        place = np.arange(self.n) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.second, self.third = place >= 1, place >= 2
        pair = _extend(_before(word), word)
        self.triple = _extend(_before(pair), word)
        self.short = Grams(np.concatenate([self.owner, self.owner[self.second]]),
                           np.concatenate([word, pair[self.second]]), self.n)

    def shorter(self, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences in other texts of each word, and of each word with the one before it."""
        counts = self.short.elsewhere(others)
        pairs = np.zeros(self.n, np.int64)
        pairs[self.second] = counts[self.n:]
        return counts[:self.n], pairs

    def triples(self, pairs: np.ndarray) -> tuple[np.ndarray, Grams]:
        """The words that end a triple which other texts may have, and these triples."""
        likely = self.third & (pairs > 0) & (_before(pairs) > 0)
        return likely, Grams(self.owner[likely], self.triple[likely], self.n)

    def scores(self, others: np.ndarray, other_triples: np.ndarray) -> np.ndarray:
        """Sum of log scores of each text's words, given the n-grams' counts outside the block."""
        words, pairs = self.shorter(others)
        likely, grams = self.triples(pairs)
        triples = np.zeros(self.n, np.int64)
        triples[likely] = grams.elsewhere(other_triples)
        everything = others[0] + self.n - self.sizes[self.owner]
        share = np.maximum(words, UNSEEN) / np.maximum(everything, 1)
        # Where an n-gram occurs in other texts, its beginning does too.
        for counts, history, exists in ((pairs, words, self.second), (triples, pairs, self.third)):
            share = np.where(counts > 0, counts / np.maximum(_before(history), 1), np.where(exists, BACKOFF, 1.0) * share)
        return np.bincount(self.owner, np.log(share), minlength=len(self.sizes))


def _pack(numbers: np.ndarray) -> bytes:
    """Eight-byte numbers with all first bytes first, then all second ones: ordered or small numbers compress well so."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _packed(block: int, grams: Grams, bits: int) -> pa.Table:
    """N-grams and counts of one block, a row per hash bucket."""
    edges = np.searchsorted(grams.distinct, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else [0]
    edges = np.append(edges, len(grams.distinct))
    used = np.flatnonzero(np.diff(edges))
    pack = lambda a: pa.array([_pack(a[edges[k]:edges[k + 1]]) for k in used], pa.binary())
    return pa.table({"block": pa.array([block] * len(used), pa.int64()), "bucket": pa.array(used, pa.int64()),
                     "grams": pack(grams.distinct), "times": pack(grams.times)})


def _unpacked(counts: pa.Table) -> np.ndarray:
    """The counts of one block's n-grams in the order of their hashes."""
    return np.concatenate([_unpack(t, np.int64) for t in counts.sort_by("bucket")["others"].to_pylist()])


def _explode_short(bits: int):
    def explode(texts: pa.Table) -> pa.Table:
        return _packed(texts["block"][0].as_py(), Block(texts["text"].to_pylist()).short, bits)

    return explode


def _explode_triples(bits: int):
    def explode(texts: pa.Table, counts: pa.Table) -> pa.Table:
        block = Block(texts["text"].to_pylist())
        _, pairs = block.shorter(_unpacked(counts))
        return _packed(texts["block"][0].as_py(), block.triples(pairs)[1], bits)

    return explode


def _count(rows: pa.Table) -> pa.Table:
    """For the n-grams of one hash bucket, aligned with each block's: their occurrences in all other blocks."""
    grams = [_unpack(g, np.uint64) for g in rows["grams"].to_pylist()]
    times = np.concatenate([_unpack(t, np.int64) for t in rows["times"].to_pylist()])
    _, number = np.unique(np.concatenate(grams), return_inverse=True)
    others = np.bincount(number, times).astype(np.int64)[number] - times
    parts = np.split(others, np.cumsum([len(g) for g in grams])[:-1])
    return pa.table({"block": rows["block"], "bucket": rows["bucket"],
                     "others": pa.array([_pack(p) for p in parts], pa.binary())})


def _score(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Scores of the texts of one block from the corpus counts of its n-grams."""
    block = Block(texts["text"].to_pylist())
    short, triples = (_unpacked(counts.filter(pc.equal(counts["longest"], k))) for k in (2, 3))
    return pa.table({"doc_id": texts["doc_id"], "n_words": pa.array(block.sizes, pa.int64()),
                     "log_score": pa.array(block.scores(short, triples), pa.float64())})


def backoff_scores(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_words``, ``log_score`` and ``mean_log_score``.

    ``log_score`` sums the natural logs of the word scores; the mean is null for a text without words
    (null, empty, only punctuation). Repeated rows count as different texts; further columns are ignored.
    """
    blocks = max(1, math.ceil(text_bytes(docs) / BLOCK_BYTES))
    bits = math.ceil(math.log2(blocks))
    kind = docs.schema["doc_id"].dataType.simpleString()
    packed = "block long, bucket long, grams binary, times binary"

    partitions = min(blocks, MOST_PARTITIONS)

    def counted(grams: DataFrame) -> DataFrame:
        dealt = grams.repartition(min(1 << bits, MOST_PARTITIONS), "bucket")
        return dealt.groupBy("bucket").applyInArrow(_count, _COUNTS).repartition(partitions, "block")

    place = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    dealt = docs.select("doc_id", F.col("text").cast("string"), place).repartition(partitions, "block")
    texts = dealt.groupBy("block")
    short = counted(texts.applyInArrow(_explode_short(bits), packed))
    triples = counted(texts.cogroup(short.groupBy("block")).applyInArrow(_explode_triples(bits), packed))
    counts = short.withColumn("longest", F.lit(2)).union(triples.withColumn("longest", F.lit(3)))
    scores = texts.cogroup(counts.groupBy("block")).applyInArrow(
        _score, f"doc_id {kind}, n_words long, log_score double")
    return scores.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language-model score under the counts of all other documents."""
    return backoff_scores(table(spark, folder, "documents"))
