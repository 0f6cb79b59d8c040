"""Near-duplicate documents by ProbMinHash.

A text is a weighted set of five-word shingles. Every shingle sends arrivals of a Poisson process, at a
rate of its weight, to random registers; each register keeps the shingle that arrives first, and the
process ends once no later arrival can win. Two texts agree in a register with a probability equal to
their probability Jaccard similarity. Bands of registers give candidate pairs, which are then
verified exactly, and verified links are joined into groups.

A large bucket is compared in two passes. The first links its texts to a few leaders, which joins most copies. The
second compares all its texts that are still in different groups, block by block, so that no link between groups is lost.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tillage.llm.components import components
from tillage.llm.decontamination import words_of
from tillage.llm.tables import cut, join_small, table
from tillage.llm.words import chunks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 32 bands of 4 registers miss a pair of similarity 0.8 with a probability below 1e-7.
BANDS, BAND_REGISTERS = 32, 4
REGISTERS = BANDS * BAND_REGISTERS
#: Every text of a band's bucket is first compared with this many of its best-connected texts.
LEADERS = 8
#: Bytes of text in a block of a large bucket; each text counts as ``TEXT_BYTES`` more, which bounds their number.
BLOCK_BYTES, TEXT_BYTES = 2_000_000, 2_000
#: Numbers held at once for each side of a block comparison.
MATRIX_CELLS = 8_000_000
#: Words sketched together; a longer text is sketched alone.
CHUNK_WORDS = 250_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each value (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _normalised(text: str | None) -> list[bytes]:
    """The words of ``text``; a text without words but not blank is one word as a whole."""
    words = words_of(text)
    return words or ([text.strip().encode("utf-8", "surrogatepass")] if text and text.strip() else [])


def weighted_shingles(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of several texts: owner (position in ``texts``), 64-bit hash and weight.

    A text of fewer than five words is a single shingle. A shingle that occurs n times weighs 1 + ln n.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    words = np.fromiter((xxhash.xxh3_64_intdigest(w) for t in texts for w in t), np.uint64, int(lengths.sum()))
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(words)) - np.repeat(ends - lengths, lengths)
    left = np.repeat(lengths, lengths) - place
    hashes = np.zeros(len(words), np.uint64)
    for i in range(SHINGLE_WORDS):
        shifted = np.zeros(len(words), np.uint64)
        shifted[:max(0, len(words) - i)] = words[i:]
        hashes = hashes * _ODD + np.where(left > i, shifted, np.uint64(i + 1))
    starts = (left >= SHINGLE_WORDS) | (place == 0)
    hashes, owner = _mixed(hashes[starts]), owner[starts]
    _, first, times = np.unique(hashes ^ _mixed(owner.astype(np.uint64) * _ODD), return_index=True, return_counts=True)
    return owner[first], hashes[first], 1.0 + np.log(times)


def signatures(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """For each text, the shingle that first arrives at each of its ``REGISTERS`` registers."""
    first = np.full(texts * REGISTERS, np.inf)
    winner = np.zeros(texts * REGISTERS, np.uint64)
    last = np.full(texts, np.inf)
    sizes = np.bincount(owner, minlength=texts)
    alone = sizes[owner] == 1
    winner.reshape(texts, REGISTERS)[owner[alone]] = hashes[alone][:, None]
    live = np.flatnonzero(~alone)
    time, step = np.zeros(len(live)), 0
    while len(live):
        step += 1
        draw = _mixed(hashes[live] + np.uint64(step * int(_ODD) % 2**64))
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) / 2.0**53) / weights[live]
        ahead = time < last[owner[live]]
        live, time, draw = live[ahead], time[ahead], draw[ahead]
        slot = owner[live] * REGISTERS + (draw % np.uint64(REGISTERS)).astype(np.int64)
        wins = np.flatnonzero(time < first[slot])
        wins = wins[np.argsort(-time[wins], kind="stable")]
        first[slot[wins]] = time[wins]
        winner[slot[wins]] = hashes[live[wins]]
        held = np.unique(owner[live[wins]])
        last[held] = first.reshape(texts, REGISTERS)[held].max(axis=1)
    return winner.reshape(texts, REGISTERS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and band; equal keys mean equal registers in the same band."""
    keys = np.zeros((len(signature), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_REGISTERS):
        keys = _mixed(keys * _ODD + signature[:, i::BAND_REGISTERS])
    return keys.view(np.int64)


def highest_similarities(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, left: np.ndarray,
                         right: np.ndarray) -> np.ndarray:
    """Upper bounds of the similarity of every ``left`` to every ``right`` text, given by position.

    With x and y the weights of the shared shingles in either text, the similarity is at most the sum of
    max(x, y) over the weight of both texts less what they share. Without repeated shingles it is equal to that.
    """
    texts = int(max(left.max(), right.max())) + 1
    totals = np.bincount(owner, weights, minlength=texts)
    _, column, owners = np.unique(hashes, return_inverse=True, return_counts=True)
    common = owners[column] > 1
    owner, weights = owner[common], weights[common]
    _, column = np.unique(column[common], return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, weights, column = owner[order], weights[order], column[order]
    shared, in_left, in_right = (np.zeros((len(left), len(right))) for _ in range(3))
    width = max(1, MATRIX_CELLS // texts)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        weight = np.zeros((texts, min(width, int(column[-1]) + 1 - start)), np.float32)
        weight[owner[part], column[part] - start] = weights[part]
        has = (weight > 0).astype(np.float32)
        both = has[left] @ has[right].T
        repeats = bool((weights[part] > 1).any())
        shared += both
        in_left += weight[left] @ has[right].T if repeats else both
        in_right += has[left] @ weight[right].T if repeats else both
    either = totals[left][:, None] + totals[right][None, :] - np.minimum(in_left, in_right)
    return (in_left + in_right - shared) / np.maximum(either, 1.0)


def shingles_by_text(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, its shingles in order and their weights."""
    order = np.lexsort((hashes, owner))
    edges = np.searchsorted(owner[order], np.arange(1, texts))
    return list(zip(np.split(hashes[order], edges), np.split(weights[order], edges)))


def shared_similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two texts' ordered shingles and weights; 0 if either has none.

    It is the sum over shared shingles i of 1 / sum over all j of max(a_j / a_i, b_j / b_i), which is the
    plain Jaccard similarity if no shingle repeats.
    """
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(in_a):
        return 0.0
    x, y = a[1][in_a], b[1][in_b]
    only_a, only_b = a[1].sum() - x.sum(), b[1].sum() - y.sum()
    if (x == y).all():
        return float(x.sum() / (only_a + only_b + x.sum()))
    ratios, group = np.unique(x / y, return_inverse=True)
    totals = np.array([only_a + r * only_b + np.maximum(x, y * r).sum() for r in ratios])
    return float((x / totals[group]).sum())


def similarity(a: str | None, b: str | None) -> float:
    """The similarity of two texts; see :func:`shared_similarity`."""
    return shared_similarity(*shingles_by_text(*weighted_shingles([_normalised(a), _normalised(b)]), 2))


@F.arrow_udf(T.StructType().add("digest", T.BinaryType()).add("bands", T.ArrayType(T.LongType())))
def _sketch(texts: pa.Array) -> pa.Array:
    digests, bands, chunk, size = [], [], [], 0

    def flush() -> None:
        nonlocal size
        if chunk:
            bands.extend(band_keys(signatures(*weighted_shingles(chunk), len(chunk))))
        chunk.clear()
        size = 0

    for text in texts:
        words = _normalised(text.as_py())
        digests.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest() if words else None)
        chunk.append(words)
        size += len(words)
        if size >= CHUNK_WORDS:
            flush()
    flush()
    return pa.StructArray.from_arrays(
        [pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["digest", "bands"])


@F.arrow_udf(T.DoubleType())
def _similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Similarities of pairs of texts. A text that occurs in several pairs is taken apart once."""
    found, done = [], 0
    for left in chunks(a):
        pairs = pa.chunked_array([left, b.slice(done, len(left))]).combine_chunks().dictionary_encode()
        texts = [_normalised(t) for t in pairs.dictionary.to_pylist()]
        shingles = shingles_by_text(*weighted_shingles(texts), len(texts))
        number = pairs.indices.to_pylist()
        found += [0.0 if None in (x, y) else shared_similarity(shingles[x], shingles[y])
                  for x, y in zip(number[:len(left)], number[len(left):])]
        done += len(left)
    return pa.array(found, pa.float64())


def bucket_entries(sketches: DataFrame) -> DataFrame:
    """``bucket``, ``doc_id`` and ``size`` of the buckets that several texts (doc_id, bands) share."""
    entries = sketches.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return cut(entries.join(sizes, "bucket"))


def leader_pairs(entries: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of every text of a bucket with its leaders.

    Leaders are the ``LEADERS`` texts that share most buckets with others. Small buckets are thus
    covered in full, and a huge one takes a number of pairs in proportion to its size.
    """
    ties = entries.groupBy("doc_id").agg(F.sum("size").alias("ties"))
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("ties"), "doc_id"))
    leaders = entries.join(ties, "doc_id").withColumn("rank", rank).where(F.col("rank") <= LEADERS).select(
        "bucket", F.col("doc_id").alias("leader"))
    return entries.join(leaders, "bucket").where("doc_id != leader").select(
        F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()


def _joining_links(key: tuple, block: pa.Table) -> pa.Table:
    """Links between the two parts of a block that join all groups with similar texts in both."""
    part, texts = block["part"].to_numpy(), block["text"].to_pylist()
    left, right = (np.flatnonzero(part == k.as_py()) for k in key[1:])
    ids, found = block["doc_id"], []
    _, group = np.unique(block["component"].to_numpy(), return_inverse=True)
    if len(left) and len(right) and group.min() < group.max():
        weighted = weighted_shingles([_normalised(t) for t in texts])
        shingles = shingles_by_text(*weighted, len(texts))
        highest = highest_similarities(*weighted, left, right)
        highest[group[left][:, None] == group[right][None, :]] = 0.0
        # The bound is a sum of rounded numbers.
        rows, columns = np.nonzero(highest >= SIMILARITY - 1e-4)
        for i in np.argsort(-highest[rows, columns], kind="stable"):
            a, b = left[rows[i]], right[columns[i]]
            if group[a] != group[b] and shared_similarity(shingles[a], shingles[b]) >= SIMILARITY:
                group[group == group[b]] = group[a]
                found.append((a, b))
    return pa.table({c: ids.take(pa.array([f[i] for f in found], pa.int64())) for i, c in enumerate("ab")})


def parted_links(docs: DataFrame, entries: DataFrame, groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """Links (a, b) that join the ``groups`` (node, component) whose texts are similar and share a large bucket.

    Large is a bucket with more texts than its leaders cover; a text outside ``groups`` is a group of its own. All
    texts of such a bucket are compared, unless they are one group already. The bucket is dealt into parts
    of bounded size (``sizes``: doc_id, bytes), and every two parts meet in a block of their own. A block
    returns fewer links than it has groups, but the comparisons grow with the square of the bucket.
    """
    large = entries.where(F.col("size") > LEADERS + 1).join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    large = cut(large.join(sizes, "doc_id").select("bucket", "doc_id", "bytes", F.coalesce("component", "doc_id").alias("component")))
    parted = large.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.ceil(F.sum(F.col("bytes") + TEXT_BYTES) / BLOCK_BYTES).cast("int").alias("parts"),
    ).where("low < high").select("bucket", "parts")
    placed = cut(large.join(parted, "bucket").withColumn("part", F.expr("cast(pmod(xxhash64(doc_id), parts) as int)")))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        placed.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    blocks = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).join(texts, "doc_id").select(
        "bucket", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"),
        "part", "doc_id", "component", "text")
    id_type = entries.schema["doc_id"].dataType
    return blocks.groupBy("bucket", "left", "right").applyInArrow(
        _joining_links, T.StructType().add("a", id_type).add("b", id_type))


def verified_links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose texts in ``docs`` are similar enough."""
    involved = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    left, right = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    compared = pairs.join(left, "a").join(right, "b")
    return compared.where(_similarity("text_a", "text_b") >= SIMILARITY).select("a", "b")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id`` (the least id of its group) of every row of ``docs`` (doc_id, text).

    Texts with the same words are one group from the start, and only its least id is compared further.
    Null, empty and blank texts are groups of their own. ``doc_id`` must be unique and not null;
    exactly repeated rows share their group. Further columns are ignored.
    """
    text = F.col("text").cast("string")
    sketches = cut(docs.select("doc_id", F.octet_length(text).cast("long").alias("bytes"), _sketch(text).alias("sketch")).select(
        "doc_id", "bytes", "sketch.*"))
    worded = sketches.where("digest is not null")
    firsts = cut(worded.groupBy("digest").agg(F.min("doc_id").alias("first_id")))
    distinct_texts = worded.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    entries = bucket_entries(distinct_texts)
    links = cut(verified_links(docs, cut(leader_pairs(entries))))
    groups = components(links)
    further = cut(parted_links(docs, entries, groups, distinct_texts.select("doc_id", "bytes")))
    if not further.isEmpty():
        groups = components(links.unionAll(further))
    merged = cut(firsts.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("group_id")))
    return join_small(sketches.select("doc_id", "digest"), merged, ["digest"]).select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` of every group, with all its columns: that of the group's least id.

    Of rows with that id and the same text, any one is kept. Only repeated rows are gathered for this.
    """
    grouped = cut(duplicate_groups(docs))
    dropped = cut(grouped.where("doc_id != group_id").select("doc_id").distinct())
    repeated = cut(grouped.where("doc_id = group_id").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    firsts = join_small(docs, dropped, ["doc_id"], "left_anti")
    if repeated.isEmpty():
        return firsts
    several = join_small(firsts, repeated, ["doc_id"], "left_semi").dropDuplicates(["doc_id", "text"])
    return join_small(firsts, repeated, ["doc_id"], "left_anti").select(*docs.columns).unionByName(several.select(*docs.columns))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of exact and near copies it belongs to."""
    return duplicate_groups(table(spark, folder, "documents"))
