"""Shards keep their byte limit and batches their token budget; bucket bounds are optimal."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tillage.llm import packing
from tillage.llm.packing import bucket_bounds, pack
from tillage.llm.sharding import _directory, assign_shards, write_shards


def test_shards_fit_and_only_large_ones_split(spark, tmp_path):
    rows = [(i, "x" * (i % 50), 1) for i in range(2000)] + [(5000, "y" * 5000, 1), (5001, None, 1), (5001, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = assign_shards(docs, 1000).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    sizes = defaultdict(int)
    for r in got:
        sizes[r.shard] += r.n_bytes
    held = defaultdict(int)
    for r in got:
        held[r.shard] += 1
    assert all(size <= 1000 or held[s] == 1 for s, size in sizes.items())
    assert all(r.shard_bytes == sizes[r.shard] and r.shard_docs == held[r.shard] for r in got)
    # No shard is a prefix of another, and each parent holds more than the limit.
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    for s in sizes:
        assert sum(size for t, size in sizes.items() if t.startswith(s[:-1])) > 1000
    assert {r.shard for r in assign_shards(docs).collect()} == {""}
    assert assign_shards(docs.limit(0)).count() == 0
    unique = docs.where("doc_id < 5000")
    write_shards(unique, str(tmp_path / "shards"), 1000)
    assert spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text").exceptAll(unique.select("doc_id", "text")).isEmpty()


def split_by_hand(rows, limit, prefix=""):
    """The shards of (hash bits, bytes): a prefix is split while it is too large and holds several rows."""
    if sum(n for _, n in rows) <= limit or len(rows) == 1 or len(prefix) == 64:
        return {prefix: (len(prefix), sum(n for _, n in rows), len(rows))}
    halves = ([r for r in rows if r[0][len(prefix)] == bit] for bit in "01")
    return {k: v for bit, half in zip("01", halves) if half for k, v in split_by_hand(half, limit, prefix + bit).items()}


@pytest.mark.parametrize("limit", [10, 40, 700, 10**9])
def test_directory_equals_splitting_by_hand(spark, limit):
    chance = np.random.default_rng(8)
    hashes = chance.integers(-2**63, 2**63 - 1, 300).tolist() + [5 * 2**40 + i for i in range(20)] + [77] * 9
    rows = [(h, int(chance.integers(0, 30))) for h in hashes]
    got = {r.prefix: (r.depth, r.shard_bytes, r.shard_docs) for r in _directory(spark.createDataFrame(rows, "hash long, n_bytes long"), limit).collect()}
    assert got == split_by_hand([(format(h % 2**64, "064b"), n) for h, n in rows], limit)


def test_bounds_are_optimal():
    random = np.random.default_rng(5)
    for _ in range(30):
        histogram = {int(n): int(random.integers(1, 50)) for n in random.choice(40, 8, replace=False) + 1}
        padded = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in histogram.items())
        top = max(histogram)
        best = min(padded([*c, top]) for c in combinations([n for n in histogram if n != top], 2))
        found = bucket_bounds(histogram, 3)
        assert len(found) <= 3 and padded(found) == best
    assert bucket_bounds({}) == []
    assert bucket_bounds({7: 3}) == [7]


def test_batches_hold_every_token_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "LOT_ROWS", 40)
    rows = [(i, "w " * (i % 90), "z") for i in range(400)] + [(900, None, "z"), (901, "a, b! " * 70, "z"), (5, "w w", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string")
    got = pack(docs, max_tokens=64, buckets=4, batch_tokens=256).collect()
    assert sum(r.n_tokens for r in got) == sum(i % 90 for i in range(400)) + 280 + 2
    batches = defaultdict(list)
    for r in got:
        assert r.n_tokens <= r.bucket
        batches[r.bucket, r.lot, r.batch].append(r.slot)
    for (bucket, _, _), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and bucket * len(slots) <= 256
    assert pack(docs.limit(0)).count() == 0
