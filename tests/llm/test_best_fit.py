"""Best-fit packing: exact token round trip, gapless sequences, and as few of them as can be."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillage.llm.best_fit import best_fit, pack_pieces, token_pieces, token_sequences


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def pieces(spark, vocabulary):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["It's", "naïve,", "3.14", "éẗ", "don't!?", "...", "a.b,", "<|endoftext|>", "ΑΣ"])
                      for _ in range(rng.choice([0, 3, 40, 400, 3000]))) for _ in range(60)]
    texts += [None, "", "\x1c x y\u0085z\n", "word " * 20_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1)] * 2, "doc_id long, text string, length int")
    return texts, token_pieces(docs, vocabulary)


def test_pieces_hold_the_tokens_of_whole_texts(pieces, vocabulary):
    texts, cut_up = pieces
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    rows = cut_up.where("doc_id > 0").orderBy("doc_id", "piece").collect()
    for i, text in list(enumerate(texts))[1:]:
        own = [r for r in rows if r["doc_id"] == i]
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r["start"] for r in own] == list(range(0, len(ids), 2048))
        assert [r["length"] for r in own] == [len(r["ids"]) // 4 for r in own]
        assert all(r["length"] == 2048 for r in own[:-1])


def test_sequences_are_gapless_and_few(pieces):
    _, cut_up = pieces
    packed = pack_pieces(cut_up)
    rows = packed.orderBy("sequence_id", "offset").collect()
    assert len(rows) == cut_up.count()
    ends = {}
    for row in rows:
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 2048
    assert len(ends) <= -(-sum(ends.values()) // 2048) + 1
    joined = {r["sequence_id"]: r["size"] for r in token_sequences(packed).select("sequence_id", (F.length("ids") / 4).alias("size")).collect()}
    assert joined == ends


def fewest(lengths, size):
    """The least number of sequences, by trying every place for each piece."""
    best = len(lengths)

    def place(i, filled):
        nonlocal best
        if len(filled) >= best:
            return
        if i == len(lengths):
            best = len(filled)
            return
        for k in range(len(filled)):
            if filled[k] + lengths[i] <= size:
                place(i + 1, filled[:k] + [filled[k] + lengths[i]] + filled[k + 1:])
        place(i + 1, [*filled, lengths[i]])

    place(0, [])
    return best


def test_large_pieces_are_matched_best():
    rng = random.Random(2)
    for _ in range(200):
        lengths = sorted((rng.randint(11, 30) for _ in range(rng.randint(1, 8))), reverse=True)
        sequences, offsets = best_fit(lengths, 30)
        assert len(set(sequences)) == fewest(lengths, 30)
        assert all(o == 0 or o + n <= 30 for o, n in zip(offsets, lengths))


def test_small_pieces_cost_at_most_one_sequence_more():
    rng = random.Random(3)
    for _ in range(100):
        lengths = sorted((rng.randint(1, 30) for _ in range(rng.randint(1, 9))), reverse=True)
        assert len(set(best_fit(lengths, 30)[0])) <= fewest(lengths, 30) + 1


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_pieces(token_pieces(docs, vocabulary)).count() == 0
