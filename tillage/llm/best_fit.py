"""Packing of tokenised documents into as few full-length training sequences as possible.

Of the pieces above a third of a sequence, at most two fit together. They are matched greedily, each with
the longest partner that fits, and all shorter pieces then fill the tightest gap that is left for them.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillage.llm.tables import cut, table
from tillage.llm.words import chunks, split_words

SEQUENCE_TOKENS = 2048
#: The token that ends every document.
END = 0
#: Pieces that are packed together. Each lot may leave one sequence part empty.
LOT_PIECES = 25_000
#: Words whose tokens a worker remembers.
KNOWN_WORDS = 1_000_000

#: A full stop or the like after an ASCII letter or digit, and before white space, is always a token of its own.
_TAIL = r"([0-9A-Za-z])([.,;:!?])([ \t-\r]|$)"

_loaded: dict[str, tuple[Tokenizer, dict[str, bytes]]] = {}


def _tokenizer(vocabulary: str) -> tuple[Tokenizer, dict[str, bytes]]:
    """The tokenizer of a JSON text and the words it has met, loaded once per Python worker."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.encode_special_tokens = True
        _loaded.clear()
        _loaded[key] = tokenizer, {}
    return _loaded[key]


def token_ids(texts: pa.Array, vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all ``texts``, each text with its end token, and where each text begins and the last one ends."""
    tokenizer, known = _tokenizer(vocabulary)
    lists = split_words(pc.replace_substring_regex(texts, _TAIL, r"\1 \2\3"))
    words = lists.flatten().dictionary_encode()
    distinct = words.dictionary.to_pylist()
    if len(known) > KNOWN_WORDS:
        known.clear()
    new = [w for w in distinct if w not in known]
    known.update(zip(new, (array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(new, add_special_tokens=False))))
    ids = [known[w] for w in distinct]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), np.uint32)
    number = words.indices.to_numpy()
    held = sizes[number]
    ends = np.cumsum(held)
    first = (np.cumsum(sizes) - sizes)[number] - (ends - held)
    offsets = lists.offsets.to_numpy()
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    places = np.arange(int(held.sum()))
    tokens = np.full(len(places) + len(texts), END, np.uint32)
    tokens[places + np.repeat(text, held)] = flat[places + np.repeat(first, held)]
    return tokens, np.append(0, ends)[offsets] + np.arange(len(texts) + 1)


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The tokens of every row of ``docs`` (doc_id, text), in pieces of ``size`` tokens; the last may be shorter.

    Columns: doc_id, ``piece`` (from 0), ``start`` (tokens before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit numbers). ``vocabulary`` is the JSON text of a tokenizer that splits at white space, as its words are
    tokenised one by one. Every text ends with the token 0, so null and empty texts have a single token. Repeated
    rows are tokenised as often as they occur, and further columns are ignored.
    """
    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in chunks(batch.column(1)):
                tokens, begins = token_ids(texts, vocabulary)
                lengths = np.diff(begins)
                pieces = -(-lengths // size)
                text = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                edges = np.append(begins[text] + piece * size, len(tokens))
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(done, len(texts)).take(pa.array(text)),
                    "piece": pa.array(piece, pa.int32()), "start": pa.array(piece * size, pa.int64()),
                    "length": pa.array(np.diff(edges), pa.int64()),
                    "ids": pa.Array.from_buffers(pa.binary(), len(text), [
                        None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(tokens.astype("<u4"))])})
                done += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        cut_up, f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_fit(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """The sequence and the offset in it of each piece, given falling ``lengths`` of at most ``size``."""
    sequences, offsets = [0] * len(lengths), [0] * len(lengths)
    large = sum(3 * n > size for n in lengths)
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    gaps: list[list[int]] = [[] for _ in range(size + 1)]
    # Bit n of each number: a piece of length n waits for a partner; a sequence has a gap of n.
    partners, open_gaps, opened = 0, 0, 0

    def leave(sequence: int, gap: int) -> None:
        nonlocal open_gaps
        if gap:
            gaps[gap].append(sequence)
            open_gaps |= 1 << gap

    for i in range(large - 1, -1, -1):
        waiting[lengths[i]].append(i)
        partners |= 1 << lengths[i]

    def take(length: int) -> int:
        nonlocal partners
        i = waiting[length].pop()
        if not waiting[length]:
            partners ^= 1 << length
        return i

    while partners:
        first = take(partners.bit_length() - 1)
        gap = size - lengths[first]
        sequences[first] = opened
        if fitting := partners & ((2 << gap) - 1):
            second = take(fitting.bit_length() - 1)
            sequences[second], offsets[second] = opened, lengths[first]
            gap -= lengths[second]
        leave(opened, gap)
        opened += 1
    for i in range(large, len(lengths)):
        if fitting := open_gaps >> lengths[i]:
            gap = lengths[i] + (fitting & -fitting).bit_length() - 1
            sequences[i] = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps ^= 1 << gap
        else:
            sequences[i], gap = opened, size
            opened += 1
        offsets[i] = size - gap
        leave(sequences[i], gap - lengths[i])
    return sequences, offsets


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (doc_id, piece, ``length`` of 1 to ``size``) with their ``sequence_id`` and their ``offset`` in it.

    The pieces of a sequence follow each other without a gap from offset 0. The rows are dealt evenly into lots of
    about ``LOT_PIECES``, whatever their ids, and every lot is packed by one task. All columns are kept, but for those
    named ``sequence_id``, ``offset`` or ``lot``. Repeated rows get places of their own; an empty table gives no rows.
    """
    pieces = cut(pieces.drop("sequence_id", "offset", "lot"))
    dealt = pieces.repartition(max(1, -(-pieces.count() // LOT_PIECES))).withColumn("lot", F.spark_partition_id())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := list(batches):
            rows = pa.Table.from_batches(held).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
            sequences, offsets = best_fit(rows["length"].to_pylist(), size)
            numbers = rows["lot"].to_numpy().astype(np.int64) * LOT_PIECES * 4 + np.array(sequences, np.int64)
            rows = rows.drop_columns(["lot"]).append_column("sequence_id", pa.array(numbers)).append_column(
                "offset", pa.array(offsets, pa.int64()))
            yield from rows.combine_chunks().to_batches(max_chunksize=10_000)

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return dealt.mapInArrow(place, schema)


def token_sequences(packed: DataFrame) -> DataFrame:
    """The packed training sequences: ``sequence_id`` and its ``ids``, from pieces packed together with theirs."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda held, part: F.concat(held, part["ids"])).alias("ids"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2048 tokens, with a checksum of their tokens.

    The vocabulary is ``word_bpe_49k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = token_pieces(table(spark, folder, "documents"), file.read())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
