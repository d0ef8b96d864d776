"""Removing passages that occur earlier in the collection.

A passage is a window of ``min_words`` consecutive words.  Windows are sought
level by level, each level twice as long as the one before: half-length
windows that occur only once cannot be part of a repeated passage and are
dropped, and the survivors are extended to full length.  On the lower level
each full-length window stands for itself with only one of its half-length
parts, the one with the smallest hash; equal windows choose equal parts, so no
repeat is lost and about one word in six is looked up.

Texts are dealt into blocks by a hash of ``doc_id``.  A block looks up each
window once, whatever the number of its copies inside, so a passage that
every document shares costs one row for each block.  Windows are compared by
64-bit hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_WORDS = 20
# Bytes of text in a block; a task needs about ten times as much memory.
BLOCK_BYTES = 12 << 20

_P, _Q = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of the windows made of a window hashed to ``a`` followed by one hashed to ``b``."""
    h = a * _P + b
    h ^= h >> np.uint64(32)
    h *= _Q
    return h ^ h >> np.uint64(29)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` words, by doubling shorter windows."""
    if length == 1:
        return words
    half = window_hashes(words, length // 2)
    out = _join(half[: len(words) - 2 * (length // 2) + 1], half[length // 2 :])
    return _join(out[:-1], words[length - 1 :]) if length % 2 else out


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, by doubling the span looked at."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


class Block:
    """The documents of one block by ``doc_id``, with the hashes of their windows in that order."""

    def __init__(self, table: pa.Table, length: int):
        table = table.sort_by("doc_id")
        self.ids = table["doc_id"].to_numpy()
        self.words = [(t or "").encode().split() for t in table["text"].to_pylist()]
        self.sizes = np.fromiter(map(len, self.words), np.int64, len(self.words))
        self.length = length
        n = int(self.sizes.sum())
        words = np.fromiter((xxhash.xxh3_64_intdigest(w) for ws in self.words for w in ws), np.uint64, n)
        of = np.repeat(np.arange(len(self.words)), self.sizes)
        if n < length:
            self.start = self.doc = np.empty(0, np.int64)
            self.full = self.part = np.empty(0, np.uint64)
            return
        half = window_hashes(words, length // 2)
        full = _join(half[: n - 2 * (length // 2) + 1], half[length // 2 :])
        full = _join(full[:-1], words[length - 1 :]) if length % 2 else full
        part = _smallest(half, length - length // 2 + 1)
        self.start = np.flatnonzero(of[: n - length + 1] == of[length - 1 :])  # windows within one document
        self.doc, self.full, self.part = of[self.start], full[self.start], part[self.start]


def _signed(a: np.ndarray) -> pa.Array:
    return pa.array(a.view(np.int64))


def _parts(key: tuple, docs: pa.Table, length: int) -> pa.Table:
    """Lower level: the half-length parts that a block looks up."""
    parts = np.unique(Block(docs, length).part)
    return pa.table({"hash": _signed(parts), "block": pa.array(np.full(len(parts), key[0].as_py(), np.int32))})


def _survivors(key: tuple, docs: pa.Table, repeated: pa.Table, length: int) -> pa.Table:
    """Upper level: the windows whose part another block has too, with the first document that holds them."""
    block = Block(docs, length) if len(repeated) else None
    if block is None:
        hashes, first = np.empty(0, np.uint64), np.empty(0, np.int64)
    else:
        alive = np.isin(block.part, repeated["hash"].to_numpy().view(np.uint64))
        hashes, at = np.unique(block.full[alive], return_index=True)  # the first of equals: smallest doc_id
        first = block.ids[block.doc[alive][at]]
    return pa.table({
        "hash": _signed(hashes), "block": pa.array(np.full(len(hashes), key[0].as_py(), np.int32)), "first": pa.array(first, pa.int64()),
    })


def _remove(docs: pa.Table, earlier: pa.Table, length: int) -> pa.Table:
    """The documents of a block without the words of windows that start earlier, here or in another block."""
    block = Block(docs, length)
    again = np.ones(len(block.full), bool)
    again[np.unique(block.full, return_index=True)[1]] = False
    if len(earlier):
        hashes, first = earlier["hash"].to_numpy().view(np.uint64), earlier["first"].to_numpy()
        order = np.argsort(hashes)
        hashes, first = hashes[order], first[order]
        at = np.minimum(np.searchsorted(hashes, block.full), len(hashes) - 1)
        again |= (hashes[at] == block.full) & (first[at] < block.ids[block.doc])
    change = np.zeros(int(block.sizes.sum()) + 1, np.int64)
    np.add.at(change, block.start[again], 1)
    np.add.at(change, block.start[again] + length, -1)
    keep = np.cumsum(change[:-1]) == 0
    ends = np.cumsum(block.sizes)
    kept, removed = [], []
    for words, a, b in zip(block.words, ends - block.sizes, ends, strict=True):
        own = keep[a:b]
        left = words if own.all() else [words[i] for i in np.flatnonzero(own)]
        kept.append(b" ".join(left).decode())
        removed.append(len(words) - len(left))
    return pa.table({
        "doc_id": pa.array(block.ids, pa.int64()), "text": pa.array(kept, pa.string()),
        "n_words": pa.array(block.sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
    })


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, ``n_words`` before and ``n_removed`` for each row of ``docs``.

    A word goes if a window of ``min_words`` words that covers it also starts
    earlier: in a document with a smaller ``doc_id``, or earlier in the same
    one.  Windows are judged on the input.  The words left are joined by one
    space; a null or empty text gives an empty one.  Of rows that share a
    ``doc_id``, one counts as the earlier.
    """
    if min_words < 2:
        raise ValueError("a passage has two words or more")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), F.col("doc_id").cast("long").alias("doc_id"), "text"
    )
    texts = dealt.groupBy("block")

    def parts(key: tuple, table: pa.Table) -> pa.Table:
        return _parts(key, table, min_words)

    def survivors(key: tuple, table: pa.Table, repeated: pa.Table) -> pa.Table:
        return _survivors(key, table, repeated, min_words)

    def remove(key: tuple, table: pa.Table, earlier: pa.Table) -> pa.Table:
        return _remove(table, earlier, min_words)

    # A hash has at most one row for each block, so these lists stay short however common a passage is.
    seen = texts.applyInArrow(parts, "hash long, block int").groupBy("hash").agg(F.collect_list("block").alias("blocks"))
    repeated = seen.where(F.size("blocks") > 1).select("hash", F.explode("blocks").alias("block"))
    windows = texts.cogroup(repeated.groupBy("block")).applyInArrow(survivors, "hash long, block int, first long")
    held = windows.groupBy("hash").agg(F.collect_list("block").alias("blocks"), F.min("first").alias("first"))
    earlier = held.where(F.size("blocks") > 1).select("hash", "first", F.explode("blocks").alias("block"))
    return texts.cogroup(earlier.groupBy("block")).applyInArrow(
        remove, "doc_id long, text string, n_words long, n_removed long"
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its words, how many repeat an earlier passage, and a digest of the text that is left."""
    left = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
