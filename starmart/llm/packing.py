"""Packing documents into token sequences of a fixed length.

Documents are cut only if they are longer than a sequence.  Pieces are placed
by the sum-of-squares rule: of all sequences with room, take the one that
leaves the squared numbers of open sequences for each remaining gap smallest.
This keeps gaps of many sizes open, so that later pieces find one that fits
exactly.  Pieces come longest first, and a sequence is opened only when no
open one has room.

Placing needs lengths alone, and is done apart for groups of about
``GROUP_ROWS`` documents, or fewer if their tokens are carried along and their
texts are long (``GROUP_BYTES``), so that a group always fits in a task.  Each group ends with one or two sequences that are
not full, some 0.02 per cent of all.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LENGTH = 4096
END_ID = 1
GROUP_ROWS, GROUP_BYTES = 20_000, 128 << 20
TOKENIZER_FILE = "word_bpe_49k.json"
# Words whose tokens a worker remembers, in each of two generations.
KNOWN_WORDS = 350_000
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def default_tokenizer() -> str:
    """The tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordTokenizer:
    """Token ids of texts, as little-endian 32-bit numbers, with a memory for words.

    For tokenizers that drop white space and join no letters or digits with
    marks, a text's ids are those of its words one after another.  Words that the
    tokenizer's preparation leaves whole go straight to its model.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        self.tokenizer = Tokenizer.from_file(path)
        # When ``known`` is full it becomes ``older``; words that are still in use move back.
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.lower_case = self.tokenizer.encode("A", add_special_tokens=False).ids == self.tokenizer.encode("a", add_special_tokens=False).ids
        self.model = self.tokenizer.model
        self.spelling = self._letters()
        self.letters = frozenset(map(chr, self.spelling))

    def _letters(self) -> dict[int, str]:
        """Letters of up to two bytes that stay as they are within a word, and how the model spells each."""
        prepare, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if prepare is None or split is None:
            return {}
        letters = [c for c in map(chr, range(0x800)) if c.isalpha() and prepare.normalize_str(c) == c]
        spelled = [split.pre_tokenize_str(c) for c in letters]
        word = "".join(letters)
        whole = [piece for piece, _ in split.pre_tokenize_str(prepare.normalize_str(word))]
        if whole != ["".join(piece for pieces in spelled for piece, _ in pieces)]:
            return {}
        return {ord(c): pieces[0][0] for c, pieces in zip(letters, spelled, strict=True)}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        for text in texts:
            data = (text or "").encode()
            # Capitals cost nothing but more words; special tokens are written in lower case.
            words = (data if b"<|" in data else data.lower()).split() if self.lower_case else data.split()
            if len(self.known) > KNOWN_WORDS:
                self.known, self.older = {}, self.known
            new = [w for w in set(words) if w not in self.known]
            if new and self.older:
                self.known.update((w, self.older[w]) for w in new if w in self.older)
                new = [w for w in new if w not in self.known]
            if new:
                # Marks at the end of a word are tokens of their own, but for special tokens.
                stems = [w.rstrip(MARKS) for w in new]
                cut = [(s, w[len(s) :]) if s != w and s[-1:].isalnum() and b"<|" not in w else (w,) for s, w in zip(stems, new, strict=True)]
                self._learn({p for parts in cut for p in parts if p not in self.known})
                self.known.update((w, b"".join(self.known[p] for p in parts)) for w, parts in zip(new, cut, strict=True))
            yield b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        others = []
        for word in words:
            text = word.decode()
            if self.letters.issuperset(text):
                spelled = text if text.isascii() else text.translate(self.spelling)
                ids = [t.id for t in self.model.tokenize(spelled)] if text else []
                self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                others.append(word)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        self.known.update((w, struct.pack(f"<{len(f)}I", *f.ids)) for w, f in zip(others, found, strict=True))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process, kept between tasks."""
    return WordTokenizer(path)


def tokenize(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """The pieces of each document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``.

    A document's ids are followed by ``end_id``; a null text counts as empty,
    so that it has this id alone.  ``ids`` holds little-endian 32-bit
    numbers, and is left out without ``with_ids``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), word_tokenizer(tokenizer).encode(batch["text"].to_pylist()), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[at : at + 4 * length]
                    rows.append((doc, piece, at // 4, len(own) // 4, zlib.crc32(own), own if with_ids else None))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=False)], names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids
    ddl = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, ddl)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by the sum-of-squares rule."""
    open_with = np.zeros(capacity + 1, np.int64)  # open sequences by remaining gap
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        before, after = open_with[size:capacity], open_with[: capacity - size]
        # Change of the sum of squares if a sequence moves from one gap to the smaller one;
        # one that is filled leaves the sum.
        change = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        if len(change) and before[0] > 0:
            change[0] = 1 - 2 * before[0]
        best = int(np.argmin(change)) if len(change) else 0
        if len(change) and before[best] > 0:
            gap = size + best
            open_with[gap] -= 1
            sequence[i] = by_gap[gap].pop()
        else:
            gap = capacity
            sequence[i] = opened
            opened += 1
        offset[i] = capacity - gap
        if gap > size:
            open_with[gap - size] += 1
            by_gap[gap - size].append(int(sequence[i]))
    return sequence, offset


def pack(pieces: DataFrame, groups: int, capacity: int = LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, so that each sequence is filled without gaps from 0.

    Only ``doc_id`` and ``length`` are looked at.  ``groups`` is the number of
    parts packed apart.
    """

    def packed(key: tuple, table: pa.Table) -> pa.Table:
        sequence, offset = place(table["length"].to_numpy(), capacity)
        table = table.drop_columns("group")
        return table.append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32))).append_column("offset", pa.array(offset))

    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("long"))
    return dealt.groupBy("group").applyInArrow(packed, f"{ddl}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, with_ids: bool = True) -> DataFrame:
    """The pieces of all ``docs`` (see ``tokenize``), each with its place in a sequence of ``length`` tokens."""
    size = F.sum(F.octet_length("text")) if with_ids else F.lit(0)
    rows, text_bytes = docs.agg(F.count(F.lit(1)), size).first()
    groups = max(1, round(rows / GROUP_ROWS), -(-(text_bytes or 0) // GROUP_BYTES))
    return pack(tokenize(docs, tokenizer or default_tokenizer(), length, with_ids=with_ids), groups, length)


def pack_all(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096, with checksums in place of the tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), with_ids=False)
