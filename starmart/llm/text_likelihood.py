"""How likely a text is under a language model that mixes several contexts, bit by bit.

Texts are read as lower-case words, each followed by a space, and one end
sign.  Every byte is spelled in yes-or-no steps, few for bytes that are common
after the two before it in the word.  For each step, several predictors look up how it went
before in the whole collection after the same last bytes, the same start of the
word, or the same word before; their log-odds are added with weights that depend
on the place in the word and on which contexts are known.  A table of outcomes
corrects the sum.  Weights and corrections are learned online from all training
documents, each judged as if it had not been counted.  Every task reads its own
share of them; the weights that count are the mean over all tasks.

The counts behind a context live in tables of fixed size, found by a hash, so a
task holds them whatever the size of the collection.  What grows with the
collection is the exact number of times each word occurs.  It is a second
opinion on every word, and its share follows how well it has done so far in the
document.  So each document's score is the logarithm of a true probability.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.locations import shared_root

# Hash bits of each context's table: two and four bytes, the word so far, and that with the word before.
TABLE_BITS = (20, 20, 22, 22)
OFFSETS = np.concatenate([[0], np.cumsum([1 << b for b in TABLE_BITS])])
PLACES, GATES = 8, 32
BINS = 64
STEP = 12.0  # log-odds are stored in steps of 1/12
STRIDE = 8000  # steps after which the weights move while they are learned
BLOCK_BYTES, TASK_BYTES, PIECE = 12 << 20, 1 << 30, 48 << 10
PARTS = 64
TREES = 640  # spellings learned: after each single byte, then after the most common pairs; else the last byte alone decides
LEAD, END = b"\n" * 5, 10

_M = np.uint64(0x9E3779B97F4A7C15)
_BACK = 64  # bytes of context kept where a long text is cut


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def _powers(factor: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.concatenate([[np.uint64(1)], np.cumprod(np.full(2 * PIECE + 4 * _BACK, factor, np.uint64))])


_BASE = 0x2545F4914F6CDD1D
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def normalised(text: str | None) -> bytes:
    """The lower-case words of a text (A to Z only), each followed by a space, and an end sign."""
    words = (text or "").encode().lower().split()  # of bytes: splits at ASCII white space only
    return b" ".join(words) + b" \n" if words else b"\n"


def _tree(frequency: np.ndarray) -> list[list[tuple[int, int]]]:
    """For each byte value the nodes and turns that lead to it: the fewer, the more frequent the value."""
    heap = [(int(f) + 1, v, v) for v, f in enumerate(frequency)]
    heapq.heapify(heap)
    above: dict[int, tuple[int, int]] = {}
    node = 256
    while len(heap) > 1:
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        above[a[2]], above[b[2]] = (node, 0), (node, 1)
        heapq.heappush(heap, (a[0] + b[0], node, node))
        node += 1
    ways: list[list[tuple[int, int]]] = []
    for at in range(256):
        way = []
        while at in above:
            way.append(above[at])
            at = above[at][0]
        ways.append(way)
    return ways


class Spelling:
    """Steps that spell each byte value, from how often it follows each other one, and some pairs of them in a word."""

    def __init__(self, frequency: np.ndarray, after_pairs: dict[int, np.ndarray] | None = None):
        never = _tree(np.zeros(256))
        trees = [_tree(after) if after.any() else never for after in frequency]
        self.tree = np.tile(np.arange(256), 256)
        for pair, after in (after_pairs or {}).items():
            self.tree[pair] = len(trees)
            trees.append(_tree(after))
        self.tree = self.tree.reshape(256, 256)
        self.tree[END] = self.tree[32]  # texts start as words do
        self.tree = self.tree.ravel() << 8
        self.number = np.array([len(way) for tree in trees for way in tree], np.int64)
        self.first = np.cumsum(self.number) - self.number
        nodes, went = np.concatenate([np.array([step for way in tree for step in way], np.int16) for tree in trees]).T
        # The nodes nearest to the root, made last, get places of their own.  The lowest bit is the turn.
        self.steps = ((510 - nodes) % 64 << 1 | went).astype(np.uint8)


@dataclass
class Steps:
    """All steps of some text: table places for each context, outcomes, and what they belong to."""

    slots: list[np.ndarray]
    went: np.ndarray
    place: np.ndarray  # in the word, up to PLACES - 1
    first_of_byte: np.ndarray


def read_steps(data: np.ndarray, scored: np.ndarray, spelling: Spelling, by_outcome: bool = False) -> Steps:
    """The steps of the bytes of ``data`` at the places ``scored``; the first five bytes are context only.

    With ``by_outcome`` each table has two places for a step, first for no, then for yes.
    """
    n = len(data)
    wide = data.astype(np.uint64)
    starts = np.concatenate([[0], np.flatnonzero((data == 32) | (data == END)) + 1])
    lengths = np.diff(starts, append=n)
    begin = np.repeat(starts, lengths)
    total = np.concatenate([[np.uint64(0)], np.cumsum((wide + np.uint64(1)) * _UP[:n])])
    so_far = _mixed((total[:-1] - total[begin]) * _DOWN[begin] + _M)
    whole = _mixed(np.concatenate([[np.uint64(0)], np.diff(total[starts]) * _DOWN[starts[:-1]]])) * _M
    # The bytes before each one; those at the very start are never scored.
    two, four = np.zeros((2, n), np.uint64)
    two[2:] = wide[1:-1] | wide[:-2] << np.uint64(8)
    four[4:] = two[4:] | two[2:-2] << np.uint64(16)
    contexts = [two * _M, four * _M, so_far, (so_far + np.repeat(whole, lengths)) * _M]

    values = spelling.tree[two.view(np.int64)] | data
    number = np.zeros(n, np.int64)
    number[scored] = spelling.number[values[scored]]  # no steps for context
    first = np.cumsum(number) - number
    of = np.repeat(np.arange(n), number)
    step = spelling.steps[np.arange(len(of)) + (spelling.first[values] - first)[of]]
    went = (step & 1).astype(bool)
    near = (step if by_outcome else step >> 1).astype(np.int64)
    slots = []
    for context, bits in zip(contexts, TABLE_BITS, strict=True):
        # All steps of a byte are looked up close together, which is what takes the time.
        own = (context >> np.uint64(64 - bits)).view(np.int64)
        own = (own << 1 if by_outcome else own)[of]
        own ^= near
        slots.append(own)
    return Steps(slots, went, np.minimum(np.arange(n) - begin, PLACES - 1).astype(np.uint8)[of], first[scored])


def pieces(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and the places to score, some texts at a time; longer texts are cut at words, with context before the cut."""
    parts: list[bytes] = []
    places: list[np.ndarray] = []
    size = 0

    def ready() -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(parts), np.uint8), np.concatenate(places)

    for text in texts:
        at = 0
        while at < len(text):
            to = min(at + PIECE, len(text))
            lead = LEAD if at == 0 else LEAD + text[max(0, at - _BACK) : at]
            if size and size + len(lead) + to - at > PIECE + 2 * _BACK:
                yield ready()
                parts, places, size = [], [], 0
            parts += [lead, text[at:to]]
            places.append(np.arange(size + len(lead), size + len(lead) + to - at))
            size += len(lead) + to - at
            at = to
    if parts:
        yield ready()


def count_steps(batches: Iterator[list[bytes]], spelling: Spelling) -> np.ndarray:
    """How often each place of the tables saw each outcome, as rows of (no, yes)."""
    counts = np.zeros(2 * OFFSETS[-1], np.uint32)
    for texts in batches:
        for data, scored in pieces(texts):
            for k, slots in enumerate(read_steps(data, scored, spelling, by_outcome=True).slots):
                np.add.at(counts[2 * OFFSETS[k] : 2 * OFFSETS[k + 1]], slots, np.uint32(1))
    return counts.reshape(-1, 2)


def odds(no: np.ndarray, yes: np.ndarray) -> np.ndarray:
    """Log-odds of yes, 0 where nothing was seen, in whole steps."""
    return np.clip(np.rint(np.log((yes + 0.4) / (no + 0.4)) * STEP), -127, 127).astype(np.int8)


def left_out(counts: np.ndarray) -> np.ndarray:
    """Log-odds at each place for a step that is counted there itself: first if it went no, then if yes."""
    out = np.empty(counts.shape, np.int8)
    for at in range(0, len(counts), 1 << 20):
        no, yes = counts[at : at + (1 << 20)].T.astype(np.float32)
        out[at : at + (1 << 20)] = np.stack([odds(np.maximum(no - 1, 0), yes), odds(no, np.maximum(yes - 1, 0))], axis=1)
    return out.ravel()


@dataclass
class Model:
    """What a task needs to score texts; a few tens of megabytes at any size of the collection."""

    spelling: Spelling
    tables: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray

    def gates(self, steps: Steps, seen: list[np.ndarray]) -> np.ndarray:
        return (steps.place << 2 | (seen[2] == 0).view(np.uint8) << 1 | (seen[3] == 0)).astype(np.int64)

    def mixed(self, gate: np.ndarray, seen: list[np.ndarray]) -> np.ndarray:
        out = self.weights[-1][gate]
        for own, weights in zip(seen, self.weights, strict=False):
            out += own * weights[gate]
        return out

    def bins(self, gate: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        return gate * BINS + np.clip(mixed * np.float32(BINS / 16) + np.float32(BINS / 2), 0, BINS - 1).astype(np.int64)

    def bits(self, data: np.ndarray, scored: np.ndarray) -> np.ndarray:
        """Bits that each scored byte takes."""
        steps = read_steps(data, scored, self.spelling)
        seen = [self.tables[OFFSETS[k] : OFFSETS[k + 1]][slots] for k, slots in enumerate(steps.slots)]
        gate = self.gates(steps, seen)
        mixed = self.mixed(gate, seen)
        mixed = (mixed + self.corrections[self.bins(gate, mixed)]) * np.float32(0.5)
        lost = np.log(1 + np.exp(mixed * (1 - 2 * steps.went.astype(np.float32))))
        before = np.concatenate([[0.0], np.cumsum(lost, dtype=np.float64)])
        return np.diff(before[steps.first_of_byte], append=before[-1]) / math.log(2)

    def learn(self, batches: Iterable[list[bytes]]) -> np.ndarray:
        """What texts teach about weights and corrections, as sums that add up over the parts of a collection.

        ``tables`` must be those of ``left_out``, from counts that include the texts.
        """
        started, self.weights = self.weights, self.weights.copy()
        number, outcomes = np.zeros(GATES), np.zeros(2 * GATES * BINS)
        for data, scored in (p for texts in batches for p in pieces(texts)):
            steps = read_steps(data, scored, self.spelling, by_outcome=True)
            seen = [self.tables[2 * OFFSETS[k] : 2 * OFFSETS[k + 1]][slots] for k, slots in enumerate(steps.slots)]
            gates = self.gates(steps, seen)
            for at in range(0, len(gates), STRIDE):
                some = slice(at, at + STRIDE)
                gate, own, went = gates[some], [s[some] for s in seen], steps.went[some]
                mixed = self.mixed(gate, own)
                outcomes += np.bincount(self.bins(gate, mixed) << 1 | went, minlength=len(outcomes))
                error = went - 1 / (1 + np.exp(-mixed))
                here = np.bincount(gate, minlength=GATES)
                number += here
                rate = 0.03 / np.sqrt(here + 25.0)
                for k, one in enumerate(own):
                    self.weights[k] += np.bincount(gate, error * one, minlength=GATES) * rate / STEP**2
                self.weights[-1] += np.bincount(gate, error, minlength=GATES) * rate
        learned, self.weights = self.weights, started
        return np.concatenate([(learned * number).ravel(), number, outcomes])

    def settle(self, sums: np.ndarray) -> None:
        """Take the mean weights of all parts of the collection, and the corrections that all their outcomes ask for."""
        weights, number, outcomes = np.split(sums, [self.weights.size, self.weights.size + GATES])
        self.weights = np.where(number > 0, weights.reshape(-1, GATES) / np.maximum(number, 1), self.weights).astype(np.float32)
        outcomes = outcomes.reshape(-1, 2)
        middle = (np.arange(GATES * BINS) % BINS + 0.5 - BINS / 2) * 16 / BINS
        # A bin with few outcomes keeps its own value.
        yes, all_of = outcomes[:, 1] + 20 / (1 + np.exp(-middle)), outcomes.sum(1) + 20
        self.corrections = np.log(yes / (all_of - yes)).astype(np.float32)

    def tune(self, texts: list[bytes], counts: np.ndarray) -> None:
        """Learn weights and corrections from texts that ``counts`` include, leaving each step out of its own counts."""
        self.settle(replace(self, tables=left_out(counts)).learn([texts]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: about every fifth, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def _texts(table: pa.Table | pa.RecordBatch) -> list[bytes]:
    return [normalised(t) for t in table["text"].to_pylist()]


def _words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All words with the sign after them, one array for all texts, and the number in each text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.flatnonzero((data == 32) | (data == END)) + 1
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    bounds = np.cumsum([len(t) for t in texts])
    return words, np.diff(np.searchsorted(ends, bounds, "right"), prepend=0)


def _block_words(key: tuple, table: pa.Table) -> pa.Table:
    """The different words of a block, and how often its training documents hold them."""
    words, sizes = _words(_texts(table))
    coded = words.dictionary_encode()
    trains = np.repeat(~table["held_out"].to_numpy(), sizes)
    seen = np.bincount(coded.indices.to_numpy()[trains], minlength=len(coded.dictionary))
    block = pa.array(np.full(len(seen), key[0].as_py(), np.int32))
    return pa.table({"block": block, "word": coded.dictionary.cast(pa.binary()), "n": pa.array(seen, pa.int64())})


def _packed(counts: np.ndarray) -> bytes:
    """Counts with their lowest bytes first, then the next: most are small, so shuffled files shrink to a fraction."""
    return counts.astype("<u4").reshape(-1, 1).view(np.uint8).T.tobytes()


def _unpacked(data: bytes | pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte of words follows the one before (``before`` is below 256) and, within a word, the two before."""
    for batch in batches:
        # Every word follows a space.
        words = [b" " + w for w in batch["word"].to_pylist()]
        sizes = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        seen = np.repeat(batch["c"].to_numpy().astype(float), sizes)
        place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        for length in (1, 2):
            at = np.flatnonzero(place >= length)
            before = data[at - 1] if length == 1 else (data[at - 2] + 1) << 8 | data[at - 1]
            found, which = np.unique(before << 8 | data[at], return_inverse=True)
            n = np.bincount(which, seen[at]).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"before": (found >> 8).astype(np.int32), "next": (found & 255).astype(np.int32), "n": n})


def learn_spelling(counts: DataFrame) -> Spelling:
    """Short spellings for what is common in words (``word``) that occur ``c`` times."""
    pairs = counts.select("word", "c").mapInArrow(_followers, "before int, next int, n long").groupBy("before", "next").agg(F.sum("n").alias("n"))
    after = pairs.groupBy("before").agg(F.sum("n").alias("n"), F.collect_list(F.struct("next", "n")).alias("next"))
    frequency, after_pairs = np.zeros((256, 256)), {}
    # Each has 256 followers at most.
    for row in after.orderBy(F.col("before") >= 256, F.desc("n"), "before").limit(TREES).collect():
        own = frequency[row["before"]] if row["before"] < 256 else after_pairs.setdefault(row["before"] - 256, np.zeros(256))
        for value, n in row["next"]:
            own[value] = n
    frequency[END] = frequency[32]  # texts start as words do
    return Spelling(frequency, after_pairs)


def train(docs: DataFrame, spelling: Spelling | np.ndarray, text_bytes: int) -> Model:
    """Count the steps of all training ``docs`` in parallel, then tune the mix on all of them.

    Instead of a spelling, the number of times that each byte value follows each other one will do.
    """
    spelling = spelling if isinstance(spelling, Spelling) else Spelling(spelling)
    spark = docs.sparkSession
    part = -(-int(OFFSETS[-1]) // PARTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count_steps(map(_texts, batches), spelling)
        for p in range(PARTS):
            yield pa.RecordBatch.from_pydict({"part": pa.array([p], pa.int32()), "counts": [_packed(counts[p * part : (p + 1) * part])]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for p, own in zip(batch["part"].to_pylist(), batch["counts"], strict=True):
                own = _unpacked(own.as_buffer())
                sums[p] = sums[p] + own if p in sums else own.astype(np.int64)
        for p, own in sums.items():
            capped = np.minimum(own, np.iinfo(np.uint32).max).astype(np.uint32)
            yield pa.RecordBatch.from_pydict({"part": pa.array([p], pa.int32()), "counts": [_packed(capped)]})

    tasks = max(spark.sparkContext.defaultParallelism, -(-text_bytes // TASK_BYTES))
    ddl = "part int, counts binary"
    learned = docs.where(~F.col("held_out"))
    summed = learned.select("text").coalesce(tasks).mapInArrow(count, ddl).repartition(PARTS // 4, "part").mapInArrow(add, ddl)
    counts = np.zeros((OFFSETS[-1], 2), np.uint32)
    for row in summed.toLocalIterator():
        own = _unpacked(row["counts"]).reshape(-1, 2)
        counts[row["part"] * part : row["part"] * part + len(own)] = own

    weights = np.zeros((len(TABLE_BITS) + 1, GATES), np.float32)
    weights[:-1] = 0.3 / STEP
    tables = np.concatenate([odds(own[:, 0], own[:, 1]) for own in np.array_split(counts, 16)])
    model = Model(spelling, tables, weights, np.zeros(GATES * BINS, np.float32))
    start = spark.sparkContext.broadcast(replace(model, tables=left_out(counts)))

    def tune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"sums": [start.value.learn(map(_texts, batches)).tobytes()]})

    # Some thirty kilobytes for each task, which reads up to a gigabyte.
    taught = learned.select("text").coalesce(tasks).mapInArrow(tune, "sums binary").collect()
    start.destroy()
    model.settle(sum((np.frombuffer(row["sums"]) for row in taught), np.zeros(weights.size + GATES + 2 * GATES * BINS)))
    return model


def document_scores(texts: list[bytes], known: np.ndarray, sizes: np.ndarray, total: int, model: Model) -> np.ndarray:
    """Log10 probability of each text; ``known`` has the training count of every word, ``sizes`` the words of each text."""
    # Bits of each word, as the sum over its bytes.
    per_byte = [model.bits(*p) for p in pieces(texts)]
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.flatnonzero((data == 32) | (data == END))
    bits = np.add.reduceat(np.concatenate(per_byte).astype(np.float64), np.concatenate([[0], ends[:-1] + 1]))
    counted = known / max(total, 1)
    better = np.divide(counted, counted + np.exp2(-bits), out=np.zeros(len(bits)), where=counted > 0)
    # Share of the counts: how often they did better before, in the same text.
    before = np.concatenate([[0.0], np.cumsum(better)])
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(better)) - np.repeat(first, sizes)
    share = (1 + before[:-1] - np.repeat(before[first], sizes)) / (2 + place)
    with np.errstate(divide="ignore"):  # a new word has no count
        both = np.logaddexp2(np.log2(share * counted), np.log2(1 - share) - bits)
    return np.add.reduceat(both, first) * math.log10(2)


def score_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How likely each row's text is, by word counts alone (``base_score``) and by the mixed model (``score``).

    ``docs`` has ``doc_id`` and ``text``; scores are base-10 logarithms.  Also
    returned: ``held_out``, ``n_tokens`` (words and the end), ``n_known`` of
    them that occur in training documents, ``train_tokens`` in all training
    documents, and ``bits_per_byte``.  A null or empty text has the end alone.
    Rows count as often as they occur; those with a null id are trained on.
    """
    spark = docs.sparkSession
    shared_root(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("held_out", held_out())
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    texts = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")).groupBy("block")

    # One row for each block and word, however common the word is, with the word's count in all blocks.
    same = Window.partitionBy("word")
    held = texts.applyInArrow(_block_words, "block int, word binary, n long").select(
        "block", "word", F.sum("n").over(same).alias("c"), F.count(F.lit(1)).over(same).alias("blocks"), F.min("block").over(same).alias("first"),
    ).where(F.col("c") > 0).checkpoint()
    counts = held.where(F.col("block") == F.col("first"))
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    shared = spark.sparkContext.broadcast(train(docs, learn_spelling(counts), size))

    def judge(key: tuple, table: pa.Table, words_seen: pa.Table) -> pa.Table:
        own = _texts(table)
        words, sizes = _words(own)
        coded = words.dictionary_encode()
        numbers = coded.indices.to_numpy()
        c = np.bincount(numbers[np.repeat(~table["held_out"].to_numpy(), sizes)], minlength=len(coded.dictionary))
        # Words that other blocks hold too come with their count in all of them.
        at = pc.index_in(words_seen["word"].combine_chunks().cast(pa.large_binary()), value_set=coded.dictionary).to_numpy()
        c[at] = words_seen["c"].to_numpy()
        c = c[numbers]
        first = np.cumsum(sizes) - sizes
        if len(own):
            base = np.add.reduceat(np.log10((c + 0.5) / (total + 0.5 * (distinct + 1))), first)
            known, score = np.add.reduceat((c > 0).astype(np.int64), first), document_scores(own, c, sizes, total, shared.value)
        else:
            base = score = np.empty(0)
            known = np.empty(0, np.int64)
        length = np.array([len(t) for t in own], np.int64)
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": pa.array(sizes, pa.int64()), "n_known": pa.array(known),
            "train_tokens": pa.array(np.full(len(own), total, np.int64)), "base_score": pa.array(base), "score": pa.array(score),
            "bits_per_byte": pa.array(-score * math.log2(10) / np.maximum(length, 1)),
        })

    asked = held.where("blocks > 1").select("block", "word", "c").groupBy("block")
    return texts.cogroup(asked).applyInArrow(
        judge,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double",
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The likelihood of every document under a model learned from about four fifths of them."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
