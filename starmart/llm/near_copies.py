"""Groups of near copies by SimHash.

A text's 64-bit fingerprint is close, in differing bits, to those of texts
that share most of its word shingles.  Fingerprints that differ in at most
``max_bits`` bits are linked, and a group is everything that links reach.

To find the links, the fingerprint is cut into groups of two-bit segments and
embedded as the number of set bits in each segment.  One differing bit moves
one of these counts by at least as much as it adds to the distance, so the
Manhattan distance of two embeddings never exceeds the distance in bits, and
texts within ``max_bits`` of each other have equal counts in all but
``max_bits`` of the groups.  The grid cells are therefore the counts of every
choice of the remaining groups: linked fingerprints meet in one cell at
least, where the Manhattan distance sorts out most pairs and the exact
number of differing bits decides.

Equal fingerprints are one node from the start.  A crowded cell is split into
tiles of pairs of parts, and each tile returns links that connect what
belongs together, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.locations import shared_root

SHINGLE_WORDS, MAX_BITS = 3, 3
SEED = 42
# Groups that must agree besides the max_bits that may not, and fingerprints in one part of a crowded cell.
AGREEING = 3
PART_ROWS = 2_000
ODD_BITS = 0x5555555555555555
_UPPER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text as a signed 64-bit number; 0 without words."""
    parts = (text or "").encode().translate(_UPPER).split()
    if not parts:
        return 0
    joined, ends = b" ".join(parts), np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[words - 1 :].tolist() or [len(joined)]
    hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=False)])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(rows), 1 << 16):
        ones += np.unpackbits(rows[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(rows)).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint ``fp`` (long) for each row of ``docs``."""

    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return docs.select("doc_id", F.pandas_udf(hashed, "long")("text").alias("fp"))


def _segment_counts(fp: Column) -> Column:
    """The number of set bits of each two-bit segment, in unary: 00, 01 or 11."""
    low = fp.bitwiseAND(F.lit(ODD_BITS))
    high = F.shiftrightunsigned(fp, 1).bitwiseAND(F.lit(ODD_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _cells(fp: Column, max_bits: int) -> Column:
    """The grid cells of a fingerprint: the counts of each choice of groups that must agree."""
    groups = max_bits + AGREEING
    cuts = [2 * (32 * g // groups) for g in range(groups + 1)]
    masks = [sum(1 << b for b in range(a, z)) for a, z in zip(cuts, cuts[1:], strict=False)]
    cells = []
    for n, chosen in enumerate(combinations(masks, AGREEING)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        cells.append(F.xxhash64(_segment_counts(fp).bitwiseAND(F.lit(signed)), F.lit(n)))
    return F.array(*cells)


def _connect(a: np.ndarray, b: np.ndarray | None, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join all of ``a`` (and ``b``) that are within ``max_bits`` of each other, directly or by steps.

    With ``b``, only pairs between the two parts count.
    """
    nodes = a if b is None else np.concatenate([a, b])
    side = None if b is None else np.arange(len(nodes)) < len(a)
    low, high = nodes & np.uint64(ODD_BITS), nodes >> np.uint64(1) & np.uint64(ODD_BITS)
    counts = low | high | (low & high) << np.uint64(1)
    left = np.arange(len(nodes))
    sources, targets = [], []
    while len(left):
        root, left = left[0], left[1:]
        frontier = [root]
        while frontier and len(left):
            at = frontier.pop()
            # Differing bits of unary counts are their Manhattan distance.
            near = np.bitwise_count(counts[left] ^ counts[at]) <= max_bits
            near[near] = np.bitwise_count(nodes[left[near]] ^ nodes[at]) <= max_bits
            if side is not None:
                near &= side[left] != side[at]
            found = left[near]
            if len(found):
                sources.append(np.full(len(found), nodes[at]))
                targets.append(nodes[found])
                frontier += found.tolist()
                left = left[~near]
    return sources, targets


def _links_of_tiles(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each tile; the rows of a tile follow one another."""
    rest: pa.Table | None = None

    def links(table: pa.Table) -> pa.RecordBatch:
        tile, second = (table[c].to_numpy() for c in ("tile", "second"))
        fp = table["fp"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]]) if len(tile) else np.empty(0, int)
        stops = np.r_[starts[1:], len(tile)]
        sources, targets = [], []
        pair = stops - starts == 2  # most tiles: compared all at once
        a, b = starts[pair], starts[pair] + 1
        near = np.bitwise_count(fp[a] ^ fp[b]) <= max_bits
        sources.append(fp[a[near]])
        targets.append(fp[b[near]])
        for i, j in zip(starts[stops - starts > 2], stops[stops - starts > 2], strict=True):
            own, other = fp[i:j][~second[i:j]], fp[i:j][second[i:j]]
            s, t = _connect(own, other if len(other) else None, max_bits)
            sources += s
            targets += t
        columns = [np.concatenate(x).view(np.int64) for x in (sources, targets)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        tile = table["tile"].to_numpy()
        if not len(tile):
            continue
        cut = int(np.searchsorted(tile, tile[-1]))  # the last tile may go on in the next batch
        rest = table.slice(cut)
        if cut:
            yield links(table.slice(0, cut))
    if rest is not None:
        yield links(rest)


def links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (``a``, ``b``) of fingerprints that connect all ``nodes`` (column ``fp``, distinct) within ``max_bits``."""
    placed = nodes.select("fp", F.explode(_cells(F.col("fp"), max_bits)).alias("cell"))
    crowded = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART_ROWS).cast("int")
    shared = placed.join(crowded, "cell").select("fp", "cell", parts.alias("parts"), F.pmod(F.xxhash64("fp"), parts).alias("part"))
    # A fingerprint of part p takes part in the tiles (p, q) and (q, p) for every other part q, and in (p, p).
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    tiles = shared.select("fp", "cell", "part", other).select(
        F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other")).alias("tile"),
        (F.col("part") > F.col("other")).alias("second"), "fp",
    )
    ordered = tiles.repartition("tile").sortWithinPartitions("tile", "fp")
    return ordered.mapInArrow(lambda batches: _links_of_tiles(batches, max_bits), "a long, b long")


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For each ``node`` of the links (``a``, ``b``): ``root``, the smallest node that links reach from it.

    Each round hangs every node's larger neighbours, then its smaller ones,
    on the smallest node it knows, until all hang directly on their root.
    Rounds grow with the logarithm of the longest chain.
    """
    shared_root(edges.sparkSession)
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(least, "a")
        small = hung.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.toDF("a", "b"))
        new = small.where("a <> b").distinct().checkpoint()
        if new.exceptAll(pairs).isEmpty() and pairs.exceptAll(new).isEmpty():
            return new.toDF("node", "root")
        pairs = new


def near_copy_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` (the smallest ``doc_id`` of its group) for each row of ``docs``.

    Texts without words have fingerprint 0 and are linked like any other.
    """
    shared_root(docs.sparkSession)
    hashed = fingerprints(docs, words).checkpoint()
    nodes = hashed.groupBy("fp").agg(F.min("doc_id").alias("first"))
    found = links(nodes.select("fp"), max_bits)
    # From here a fingerprint goes by the smallest document that has it.
    first_a, first_b = nodes.toDF("a", "first_a"), nodes.toDF("b", "first_b")
    named = found.join(first_a, "a").join(first_b, "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    roots = smallest_reachable(named)
    groups = nodes.join(roots, F.col("first") == F.col("node"), "left").select("fp", F.coalesce("root", "first").alias("component_id"))
    return hashed.join(groups, "fp").select("doc_id", "fp", "component_id")


def keep_first_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose ``doc_id`` is the smallest of its group of near copies.

    Rows that share a ``doc_id`` are one document, of which the row with the
    smallest text stays.  Rows without a ``doc_id`` can't be told apart and all stay.
    """
    later = near_copy_groups(docs, words, max_bits).where("doc_id <> component_id").select("doc_id")
    # Repeated ids are few, so only their rows are shuffled whole.
    repeated = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    once = docs.join(later.union(repeated), "doc_id", "left_anti").select(docs.columns)
    place = F.row_number().over(Window.partitionBy("row.doc_id").orderBy("row.text"))
    rows = docs.join(repeated.join(later, "doc_id", "left_anti"), "doc_id", "left_semi").select(F.struct(*docs.columns).alias("row"))
    return once.unionByName(rows.withColumn("place", place).where("place = 1").select("row.*"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document that links of near copies reach."""
    groups = near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
