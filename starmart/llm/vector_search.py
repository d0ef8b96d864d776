"""Nearest vectors by inner product, with a pruned neighbour graph for each shard.

Vectors are dealt into shards by their content, and each shard gets a
directed graph.  Points join it in growing batches: a greedy beam search on
the graph so far proposes neighbours, and pruning keeps a near one only if no
neighbour already kept is closer to it by the factor ``SLACK``.  This leaves
some long edges, so that a beam search from the entry point reaches any part
of the shard in a few steps.  Queries search every shard, in blocks, and the
nearest of all shards are merged.

Inner products are turned into distances by one more coordinate that gives
all vectors of a shard the same length.  Equal vectors are one point; of its
copies only the first few by ``vec_id`` can be among the nearest, as ties go
to smaller ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.locations import shared_root

NEAREST = 20
DEGREE, BEAM, SLACK = 32, 64, 1.2
SHARD_ROWS, QUERY_ROWS = 8_192, 2_048
CELLS = 1 << 16


def _search(points: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """Greedy beam search for all ``queries`` at once: the ``beam`` nearest points found, nearest first, -1 for none.

    Each step opens the nearest point not yet opened of every query and
    merges its neighbours into the beam.
    """
    n = len(queries)
    ids = np.full((n, beam), -1, np.int64)
    far = np.full((n, beam), np.inf, np.float32)
    opened = np.ones((n, beam), bool)
    ids[:, 0], opened[:, 0] = entry, False
    far[:, 0] = ((queries - points[entry]) ** 2).sum(1)
    active = np.arange(n)
    while len(active):
        at = np.argmin(np.where(opened[active], np.inf, far[active]), axis=1)
        opened[active, at] = True
        new = edges[ids[active, at]]
        known = (new[:, :, None] == ids[active][:, None, :]).any(2) | (new < 0)
        diff = points[new] - queries[active][:, None, :]
        distance = np.einsum("qrd,qrd->qr", diff, diff)
        distance[known] = np.inf
        all_far = np.concatenate([far[active], distance], 1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[active] = np.take_along_axis(all_far, order, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], new], 1), order, 1)
        opened[active] = np.take_along_axis(np.concatenate([opened[active], known], 1), order, 1)
        active = active[(~opened[active] & np.isfinite(far[active])).any(1)]
    ids[~np.isfinite(far)] = -1
    return ids


def _prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """At most ``degree`` diverse neighbours for each point of ``own`` out of its ``candidates`` (-1 for none)."""
    candidates = np.sort(candidates, axis=1)
    alive = (candidates >= 0) & (candidates != own[:, None])
    alive[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    at = points[candidates]
    diff = at - points[own][:, None, :]
    far = np.einsum("ncd,ncd->nc", diff, diff)
    kept = np.full((len(own), degree), -1, np.int64)
    rows = np.arange(len(own))
    for i in range(degree):
        distance = np.where(alive, far, np.inf)
        best = np.argmin(distance, axis=1)
        ok = np.isfinite(distance[rows, best])
        if not ok.any():
            break
        kept[ok, i] = candidates[ok, best[ok]]
        diff = at - at[rows, best][:, None, :]
        # Distances are squared, and so is the slack.
        alive &= SLACK**2 * np.einsum("ncd,ncd->nc", diff, diff) > far
        alive[rows, best] = False
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> tuple[np.ndarray, int]:
    """Neighbours of each point (-1 for none) and the entry point, the one nearest to the centre."""
    n = len(points)
    entry = int(np.argmin(((points - points.mean(0)) ** 2).sum(1)))
    edges = np.full((n, degree), -1, np.int64)
    order = np.random.default_rng(0).permutation(n)
    order = np.concatenate([[entry], order[order != entry]])
    done = 1
    while done < n:
        batch = order[done : done + min(max(done, 1), 1024)]
        found = _search(points, edges, entry, points[batch], beam)
        edges[batch] = _prune(points, batch, found, degree)
        source, target = np.repeat(batch, degree), edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        touched, first, count = np.unique(target, return_index=True, return_counts=True)
        by = np.argsort(-count, kind="stable")
        touched, first, count = touched[by], first[by], count[by]
        lo = 0
        while lo < len(touched):  # tables of a bounded size, however many points choose the same neighbour
            hi = lo + max(1, CELLS // (degree + int(count[lo])))
            some, start, size = touched[lo:hi], first[lo:hi], count[lo:hi]
            back = np.full((len(some), int(size[0])), -1, np.int64)
            col = np.arange(back.shape[1])
            has = col < size[:, None]
            back[has] = source[(start[:, None] + col)[has]]
            edges[some] = _shorten(points, some, np.concatenate([edges[some], back], 1), degree)
            lo = hi
        done += len(batch)
    return edges, entry


def _shorten(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """All candidates where they fit into ``degree``, else those that pruning keeps."""
    packed = np.take_along_axis(candidates, np.argsort(candidates < 0, axis=1, kind="stable"), 1)
    out = packed[:, :degree].copy()
    full = (candidates >= 0).sum(1) > degree
    if full.any():
        out[full] = _prune(points, own[full], packed[full], degree)
    return out


def usable(vector: str) -> Column:
    """Vectors that can be compared: not null or zero, and every component a finite number."""
    return F.expr(
        f"{vector} is not null and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
        f"and exists({vector}, x -> x <> 0)"
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` divided by the length of the longest; by the largest component first, so that squares neither vanish nor overflow."""
    flat = vectors / np.abs(vectors).max()
    return flat / np.sqrt((flat**2).sum(1).max())


def _index(key: tuple, table: pa.Table) -> pa.Table:
    """One row with a shard's vectors, their graph and the identifiers of each vector's copies."""
    vectors, point = np.unique(_matrix(table["vector"]), axis=0, return_inverse=True)
    ids = table["vec_id"].to_numpy()
    order = np.lexsort((ids, point.ravel()))
    flat = _scaled(vectors)
    level = np.sqrt(np.maximum(0, 1 - (flat**2).sum(1)))
    edges, entry = build_graph(np.column_stack([flat, level]).astype(np.float32))
    row = {
        "width": key[0].as_py(), "shard": key[1].as_py(), "entry": entry, "vectors": vectors.tobytes(),
        "edges": edges.astype(np.int32).tobytes(), "ids": ids[order].tobytes(), "points": np.bincount(point.ravel()).tobytes(),
    }
    return pa.Table.from_pylist([row], schema=_INDEX)


_INDEX = pa.schema([
    ("width", pa.int32()), ("shard", pa.int32()), ("entry", pa.int64()), ("vectors", pa.binary()), ("edges", pa.binary()),
    ("ids", pa.binary()), ("points", pa.binary()),
])


def _block(key: tuple, table: pa.Table) -> pa.Table:
    """One row with the identifiers and vectors of a block of queries."""
    row = {"width": key[0].as_py(), "query_ids": table["vec_id"].to_numpy().tobytes(), "queries": _matrix(table["vector"]).tobytes()}
    return pa.Table.from_pylist([row], schema=pa.schema([("width", pa.int32()), ("query_ids", pa.binary()), ("queries", pa.binary())]))


def _nearest(row: dict, k: int, beam: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query of a block with the identifiers and inner products of its nearest vectors in a shard."""
    width = row["width"]
    vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, width)
    edges = np.frombuffer(row["edges"], np.int32).reshape(len(vectors), -1).astype(np.int64)
    copies, ids = np.frombuffer(row["points"], np.int64), np.frombuffer(row["ids"], np.int64)
    ends = np.cumsum(copies)
    flat = _scaled(vectors)
    points = np.column_stack([flat, np.sqrt(np.maximum(0, 1 - (flat**2).sum(1)))]).astype(np.float32)
    queries = np.frombuffer(row["queries"], np.float64).reshape(-1, width)
    unit = queries / np.abs(queries).max(1, keepdims=True)
    unit = np.column_stack([unit / np.sqrt((unit**2).sum(1, keepdims=True)), np.zeros(len(unit))]).astype(np.float32)
    for query_id, query, found in zip(
        np.frombuffer(row["query_ids"], np.int64), queries, _search(points, edges, row["entry"], unit, beam), strict=True
    ):
        found = found[found >= 0]
        with np.errstate(over="ignore", invalid="ignore"):  # of very long vectors the product is infinite
            score = np.repeat((vectors[found] * query).sum(1), copies[found])
        near = np.concatenate([ids[ends[p] - copies[p] : ends[p]] for p in found])
        other = near != query_id
        near, score = near[other], score[other]
        best = np.lexsort((near, -score))[:k]
        yield int(query_id), near[best], score[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both have the columns ``vec_id`` and ``vector``.  The score is the inner
    product in double precision; ties go to the smaller ``vec_id``, and a row
    is no neighbour of its own ``vec_id``.  Vectors that are null, zero, or
    hold a null or a value that is not finite take no part, nor do rows without
    a ``vec_id``, and vectors of different lengths never meet.
    """
    shared_root(vectors.sparkSession)
    width = F.size("vector").alias("width")
    usable_rows, asked = (df.where(usable("vector") & F.col("vec_id").isNotNull()).select("vec_id", "vector", width) for df in (vectors, queries))
    n_rows, n_queries = usable_rows.count(), asked.count()
    shards, blocks = math.ceil(n_rows / SHARD_ROWS) or 1, math.ceil(n_queries / QUERY_ROWS) or 1
    # One more than k: a query may itself be one of the copies.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    dealt = usable_rows.withColumn("copy", copy).where(F.col("copy") <= k + 1)
    dealt = dealt.select("vec_id", "vector", "width", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"))
    ddl = "width int, shard int, entry long, vectors binary, edges binary, ids binary, points binary"
    index = dealt.groupBy("width", "shard").applyInArrow(_index, ddl).checkpoint()
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    packed = asked.select("vec_id", "vector", "width", block).groupBy("width", "block").applyInArrow(
        _block, "width int, query_ids binary, queries binary"
    )
    every_shard = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                for query_id, near, score in _nearest(batch.slice(i, 1).to_pylist()[0], k, beam):
                    columns = [pa.array(np.full(len(near), query_id)), pa.array(near), pa.array(score)]
                    yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    found = index.join(every_shard, ["width", "shard"]).mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other rows of every twentieth embedding."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(rows, rows.where("vec_id % 20 = 0"))
