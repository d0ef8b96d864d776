"""Runs: stretches of text that repeat with a fixed period.

A run is a maximal stretch of words in which words one period apart are equal.
All runs of a text are found from two suffix trees, one of its words and one
of the same words backwards:

- a tour through a tree gives the order of all suffixes, and between
  neighbouring leaves the depth where the tour turns; the least depth between
  two leaves is that of their lowest common ancestor, the number of words that
  two places have in common from there on, and a table answers it at once;
- every run has a root that is a longest Lyndon word at its place, in the
  order of words or in the reversed one; these are at most two for each place;
- each such root is extended to both sides as far as words one root apart agree.

Texts without periodic parts are the rule, so trees are built only for the
stretches where windows of words come again near enough for a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS, MIN_PERIODS = 24, 3

_P, _Q = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Run(NamedTuple):
    start: int
    length: int
    period: int


def suffix_tree(words: list[int], width: int) -> tuple[list[int], list[int], dict[int, int]]:
    """Ukkonen's tree: where each node's edge starts and stops in ``words``, and the children.

    ``words`` are numbers below ``width`` and end with one that occurs nowhere
    else.  Children are found under ``node * width + first word``; the root is
    0, and the edges of leaves stop at the end of ``words``.
    """
    n = len(words)
    start, stop, link, child = [0], [0], [0], {}
    node = edge = length = waiting = 0
    for i, word in enumerate(words):
        unlinked = 0
        waiting += 1
        while waiting:
            if not length:
                edge = i
            key = node * width + words[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                start.append(i)
                stop.append(n)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                size = stop[below] - start[below]
                if length >= size:
                    edge += size
                    length -= size
                    node = below
                    continue
                at = start[below] + length
                if words[at] == word:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                middle = len(start)
                start += (start[below], i)
                stop += (at, n)
                link += (0, 0)
                child[key] = middle
                start[below] = at
                child[middle * width + words[at]] = below
                child[middle * width + word] = middle + 1
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return start, stop, child


class Suffixes:
    """All suffixes of ``words`` (numbers from 1 up), and how much any two have in common."""

    def __init__(self, words: list[int], width: int):
        self.n = len(words)
        self.start, self.stop, child = suffix_tree([*words, 0], width)
        keys = np.fromiter(child, np.int64, len(child))
        below = np.fromiter(child.values(), np.int64, len(child))
        self.parent, self.first, self.below = keys // width, keys % width, below
        leaves, turns = self._tour(self.first)
        self.rank = np.empty(self.n + 1, np.int64)
        self.rank[leaves] = np.arange(self.n + 1)
        # Least turns of 1, 2, 4, ... neighbours.
        self.least = [np.array(turns[1:] or [0], np.int32)]
        while 1 << len(self.least) <= self.n:
            last, step = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-step], last[step:]))

    def _tour(self, order: np.ndarray) -> tuple[list[int], list[int]]:
        """Starts of the suffixes in the order met, and the depth of the turn before each."""
        by_place = np.lexsort((-order, self.parent))  # last child first, as the stack turns them round
        children = self.below[by_place].tolist()
        ends = np.searchsorted(self.parent[by_place], np.arange(len(self.start) + 1)).tolist()
        start, stop, total = self.start, self.stop, self.n + 1
        leaves, turns, turn = [], [], 0
        stack = [(0, 0, 0)]
        while stack:
            node, above, new_turn = stack.pop()
            if new_turn >= 0:
                turn = new_turn
            depth = above + stop[node] - start[node]
            a, b = ends[node], ends[node + 1]
            if a == b:
                leaves.append(total - depth)
                turns.append(turn)
            else:
                stack += [(c, depth, depth) for c in children[a : b - 1]]
                stack.append((children[b - 1], depth, -1))
        return leaves, turns

    def reversed_rank(self) -> np.ndarray:
        """Ranks of the suffixes if the order of words is reversed; an end still comes before any word."""
        rank = np.empty(self.n + 1, np.int64)
        rank[self._tour(np.where(self.first > 0, self.first.max() + 1 - self.first, 0))[0]] = np.arange(self.n + 1)
        return rank

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that the suffixes at ``a`` and ``b``, two different places each, have in common."""
        a, b = self.rank[a], self.rank[b]
        a, b = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(b - a)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            of = level == k
            out[of] = np.minimum(self.least[k][a[of]], self.least[k][b[of] - (1 << k)])
        return out


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place the next one with a smaller suffix; the words between are its longest Lyndon word."""
    ranks, found = rank.tolist(), [0] * len(rank)
    for i in range(len(ranks) - 2, -1, -1):
        own, j = ranks[i], i + 1
        while ranks[j] > own:
            j = found[j]
        found[i] = j
    return np.array(found[:-1], np.int64)


def tree_runs(words: np.ndarray, min_words: int = 2, min_periods: int = 2) -> list[Run]:
    """All runs of ``words`` with at least ``min_words`` words and ``min_periods`` (2 or more) periods."""
    n = len(words)
    if n < 2:
        return []
    names = np.unique(words, return_inverse=True)[1] + 1
    width = int(names.max()) + 1
    ahead, back = Suffixes(names.tolist(), width), Suffixes(names[::-1].tolist(), width)
    found = set()
    here = np.arange(n)
    for rank in (ahead.rank, ahead.reversed_rank()):
        after = _next_smaller(rank)
        right = ahead.common(here, after)
        # The words before place i are, backwards, the suffix at n - i.
        left = back.common(n - here, n - after)
        start, period = here - left, after - here
        length = after + right - start
        good = (length >= min_periods * period) & (length >= min_words)
        found.update(zip(start[good].tolist(), length[good].tolist(), period[good].tolist(), strict=True))
    return sorted(Run(*r) for r in found)


def periodic_stretches(words: np.ndarray, min_words: int, min_periods: int) -> list[tuple[int, int]]:
    """Parts of ``words`` that hold every long enough run whole.

    In a run, windows of ``k`` words come again one period later, where ``k``
    is what the shortest run leaves beside its longest period.  So its places
    follow one another, all but the last ``k`` words and one period, and the
    period is bounded by their number.
    """
    k = max(1, -(-min_words * (min_periods - 1) // min_periods))
    n = len(words) - k + 1
    if n < 2:
        return []
    hashes, size = (words.astype(np.uint64) + np.uint64(1)) * _Q, 1
    while size < k:
        step = min(size, k - size)
        hashes = hashes[:-step] * _P + (hashes[step:] ^ hashes[step:] >> np.uint64(29))
        size += step
    order = np.argsort(hashes, kind="stable")
    again = hashes[order[1:]] == hashes[order[:-1]]
    if not again.any():
        return []
    ahead = np.zeros(n + 2, np.int64)  # distance to the next equal window, with an empty place at both ends
    ahead[order[:-1][again] + 1] = (order[1:] - order[:-1])[again]
    edges = np.flatnonzero(np.diff(ahead > 0))
    out: list[tuple[int, int]] = []
    nearest = np.minimum.reduceat(ahead, edges + 1)[::2]
    for a, b, near in zip(edges[::2].tolist(), edges[1::2].tolist(), nearest.tolist(), strict=True):
        longest = (b - a + k - 1) // (min_periods - 1)
        if near > longest:
            continue
        end = min(b - 1 + longest + k, len(words))
        if out and a < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((a, end))
    return out


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[Run]:
    """The runs of a text, given as one number for each word, by start and period."""
    return [
        Run(a + r.start, r.length, r.period)
        for a, b in periodic_stretches(words, min_words, min_periods)
        for r in tree_runs(words[a:b], min_words, min_periods)
    ]


def strongest(runs: list[Run]) -> Run | None:
    """The run with most periods, exactly; of equals the first, then the one with the shorter period."""
    best = None
    for r in runs:
        if best is None or r.length * best.period > best.length * r.period:
            best = r
    return best


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(_RUN)), ("strongest", _RUN), ("text", pa.string())])
_RUN_DDL = "struct<start:long,length:long,period:long>"


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, its ``runs``, the ``strongest`` one and the ``text`` with one period of each.

    A word goes if it stands in a run after that run's first period; the words
    left are joined by one space.  A text without runs, a null or an empty one
    has no runs and a null ``strongest``.  Rows are judged one by one, so
    repeated rows and null ids do no harm.
    """
    if min_periods < 2:
        raise ValueError("a run has two periods or more")

    def judge(text: str | None) -> tuple:
        words = (text or "").encode().split()  # of bytes: splits at ASCII white space only
        number = dict(zip(words, range(len(words)), strict=True))
        found = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)), min_words, min_periods)
        if found:
            keep = np.ones(len(words), bool)
            for r in found:
                keep[r.start + r.period : r.start + r.length] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        best = strongest(found)
        return [r._asdict() for r in found], best and best._asdict(), b" ".join(words).decode()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*map(judge, batch["text"].to_pylist()), strict=True)) or [()] * 3
            arrays = [batch["doc_id"], *[pa.array(c, t) for c, t in zip(columns, _SCHEMA.types[1:], strict=True)]]
            yield pa.RecordBatch.from_arrays(arrays, schema=_SCHEMA)

    ddl = f"doc_id long, runs array<{_RUN_DDL}>, strongest {_RUN_DDL}, text string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, ddl)


def summarise_runs(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    best = F.col("strongest")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
