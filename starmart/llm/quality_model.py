"""A learned quality score: a generalised additive model with pairwise interactions.

Each feature has a lookup table from its bins to a score, and a few pairs of
features have a small two-way table.  Training visits the tables in turn and
adds a shallow regression tree over one table's bins at a time, fitted to the
gradient of the logistic loss, so correlated features share the credit.  A
text's score is the sum of its table entries, put through the logistic
function.

Features are ratios of the text's own measurements; language, source and
identifiers are never used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.measures import count_texts

# Labelled rows that training uses at most.
MAX_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 48, 8, 4
ROUNDS, PAIR_ROUNDS, RATE = 150, 60, 0.1
# Documents that score lower are rejected.
THRESHOLD = 0.3


def features(counts: pd.DataFrame) -> np.ndarray:
    """Feature matrix, one row for each row of measurements."""
    c = {k: v.to_numpy(float) for k, v in counts.items()}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / words, c["n_dup_lines"] / lines,
        c["n_repeat_words"] / words, words / lines, c["n_distinct_words"] / words, c["top_word"] / words,
        c["n_upper"] / chars, c["n_digits"] / chars, c["n_exclamations"] / words, c["n_bars"] / words,
    ])


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1.0)


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[int, float]:
    """Where to cut a row of bins in two, and the gain; cut 0 is no cut."""
    a, b = np.cumsum(g), np.cumsum(h)
    gain = a * a / (b + 1) + (a[-1] - a) ** 2 / (b[-1] - b + 1) - a[-1] ** 2 / (b[-1] + 1)
    gain[-1] = 0
    i = int(np.argmax(gain))
    return (i + 1, float(gain[i])) if gain[i] > 1e-12 else (0, 0.0)


def tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A regression tree over ordered bins, as one value for each bin."""
    cut = _best_cut(g, h)[0] if depth and len(g) > 1 else 0
    if not cut:
        return np.full(len(g), _leaf(g.sum(), h.sum()))
    return np.concatenate([tree(g[:cut], h[:cut], depth - 1), tree(g[cut:], h[cut:], depth - 1)])


def pair_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A tree over a two-way table: one cut of the rows, then one of each half's columns."""
    halves = []
    for cut in range(1, len(g)):
        parts = [(g[:cut].sum(0), h[:cut].sum(0), cut), (g[cut:].sum(0), h[cut:].sum(0), len(g) - cut)]
        gain = sum(_best_cut(a, b)[1] + a.sum() ** 2 / (b.sum() + 1) for a, b, _ in parts)
        halves.append((gain, parts))
    best = max(halves, key=lambda x: x[0])[1]
    return np.concatenate([np.tile(tree(a, b, 1), (rows, 1)) for a, b, rows in best])


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; small enough to travel with each task."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for f, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, x[:, f], "right")]
        coarse = [np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.pair_edges)]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _edges(x: np.ndarray, bins: int) -> list[np.ndarray]:
    at = np.linspace(0, 1, bins + 1)[1:-1]
    return [np.unique(np.quantile(col, at)) for col in x.T] if len(x) else [np.empty(0) for _ in x.T]


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Train on features ``x`` and labels ``y`` (0 or 1); no rows give a score of 0.5."""
    rate = (y.sum() + 1) / (len(y) + 2)
    edges, pair_edges = _edges(x, BINS), _edges(x, PAIR_BINS)
    bins = [np.searchsorted(e, col, "right") for e, col in zip(edges, x.T, strict=True)]
    coarse = [np.searchsorted(e, col, "right") for e, col in zip(pair_edges, x.T, strict=True)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    model = AdditiveModel(float(np.log(rate / (1 - rate))), edges, tables, [], pair_edges, [])
    if not len(x):
        return model
    total = np.full(len(x), model.base)

    def slopes(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(ROUNDS):
        for at, table in zip(bins, tables, strict=True):
            step = RATE * tree(*slopes(at, len(table)))
            table += step
            total += step[at]

    def grid(a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = len(pair_edges[a]) + 1, len(pair_edges[b]) + 1
        at = coarse[a] * shape[1] + coarse[b]
        g, h = slopes(at, shape[0] * shape[1])
        return at, g.reshape(shape), h.reshape(shape)

    def left_over(pair: tuple[int, int]) -> float:
        _, g, h = grid(*pair)
        return float((g * g / (h + 1)).sum())

    every = [(a, b) for a in range(x.shape[1]) for b in range(a) if len(pair_edges[a]) and len(pair_edges[b])]
    model.pairs = sorted(every, key=left_over, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros((len(pair_edges[a]) + 1, len(pair_edges[b]) + 1)) for a, b in model.pairs]
    for _ in range(PAIR_ROUNDS):
        for pair, table in zip(model.pairs, model.pair_tables, strict=True):
            at, g, h = grid(*pair)
            step = RATE * pair_tree(g, h)
            table += step
            total += step.ravel()[at]
    return model


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Rows whose labels are kept for testing: a fifth, chosen by a checksum of the identifier."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> AdditiveModel:
    """Fit the model to at most ``max_rows`` labelled documents outside the held-out fifth.

    Rows without a quality label are left out.  The choice follows a hash of
    the identifier, so it does not depend on how the rows are stored.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # At most max_rows pairs of numbers: always small enough to broadcast.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    measured = found.select("quality", F.pandas_udf(_features, "array<double>")("text").alias("x")).toPandas()
    x = np.array(measured["x"].tolist(), float) if len(measured) else features(count_texts([]))
    return fit(x, measured["quality"].to_numpy(float))


def _features(texts: pd.Series) -> pd.Series:
    return pd.Series(list(features(count_texts(texts))), index=texts.index)


def scorer(model: AdditiveModel) -> Callable[[str], Column]:
    """A column function from a text column to its score between 0 and 1."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(features(count_texts(texts))), index=texts.index)

    return F.pandas_udf(score, "double")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that score at least ``threshold``."""
    return docs.where(scorer(train(docs, labels))("text") >= threshold)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and verdict, learned from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    score = scorer(train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
