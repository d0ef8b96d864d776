"""Finding credentials in texts, by pattern and by entropy, and taking them out.

Three patterns find assigned passwords and keys, access key identifiers and
long hexadecimal strings.  Keys of unknown form are found by their entropy:
a window slides over each long unbroken run of key characters, its character
counts are updated by one arrival and one departure for each step, and
windows whose Shannon entropy passes the limit of their character class are
joined to a span.  Runs of the forms on the allow list (words, paths,
identifiers) are left alone if their letters are spread as in words, and so
are runs that lie within what a pattern has found.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_KEYWORDS = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{16,}")

# Windows of the full width, and of the shorter one for runs that do not fill it.
WINDOW, SHORT_WINDOW = 20, 16
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# Character classes of a run and the bits per character from which a window counts as random, by the window's width.
CLASSES = (
    (re.compile("[0-9a-fA-F]*"), {WINDOW: 3.0, SHORT_WINDOW: 2.8}), (re.compile("[A-Za-z]*"), {WINDOW: 3.2, SHORT_WINDOW: 3.0}),
    (re.compile("[A-Za-z0-9]*"), {WINDOW: 3.7, SHORT_WINDOW: 3.4}), (re.compile(".*"), {WINDOW: 3.9, SHORT_WINDOW: 3.5}),
)
# Runs that are no keys: digits with marks, and UUIDs.
NUMBERS = re.compile("[0-9+/_=-]+|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
# Runs that are no keys if their letters look like words: letters with marks, and words and numbers joined by marks.
ALLOWED = re.compile("[A-Za-z+/_=-]+|(?:(?:[A-Za-z]++|[0-9]++)[+/_=-]++)++(?:[A-Za-z]++|[0-9]++)?")
# In short runs, where entropy tells less, also words with a number before or after them.
ALLOWED_SHORT = re.compile("(?:[+/_=-]*+(?:[A-Za-z]++[0-9]*+|[0-9]++[A-Za-z]*+)(?![A-Za-z0-9]))*+[+/_=-]*+")

# Percentages of the letters a to z in English, German, French and Spanish texts, on average.
_LETTERS = (8.4, 1.6, 3.2, 4.5, 14, 1.4, 1.9, 3, 6.8, 0.4, 0.6, 4.5, 2.8, 7.6, 6.1, 1.9, 0.6, 6.6, 7.4, 6.8, 4, 1.2, 1.1, 0.2, 0.8, 0.5)
# Bits by which a letter speaks for words rather than chance, and so does a small letter followed by a small or a capital one.
LETTER_BITS = {c: log2(26 * share / sum(_LETTERS)) for c, share in zip("abcdefghijklmnopqrstuvwxyz", _LETTERS, strict=True)}
SMALL_BITS, CAPITAL_BITS = log2(0.85 / 0.5), log2(0.15 / 0.5)
# Bits per letter that words have at least, and letters needed to tell.
WORD_BITS, LEAST_LETTERS = -0.2, 12
_PART, _SMALL, _CAPITAL = re.compile("[A-Za-z]{16,}"), re.compile("[a-z](?=[a-z])"), re.compile("[a-z](?=[A-Z])")


def looks_like_words(run: str) -> bool:
    """Whether the letters of ``run``, and of each long part of it, are spread and capitalised as in words."""
    for part in (run, *_PART.findall(run)):
        bits = [LETTER_BITS[c] for c in part.lower() if c in LETTER_BITS]
        total, capitals = sum(bits), len(_CAPITAL.findall(part))
        if capitals:
            total += capitals * CAPITAL_BITS + len(_SMALL.findall(part)) * SMALL_BITS
        if len(bits) >= LEAST_LETTERS and total < WORD_BITS * len(bits):
            return False
    return True


def window_entropies(run: str, width: int = WINDOW) -> np.ndarray:
    """Shannon entropy in bits per character of each window of ``run``.

    ``total`` is the sum of ``c * log2(c)`` over the window's character counts.
    """
    cost = [0.0, *(c * log2(c) for c in range(1, width + 1))]
    counts = Counter(run[:width])
    total = sum(cost[c] for c in counts.values())
    out = [total]
    for old, new in zip(run, run[width:], strict=False):
        if old != new:
            total += cost[counts[old] - 1] - cost[counts[old]] + cost[counts[new] + 1] - cost[counts[new]]
            counts[old] -= 1
            counts[new] += 1
        out.append(total)
    return log2(width) - np.array(out) / width


def _random_spans(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """High-entropy spans of the runs that no span in ``found`` covers."""
    spans, known, covered = [], sorted((a, b) for _, a, b in found), 0
    at = 0
    for m in _RUN.finditer(text):
        while at < len(known) and known[at][0] <= m.start():
            covered = max(covered, known[at][1])
            at += 1
        run = m[0]
        if covered >= m.end() or NUMBERS.fullmatch(run):
            continue
        width = WINDOW if len(run) >= WINDOW else SHORT_WINDOW
        if (ALLOWED if width == WINDOW else ALLOWED_SHORT).fullmatch(run) and looks_like_words(run):
            continue
        limit = next(bits[width] for letters, bits in CLASSES if letters.fullmatch(run))
        high = np.flatnonzero(window_entropies(run, width) >= limit)
        if len(high):
            spans.append((3, m.start() + int(high[0]), m.start() + int(high[-1]) + width))
    return spans


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """Spans (kind number, start, end) in code points, by start and then kind."""
    if not text:
        return []
    low = text.lower()
    found = []
    if any(k in low for k in _KEYWORDS):
        found += [(0, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(1, *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(2, *m.span()) for m in _HEX.finditer(text)]
    return sorted(found + _random_spans(text, found), key=lambda s: (s[1], s[0]))


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """``text`` with each secret, and overlapping ones together, replaced by ``mark``."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def secret_spans(text: str | Column) -> Column:
    """The secrets of a text column, as an array of (kind, start, end); empty for null."""

    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = [list(zip(*s, strict=True)) or [(), (), ()] for s in map(find_secrets, texts)]
        return pd.DataFrame(rows, columns=["kind", "start", "end"])

    return F.pandas_udf(scan, "kind array<long>, start array<long>, end array<long>")(text)


def scan_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind name, start, end) by start, for each row of ``docs``."""
    found = docs.select("doc_id", secret_spans("text").alias("s"))
    names = F.array(*[F.lit(k) for k in KINDS])
    kinds = F.transform("s.kind", lambda k: F.get(names, k.cast("int")))
    spans = F.arrays_zip(kinds.alias("kind"), F.col("s.start").alias("start"), F.col("s.end").alias("end"))
    return found.select("doc_id", spans.cast("array<struct<kind: string, start: long, end: long>>").alias("secrets"))


def remove_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by a mark; rows and other columns stay as they are."""

    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return docs.withColumn("text", F.pandas_udf(clean, "string")("text"))


def _listing(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def list_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: how many secrets of each kind, a digest of those found by pattern, and all spans."""
    found = scan_texts(spark.read.parquet(f"{folder}/documents.parquet"))
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "entropy")
    *patterns, entropy = [F.size(F.expr(f"filter(secrets, s -> s.kind = '{k}')")).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *patterns, F.sha2(_listing(by_pattern), 256).alias("base_sha256"), _listing(F.col("secrets")).alias("spans"), entropy
    )
