"""Measurements of one text, shared by the quality rules and the quality model."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd

# Counts of one text, in this order.
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
    "top_word", "n_upper", "n_digits", "n_exclamations", "n_bars",
)
COUNTS_DDL = ", ".join(f"{c} long" for c in COUNTS)

_SPACE = [0x20, *range(0x09, 0x0E)]
_SPACE_CHARS = "".join(map(chr, _SPACE))
_SYMBOLS = list(b"#*$%&|<>")
# Below this many words, three word numbers fit one 64-bit key.
_KEY_WORDS = 2_000_000


def repeated_window_words(ids: np.ndarray) -> int:
    """Words covered by three-word windows that occur twice or more."""
    n = len(ids)
    if n < 4:
        return 0
    pair = ids[:-2] * n + ids[1:-1]
    if n > _KEY_WORDS:
        pair = np.unique(pair, return_inverse=True)[1]
    _, at, count = np.unique(pair * n + ids[2:], return_inverse=True, return_counts=True)
    again = count[at] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= again
    return int(covered.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; all zero for a null or empty one."""
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode()
    words = data.split()  # of bytes: splits at ASCII white space only
    n = len(words)
    number = dict(zip(words, range(n), strict=True))
    ids = np.fromiter(map(number.__getitem__, words), np.int64, n)
    chars = np.bincount(np.frombuffer(data, np.uint8), minlength=128)
    lines = [x for x in text.split("\n") if x.strip(_SPACE_CHARS)]
    return (
        n, len(text) - int(chars[_SPACE].sum()), int(chars[_SYMBOLS].sum()), len(lines) - len(set(lines)),
        repeated_window_words(ids), len(lines), len(number), int(np.bincount(ids).max()) if n else 0,
        int(chars[65:91].sum()), int(chars[48:58].sum()), int(chars[33]), int(chars[124]),
    )


def count_texts(texts: Iterable[str | None]) -> pd.DataFrame:
    """One row of ``COUNTS`` for each text."""
    return pd.DataFrame([count_text(t) for t in texts], columns=COUNTS, dtype="int64")
