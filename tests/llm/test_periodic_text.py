"""Runs of periodic words against a plain search, on small rows made up for the tests."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from starmart.llm import periodic_text

SCHEMA = "doc_id long, text string, runs string, strongest int"


def plain_runs(words, min_words, min_periods):
    """Every maximal stretch with a smallest period, by looking at every period."""
    n, found = len(words), {}
    for q in range(1, n // min_periods + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(min_words, min_periods * q):
                found.setdefault((i, j + q - i), q)  # a smaller period comes first
            i = max(j, i) + 1
    return sorted((i, length, q) for (i, length), q in found.items())


def odd_words(rng):
    """Random words with periodic parts of many kinds, some broken."""
    out = []
    for _ in range(rng.randint(0, 6)):
        root = [rng.randint(0, rng.choice([1, 2, 40])) for _ in range(rng.randint(1, 14))]
        part = root * rng.randint(1, 7) + root[: rng.randint(0, len(root))]
        if part and rng.random() < 0.3:
            part[rng.randrange(len(part))] = 99
        out += part + [rng.randint(0, 60) for _ in range(rng.randint(0, 12))]
    return out


def test_tree_runs_equal_a_plain_search():
    rng = random.Random(4)
    for _ in range(400):
        words = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 40))]
        assert periodic_text.tree_runs(np.array(words, np.int64)) == plain_runs(words, 2, 2), words


def test_long_enough_runs_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(600):
        words = np.array(odd_words(rng), np.int64)
        assert periodic_text.find_runs(words) == plain_runs(words.tolist(), 24, 3), words.tolist()
        assert periodic_text.find_runs(words, 6, 2) == plain_runs(words.tolist(), 6, 2), words.tolist()


def test_suffixes_have_in_common_what_they_share():
    rng = random.Random(6)
    words = [rng.randint(1, 2) for _ in range(50)]
    suffixes = periodic_text.Suffixes(words, 3)
    a, b = np.array([(i, j) for i in range(51) for j in range(51) if i != j]).T
    plain = [next((k for k in range(50) if words[i + k : i + k + 1] != words[j + k : j + k + 1] or max(i, j) + k == 50), 50) for i, j in zip(a, b, strict=True)]
    assert suffixes.common(a, b).tolist() == plain


def test_long_texts_and_copied_passages():
    rng = random.Random(7)
    once = list(range(30_000))
    assert periodic_text.find_runs(np.array(once + once)) == []  # two periods only
    assert periodic_text.find_runs(np.array(once + [7] * 50_000 + once)) == [(30_000, 50_000, 1)]
    root = [rng.randint(0, 9) for _ in range(10_000)]
    assert periodic_text.find_runs(np.array(root * 3)) == [(0, 30_000, 10_000)]


def test_documents(spark):
    texts = [
        None, "", " \t\n ", "one", "no runs here " + " ".join(f"w{i}" for i in range(60)), "la " * 30 + "end",
        "x " + "a b c d " * 9 + "y " + "é\u00a0ü " * 24, "a b c d " * 9,
    ]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[5], None, None), (5, texts[5], None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = [(r["doc_id"], r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"], r["runs_sha256"], r["collapsed_sha256"])
             for r in periodic_text.summarise_runs(docs).collect()]
    plain = []
    for doc, text, _, _ in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words, 24, 3)
        gone = {i for a, n, q in runs for i in range(a + q, a + n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        lines = "".join(f"{a},{n},{q}\n" for a, n, q in runs)
        plain.append((doc, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                      hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()))
    assert sorted(found, key=str) == sorted(plain, key=str)
    assert periodic_text.summarise_runs(docs.limit(0)).count() == 0
