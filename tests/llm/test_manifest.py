"""The Merkle manifest against a plain recursive tree, on small rows made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from starmart.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n int, level string, path string"


def received(row):
    """The text of ``row`` in a copy where every third is in lower case or missing."""
    return row[1] if (row[0] or 0) % 3 else row[1] and row[1].lower() or None


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of ``nodes`` and, for each, the (before, after) of every level from the leaf up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 8 * 8
            paths[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 8])))
            at[i] = place // 8
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def check(spark, rows):
    docs = spark.createDataFrame([(*r, received(r)) for r in rows], SCHEMA + ", copy string")
    return [tuple(r) for r in manifest.check_copy(docs, "copy").collect()]


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append(r)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    found = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r, r[1])))
        found[name] = tree([leaf_of(r, r[1]) for r in groups[name]])
    root, tops = tree([found[n][0] for n in names])
    out = []
    for name, top in zip(names, tops, strict=True):
        for r, path in zip(groups[name], found[name][1], strict=True):
            folded = leaf_of(r, received(r))
            for before, after in path + top:
                folded = sha(before + folded + after)
            proof = sha("".join(b + a for b, a in path + top))
            out.append((r[0], leaf_of(r, r[1]), found[name][0], root, proof, folded, folded == root))
    return out


def make(n, langs, seed):
    rng = random.Random(seed)
    texts = [None, "", "Big Ä", "small", "1:2-", "word " * 500]
    return [
        (i * 7 - 20, rng.choice(texts), rng.choice(langs), rng.choice(["web", None]), rng.choice([1, None]), 0, "x", None)
        for i in range(n)
    ]


@pytest.mark.parametrize("n, langs", [
    (1, ["en"]), (8, ["en"]), (9, [None]), (150, ["en", "de", None, ""]), (90, [f"l{i}" for i in range(12)] + ["é", "Z"]),
])
def test_every_proof_equals_a_plain_tree(spark, n, langs):
    rows = make(n, langs, n)
    assert sorted(check(spark, rows)) == sorted(expected(rows))


def test_repeated_rows_and_null_ids(spark):
    rows = make(20, ["en"], 3)
    rows = rows + rows[:9] + [(None, "A", "en", None, None, 0, "x", None)] * 2
    assert sorted(check(spark, rows), key=str) == sorted(expected(rows), key=str)


def test_empty_table(spark):
    assert check(spark, []) == []
