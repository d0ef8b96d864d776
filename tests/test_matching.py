"""Matching of customer records, against a comparison of all pairs.  All people are made up for the tests."""

import random

import pytest

from starmart.operators.groups import group_linked
from starmart.plans.matching import match_people, name_marks

DDL = "record struct<id: bigint, copy: int>, first_name string, last_name string, phone string, email string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def groups_of(nodes, links):
    first = {n: n for n in nodes}

    def root(n):
        while first[n] != n:
            n = first[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        first[b] = a
    return {n: root(n) for n in nodes}


def test_marks_tell_names_two_edits_apart():
    rng = random.Random(3)
    names = ["", "a", "b", "ab", "жук", "жуки"] + ["".join(rng.choices("abж", k=rng.randint(0, 7))) for _ in range(150)]
    marks = {n: dict(name_marks(n)) for n in names}
    for a in marks:
        for b in marks:
            shared = any(marks[a][m] or marks[b][m] for m in marks[a].keys() & marks[b].keys())
            assert shared == (edits(a, b) <= 2), (a, b)


def test_chains_and_stars_are_grouped(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    got = {r.member: r.first for r in group_linked(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


@pytest.mark.parametrize("few_names", [1, 20])
def test_people_equal_a_comparison_of_all_pairs(spark, few_names):
    rng = random.Random(5)
    rows = []
    for i in range(120):
        first = "".join(rng.choices("aAbé", k=rng.randint(0, 4)))
        last = rng.choice([None, "", "Li", "li ", "Lopez", "Łopez", "Lopes"])
        rows.append(((i // 2, i % 2), first, last, rng.choice([None, "1", "2", "X3", "x3", *map(str, range(9, 40))]), rng.choice([None, f"m{i % 50}"])))

    def match(a, b):
        names = [f"{r[1] or ''} {r[2] or ''}".strip(" ").lower() for r in (a, b)]
        contact = any(x is not None and y is not None and x.lower() == y.lower() for x, y in zip(a[3:], b[3:], strict=True))
        return contact and edits(*names) <= 2

    want = groups_of([r[0] for r in rows], [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and match(a, b)])
    got = match_people(spark.createDataFrame(rows, DDL), few_names).collect()
    assert {tuple(r.record): tuple(r.person) for r in got} == want and len(got) == len(rows)
    sizes = list(want.values())
    assert all(r.person_records == sizes.count(tuple(r.person)) for r in got)
    assert match_people(spark.createDataFrame([], DDL)).count() == 0
