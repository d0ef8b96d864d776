"""Customer history, the fact stored by year, stream batches and category
trees on small rows made up for the tests."""

import os
from datetime import datetime, timedelta

from sources_builder import TS, D, shop, tables
from starmart.operators.loader import LoadContext
from starmart.plans import history, reports, sales, sales_years
from starmart.streaming import batches


def _state(day, city, phone=None, customer=7):
    return (customer, datetime(2024, 1, day), "Ana", "Lee", phone, None, "Main 1", city, "ST", None)


def _versions(ctx):
    rows = ctx.read(history.DIM_CUSTOMER_HISTORY).orderBy("customer_id", "valid_from").collect()
    return [(r.customer_key, r.city, r.phone, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in rows]


def test_history_compares_with_the_current_version(spark, scratch):
    states = [
        _state(1, "Town", "1"), _state(2, "TOWN ", None), _state(3, "Town", "2"), _state(3, "Town", "2"), _state(4, "Port", "2"),
    ]
    ctx = LoadContext(spark, scratch, datetime(2024, 2, 1))
    history.load_history(ctx, tables(spark, shopper_extracts=states))
    # Day 2 changes nothing; day 3 differs from day 1, two states before.
    want = [(1, "Town", "1", 1, 3, False), (2, "Town", "2", 3, 4, False), (3, "Port", "2", 4, None, True)]
    assert _versions(ctx) == want
    # A rerun, and a rerun with newer states, keep the versions and keys there are.
    assert history.load_history(ctx, tables(spark, shopper_extracts=states)).rows_affected == 0
    assert _versions(ctx) == want
    newer = [*states, _state(6, "port", "2"), _state(9, "Bay", "2"), _state(5, "Hill", customer=8)]
    assert history.load_history(ctx, tables(spark, shopper_extracts=newer)).rows_affected == 3
    assert _versions(ctx) == [
        *want[:2], (3, "Port", "2", 4, 9, False), (4, "Bay", "2", 9, None, True), (5, "Hill", None, 5, None, True),
    ]


def test_reload_by_year_leaves_older_files(spark, scratch):
    headers = [(o, 7, 1, 1, datetime(y, 3, 1), None, "new", None, TS) for o, y in ((1, 2021), (2, 2022), (3, 2023))]
    lines = [(o, 1, 100, 2, D("1"), D("0"), D("2"), None, TS) for o in (1, 2, 3)]
    src = shop(spark, lines, headers)
    ctx = LoadContext(spark, scratch, TS)
    for load in (sales.load_dim_product, sales.load_dim_territory, sales.load_dim_date):
        load(ctx, src)
    loads = [(TS, None)]
    sales_years.load_years(ctx, src, [])
    for second, since in ((1, 2022), (2, 2023)):
        lines += [(o, second + 1, *lines[0][2:]) for o in (1, 2, 3)]
        ctx = LoadContext(spark, scratch, TS + timedelta(seconds=second))
        sales_years.load_years(ctx, shop(spark, lines, headers), loads, since)
        loads.append((ctx.load_time, since))
        written = {r.order_year for r in ctx.read(sales_years.load_table(ctx.load_time)).collect()}
        assert written == set(range(since, 2024))
    fact = sales_years.newest_years(ctx, loads)
    assert {r.order_year: r.total_quantity for r in fact.collect()} == {2021: 2, 2022: 4, 2023: 6}
    assert {r.load_time for r in fact.collect()} == {TS}  # a cell keeps the time of the load that made it


def test_a_batch_that_runs_again_replaces_its_rows(spark, scratch):
    ddl = "k int, v int"

    def batch(n, *rows):
        batches.append_batch(spark.createDataFrame(rows, ddl), f"{scratch}/t", n)

    def state():
        return {r.k: r.v for r in batches.newest_rows(batches.read_batches(spark, f"{scratch}/t", ddl), ["k"]).collect()}

    assert state() == {}
    batch(0, (1, 10), (2, 20), (None, 5))
    batch(1, (2, 21))  # stopped before it was whole
    batch(1, (2, 19), (None, 6))
    assert state() == {1: 10, 2: 19, None: 6}
    batch(2, (2, None))
    assert state() == {1: 10, 2: None, None: 6}


def test_category_paths_of_cycles_orphans_and_deep_trees(spark):
    chain = [(n, f"c{n}", n - 1 or None) for n in range(1, 13)]
    odd = [(20, "a", 21), (21, "b", 20), (22, "self", 22), (30, "lost", 99), (31, "below lost", 30)]
    rows = {r.category_id: r for r in reports.hierarchy_paths(tables(spark, categories=chain + odd)).collect()}
    assert (rows[12].top_id, rows[12].depth) == (1, 11)
    assert rows[12].path == " > ".join(f"c{n}" for n in range(1, 13))
    assert all((rows[c].top_id, rows[c].depth, rows[c].path) == (None, None, None) for c in (20, 21, 22, 30, 31))
