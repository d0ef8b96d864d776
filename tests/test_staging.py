"""Staged order lines, loads from changed lines, and customer sketches."""

import duckdb
from starmart.operators.loader import LoadContext
from starmart.plans import  sales, sales_changes, staging, summaries
from starmart.sources.reader import STAGED_LINES, read_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_joins_by_order_find_the_buckets_in_place(spark, sf001, scratch):
    src = staging.stage_order_lines(read_sources(spark, sf001), f"{scratch}/lines", buckets=4)
    lines = src[STAGED_LINES]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(lines.select("order_id", "product_id").join(lines.select("order_id", "line_no"), "order_id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_new_order_tables_replace_the_staged_lines(spark, sf001, scratch):
    src = staging.stage_order_lines(read_sources(spark, sf001), f"{scratch}/lines", buckets=2)
    assert STAGED_LINES in src.with_table("products", src["products"])
    assert STAGED_LINES not in src.with_table("order_lines", src["order_lines"].limit(1))


def test_only_touched_cells_are_written_again(spark, sf001, scratch):
    from datetime import datetime

    first, second, since = datetime(2025, 2, 1), datetime(2025, 2, 2), datetime(2025, 1, 15)
    src = read_sources(spark, sf001)
    ctx = LoadContext(spark, scratch, first)
    for load in (sales.load_dim_product, sales.load_dim_territory, sales.load_dim_date):
        load(ctx, src)
    sales_changes.first_load(ctx, src)
    later = LoadContext(spark, scratch, second)
    sales_changes.load_changes(later, src, src, since, [first])
    touched = sales_changes.touched_cells(later, src, src, since).count()
    assert later.read(sales_changes.load_table(second)).count() == touched
    assert touched < ctx.read(sales_changes.load_table(first)).count()
    fact = sales_changes.newest_cells(later, [first, second])
    assert fact.drop("touched").exceptAll(ctx.read(sales_changes.load_table(first))).count() == 0


def test_customers_over_periods_are_close_to_exact_counts(spark, sf01):
    con = duckdb.connect()
    for table in ("order_lines", "order_headers", "products", "categories", "product_models", "shoppers"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf01}/{table}.parquet')")
    exact = {r[:3]: r[3:] for r in con.sql(summaries.DISTINCT_CUSTOMERS_SQL).fetchall()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in summaries.distinct_customers_over_periods(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(a - b) <= 0.05 * b for k in got for a, b in zip(got[k], exact[k], strict=True))
