from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sources_builder import D, TS, shop, tables
from starmart.operators.checks import LoadRejected
from starmart.operators.loader import LoadContext
from starmart.plans import retail, sales

T = datetime(2025, 2, 1)


def _line(order_id, line_no, qty, price, discount, total, product=100):
    return (order_id, line_no, product, qty, D(price), D(discount), D(total), None, TS)


def test_retail_conversion(spark, scratch):
    headers = [(1, 7, 1, 1, datetime(2024, 3, 1), None, "open", None, TS), (2, 7, 1, 1, datetime(2024, 3, 2), None, "open", None, TS)]
    lines = [_line(1, 1, 2, "10.9900", "0.10", "19.782000"), _line(2, 1, 1, "12.0100", "0.00", "12.010000")]
    src = shop(spark, lines, headers=headers)
    ctx = LoadContext(spark, scratch, T)
    retail.refresh(ctx, src)
    row = ctx.read(retail.FACT_REPORTS).first()
    assert (row.total_orders, row.total_sales_amount, row.num_customers, row.num_products_sold) == (2, 31, 1, 1)
    assert row.average_price == Decimal(12)
    assert (row.year, row.quarter, row.load_time) == (2024, 1, T)


def test_money_rounds_after_summing(spark, scratch):
    lines = [_line(1, 1, 1, "1.0000", "0.00", "1.000025"), _line(1, 2, 1, "1.0000", "0.00", "1.000025")]
    ctx = LoadContext(spark, scratch, T)
    sales.refresh(ctx, shop(spark, lines))
    assert ctx.read(sales.FACT_SALES).first().total_amount == Decimal("2.0001")


def _product(pid, name="Bike", size=None):
    return (pid, name, "BK-1", None, size, None, D("1.0000"), D("2.0000"), 10, 5, 2020, TS)


@pytest.mark.parametrize(
    "bad",
    [
        [_product(100), _product(100, name="Other")],  # one key, two different rows
        [_product(100), _product(101, name=None)],  # a required value missing
        [_product(100), _product(101, size="XXXXXX")],  # six characters where five fit
    ],
)
def test_rejected_load_keeps_previous_table_and_logs_failed(spark, scratch, bad):
    ctx = LoadContext(spark, scratch, T)
    sales.load_dim_product(ctx, shop(spark, [], products=[_product(100)]))
    first = ctx.warehouse.current("dim_product")
    with pytest.raises(LoadRejected):
        sales.load_dim_product(ctx, shop(spark, [], products=bad))
    assert ctx.warehouse.current("dim_product") == first
    assert LoadContext(spark, scratch, T).warehouse.current("dim_product") == first
    statuses = sorted(r.status for r in ctx.audit.view().collect())
    assert statuses == ["Completed", "Failed"]
    failed = ctx.audit.view().where("status = 'Failed'").first()
    assert failed.rows_affected == 0 and failed.end_time >= failed.start_time


def test_exact_repeats_are_not_conflicts(spark, scratch):
    ctx = LoadContext(spark, scratch, T)
    sales.load_dim_product(ctx, shop(spark, [], products=[_product(100), _product(100)]))
    assert ctx.read(sales.DIM_PRODUCT).count() == 1


def test_rerun_gives_identical_tables_and_audit_counts(spark, scratch):
    lines = [_line(1, 1, 3, "1.0000", "0.00", "3.000000"), _line(1, 1, 3, "1.0000", "0.00", "3.000000")]
    src = shop(spark, lines)
    ctx = LoadContext(spark, scratch, T)
    sales.refresh(ctx, src)
    before = {s.name: sorted(map(tuple, ctx.read(s).collect())) for s in sales.DIMS.values()}
    fact_before = sorted(map(tuple, ctx.read(sales.FACT_SALES).collect()))
    again = LoadContext(spark, scratch, T)
    sales.refresh(again, src)
    assert {s.name: sorted(map(tuple, again.read(s).collect())) for s in sales.DIMS.values()} == before
    assert sorted(map(tuple, again.read(sales.FACT_SALES).collect())) == fact_before
    log = again.audit.view().where(F.col("run_id") == again.run_id).collect()
    assert {r.table_name: r.rows_affected for r in log} == {"dim_product": 1, "dim_territory": 2, "dim_date": 1, "fact_sales": 1}
    assert all(r.status == "Completed" for r in log)


def test_fact_foreign_key_check_refuses_orphans(spark, scratch):
    ctx = LoadContext(spark, scratch, T)
    src = shop(spark, [_line(1, 1, 3, "1.0000", "0.00", "3.000000")])
    sales.load_dim_product(ctx, src)
    sales.load_dim_territory(ctx, src)
    sales.load_dim_date(ctx, src)
    orphan = spark.createDataFrame([(1, 99, 20240301, 1, D("1.0000"))], "territory_key long, product_key long, date_key int, total_quantity long, total_amount decimal(19,4)")
    with pytest.raises(LoadRejected):
        sales.load_fact(ctx, src, cells=orphan)
    assert ctx.warehouse.current("fact_sales") is None


def test_missing_lookups(spark, scratch):
    # Model 6 and category 99 do not exist.
    products = [_product(100), (101, "Odd", "X", None, None, None, D("1"), D("2"), 99, 6, 2021, TS)]
    from starmart.plans import incremental

    src = shop(spark, [], products=products)
    assert retail.product_rows(src).count() == 1
    rows = {r.product_id: r for r in incremental.product_rows(src).collect()}
    assert (rows[101].brand_id, rows[101].brand_name, rows[101].category_id, rows[101].category_name) == (None,) * 4
