"""Physical plan checks: no Python evaluation, no cartesian products,
filters and columns pushed into the scans, one shuffle of the order lines."""

from starmart.plans import sales
from starmart.sources.reader import read_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counted_sales_lines_plan(spark, sf001):
    plan = _plan(sales.counted_lines(read_sources(spark, sf001)))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    assert "PushedFilters: [IsNotNull(order_date)" in plan
    # The line scan reads only the columns the fact needs.
    assert "ReadSchema: struct<order_id:bigint,line_no:int,product_id:bigint,quantity:int,line_total:decimal(38,6)>" in plan


def _shuffle_plan(spark, df_fn) -> str:
    """The static plan with every join planned as a shuffle join."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return _plan(df_fn())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lines_are_shuffled_once_for_dedupe_and_header_join(spark, sf001):
    src = read_sources(spark, sf001)
    plan = _shuffle_plan(spark, lambda: sales.counted_lines(src))
    line_exchanges = [l for l in plan.splitlines() if "Exchange hashpartitioning(order_id" in l]
    # One exchange for the lines and one for the headers.
    assert len(line_exchanges) == 2
