"""Loads refuse conflicting source rows and facts without required values.

The rows are made up or altered for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart.operators.checks import LoadRejected
from starmart.operators.loader import LoadContext
from starmart.operators.merge import update_changed
from starmart.plans import retail, sales
from starmart.sources.reader import read_sources

TIME = datetime(2025, 2, 1)


@pytest.mark.parametrize(
    "load,table,column",
    [
        (sales.load_dim_product, "products", "model_year"),
        (retail.load_dim_product, "products", "list_price"),
    ],
)
def test_rows_that_differ_in_an_unused_column_conflict(spark, sf001, scratch, load, table, column):
    src = read_sources(spark, sf001)
    rows = src[table]
    kind = rows.schema[column].dataType
    changed = rows.limit(1).withColumn(column, F.lit(datetime(1999, 1, 1) if column == "hired_at" else 1).cast(kind))
    with pytest.raises(LoadRejected, match="conflicting key"):
        load(LoadContext(spark, scratch, TIME), src.with_table(table, rows.unionByName(changed)))


def test_fact_without_required_values_is_rejected(spark, sf001, scratch):
    src, ctx = read_sources(spark, sf001), LoadContext(spark, scratch, TIME)
    for load in (sales.load_dim_product, sales.load_dim_territory, sales.load_dim_date):
        load(ctx, src)
    cells = sales.fact_cells(ctx, src).withColumn("total_quantity", F.lit(None).cast("long"))
    with pytest.raises(LoadRejected, match="null:total_quantity"):
        sales.load_fact(ctx, src, cells)
    assert ctx.read(sales.FACT_SALES).count() == 0


def test_copies_of_a_source_row_do_not_multiply_target_rows(spark):
    target = spark.createDataFrame([(1, 10, "a", TIME)], "k long, id long, name string, load_time timestamp_ntz")
    source = spark.createDataFrame([(10, "b"), (10, "b")], "id long, name string")
    rows = update_changed(target, source, ["id"], ["name"], TIME).collect()
    assert [(r.k, r.name) for r in rows] == [(1, "b")]
