"""A product dimension that no sale is missing from.

Order lines may name products that the product table does not hold yet, or
holds without a usable category.  The first get a placeholder row, so that
their sales have a key at once; when the product arrives, the row takes its
values and keeps the key and the time it was first loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.loader import ForeignKey, LoadContext, TableSpec
from starmart.operators.merge import upsert
from starmart.plans.sales import product_rows
from starmart.plans.staging import distinct_lines
from starmart.sources.reader import Sources

DIM_PRODUCT = TableSpec(
    name="dim_product_all",
    ddl=(
        "product_key bigint, product_id bigint, product_name string, list_price decimal(19,4), "
        "category_id int, is_placeholder boolean, load_time timestamp_ntz"
    ),
    keys=("product_id",),
    surrogate="product_key",
    required=("product_id", "is_placeholder"),
)

FACT_PRODUCT_SALES = TableSpec(
    name="fact_product_sales",
    ddl="product_key bigint, total_quantity bigint, total_amount decimal(38,6), load_time timestamp_ntz",
    keys=("product_key",),
    required=("product_key", "total_quantity", "total_amount"),
    foreign_keys=(ForeignKey(("product_key",), "dim_product_all", ("product_key",)),),
)


def dimension_rows(src: Sources) -> DataFrame:
    """A row for every product of the product table or an order line."""
    top = product_rows(src).select("product_id", F.col("category_id").alias("_top"))
    known = src["products"].select("product_id", "product_name", "list_price").join(top, "product_id", "left")
    sold = src["order_lines"].select("product_id").where(F.col("product_id").isNotNull()).distinct()
    rows = known.withColumn("_known", F.lit(True)).join(sold, "product_id", "full_outer")
    return rows.select(
        "product_id", "product_name", "list_price", F.col("_top").alias("category_id"), F.col("_known").isNull().alias("is_placeholder")
    )


def load_products(ctx: LoadContext, src: Sources) -> None:
    """Add missing products and placeholders, and fill in the products that have arrived."""
    rows = dimension_rows(src)

    def build(target: DataFrame) -> DataFrame:
        # A placeholder never takes the place of a row that is there.
        fresh = rows.join(target.select("product_id", F.lit(True).alias("_held")), "product_id", "left")
        return upsert(target, fresh.where("not is_placeholder or _held is null").drop("_held"), DIM_PRODUCT.keys, ctx.load_time, "product_key")

    ctx.run(DIM_PRODUCT, build, source=rows, conflict_rows=src["products"])


def load_sales(ctx: LoadContext, src: Sources) -> None:
    """Quantity and amount of every product's distinct order lines."""
    keys = ctx.lookup(DIM_PRODUCT, ["product_id", "product_key"])
    sums = distinct_lines(src["order_lines"]).groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("total_quantity"), F.sum("line_total").cast("decimal(38,6)").alias("total_amount")
    )
    cells = sums.join(keys, "product_id").drop("product_id")
    ctx.run(FACT_PRODUCT_SALES, lambda t: upsert(t, cells, FACT_PRODUCT_SALES.keys, ctx.load_time), dims={DIM_PRODUCT.name: DIM_PRODUCT})


def product_sales(ctx: LoadContext) -> DataFrame:
    """Every product with its sales, 0 without any."""
    sums = ctx.read(FACT_PRODUCT_SALES).drop("load_time")
    out = ctx.read(DIM_PRODUCT).join(sums, "product_key", "left")
    return out.withColumn("total_quantity", F.coalesce("total_quantity", F.lit(0).cast("long"))).withColumn(
        "total_amount", F.coalesce("total_amount", F.lit(0).cast("decimal(38,6)"))
    )
