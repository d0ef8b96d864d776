"""Retail mart, loaded by upsert: per product, customer and order quarter,
distinct orders, customers and products, net sales and mean line price.

Dimensions: ``dim_product`` (products with category and brand found by
inner lookup; a product's model serves as its brand), ``dim_customer`` and
``dim_date`` (the observed order quarters).  Fact: ``fact_reports``, which
stores year and quarter rather than a date key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import round_half_away_div
from starmart.functions.text import full_name
from starmart.operators.calendar import observed_quarters
from starmart.operators.loader import ForeignKey, LoadContext, TableSpec
from starmart.operators.merge import upsert
from starmart.plans.sales import _context, table_counts
from starmart.plans.staging import lines_of_orders
from starmart.sources.reader import Sources, read_sources
from starmart.sources.warehouse import WriteStats

_TEXT = 255

DIM_PRODUCT = TableSpec(
    name="dim_product",
    ddl=(
        "product_key bigint, product_id bigint, brand_id int, category_id int, product_name string, "
        "model_year string, category_name string, brand_name string, load_time timestamp_ntz"
    ),
    keys=("product_id",),
    surrogate="product_key",
    required=("product_id",),
    max_lengths={c: _TEXT for c in ("product_name", "model_year", "category_name", "brand_name")},
)

DIM_CUSTOMER = TableSpec(
    name="dim_customer",
    ddl=(
        "customer_key bigint, customer_id bigint, full_name string, phone string, email string, city string, "
        "load_time timestamp_ntz"
    ),
    keys=("customer_id",),
    surrogate="customer_key",
    required=("customer_id",),
    max_lengths={c: _TEXT for c in ("full_name", "phone", "email", "city")},
)

DIM_DATE = TableSpec(
    name="dim_date",
    ddl="date_key bigint, year int, quarter int",
    keys=("year", "quarter"),
    surrogate="date_key",
)

FACT_REPORTS = TableSpec(
    name="fact_reports",
    ddl=(
        "product_key bigint, customer_key bigint, year int, quarter int, total_orders bigint, "
        "total_sales_amount bigint, num_customers bigint, num_products_sold bigint, "
        "average_price decimal(18,0), load_time timestamp_ntz"
    ),
    keys=("product_key", "customer_key", "year", "quarter"),
    required=("product_key", "customer_key"),
    foreign_keys=(
        ForeignKey(("product_key",), "dim_product", ("product_key",)),
        ForeignKey(("customer_key",), "dim_customer", ("customer_key",)),
    ),
)

DIMS = {s.name: s for s in (DIM_PRODUCT, DIM_CUSTOMER, DIM_DATE)}


def distinct_shoppers(src: Sources) -> DataFrame:
    """Shopper rows with exact repeats removed."""
    return src["shoppers"].distinct()


def product_rows(src: Sources) -> DataFrame:
    """Products whose category (at any level) and model both exist."""
    cats = src["categories"].select("category_id", "category_name")
    brands = src["product_models"].select(F.col("model_id"), F.col("model_name").alias("brand_name"))
    p = src["products"]
    return (
        p.join(cats, "category_id")
        .join(brands, "model_id")
        .select(
            "product_id",
            F.col("model_id").alias("brand_id"),
            "category_id",
            "product_name",
            F.col("model_year").cast("string").alias("model_year"),
            "category_name",
            "brand_name",
        )
    )


def customer_rows(src: Sources) -> DataFrame:
    return distinct_shoppers(src).select(
        "customer_id", full_name("first_name", "last_name").alias("full_name"), "phone", "email", "city"
    )


def load_dim_product(ctx: LoadContext, src: Sources) -> WriteStats:
    rows = product_rows(src)
    spec, raw = DIM_PRODUCT, src["products"]
    return ctx.run(
        spec, lambda t: upsert(t, rows, spec.keys, ctx.load_time, spec.surrogate), source=rows, conflict_rows=raw
    )


def load_dim_customer(ctx: LoadContext, src: Sources, rows: DataFrame | None = None) -> WriteStats:
    """Upsert customers.  A customer_id carried by two different shopper
    rows rejects the load; exact repeats count once."""
    raw = distinct_shoppers(src)
    rows = customer_rows(src) if rows is None else rows
    spec = DIM_CUSTOMER
    return ctx.run(
        spec,
        lambda t: upsert(t, rows, spec.keys, ctx.load_time, spec.surrogate),
        source=rows,
        conflict_rows=raw,
    )


def load_dim_quarter(ctx: LoadContext, src: Sources) -> WriteStats:
    quarters = observed_quarters(src["order_headers"], "order_date")
    spec = DIM_DATE
    return ctx.run(
        spec,
        lambda t: upsert(t, quarters, spec.keys, surrogate=spec.surrogate, load_time_col=None),
    )


def fact_cells(ctx: LoadContext, src: Sources, period: Sequence[str] = ("year", "quarter")) -> DataFrame:
    """Counted lines summed per product, customer and ``period`` (year and quarter, or year alone).

    A line counts when its header exists and both the customer and the
    product have dimension rows.  Because customer and product are part of
    the grain, each cell holds exactly one of each: the two distinct counts
    are 1 by construction and need no distinct aggregation.
    """
    cust = ctx.lookup(DIM_CUSTOMER, ["customer_id", "customer_key"])
    prod = ctx.lookup(DIM_PRODUCT, ["product_id", "product_key"])
    lines = lines_of_orders(
        src, ["product_id", "quantity", "unit_price", "discount"], ["customer_id", "order_date"],
        lambda h: h.join(cust, "customer_id"),
    )
    return sum_cells(lines.join(prod, "product_id"), period)


def sum_cells(keyed: DataFrame, period: Sequence[str] = ("year", "quarter")) -> DataFrame:
    """Lines with their dimension keys summed to the grain of the fact."""
    net = F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount"))
    agg = keyed.groupBy(
        "product_key",
        "customer_key",
        *[F.date_part(F.lit(p), "order_date").cast("int").alias(p) for p in period],
    ).agg(
        F.count_distinct("order_id").cast("long").alias("total_orders"),
        F.sum(net).alias("_net"),
        F.sum("unit_price").alias("_price_sum"),
        F.count(F.lit(1)).alias("_lines"),
    )
    one = F.lit(1).cast("long")
    return agg.select(
        "product_key",
        "customer_key",
        *period,
        "total_orders",
        F.col("_net").cast("long").alias("total_sales_amount"),
        F.when(F.col("customer_key").isNotNull(), one).otherwise(0).alias("num_customers"),
        F.when(F.col("product_key").isNotNull(), one).otherwise(0).alias("num_products_sold"),
        round_half_away_div("_price_sum", "_lines", 4).alias("average_price"),
    )


def load_fact(ctx: LoadContext, src: Sources) -> WriteStats:
    cells = fact_cells(ctx, src)
    return ctx.run(FACT_REPORTS, lambda t: upsert(t, cells, FACT_REPORTS.keys, ctx.load_time), dims=DIMS)


def refresh(ctx: LoadContext, src: Sources) -> dict[str, WriteStats]:
    out = {}
    out["dim_product"] = load_dim_product(ctx, src)
    out["dim_customer"] = load_dim_customer(ctx, src)
    out["dim_date"] = load_dim_quarter(ctx, src)
    out["fact_reports"] = load_fact(ctx, src)
    return out


# ------------------------------------------------------- jobs on a folder


def retail_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the retail product dimension."""
    ctx = _context(spark, "retail_dim_product")
    load_dim_product(ctx, read_sources(spark, folder))
    return ctx.read(DIM_PRODUCT)


def retail_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the retail customer dimension."""
    ctx = _context(spark, "retail_dim_customer")
    load_dim_customer(ctx, read_sources(spark, folder))
    return ctx.read(DIM_CUSTOMER)


def retail_dim_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """The observed order quarters, NULL quarter included."""
    ctx = _context(spark, "retail_dim_quarter")
    load_dim_quarter(ctx, read_sources(spark, folder))
    return ctx.read(DIM_DATE)


def retail_fact(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the retail fact, after its dimensions."""
    ctx = _context(spark, "retail_fact")
    refresh(ctx, read_sources(spark, folder))
    return ctx.read(FACT_REPORTS)


def retail_fact_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Restart check: the fact load run twice at the same load time, the
    second time upserting into the first run's output, equals one run."""
    ctx = _context(spark, "retail_fact_rerun")
    src = read_sources(spark, folder)
    refresh(ctx, src)
    load_fact(ctx, src)
    return ctx.read(FACT_REPORTS)


def retail_fact_quarter_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The retail fact by year instead of quarter.

    Of the stored measures only the number of orders adds up: the others are
    truncated sums, distinct counts and rounded means.  All are therefore taken
    from the lines again, in one aggregation with the fact's own rules."""
    ctx, src = _context(spark, "retail_fact_quarter_rollup"), read_sources(spark, folder)
    load_dim_product(ctx, src)
    load_dim_customer(ctx, src)
    return fact_cells(ctx, src, period=("year",))


def refresh_retail_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the whole retail mart; one row per written table."""
    ctx = _context(spark, "refresh_retail_mart")
    refresh(ctx, read_sources(spark, folder))
    return table_counts(ctx, (DIM_PRODUCT, DIM_CUSTOMER, DIM_DATE, FACT_REPORTS))


# ------------------------------------------------- the same results in SQL

RETAIL_DIM_PRODUCT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY p.product_id) AS BIGINT) AS product_key, p.product_id,
       m.model_id AS brand_id, c.category_id, p.product_name, CAST(p.model_year AS VARCHAR) AS model_year,
       c.category_name, m.model_name AS brand_name, TIMESTAMP '2025-02-01 00:00:00' AS load_time
FROM products p JOIN categories c ON p.category_id = c.category_id
JOIN product_models m ON p.model_id = m.model_id
"""

RETAIL_DIM_CUSTOMER_SQL = """
WITH s AS (SELECT DISTINCT * FROM shoppers)
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id,
       first_name || ' ' || last_name AS full_name, phone, email, city,
       TIMESTAMP '2025-02-01 00:00:00' AS load_time
FROM s
"""

RETAIL_DIM_QUARTER_SQL = """
WITH q AS (SELECT DISTINCT CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter
           FROM order_headers)
SELECT CAST(row_number() OVER (ORDER BY year NULLS FIRST, quarter NULLS FIRST) AS BIGINT) AS date_key, year, quarter
FROM q
"""

RETAIL_FACT_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
s AS (SELECT DISTINCT * FROM shoppers),
ck AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS k FROM s),
prod AS (SELECT p.product_id FROM products p JOIN categories c ON p.category_id = c.category_id
         JOIN product_models m ON p.model_id = m.model_id),
pk AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS k FROM prod),
rows AS (SELECT pk.k AS product_key, ck.k AS customer_key, CAST(year(h.order_date) AS INTEGER) AS year,
                CAST(quarter(h.order_date) AS INTEGER) AS quarter, l.order_id,
                l.quantity * l.unit_price * (1 - l.discount) AS net, CAST(round(l.unit_price * 10000) AS HUGEINT) AS price_units
         FROM lines l JOIN order_headers h ON l.order_id = h.order_id
         JOIN ck ON h.customer_id = ck.customer_id
         JOIN pk ON l.product_id = pk.product_id),
cells AS (SELECT product_key, customer_key, year, quarter, count(DISTINCT order_id) AS total_orders,
                 sum(net) AS net, sum(price_units) AS price_units, count(*) AS cnt
          FROM rows GROUP BY 1, 2, 3, 4)
SELECT CAST(product_key AS BIGINT) AS product_key, CAST(customer_key AS BIGINT) AS customer_key, year, quarter,
       CAST(total_orders AS BIGINT) AS total_orders, CAST(trunc(net) AS BIGINT) AS total_sales_amount,
       CAST(1 AS BIGINT) AS num_customers, CAST(1 AS BIGINT) AS num_products_sold,
       CAST((2 * price_units + 10000 * cnt) // (20000 * cnt) AS DECIMAL(18,0)) AS average_price,
       TIMESTAMP '2025-02-01 00:00:00' AS load_time
FROM cells
"""

RETAIL_FACT_RERUN_SQL = RETAIL_FACT_SQL

RETAIL_FACT_QUARTER_ROLLUP_SQL = (
    RETAIL_FACT_SQL.replace("CAST(quarter(h.order_date) AS INTEGER) AS quarter, ", "")
    .replace("year, quarter", "year")
    .replace("GROUP BY 1, 2, 3, 4", "GROUP BY 1, 2, 3")
    .replace(""" AS average_price,
       TIMESTAMP '2025-02-01 00:00:00' AS load_time""", " AS average_price")
)

REFRESH_RETAIL_MART_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id FROM order_lines),
s AS (SELECT DISTINCT customer_id FROM shoppers),
prod AS (SELECT p.product_id FROM products p JOIN categories c ON p.category_id = c.category_id
         JOIN product_models m ON p.model_id = m.model_id),
cells AS (SELECT DISTINCT l.product_id, h.customer_id, year(h.order_date) AS y, quarter(h.order_date) AS q
          FROM lines l JOIN order_headers h ON l.order_id = h.order_id
          JOIN s ON h.customer_id = s.customer_id JOIN prod ON l.product_id = prod.product_id)
SELECT 'dim_product' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM prod
UNION ALL SELECT 'dim_customer', CAST(count(*) AS BIGINT) FROM s
UNION ALL SELECT 'dim_date', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT year(order_date), quarter(order_date) FROM order_headers)
UNION ALL SELECT 'fact_reports', CAST(count(*) AS BIGINT) FROM cells
"""
