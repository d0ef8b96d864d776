"""Retail-incremental mart, loaded by insert-if-absent and change detection.

Dimensions: ``dim_product`` (every product, with brand and category found
by left lookup, so missing ones stay NULL), ``dim_customer`` (all eight
customer attributes, inserted when new and overwritten when changed) and
``dim_date`` (observed order quarters by month thresholds, where a missing
date falls in quarter 4).  Fact: ``fact_sales``, quantity per product,
customer and quarter key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import quarter_by_months
from starmart.operators.calendar import observed_quarters
from starmart.operators.loader import ForeignKey, LoadContext, TableSpec
from starmart.operators.merge import insert_missing, update_changed, update_where, upsert
from starmart.plans.retail import distinct_shoppers
from starmart.plans.sales import _context, table_counts
from starmart.plans.staging import lines_of_orders
from starmart.sources.reader import Sources, read_sources
from starmart.sources.warehouse import WriteStats

_TEXT = 255

CUSTOMER_ATTRS = ("first_name", "last_name", "phone", "email", "street", "city", "state", "zip_code")

DIM_PRODUCT = TableSpec(
    name="dim_product",
    ddl=(
        "product_key bigint, product_id bigint, brand_id int, category_id int, model_year int, "
        "product_name string, brand_name string, category_name string, load_time timestamp_ntz"
    ),
    keys=("product_id",),
    surrogate="product_key",
    required=("product_id",),
    max_lengths={c: _TEXT for c in ("product_name", "brand_name", "category_name")},
)

DIM_CUSTOMER = TableSpec(
    name="dim_customer",
    ddl=(
        "customer_key bigint, customer_id bigint, first_name string, last_name string, phone string, "
        "email string, street string, city string, state string, zip_code string, load_time timestamp_ntz"
    ),
    keys=("customer_id",),
    surrogate="customer_key",
    required=("customer_id",),
    max_lengths={c: _TEXT for c in CUSTOMER_ATTRS},
)

DIM_DATE = TableSpec(
    name="dim_date",
    ddl="date_key bigint, quarter int, year int",
    keys=("quarter", "year"),
    surrogate="date_key",
)
# Quarter keys are numbered by year (missing year first), then quarter.
QUARTER_ORDER = ("year", "quarter")

FACT_SALES = TableSpec(
    name="fact_sales",
    ddl="product_key bigint, customer_key bigint, date_key bigint, total_quantity bigint, load_time timestamp_ntz",
    keys=("product_key", "customer_key", "date_key"),
    required=("product_key", "customer_key", "date_key"),
    foreign_keys=(
        ForeignKey(("product_key",), "dim_product", ("product_key",)),
        ForeignKey(("customer_key",), "dim_customer", ("customer_key",)),
        ForeignKey(("date_key",), "dim_date", ("date_key",)),
    ),
)

DIMS = {s.name: s for s in (DIM_PRODUCT, DIM_CUSTOMER, DIM_DATE)}


def order_quarter_rows(orders: DataFrame) -> DataFrame:
    """Quarter (by month thresholds) and year of every order."""
    return orders.select(
        "order_id",
        quarter_by_months("order_date").alias("quarter"),
        F.year("order_date").cast("int").alias("year"),
    )


def quarter_rows(src: Sources) -> DataFrame:
    return observed_quarters(src["order_headers"], "order_date", quarter_by_months("order_date")).select(
        "quarter", "year"
    )


def product_rows(src: Sources) -> DataFrame:
    """Every product; brand and category are NULL when not found."""
    brands = src["product_models"].select(
        F.col("model_id").alias("_brand_id"), F.col("model_name").alias("brand_name")
    )
    cats = src["categories"].select(F.col("category_id").alias("_cat_id"), "category_name")
    p = src["products"]
    return (
        p.join(brands, p["model_id"] == F.col("_brand_id"), "left")
        .join(cats, p["category_id"] == F.col("_cat_id"), "left")
        .select(
            "product_id",
            F.col("_brand_id").alias("brand_id"),
            F.col("_cat_id").alias("category_id"),
            "model_year",
            "product_name",
            "brand_name",
            "category_name",
        )
    )


def customer_rows(src: Sources) -> DataFrame:
    return distinct_shoppers(src).select("customer_id", *CUSTOMER_ATTRS)


# ---------------------------------------------------------------------- loads


def load_dim_product(ctx: LoadContext, src: Sources) -> WriteStats:
    rows = product_rows(src)
    spec = DIM_PRODUCT
    return ctx.run(spec, lambda t: insert_missing(t, rows, spec.keys, ctx.load_time, spec.surrogate), source=rows)


def insert_customers(ctx: LoadContext, src: Sources, rows: DataFrame | None = None) -> WriteStats:
    """Insert customers absent from the dimension; existing rows untouched."""
    rows = customer_rows(src) if rows is None else rows
    spec = DIM_CUSTOMER
    return ctx.run(spec, lambda t: insert_missing(t, rows, spec.keys, ctx.load_time, spec.surrogate), source=rows)


def sync_customers(
    ctx: LoadContext, src: Sources, null_safe: bool = False, rows: DataFrame | None = None
) -> WriteStats:
    """Overwrite customers whose attributes changed; never insert."""
    raw = src["shoppers"] if rows is None else rows
    rows = customer_rows(src) if rows is None else rows
    spec = DIM_CUSTOMER
    return ctx.run(
        spec,
        lambda t: update_changed(t, rows, spec.keys, CUSTOMER_ATTRS, ctx.load_time, null_safe),
        source=rows,
        conflict_rows=raw,
    )


def load_dim_quarter(ctx: LoadContext, src: Sources) -> WriteStats:
    rows = quarter_rows(src)
    spec = DIM_DATE
    return ctx.run(
        spec,
        lambda t: insert_missing(t, rows, spec.keys, surrogate=spec.surrogate, load_time_col=None, order_by=QUARTER_ORDER),
    )


def fact_cells(ctx: LoadContext, src: Sources) -> DataFrame:
    """Quantity per product, customer and quarter key over counted lines.

    Quarters match by plain equality, so orders without a date drop out.
    """
    cust = ctx.lookup(DIM_CUSTOMER, ["customer_id", "customer_key"])
    prod = ctx.lookup(DIM_PRODUCT, ["product_id", "product_key"])
    quarters = ctx.lookup(DIM_DATE, ["quarter", "year", "date_key"])

    def known(headers: DataFrame) -> DataFrame:
        dated = headers.withColumn("quarter", quarter_by_months("order_date")).withColumn("year", F.year("order_date").cast("int"))
        return dated.drop("order_date").join(cust, "customer_id").join(quarters, ["quarter", "year"])

    lines = lines_of_orders(src, ["product_id", "quantity"], ["customer_id", "order_date"], known)
    keyed = lines.join(prod, "product_id")
    return keyed.groupBy("product_key", "customer_key", "date_key").agg(
        F.sum("quantity").cast("long").alias("total_quantity")
    )


def load_fact(ctx: LoadContext, src: Sources) -> WriteStats:
    cells = fact_cells(ctx, src)
    return ctx.run(FACT_SALES, lambda t: upsert(t, cells, FACT_SALES.keys, ctx.load_time), dims=DIMS)


def refresh(ctx: LoadContext, src: Sources) -> dict[str, WriteStats]:
    """Products, customers (insert new, then update changed), quarters, fact."""
    out = {}
    out["dim_product"] = load_dim_product(ctx, src)
    insert_customers(ctx, src)
    out["dim_customer"] = sync_customers(ctx, src)
    out["dim_date"] = load_dim_quarter(ctx, src)
    out["fact_sales"] = load_fact(ctx, src)
    return out


# ------------------------------------------------------------------- helpers


def edit_customer(shoppers: DataFrame, customer_id: int, last_name: str) -> DataFrame:
    """The shoppers rows as data with one customer's last name set."""
    return update_where(shoppers, F.col("customer_id") == F.lit(customer_id), {"last_name": F.lit(last_name)})


def name_search(shoppers: DataFrame, text: str) -> DataFrame:
    """Distinct customers whose last name contains ``text``, ignoring case
    (Unicode lower case on both sides; nothing else is ignored)."""
    hit = F.lower(F.col("last_name")).contains(F.lower(F.lit(text)))
    return shoppers.where(hit).select("customer_id", "last_name").dropDuplicates(["customer_id"])


# ------------------------------------------------------- jobs on a folder


def incremental_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-if-absent load of every product, missing lookups kept as NULL."""
    ctx = _context(spark, "incremental_dim_product")
    load_dim_product(ctx, read_sources(spark, folder))
    return ctx.read(DIM_PRODUCT)


def incremental_dim_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-if-absent load of the observed order quarters (month thresholds)."""
    ctx = _context(spark, "incremental_dim_quarter")
    load_dim_quarter(ctx, read_sources(spark, folder))
    return ctx.read(DIM_DATE)


def incremental_dim_quarter_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Restart check: the quarter load run twice adds nothing the second time."""
    ctx = _context(spark, "incremental_dim_quarter_rerun")
    src = read_sources(spark, folder)
    load_dim_quarter(ctx, src)
    load_dim_quarter(ctx, src)
    return ctx.read(DIM_DATE)


def incremental_fact(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the incremental fact, after its dimensions."""
    ctx = _context(spark, "incremental_fact")
    refresh(ctx, read_sources(spark, folder))
    return ctx.read(FACT_SALES)


def refresh_incremental_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the whole incremental mart; one row per written table."""
    ctx = _context(spark, "refresh_incremental_mart")
    refresh(ctx, read_sources(spark, folder))
    return table_counts(ctx, (DIM_PRODUCT, DIM_CUSTOMER, DIM_DATE, FACT_SALES))


def quarters_sorted_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter dimension in ascending year, missing years first."""
    return incremental_dim_quarter(spark, folder).orderBy(F.col("year").asc_nulls_first(), "quarter")


def order_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter (month thresholds) and year of every order."""
    return order_quarter_rows(read_sources(spark, folder)["order_headers"])


def edit_customer_where(spark: SparkSession, folder: str) -> DataFrame:
    """Set last name 'Hello' on the customer with the smallest id, as data."""
    shoppers = read_sources(spark, folder)["shoppers"]
    smallest = shoppers.agg(F.min("customer_id").alias("m")).first()["m"]
    return edit_customer(shoppers, smallest, "Hello")


def customer_name_search(spark: SparkSession, folder: str, text: str = "OVA") -> DataFrame:
    """Distinct customers whose last name contains ``text``, ignoring case."""
    return name_search(read_sources(spark, folder)["shoppers"], text)


# ------------------------------------------------- the same results in SQL

INCREMENTAL_DIM_PRODUCT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY p.product_id) AS BIGINT) AS product_key, p.product_id,
       m.model_id AS brand_id, c.category_id, p.model_year, p.product_name, m.model_name AS brand_name,
       c.category_name, TIMESTAMP '2025-02-01 00:00:00' AS load_time
FROM products p LEFT JOIN product_models m ON p.model_id = m.model_id
LEFT JOIN categories c ON p.category_id = c.category_id
"""

INCREMENTAL_DIM_QUARTER_SQL = """
WITH q AS (SELECT DISTINCT CAST(CASE WHEN month(order_date) <= 3 THEN 1 WHEN month(order_date) <= 6 THEN 2
                                     WHEN month(order_date) <= 9 THEN 3 ELSE 4 END AS INTEGER) AS quarter,
                           CAST(year(order_date) AS INTEGER) AS year
           FROM order_headers)
SELECT CAST(row_number() OVER (ORDER BY year NULLS FIRST, quarter) AS BIGINT) AS date_key, quarter, year FROM q
"""

INCREMENTAL_DIM_QUARTER_RERUN_SQL = INCREMENTAL_DIM_QUARTER_SQL

QUARTERS_SORTED_BY_YEAR_SQL = INCREMENTAL_DIM_QUARTER_SQL + " ORDER BY year NULLS FIRST"

INCREMENTAL_FACT_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
s AS (SELECT DISTINCT customer_id FROM shoppers),
ck AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS k FROM s),
pk AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS k FROM products),
h AS (SELECT order_id, customer_id,
             CASE WHEN month(order_date) <= 3 THEN 1 WHEN month(order_date) <= 6 THEN 2
                  WHEN month(order_date) <= 9 THEN 3 ELSE 4 END AS quarter,
             year(order_date) AS year FROM order_headers),
q AS (SELECT DISTINCT quarter, year FROM h),
qk AS (SELECT quarter, year, row_number() OVER (ORDER BY year NULLS FIRST, quarter) AS k FROM q)
SELECT CAST(pk.k AS BIGINT) AS product_key, CAST(ck.k AS BIGINT) AS customer_key, CAST(qk.k AS BIGINT) AS date_key,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity, TIMESTAMP '2025-02-01 00:00:00' AS load_time
FROM lines l JOIN h ON l.order_id = h.order_id
JOIN ck ON h.customer_id = ck.customer_id
JOIN pk ON l.product_id = pk.product_id
JOIN qk ON h.quarter = qk.quarter AND h.year = qk.year
GROUP BY 1, 2, 3
"""

ORDER_QUARTERS_SQL = """
SELECT order_id,
       CAST(CASE WHEN month(order_date) <= 3 THEN 1 WHEN month(order_date) <= 6 THEN 2
                 WHEN month(order_date) <= 9 THEN 3 ELSE 4 END AS INTEGER) AS quarter,
       CAST(year(order_date) AS INTEGER) AS year
FROM order_headers
"""

EDIT_CUSTOMER_WHERE_SQL = """
SELECT customer_id, territory_id, first_name,
       CASE WHEN customer_id = (SELECT min(customer_id) FROM shoppers) THEN 'Hello' ELSE last_name END AS last_name,
       phone, email, street, city, state, zip_code, modified_at
FROM shoppers
"""

CUSTOMER_NAME_SEARCH_SQL = """
SELECT DISTINCT customer_id, last_name FROM shoppers WHERE contains(lower(last_name), lower('OVA'))
"""
