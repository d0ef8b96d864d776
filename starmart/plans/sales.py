"""Sales mart: quantity and amount by order territory, product and order day.

Dimensions: ``dim_product`` (products with their top category, reached
through the subcategory), ``dim_territory`` and ``dim_date`` (a gap-free
daily calendar over the order dates).  Fact: ``fact_sales``.

The territory is the order's own, not the customer's.  Lines whose header,
order date, territory or kept product is missing are left out by the inner
lookups; ``dropped_lines`` reports them with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import DEFAULT_LOAD_TIME
from starmart.functions.dates import date_key
from starmart.functions.numbers import money
from starmart.operators.calendar import daily_calendar
from starmart.operators.loader import ForeignKey, LoadContext, TableSpec
from starmart.operators.merge import insert_missing, upsert
from starmart.plans.staging import distinct_lines, lines_of_orders
from starmart.sources.locations import job_root
from starmart.sources.reader import Sources, read_sources
from starmart.sources.warehouse import WriteStats

DIM_PRODUCT = TableSpec(
    name="dim_product",
    ddl=(
        "product_key bigint, product_id bigint, product_name string, product_number string, color string, "
        "standard_cost decimal(19,4), list_price decimal(19,4), size string, weight decimal(8,2), "
        "category_id int, model_id int, load_time timestamp_ntz"
    ),
    keys=("product_id",),
    surrogate="product_key",
    required=("product_id", "product_name", "product_number", "standard_cost", "list_price"),
    max_lengths={"product_name": 50, "product_number": 25, "color": 15, "size": 5},
)

DIM_TERRITORY = TableSpec(
    name="dim_territory",
    ddl=(
        "territory_key bigint, territory_id int, territory_name string, country_region_code string, "
        "territory_group string, sales decimal(19,4), cost decimal(19,4), load_time timestamp_ntz"
    ),
    keys=("territory_id",),
    surrogate="territory_key",
    required=("territory_id",),
    max_lengths={"territory_name": 50, "territory_group": 50, "country_region_code": 3},
)

DIM_DATE = TableSpec(
    name="dim_date",
    ddl="date_key int, date_value date, quarter int",
    keys=("date_key",),
    required=("date_key", "date_value", "quarter"),
)

FACT_SALES = TableSpec(
    name="fact_sales",
    ddl=(
        "territory_key bigint, product_key bigint, date_key int, total_quantity bigint, "
        "total_amount decimal(19,4), load_time timestamp_ntz"
    ),
    keys=("territory_key", "product_key", "date_key"),
    required=("territory_key", "product_key", "date_key", "total_quantity", "total_amount"),
    foreign_keys=(
        ForeignKey(("territory_key",), "dim_territory", ("territory_key",)),
        ForeignKey(("product_key",), "dim_product", ("product_key",)),
        ForeignKey(("date_key",), "dim_date", ("date_key",)),
    ),
)

DIMS = {s.name: s for s in (DIM_PRODUCT, DIM_TERRITORY, DIM_DATE)}


# ---------------------------------------------------------------- source rows


def product_rows(src: Sources) -> DataFrame:
    """Products whose subcategory has an existing parent, with that top
    category as ``category_id``.  Others are dropped: no category, an
    unknown or top-level category, or a subcategory whose parent is missing.
    """
    cats = src["categories"]
    sub = cats.select(F.col("category_id").alias("_sub_id"), F.col("parent_id").alias("_parent_id"))
    top = cats.select(F.col("category_id").alias("_top_id"))
    p = src["products"]
    kept = p.join(sub, p["category_id"] == F.col("_sub_id")).join(
        top, F.col("_parent_id") == F.col("_top_id")
    )
    return kept.select(
        "product_id",
        "product_name",
        "product_number",
        "color",
        "standard_cost",
        "list_price",
        "size",
        "weight",
        F.col("_top_id").alias("category_id"),
        "model_id",
    )


def territory_rows(src: Sources) -> DataFrame:
    t = src["territories"]
    return t.select(
        "territory_id",
        "territory_name",
        F.col("country_code").alias("country_region_code"),
        "territory_group",
        F.col("sales_ytd").alias("sales"),
        F.col("cost_ytd").alias("cost"),
    )


def order_calendar(src: Sources) -> DataFrame:
    """Every day from the first to the last order date, with its quarter."""
    return daily_calendar(src["order_headers"], "order_date", ("quarter",))


def counted_lines(src: Sources, products: DataFrame | None = None, header_columns: Sequence[str] = ()) -> DataFrame:
    """The distinct order lines the sales fact counts, with the order's
    territory and date.

    A line counts when its header exists with an order date, the header's
    territory exists and the product is kept by the product dimension.
    ``products`` names the kept products (with any columns to carry, such
    as their surrogate key); by default they are the product rows with their
    top category.  ``header_columns`` are further columns of the order wanted.
    """
    terr = src["territories"].select("territory_id")
    if products is None:
        products = product_rows(src).select("product_id", "category_id")
    lines = lines_of_orders(
        src, ["line_no", "product_id", "quantity", "line_total"], ["territory_id", "order_date", *header_columns],
        lambda h: h.where(F.col("order_date").isNotNull()),
    )
    return lines.join(terr, "territory_id").join(products, "product_id")


# ---------------------------------------------------------------------- loads


def load_dim_product(ctx: LoadContext, src: Sources, rows: DataFrame | None = None) -> WriteStats:
    raw = src["products"] if rows is None else rows
    rows = product_rows(src) if rows is None else rows
    return ctx.run(
        DIM_PRODUCT,
        lambda t: upsert(t, rows, DIM_PRODUCT.keys, ctx.load_time, DIM_PRODUCT.surrogate),
        source=rows,
        conflict_rows=raw,
    )


def load_dim_territory(ctx: LoadContext, src: Sources) -> WriteStats:
    rows = territory_rows(src)
    return ctx.run(
        DIM_TERRITORY,
        lambda t: upsert(t, rows, DIM_TERRITORY.keys, ctx.load_time, DIM_TERRITORY.surrogate),
        source=rows,
    )


def load_dim_date(ctx: LoadContext, src: Sources) -> WriteStats:
    days = order_calendar(src)
    return ctx.run(DIM_DATE, lambda t: upsert(t, days, DIM_DATE.keys, load_time_col=None))


def seed_dates(ctx: LoadContext, src: Sources) -> WriteStats:
    """Insert-only calendar seed: add missing days, never touch present ones."""
    days = order_calendar(src)
    return ctx.run(DIM_DATE, lambda t: insert_missing(t, days, DIM_DATE.keys, load_time_col=None))


def keyed_lines(ctx: LoadContext, lines: DataFrame) -> DataFrame:
    """Those of ``lines`` (with product, territory and order date) that have a row in every dimension, with its keys."""
    # The product dimension holds exactly the kept products, so its lookup
    # both filters the lines and supplies the key.
    if "product_key" not in lines.columns:
        lines = lines.join(ctx.lookup(DIM_PRODUCT, ["product_id", "product_key"]), "product_id")
    terr = ctx.lookup(DIM_TERRITORY, ["territory_id", "territory_key"])
    days = ctx.lookup(DIM_DATE, ["date_key"])
    return lines.withColumn("date_key", date_key("order_date")).join(terr, "territory_id").join(days, "date_key", "left_semi")


def sum_cells(keyed: DataFrame) -> DataFrame:
    """Lines summed to the grain of the fact.

    ``total_amount`` is the exact sum of line totals, rounded to money once
    after summing.
    """
    return keyed.groupBy("territory_key", "product_key", "date_key").agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        money(F.sum("line_total")).alias("total_amount"),
    )


def fact_cells(ctx: LoadContext, src: Sources, lines: DataFrame | None = None) -> DataFrame:
    """The cells of all counted lines, or of ``lines``."""
    if lines is None:
        lines = counted_lines(src, ctx.lookup(DIM_PRODUCT, ["product_id", "product_key"]))
    return sum_cells(keyed_lines(ctx, lines))


def load_fact(ctx: LoadContext, src: Sources, cells: DataFrame | None = None) -> WriteStats:
    cells = fact_cells(ctx, src) if cells is None else cells
    return ctx.run(
        FACT_SALES,
        lambda t: upsert(t, cells, FACT_SALES.keys, ctx.load_time),
        dims=DIMS,
    )


def refresh(ctx: LoadContext, src: Sources) -> dict[str, WriteStats]:
    """Refresh the whole mart: dimensions first, then the fact."""
    out = {}
    out["dim_product"] = load_dim_product(ctx, src)
    out["dim_territory"] = load_dim_territory(ctx, src)
    out["dim_date"] = load_dim_date(ctx, src)
    out["fact_sales"] = load_fact(ctx, src)
    return out


# ---------------------------------------------------------------- reports


def dropped_lines(src: Sources) -> DataFrame:
    """Each distinct order line the fact leaves out, with the first reason:
    no_header, no_order_date, no_territory, no_product, product_dropped."""
    lines = distinct_lines(src["order_lines"]).select("order_id", "line_no", "product_id")
    h = src["order_headers"].select("order_id", "territory_id", "order_date").withColumn("_h", F.lit(True))
    terr = src["territories"].select("territory_id").withColumn("_t", F.lit(True))
    prod = src["products"].select("product_id").withColumn("_p", F.lit(True))
    kept = product_rows(src).select("product_id").withColumn("_k", F.lit(True))
    j = (
        lines.join(h, "order_id", "left")
        .join(terr, "territory_id", "left")
        .join(prod, "product_id", "left")
        .join(kept, "product_id", "left")
    )
    reason = (
        F.when(F.col("_h").isNull(), "no_header")
        .when(F.col("order_date").isNull(), "no_order_date")
        .when(F.col("_t").isNull(), "no_territory")
        .when(F.col("_p").isNull(), "no_product")
        .when(F.col("_k").isNull(), "product_dropped")
    )
    return j.select("order_id", "line_no", "product_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def control_totals(src: Sources, fact: DataFrame) -> DataFrame:
    """Per order day, source totals of lines with a header beside the totals
    loaded into the fact."""
    h = src["order_headers"].where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    lines = distinct_lines(src["order_lines"]).select("order_id", "quantity", "line_total")
    source = (
        lines.join(h, "order_id")
        .groupBy(date_key("order_date").alias("date_key"))
        .agg(
            F.sum("quantity").cast("long").alias("source_quantity"),
            F.sum("line_total").cast("decimal(38,6)").alias("source_amount"),
        )
    )
    loaded = fact.groupBy("date_key").agg(
        F.sum("total_quantity").cast("long").alias("loaded_quantity"),
        F.sum("total_amount").cast("decimal(29,4)").alias("loaded_amount"),
    )
    return source.join(loaded, "date_key", "left").select(
        "date_key",
        "source_quantity",
        "source_amount",
        F.coalesce("loaded_quantity", F.lit(0).cast("long")).alias("loaded_quantity"),
        F.coalesce("loaded_amount", F.lit(0).cast("decimal(29,4)")).alias("loaded_amount"),
    )


def by_category_month(src: Sources) -> DataFrame:
    """Monthly quantity and exact amount per top category over the counted lines."""
    cats = src["categories"].select("category_id", "category_name")
    lines = counted_lines(src)
    agg = lines.groupBy(
        "category_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("line_total").cast("decimal(38,6)").alias("total_amount"),
    )
    return agg.join(cats, "category_id").select(
        F.col("category_id").cast("int"),
        "category_name",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "total_quantity",
        "total_amount",
    )


# ------------------------------------------------------- jobs on a folder


def _context(spark: SparkSession, job: str, load_time: datetime = DEFAULT_LOAD_TIME) -> LoadContext:
    return LoadContext(spark, job_root(spark, job), load_time)


def sales_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the product dimension into an empty warehouse."""
    ctx = _context(spark, "sales_dim_product")
    load_dim_product(ctx, read_sources(spark, folder))
    return ctx.read(DIM_PRODUCT)


def sales_dim_territory(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the territory dimension."""
    ctx = _context(spark, "sales_dim_territory")
    load_dim_territory(ctx, read_sources(spark, folder))
    return ctx.read(DIM_TERRITORY)


def sales_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The gap-free calendar over all order dates."""
    ctx = _context(spark, "sales_dim_date")
    load_dim_date(ctx, read_sources(spark, folder))
    return ctx.read(DIM_DATE)


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the sales fact, after its three dimensions."""
    ctx = _context(spark, "sales_fact")
    refresh(ctx, read_sources(spark, folder))
    return ctx.read(FACT_SALES)


def table_counts(ctx: LoadContext, specs) -> DataFrame:
    """One row per written table: its name and row count, read back."""
    parts = [
        ctx.read(s).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(s.name).alias("table_name"), "row_count"
        )
        for s in specs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the whole sales mart; one row per written table."""
    ctx = _context(spark, "refresh_sales_mart")
    refresh(ctx, read_sources(spark, folder))
    return table_counts(ctx, (DIM_PRODUCT, DIM_TERRITORY, DIM_DATE, FACT_SALES))


def sales_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit log after one refresh of the sales mart."""
    ctx = _context(spark, "sales_load_audit")
    refresh(ctx, read_sources(spark, folder))
    return ctx.audit.view()


def sales_dropped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines the sales fact leaves out, with the first reason."""
    return dropped_lines(read_sources(spark, folder))


def sales_fact_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per order day, source totals beside the totals loaded into the fact."""
    ctx = _context(spark, "sales_fact_control_totals")
    src = read_sources(spark, folder)
    refresh(ctx, src)
    return control_totals(src, ctx.read(FACT_SALES))


def sales_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly quantity and amount per top category."""
    return by_category_month(read_sources(spark, folder))



# ------------------------------------------------- the same results in SQL
# Plain-SQL statements of what the jobs above return at the default load
# time, for DuckDB over the source tables registered as views by name.

SALES_DIM_PRODUCT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY p.product_id) AS BIGINT) AS product_key,
       p.product_id, p.product_name, p.product_number, p.color, p.standard_cost, p.list_price,
       p.size, p.weight, top.category_id AS category_id, p.model_id,
       TIMESTAMP '2025-02-01 00:00:00' AS load_time
FROM products p
JOIN categories sub ON p.category_id = sub.category_id
JOIN categories top ON sub.parent_id = top.category_id
"""

SALES_DIM_TERRITORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY territory_id) AS BIGINT) AS territory_key,
       territory_id, territory_name, country_code AS country_region_code, territory_group,
       sales_ytd AS sales, cost_ytd AS cost, TIMESTAMP '2025-02-01 00:00:00' AS load_time
FROM territories
"""

SALES_DIM_DATE_SQL = """
WITH b AS (SELECT min(CAST(order_date AS DATE)) AS lo, max(CAST(order_date AS DATE)) AS hi FROM order_headers),
days AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
         FROM b WHERE lo IS NOT NULL)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date_value,
       CAST(quarter(d) AS INTEGER) AS quarter
FROM days
"""

SALES_FACT_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
kept AS (SELECT p.product_id FROM products p
         JOIN categories sub ON p.category_id = sub.category_id
         JOIN categories top ON sub.parent_id = top.category_id),
pk AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key FROM kept),
tk AS (SELECT territory_id, row_number() OVER (ORDER BY territory_id) AS territory_key FROM territories)
SELECT CAST(tk.territory_key AS BIGINT) AS territory_key, CAST(pk.product_key AS BIGINT) AS product_key,
       CAST(year(h.order_date) * 10000 + month(h.order_date) * 100 + day(h.order_date) AS INTEGER) AS date_key,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(l.line_total) AS DECIMAL(19,4)) AS total_amount,
       TIMESTAMP '2025-02-01 00:00:00' AS load_time
FROM lines l
JOIN order_headers h ON l.order_id = h.order_id
JOIN tk ON h.territory_id = tk.territory_id
JOIN pk ON l.product_id = pk.product_id
WHERE h.order_date IS NOT NULL
GROUP BY 1, 2, 3
"""

REFRESH_SALES_MART_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
kept AS (SELECT p.product_id FROM products p
         JOIN categories sub ON p.category_id = sub.category_id
         JOIN categories top ON sub.parent_id = top.category_id),
b AS (SELECT min(CAST(order_date AS DATE)) AS lo, max(CAST(order_date AS DATE)) AS hi FROM order_headers),
cells AS (SELECT DISTINCT h.territory_id, l.product_id, CAST(h.order_date AS DATE) AS d
          FROM lines l JOIN order_headers h ON l.order_id = h.order_id
          JOIN territories t ON h.territory_id = t.territory_id
          JOIN kept k ON l.product_id = k.product_id
          WHERE h.order_date IS NOT NULL)
SELECT 'dim_product' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM kept
UNION ALL SELECT 'dim_territory', CAST(count(*) AS BIGINT) FROM territories
UNION ALL SELECT 'dim_date', CAST(coalesce(max(datediff('day', lo, hi)) + 1, 0) AS BIGINT) FROM b
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM cells
"""

SALES_DROPPED_LINES_SQL = """
WITH lines AS (SELECT DISTINCT order_id, line_no, product_id FROM order_lines),
kept AS (SELECT p.product_id FROM products p
         JOIN categories sub ON p.category_id = sub.category_id
         JOIN categories top ON sub.parent_id = top.category_id),
r AS (
  SELECT l.order_id, l.line_no, l.product_id,
         CASE WHEN h.order_id IS NULL THEN 'no_header'
              WHEN h.order_date IS NULL THEN 'no_order_date'
              WHEN t.territory_id IS NULL THEN 'no_territory'
              WHEN p.product_id IS NULL THEN 'no_product'
              WHEN k.product_id IS NULL THEN 'product_dropped' END AS reason
  FROM lines l
  LEFT JOIN order_headers h ON l.order_id = h.order_id
  LEFT JOIN territories t ON h.territory_id = t.territory_id
  LEFT JOIN products p ON l.product_id = p.product_id
  LEFT JOIN kept k ON l.product_id = k.product_id)
SELECT * FROM r WHERE reason IS NOT NULL
"""

SALES_FACT_CONTROL_TOTALS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
kept AS (SELECT p.product_id FROM products p
         JOIN categories sub ON p.category_id = sub.category_id
         JOIN categories top ON sub.parent_id = top.category_id),
dated AS (SELECT l.*, h.territory_id,
                 CAST(year(h.order_date) * 10000 + month(h.order_date) * 100 + day(h.order_date) AS INTEGER) AS date_key
          FROM lines l JOIN order_headers h ON l.order_id = h.order_id WHERE h.order_date IS NOT NULL),
src AS (SELECT date_key, CAST(sum(quantity) AS BIGINT) AS source_quantity,
               CAST(sum(line_total) AS DECIMAL(38,6)) AS source_amount FROM dated GROUP BY date_key),
cells AS (SELECT d.date_key, sum(d.quantity) AS q, CAST(sum(d.line_total) AS DECIMAL(19,4)) AS a
          FROM dated d JOIN territories t ON d.territory_id = t.territory_id
          JOIN kept k ON d.product_id = k.product_id
          GROUP BY d.territory_id, d.product_id, d.date_key),
loaded AS (SELECT date_key, sum(q) AS q, sum(a) AS a FROM cells GROUP BY date_key)
SELECT s.date_key, s.source_quantity, s.source_amount,
       CAST(coalesce(l.q, 0) AS BIGINT) AS loaded_quantity,
       CAST(coalesce(l.a, 0) AS DECIMAL(29,4)) AS loaded_amount
FROM src s LEFT JOIN loaded l ON s.date_key = l.date_key
"""

SALES_BY_CATEGORY_MONTH_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
kept AS (SELECT p.product_id, top.category_id, top.category_name FROM products p
         JOIN categories sub ON p.category_id = sub.category_id
         JOIN categories top ON sub.parent_id = top.category_id)
SELECT k.category_id, k.category_name, CAST(year(h.order_date) AS INTEGER) AS year,
       CAST(month(h.order_date) AS INTEGER) AS month,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(l.line_total) AS DECIMAL(38,6)) AS total_amount
FROM lines l
JOIN order_headers h ON l.order_id = h.order_id
JOIN territories t ON h.territory_id = t.territory_id
JOIN kept k ON l.product_id = k.product_id
WHERE h.order_date IS NOT NULL
GROUP BY 1, 2, 3, 4
"""
