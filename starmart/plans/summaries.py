"""Reports at many levels at once: the sales cube, and distinct customers over any period."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans import retail, sales
from starmart.plans.staging import lines_of_orders
from starmart.sources.locations import job_root
from starmart.sources.reader import Sources, read_sources

# Registers of a sketch, as a power of two: about 0.8 % standard error.
SKETCH_SIZE = 14

CUBE = ("territory_id", "category_id", "year", "month")


def cube(lines: DataFrame) -> DataFrame:
    """Sales at twelve levels: with or without territory and category, by month, by year or over all time.

    ``lines`` has a row for each order line with ``order_id``, ``customer_id``,
    ``order_date``, ``territory_id``, ``category_id``, ``quantity`` and
    ``line_total``.  Lines are summed per order and category first; an order
    counts at its first category where categories are left out, so that orders
    add up.  Only these sums per customer are repeated for the levels.
    """
    dated = lines.withColumn("year", F.year("order_date")).withColumn("month", F.month("order_date"))
    orders = dated.groupBy("order_id", "customer_id", *CUBE).agg(F.sum("quantity").alias("q"), F.sum("line_total").alias("a"))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category_id")) == 1
    shoppers = orders.withColumn("first", first.cast("long")).groupBy("customer_id", *CUBE).agg(
        F.sum("q").alias("q"), F.sum("a").alias("a"), F.count(F.lit(1)).alias("parts"), F.sum("first").alias("orders")
    )
    levels = [
        F.struct(*[(F.col(c) if c in (*place, *kind, *time) else F.lit(None).cast("int")).alias(c) for c in CUBE], F.lit(bool(kind)).alias("by_category"))
        for place, kind, time in product([("territory_id",), ()], [("category_id",), ()], [("year", "month"), ("year",), ()])
    ]
    # All sums of a customer are in one partition, so the twelve copies of a row are summed where they are made.
    copies = shoppers.repartition("customer_id").select("customer_id", "q", "a", "parts", "orders", F.explode(F.array(*levels)).alias("level"))
    per_customer = copies.select("*", "level.*").groupBy("customer_id", "by_category", *CUBE).agg(
        F.sum("q").alias("q"), F.sum("a").alias("a"), F.sum(F.when(F.col("by_category"), F.col("parts")).otherwise(F.col("orders"))).alias("orders")
    )
    return per_customer.groupBy(*CUBE).agg(
        F.sum("q").cast("long").alias("total_quantity"), F.sum("a").cast("decimal(38,6)").alias("total_amount"),
        F.sum("orders").alias("num_orders"), F.count("customer_id").alias("num_customers"),
    )


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The cube over the lines that the sales fact counts."""
    return cube(sales.counted_lines(read_sources(spark, folder), header_columns=["customer_id"]))


def customer_sketches(src: Sources) -> DataFrame:
    """For each category and quarter, a sketch of the customers who bought."""
    known = retail.customer_rows(src).select("customer_id").distinct()
    lines = lines_of_orders(
        src, ["product_id"], ["customer_id", "order_date"], lambda h: h.where(F.col("order_date").isNotNull()).join(known, "customer_id", "left_semi")
    )
    lines = lines.join(retail.product_rows(src).select("product_id", "category_id"), "product_id")
    return lines.groupBy("category_id", F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers")
    )


def customers_over_periods(sketches: DataFrame) -> DataFrame:
    """Distinct customers in each quarter and in three longer periods that end with it, from stored sketches."""
    number = F.col("year") * 4 + F.col("quarter")
    now = sketches.select("category_id", "year", "quarter", number.alias("now"))
    then = sketches.select("category_id", "customers", number.alias("then"), F.col("year").alias("then_year"))
    pairs = now.join(then, "category_id").where("then <= now")

    def estimate(condition: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(F.when(F.expr(condition), F.col("customers")))).cast("double")

    return pairs.groupBy("category_id", "year", "quarter").agg(
        estimate("then = now").alias("quarter_customers"), estimate("then_year = year").alias("year_to_date_customers"),
        estimate("then > now - 4").alias("four_quarter_customers"), estimate("true").alias("all_time_customers"),
    )


def distinct_customers_over_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by category and period, from sketches written once for each quarter."""
    path = f"{job_root(spark, 'distinct_customers_over_periods')}/sketches"
    customer_sketches(read_sources(spark, folder)).write.parquet(path)
    return customers_over_periods(spark.read.parquet(path))


# ------------------------------------------------------------ reference SQL

SALES_CUBE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines)
SELECT h.territory_id, t.category_id, CAST(year(h.order_date) AS INTEGER) AS year, CAST(month(h.order_date) AS INTEGER) AS month,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity, sum(l.line_total) AS total_amount,
       count(DISTINCT l.order_id) AS num_orders, count(DISTINCT h.customer_id) AS num_customers
FROM lines l
JOIN order_headers h ON l.order_id = h.order_id AND h.order_date IS NOT NULL
JOIN territories r ON h.territory_id = r.territory_id
JOIN products p ON l.product_id = p.product_id
JOIN categories s ON p.category_id = s.category_id
JOIN categories t ON s.parent_id = t.category_id
GROUP BY GROUPING SETS (
  (h.territory_id, t.category_id, year(h.order_date), month(h.order_date)), (h.territory_id, t.category_id, year(h.order_date)),
  (h.territory_id, t.category_id), (h.territory_id, year(h.order_date), month(h.order_date)), (h.territory_id, year(h.order_date)),
  (h.territory_id), (t.category_id, year(h.order_date), month(h.order_date)), (t.category_id, year(h.order_date)), (t.category_id),
  (year(h.order_date), month(h.order_date)), (year(h.order_date)), ())
"""

# Exact counts, which the estimates are compared with.
DISTINCT_CUSTOMERS_SQL = """
WITH bought AS (
  SELECT DISTINCT p.category_id, h.customer_id, year(h.order_date) AS y, year(h.order_date) * 4 + quarter(h.order_date) AS n
  FROM order_lines l
  JOIN order_headers h ON l.order_id = h.order_id AND h.order_date IS NOT NULL
  JOIN products p ON l.product_id = p.product_id
  JOIN categories c ON p.category_id = c.category_id
  JOIN product_models m ON p.model_id = m.model_id
  WHERE h.customer_id IN (SELECT customer_id FROM shoppers)),
periods AS (SELECT DISTINCT category_id, y, n FROM bought)
SELECT q.category_id, CAST(q.y AS INTEGER) AS year, CAST(q.n - q.y * 4 AS INTEGER) AS quarter,
       CAST(count(DISTINCT CASE WHEN b.n = q.n THEN customer_id END) AS DOUBLE) AS quarter_customers,
       CAST(count(DISTINCT CASE WHEN b.y = q.y THEN customer_id END) AS DOUBLE) AS year_to_date_customers,
       CAST(count(DISTINCT CASE WHEN b.n > q.n - 4 THEN customer_id END) AS DOUBLE) AS four_quarter_customers,
       CAST(count(DISTINCT customer_id) AS DOUBLE) AS all_time_customers
FROM periods q JOIN bought b ON q.category_id = b.category_id AND b.n <= q.n
GROUP BY q.category_id, q.y, q.n
"""
