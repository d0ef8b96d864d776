"""Shopping behaviour: who comes back, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.reader import Sources, read_sources

# Other products named for each product.
TOP_PRODUCTS = 5


def retention(src: Sources) -> DataFrame:
    """Per quarter of a first order: how many of its customers order again, by quarters since.

    A customer is reduced to the set of quarters with an order before any
    shuffle; the set is no larger than the calendar, however many orders there are.
    """
    quarter = 4 * F.year("order_date") + F.quarter("order_date") - 1
    customers = (
        src["order_headers"]
        .where("customer_id is not null and order_date is not null")
        .groupBy("customer_id")
        .agg(F.collect_set(quarter).alias("quarters"))
    )
    active = (
        customers.select(F.array_min("quarters").alias("first"), F.explode("quarters").alias("quarter"))
        .groupBy("first", (F.col("quarter") - F.col("first")).alias("quarters_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # All customers of a cohort are active in its own quarter.
    size = F.max(F.when(F.col("quarters_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    return active.withColumn("cohort_customers", size).select(
        F.floor(F.col("first") / 4).cast("int").alias("cohort_year"),
        (F.col("first") % 4 + 1).cast("int").alias("cohort_quarter"),
        F.col("quarters_since").cast("int"),
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


def bought_together(src: Sources, top: int = TOP_PRODUCTS) -> DataFrame:
    """For each product, the ``top`` others that most orders contain as well.

    Orders with the same products are counted before pairs are formed, and a
    pair is formed once, for its smaller product first.
    """
    baskets = (
        src["order_lines"]
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("products"))
        .where(F.size("products") > 1)
        .groupBy("products")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    firsts = baskets.select("orders", "products", F.posexplode("products").alias("at", "a"))
    others = F.explode(F.slice("products", F.col("at") + 2, F.size("products")))
    pairs = firsts.select("orders", "a", others.alias("b")).groupBy("a", "b").agg(F.sum("orders").alias("orders_together"))
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = pairs.select("orders_together", ways.alias("p")).select(
        F.col("p.a").alias("product_id"), F.col("p.b").alias("other_product_id"), "orders_together"
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_product_id")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "product_id", "rank", "other_product_id", "orders_together"
    )


def customer_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who order again, by the quarter of their first order."""
    return retention(read_sources(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The five products most often bought along with each product."""
    return bought_together(read_sources(spark, folder))


# ------------------------------------------------- the same results in SQL

CUSTOMER_RETENTION_BY_COHORT_SQL = """
WITH q AS (SELECT DISTINCT customer_id, 4 * year(order_date) + quarter(order_date) - 1 AS q FROM order_headers
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(q) AS c FROM q GROUP BY 1),
n AS (SELECT c, count(*) AS n FROM c GROUP BY 1)
SELECT CAST(c.c // 4 AS INTEGER) AS cohort_year, CAST(c.c % 4 + 1 AS INTEGER) AS cohort_quarter,
       CAST(q.q - c.c AS INTEGER) AS quarters_since, n.n AS cohort_customers, count(*) AS active_customers,
       count(*) / n.n AS retention
FROM q JOIN c USING (customer_id) JOIN n ON n.c = c.c
GROUP BY c.c, q.q, n.n
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
p AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, other_product_id) AS rank FROM p)
SELECT product_id, CAST(rank AS INTEGER) AS rank, other_product_id, orders_together FROM r WHERE rank <= 5
"""
