"""Reports over the sources that belong to no single mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.reader import Sources, read_sources

# Size of the HLL sketch: 2^14 buckets give a relative standard error of
# about 0.8%, so a 5% error band is over six standard errors wide.  Small
# groups stay in the sketch's exact list mode.
HLL_LG_K = 14


def approx_shoppers(src: Sources) -> DataFrame:
    """Estimated distinct ordering customers per order territory and month.

    Each task keeps one bounded sketch per group, so the estimate costs
    the same memory for a hot territory as for a quiet one, and sketches
    merge across tasks (and across months, for roll-ups) without rescanning.
    """
    h = src["order_headers"].where(F.col("order_date").isNotNull() & F.col("territory_id").isNotNull())
    return h.groupBy(
        F.col("territory_id").cast("int").alias("territory_id"),
        F.year("order_date").cast("int").alias("year"),
        F.month("order_date").cast("int").alias("month"),
    ).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).cast("double").alias("approx_customers")
    )


def hierarchy_paths(src: Sources, checkpoint_every: int = 8) -> DataFrame:
    """Each category's top ancestor, depth and ' > '-joined name path.

    Every category walks up one parent link per round until it reaches a
    category with no parent.  A link to a missing category, or a walk that
    returns to a category already visited, gives NULL top, depth and path.
    The walk cannot be longer than the number of categories without
    repeating one, which bounds the rounds; lineage is cut by a reliable
    checkpoint every few rounds.
    """
    cats = src["categories"].select("category_id", "category_name", "parent_id")
    parents = (
        cats.select(
            F.col("category_id").alias("_pid"),
            F.col("category_name").alias("_pname"),
            F.col("parent_id").alias("_pparent"),
        )
    )
    state = cats.select(
        "category_id",
        F.col("category_id").alias("cur"),
        F.col("parent_id").alias("next"),
        F.col("category_name").alias("path"),
        F.lit(0).alias("depth"),
        F.array(F.col("category_id")).alias("seen"),
        F.lit(None).cast("string").alias("status"),
    )
    limit = cats.count() + 1
    for rounds in range(limit + 1):
        state = state.withColumn(
            "status", F.when(F.col("status").isNull() & F.col("next").isNull(), F.lit("top")).otherwise(F.col("status"))
        )
        active = F.col("status").isNull()
        if state.where(active).limit(1).count() == 0:
            break
        stepped = state.join(parents, F.col("next") == F.col("_pid"), "left")
        found = F.col("_pid").isNotNull()
        cycle = F.array_contains(F.col("seen"), F.col("next"))
        state = stepped.select(
            "category_id",
            F.when(active & found & ~cycle, F.col("_pid")).otherwise(F.col("cur")).alias("cur"),
            F.when(active & found & ~cycle, F.col("_pparent")).otherwise(F.col("next")).alias("next"),
            F.when(active & found & ~cycle, F.concat(F.col("_pname"), F.lit(" > "), F.col("path")))
            .otherwise(F.col("path"))
            .alias("path"),
            F.when(active & found & ~cycle, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(active & found & ~cycle, F.array_append(F.col("seen"), F.col("_pid"))).otherwise(F.col("seen")).alias("seen"),
            F.when(active & ~found, F.lit("broken"))
            .when(active & cycle, F.lit("broken"))
            .otherwise(F.col("status"))
            .alias("status"),
        )
        if rounds % checkpoint_every == checkpoint_every - 1:
            state = state.checkpoint()
    ok = F.col("status") == "top"
    return state.select(
        F.col("category_id").cast("int"),
        F.when(ok, F.col("cur")).cast("int").alias("top_id"),
        F.when(ok, F.col("depth")).cast("int").alias("depth"),
        F.when(ok, F.col("path")).alias("path"),
    )


def approx_distinct_shoppers_by_territory_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct ordering customers per order territory and month."""
    return approx_shoppers(read_sources(spark, folder))


def category_hierarchy_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Top ancestor, depth and name path of every category."""
    return hierarchy_paths(read_sources(spark, folder))


# ------------------------------------------------- the same results in SQL
# The approximate count is checked against this exact one within 5%.

APPROX_DISTINCT_SHOPPERS_EXACT_SQL = """
SELECT CAST(territory_id AS INTEGER) AS territory_id, CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month, CAST(count(DISTINCT customer_id) AS DOUBLE) AS approx_customers
FROM order_headers WHERE order_date IS NOT NULL AND territory_id IS NOT NULL GROUP BY 1, 2, 3
"""

CATEGORY_HIERARCHY_PATHS_SQL = """
WITH RECURSIVE walk(category_id, cur, parent, path, depth, seen, broken) AS (
  SELECT category_id, category_id, parent_id, category_name, 0, [category_id], false FROM categories
  UNION ALL
  SELECT w.category_id, c.category_id, c.parent_id, c.category_name || ' > ' || w.path, w.depth + 1,
         list_append(w.seen, c.category_id), list_contains(w.seen, c.category_id)
  FROM walk w JOIN categories c ON c.category_id = w.parent
  WHERE w.parent IS NOT NULL AND NOT w.broken),
ends AS (SELECT category_id, cur, path, depth, parent, broken FROM walk
         WHERE parent IS NULL OR broken OR parent NOT IN (SELECT category_id FROM categories))
SELECT c.category_id,
       CAST(CASE WHEN e.parent IS NULL AND NOT e.broken THEN e.cur END AS INTEGER) AS top_id,
       CAST(CASE WHEN e.parent IS NULL AND NOT e.broken THEN e.depth END AS INTEGER) AS depth,
       CASE WHEN e.parent IS NULL AND NOT e.broken THEN e.path END AS path
FROM categories c LEFT JOIN (SELECT * FROM ends QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY depth) = 1) e
  ON c.category_id = e.category_id
"""
