"""Orders waiting for shipment, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.staging import distinct_lines
from starmart.sources.reader import Sources, read_sources


def waiting_orders(src: Sources) -> DataFrame:
    """For every ship method and day from the first to the last order: the orders that wait, and their value.

    An order joins the backlog on its order day and leaves it on its ship day.
    Both changes are summed per method and day, and the backlog is their
    running total, so the work doesn't grow with how long orders wait.
    """
    h = src["order_headers"].where(F.col("order_date").isNotNull())
    first, last = h.agg(F.min(F.to_date("order_date")), F.max(F.to_date("order_date"))).first()
    amounts = distinct_lines(src["order_lines"]).groupBy("order_id").agg(F.sum("line_total").alias("amount"))
    came, left = F.to_date("order_date"), F.to_date("ship_date")
    orders = h.where((F.col("status") != "cancelled") & (left.isNull() | (left > came))).join(amounts, "order_id", "left")
    changes = F.array(F.struct(came.alias("day"), F.lit(1).alias("sign")), F.struct(left.alias("day"), F.lit(-1).alias("sign")))
    moves = orders.select("ship_method_id", F.coalesce("amount", F.lit(0).cast("decimal(38,6)")).alias("amount"), F.explode(changes).alias("c"))
    daily = moves.groupBy("ship_method_id", F.col("c.day").alias("day")).agg(
        F.sum("c.sign").alias("orders"), F.sum(F.when(F.col("c.sign") > 0, F.col("amount")).otherwise(-F.col("amount"))).alias("amount")
    )
    days = F.explode(F.sequence(F.lit(first), F.lit(last))) if first else F.explode(F.array().cast("array<date>"))
    so_far = Window.partitionBy("ship_method_id").orderBy("day")
    every = src["ship_methods"].select("ship_method_id", days.alias("day")).join(daily, ["ship_method_id", "day"], "left")
    return every.select(
        "ship_method_id", "day", F.coalesce(F.sum("orders").over(so_far), F.lit(0)).cast("long").alias("waiting_orders"),
        F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast("decimal(38,6)").alias("waiting_amount"),
    )


def order_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The daily backlog of every ship method."""
    return waiting_orders(read_sources(spark, folder))


# ------------------------------------------------------------ reference SQL

ORDER_BACKLOG_BY_DAY_SQL = """
WITH amounts AS (SELECT order_id, sum(line_total) AS amount FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
days AS (SELECT CAST(unnest(generate_series(CAST(min(CAST(order_date AS DATE)) AS TIMESTAMP), CAST(max(CAST(order_date AS DATE)) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM order_headers),
orders AS (
  SELECT h.ship_method_id, CAST(h.order_date AS DATE) AS came, CAST(h.ship_date AS DATE) AS gone, coalesce(a.amount, 0) AS amount
  FROM order_headers h LEFT JOIN amounts a ON h.order_id = a.order_id WHERE h.order_date IS NOT NULL AND h.status <> 'cancelled')
SELECT m.ship_method_id, d.day, count(o.came) AS waiting_orders, CAST(coalesce(sum(o.amount), 0) AS DECIMAL(38,6)) AS waiting_amount
FROM ship_methods m CROSS JOIN days d
LEFT JOIN orders o ON o.ship_method_id = m.ship_method_id AND o.came <= d.day AND (o.gone IS NULL OR o.gone > d.day)
GROUP BY m.ship_method_id, d.day
"""
