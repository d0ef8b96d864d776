"""Customer history: every past version of each customer (a Type 2 dimension),
and reports that look customers up as they were at the time.

The source is a table of extracts, each row a customer's state at one time.
A state opens a new version when a tracked attribute differs from the
customer's current version, which is not always the state before: a NULL is no
change, so a value may be compared with one from several states ago.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.text import fold
from starmart.operators.keys import assign_keys, max_key
from starmart.operators.loader import LoadContext, TableSpec
from starmart.operators.merge import AFFECTED
from starmart.plans.sales import _context
from starmart.plans.staging import distinct_lines
from starmart.sources.locations import shared_root
from starmart.sources.reader import Sources, read_sources
from starmart.sources.warehouse import WriteStats

TRACKED = ("first_name", "last_name", "phone", "email", "street", "city", "state", "zip_code")

DIM_CUSTOMER_HISTORY = TableSpec(
    name="dim_customer_history",
    ddl=(
        "customer_key bigint, customer_id bigint, " + ", ".join(f"{c} string" for c in TRACKED)
        + ", valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    ),
    keys=("customer_id", "valid_from"),
    surrogate="customer_key",
    required=("customer_id", "valid_from"),
)


def customer_states(src: Sources) -> DataFrame:
    """The extracted customer states, each valid from the time of its extract."""
    return src["shopper_extracts"].select("customer_id", *TRACKED, F.col("extracted_at").alias("valid_from"))


def _opening_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states that open a version, from states sorted by customer and time.

    Only the current version of one customer is held in memory.
    """
    customer, current = None, []
    for batch in batches:
        opens = []
        for who, state in zip(batch["customer_id"].to_pylist(), batch["_state"].to_pylist(), strict=True):
            new = who != customer or any(a != b for a, b in zip(state, current, strict=True) if a is not None and b is not None)
            if new:
                customer, current = who, state
            opens.append(new)
        yield batch.filter(pa.array(opens, pa.bool_()))


def next_history(target: DataFrame, states: DataFrame) -> DataFrame:
    """The history after ``states``: current versions are closed where a later state differs.

    Closed versions stay as they are, and states no later than a customer's
    current version have been seen before and change nothing, so a rerun
    leaves the same table.
    """
    shared_root(target.sparkSession)
    columns = target.columns
    opened = target.where("is_current").select("customer_key", "customer_id", *TRACKED, "valid_from")
    rows = opened.unionByName(states, allowMissingColumns=True).repartition("customer_id")
    customer = Window.partitionBy("customer_id")
    known = F.max(F.when(F.col("customer_key").isNotNull(), F.col("valid_from"))).over(customer)
    before = F.lag("_state").over(customer.orderBy("valid_from"))
    # Most extracts repeat the state before them; these can't open a version.
    news = (
        rows.withColumn("_known", known)
        .where("customer_key is not null or _known is null or valid_from > _known")
        .withColumn("_state", F.array(*[fold(c) for c in TRACKED]))
        .withColumn("_same", F.coalesce(before == F.col("_state"), F.lit(False)))
        .where(~F.col("_same"))
        .select("customer_key", "customer_id", *TRACKED, "valid_from", "_state")
        .sortWithinPartitions("customer_id", "valid_from")
    )
    versions = news.mapInArrow(_opening_states, news.schema).drop("_state")
    until = F.lead("valid_from").over(customer.orderBy("valid_from"))
    versions = versions.withColumn("valid_to", until).withColumn("is_current", F.col("valid_to").isNull())
    versions = versions.withColumn(AFFECTED, F.col("customer_key").isNull() | ~F.col("is_current")).checkpoint()
    fresh = assign_keys(
        versions.where("customer_key is null").drop("customer_key"), "customer_key", ("customer_id", "valid_from"),
        start=max_key(target, "customer_key"),
    )
    closed = target.where(~F.col("is_current")).withColumn(AFFECTED, F.lit(False))
    return closed.unionByName(versions.where("customer_key is not null")).unionByName(fresh).select(*columns, AFFECTED)


def load_history(ctx: LoadContext, src: Sources) -> WriteStats:
    """Bring the history up to date with all extracts.  Two different states
    of one customer at one time reject the load; exact repeats count once."""
    states = customer_states(src)
    return ctx.run(DIM_CUSTOMER_HISTORY, lambda t: next_history(t, states), source=states)


def sales_by_city(src: Sources, history: DataFrame) -> DataFrame:
    """Yearly orders, quantity and exact amount by the customer's city when ordering.

    Lines are summed for each order first, on the partitioning that removed
    their repeats, so the lookup in the history handles one row an order.
    """
    lines = distinct_lines(src["order_lines"]).groupBy("order_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("line_total").alias("amount")
    )
    headers = src["order_headers"].where("order_date is not null").select("order_id", "customer_id", "order_date")
    orders = lines.join(headers, "order_id").alias("o")
    versions = history.select("customer_id", "city", "valid_from", "valid_to").alias("v")
    then = (
        (F.col("o.customer_id") == F.col("v.customer_id"))
        & (F.col("v.valid_from") <= F.col("o.order_date"))
        & (F.col("v.valid_to").isNull() | (F.col("o.order_date") < F.col("v.valid_to")))
    )
    return orders.join(versions, then, "left").groupBy("v.city", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("num_orders"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("amount").cast("decimal(38,6)").alias("total_amount"),
    )


# ------------------------------------------------------- jobs on a folder


def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the customer history from all extracts."""
    ctx = _context(spark, "dimension_history")
    load_history(ctx, read_sources(spark, folder))
    return ctx.read(DIM_CUSTOMER_HISTORY)


def sales_by_city_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales by the city where the customer lived when ordering."""
    ctx, src = _context(spark, "sales_by_city_at_order_time"), read_sources(spark, folder)
    load_history(ctx, src)
    return sales_by_city(src, ctx.read(DIM_CUSTOMER_HISTORY))


# ------------------------------------------------- the same results in SQL
# The recursion carries each customer's current version from state to state.

DIMENSION_HISTORY_SQL = """
WITH RECURSIVE s AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at) AS n
    FROM (SELECT DISTINCT * FROM shopper_extracts)),
f AS (SELECT customer_id, n, extracted_at,
             [lower(rtrim(first_name)), lower(rtrim(last_name)), lower(rtrim(phone)), lower(rtrim(email)),
              lower(rtrim(street)), lower(rtrim(city)), lower(rtrim(state)), lower(rtrim(zip_code))] AS a
      FROM s),
walk AS (
    SELECT customer_id, n, a AS cur, true AS opens FROM f WHERE n = 1
    UNION ALL
    SELECT f.customer_id, f.n, CASE WHEN d.differs THEN f.a ELSE w.cur END, d.differs
    FROM walk w JOIN f ON f.customer_id = w.customer_id AND f.n = w.n + 1,
         LATERAL (SELECT coalesce(f.a[1] <> w.cur[1], false) OR coalesce(f.a[2] <> w.cur[2], false)
                      OR coalesce(f.a[3] <> w.cur[3], false) OR coalesce(f.a[4] <> w.cur[4], false)
                      OR coalesce(f.a[5] <> w.cur[5], false) OR coalesce(f.a[6] <> w.cur[6], false)
                      OR coalesce(f.a[7] <> w.cur[7], false) OR coalesce(f.a[8] <> w.cur[8], false) AS differs) d),
v AS (SELECT s.*, lead(extracted_at) OVER (PARTITION BY s.customer_id ORDER BY extracted_at) AS valid_to
      FROM s JOIN walk w ON s.customer_id = w.customer_id AND s.n = w.n WHERE w.opens)
SELECT CAST(row_number() OVER (ORDER BY customer_id, extracted_at) AS BIGINT) AS customer_key, customer_id,
       first_name, last_name, phone, email, street, city, state, zip_code,
       extracted_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM v
"""

SALES_BY_CITY_AT_ORDER_TIME_SQL = DIMENSION_HISTORY_SQL.replace("SELECT CAST(row_number()", ", h AS (SELECT CAST(row_number()", 1) + """),
lines AS (SELECT DISTINCT * FROM order_lines)
SELECT h.city, CAST(year(o.order_date) AS INTEGER) AS year, count(DISTINCT o.order_id) AS num_orders,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity, CAST(sum(l.line_total) AS DECIMAL(38,6)) AS total_amount
FROM lines l JOIN order_headers o ON l.order_id = o.order_id
LEFT JOIN h ON h.customer_id = o.customer_id AND h.valid_from <= o.order_date
           AND (h.valid_to IS NULL OR o.order_date < h.valid_to)
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
"""
