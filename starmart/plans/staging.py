"""Order lines stored once with their order headers, for every load that needs them.

All order-line facts start from the same work: drop exact repeats of the lines
and join the headers, the two largest tables.  ``stage_order_lines`` does it
once and stores the result in buckets of ``order_id``; sources that hold the
staged table let the facts read it instead.  Joins and groupings by order find
the buckets in place and need no shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.reader import STAGED_LINES, Sources

LINE_COLUMNS = ("product_id", "quantity", "unit_price", "discount", "line_total")
HEADER_COLUMNS = ("customer_id", "territory_id", "ship_method_id", "order_date", "ship_date")


def distinct_lines(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Order lines with exact repeats removed.

    Repeats share (order_id, line_no), so those two columns decide.  The
    lines are hash-partitioned by order_id first: that partitioning already
    clusters (order_id, line_no) for the de-duplication and is the one the
    join to the headers needs, so the largest table is shuffled once.
    """
    dealt = lines.repartition(partitions, "order_id") if partitions else lines.repartition("order_id")
    return dealt.dropDuplicates(["order_id", "line_no"])


def lines_with_headers(src: Sources, partitions: int | None = None) -> DataFrame:
    """Every distinct order line with its header's columns, which are NULL where ``has_header`` is false."""
    lines = distinct_lines(src["order_lines"], partitions).select("order_id", "line_no", *LINE_COLUMNS)
    headers = src["order_headers"].select("order_id", F.lit(True).alias("_found"), *HEADER_COLUMNS)
    found = F.col("_found").isNotNull().alias("has_header")
    return lines.join(headers, "order_id", "left").select("order_id", "line_no", *LINE_COLUMNS, found, *HEADER_COLUMNS)


def stage_order_lines(src: Sources, path: str, buckets: int | None = None) -> Sources:
    """Store the order lines with their headers under ``path``, and return sources that hold them.

    ``path`` must be new.  ``buckets`` is by default the session's number of
    shuffle partitions; size it so that a bucket fits a task.
    """
    spark = src.spark
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The catalog knows how the files are bucketed; a name of its own keeps runs apart.
    name = f"starmart_order_lines_{uuid.uuid4().hex}"
    # Dealt as the buckets are, so that each bucket is one file.
    rows = lines_with_headers(src, buckets)
    rows.write.bucketBy(buckets, "order_id").sortBy("order_id").option("path", path).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the name alone; the files stay
    return src.with_table(STAGED_LINES, stored)


def lines_of_orders(
    src: Sources, line_columns: Sequence[str], header_columns: Sequence[str], orders: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Distinct lines of the orders that ``orders`` keeps of the headers, with the columns it adds.

    Staged lines are read if ``src`` has them; otherwise lines and headers are joined here.
    """
    if STAGED_LINES in src:
        staged = src[STAGED_LINES].where("has_header")
        return orders(staged.select("order_id", *line_columns, *header_columns))
    lines = distinct_lines(src["order_lines"]).select("order_id", *line_columns)
    return lines.join(orders(src["order_headers"].select("order_id", *header_columns)), "order_id")


# ------------------------------------------------------------ reference SQL

ORDER_LINE_STAGING_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines)
SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, l.discount, l.line_total,
       h.order_id IS NOT NULL AS has_header,
       h.customer_id, h.territory_id, h.ship_method_id, h.order_date, h.ship_date
FROM lines l LEFT JOIN order_headers h ON l.order_id = h.order_id
"""
