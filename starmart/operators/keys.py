"""Dense surrogate keys.

New dimension rows are numbered ``start + 1, start + 2, ...`` in ascending
business-key order, where ``start`` is the largest key already in the
target.  The numbering depends only on the key values, never on how the rows
happen to be partitioned, so a rerun gives the same keys.

Rows are dealt into ranges of the whole business key, ranked within their
range, and shifted by the number of rows in the ranges before it.  This works
alike for keys of any type and tables of any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.locations import shared_root


def _order(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


# The largest surrogate key of the target, when the caller knows it (for
# example from the target's commit marker).
_KEY_START: ContextVar[int | None] = ContextVar("key_start", default=None)


@contextmanager
def known_max_key(n: int | None) -> Iterator[None]:
    """Within this block, ``max_key`` returns ``n`` without a Spark job."""
    token = _KEY_START.set(n)
    try:
        yield
    finally:
        _KEY_START.reset(token)


def max_key(target: DataFrame | None, key: str) -> int:
    """Largest surrogate key in ``target``; 0 for an empty or absent target."""
    known = _KEY_START.get()
    if known is not None:
        return known
    if target is None:
        return 0
    row = target.agg(F.max(key).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def assign_keys(
    rows: DataFrame, key: str, order_by: Sequence[str], start: int = 0, partitions: int | None = None
) -> DataFrame:
    """Add ``key`` numbering ``rows`` from ``start + 1`` in ``order_by`` order.

    ``order_by`` must identify a row (the business key); NULLs sort first.
    ``partitions`` is the number of ranges, by default the session's number of
    shuffle partitions.
    """
    spark, order = rows.sparkSession, _order(order_by)
    ranged = rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(*order)
    # Stored once in shared storage, so that counting and numbering see the same ranges.
    shared_root(spark)
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint()
    offsets, running = [], start
    for r in sorted(ranged.groupBy("_range").count().collect()):
        offsets.append((r["_range"], running))
        running += r["count"]
    before = spark.createDataFrame(offsets, "_range int, _offset long")
    rank = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    # One row for each range: as few as there are partitions.
    numbered = ranged.withColumn("_rank", rank).join(F.broadcast(before), "_range")
    return numbered.withColumn(key, (F.col("_rank") + F.col("_offset")).cast("long")).drop("_range", "_rank", "_offset")
