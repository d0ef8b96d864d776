"""Calendar dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key

# Calendar attributes that a daily calendar can carry, by output name.
_PARTS = {
    "year": lambda d: F.year(d),
    "quarter": lambda d: F.quarter(d),
    "month": lambda d: F.month(d),
}


def daily_calendar(df: DataFrame, ts_col: str, parts: Sequence[str] = ("quarter",)) -> DataFrame:
    """One row per day from the earliest to the latest non-null ``ts_col``.

    Times of day are dropped, days without rows are included, and no rows
    come out when every value is NULL.  The range is found with one global
    aggregate (a partial aggregate per task, one tiny final row) and then
    expanded with ``sequence``, so only two dates cross the network.
    Columns: ``date_key`` (``yyyyMMdd``), ``date_value`` and ``parts``.
    """
    bounds = df.select(F.to_date(F.col(ts_col)).alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date_value")
    )
    cols: list[Column] = [date_key("date_value").alias("date_key"), F.col("date_value")]
    cols += [_PARTS[p](F.col("date_value")).cast("int").alias(p) for p in parts]
    return days.select(*cols)


def observed_quarters(df: DataFrame, ts_col: str, quarter: Column | None = None) -> DataFrame:
    """Distinct (year, quarter) pairs that occur in ``ts_col``; gaps stay gaps.

    ``quarter`` defaults to the calendar quarter, which is NULL for a NULL
    date; pass a rule such as ``quarter_by_months`` to map NULL elsewhere.
    """
    ts = F.col(ts_col)
    q = quarter if quarter is not None else F.quarter(ts)
    return df.select(F.year(ts).cast("int").alias("year"), q.cast("int").alias("quarter")).distinct()
