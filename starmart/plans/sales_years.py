"""The sales fact stored by order year, so that a reload of recent years leaves older files alone.

Every load is a table of its own with a folder for each year, and covers all
years from a first one on.  The fact has each year from the newest load that
covers it; readers skip the folders of all other loads.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import ts_literal
from starmart.operators.loader import LoadContext, TableSpec
from starmart.operators.merge import upsert
from starmart.plans import sales
from starmart.sources.reader import Sources
from starmart.sources.warehouse import WriteStats

# When a load ran, and the first year it covers (None: all years).
Load = tuple[datetime, int | None]


def load_table(load_time: datetime) -> TableSpec:
    """The table of the load at ``load_time``."""
    name, ddl = f"fact_sales_years_{load_time:%Y%m%dT%H%M%S}", "order_year int, " + sales.FACT_SALES.ddl
    return replace(sales.FACT_SALES, name=name, ddl=ddl, partition_by="order_year")


def newest_years(ctx: LoadContext, loads: Sequence[Load]) -> DataFrame:
    """The fact after ``loads``, given in the order they ran."""
    parts, until = [], None
    for at, since in reversed(loads):
        rows = ctx.read(load_table(at))
        parts.append(rows if until is None else rows.where(F.col("order_year") < until))
        if since is None:
            break
        until = since if until is None else min(since, until)
    return reduce(DataFrame.union, parts) if parts else ctx.empty(load_table(ctx.load_time))


def load_years(ctx: LoadContext, src: Sources, loads: Sequence[Load], since: int | None = None) -> WriteStats:
    """Upsert the years from ``since`` on (by default all) over the fact after ``loads``.

    Earlier years are neither read nor written, in the sources or in the fact.
    """
    headers, before = src["order_headers"], newest_years(ctx, loads)
    if since is not None:
        headers = headers.where(F.col("order_date") >= ts_literal(datetime(since, 1, 1)))
        before = before.where(F.col("order_year") >= since)
    cells = sales.fact_cells(ctx, src.with_table("order_headers", headers))
    cells = cells.withColumn("order_year", F.floor(F.col("date_key") / 10000).cast("int"))
    return ctx.run(load_table(ctx.load_time), lambda _: upsert(before, cells, sales.FACT_SALES.keys, ctx.load_time), dims=sales.DIMS)
