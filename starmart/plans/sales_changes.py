"""The sales fact kept up to date from changed order lines alone.

A changed line touches the cell that counts it now and the one that counted it
before.  Only these cells are summed again, over all their lines.  Every load
stores the cells it touched as a table of its own and leaves the files of
earlier loads as they are; the fact is the newest row of every cell.

The staged order lines of a load (see ``staging``) tell the next one where its
changed lines stood before; both are stored in buckets of orders.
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
from starmart.plans import sales
from starmart.plans.staging import lines_of_orders
from starmart.sources.reader import Sources

KEYS = list(sales.FACT_SALES.keys)
_LINES = ["line_no", "product_id", "quantity", "line_total"]


def load_table(load_time: datetime) -> TableSpec:
    """The table of the cells that the load at ``load_time`` touched."""
    return replace(sales.FACT_SALES, name=f"fact_sales_cells_{load_time:%Y%m%dT%H%M%S}")


def newest_cells(ctx: LoadContext, loads: Sequence[datetime]) -> DataFrame:
    """The fact after ``loads``, in this order, and whether the last one ``touched`` a cell."""
    parts = [ctx.read(load_table(at)).withColumn("_load", F.lit(i)) for i, at in enumerate(loads)]
    rows = reduce(DataFrame.union, parts)
    values = [c for c in rows.columns if c not in KEYS]
    newest = rows.groupBy(*KEYS).agg(F.max_by(F.struct(*values), "_load").alias("v"))
    return newest.select(*KEYS, *[f"v.{c}" for c in values if c != "_load"], (F.col("v._load") == len(loads) - 1).alias("touched"))


def first_load(ctx: LoadContext, src: Sources) -> None:
    """Load every cell of the fact."""
    ctx.run(load_table(ctx.load_time), lambda _: sales.fact_cells(ctx, src).withColumn("load_time", ts_literal(ctx.load_time)), dims=sales.DIMS)


def touched_cells(ctx: LoadContext, before: Sources, now: Sources, since: datetime) -> DataFrame:
    """The cells that count a line changed at ``since`` or later, now or in the load before."""
    changed = now["order_lines"].where(F.col("modified_at") >= ts_literal(since))
    then = lines_of_orders(before, _LINES, ["territory_id", "order_date"], lambda h: h)
    then = then.join(changed.select("order_id", "line_no").distinct(), ["order_id", "line_no"], "left_semi")
    new = lines_of_orders(now.with_table("order_lines", changed), _LINES, ["territory_id", "order_date"], lambda h: h)
    return sales.keyed_lines(ctx, new.unionByName(then)).select(*KEYS).distinct()


def load_changes(ctx: LoadContext, before: Sources, now: Sources, since: datetime, loads: Sequence[datetime]) -> None:
    """Sum the touched cells again and store them.

    ``before`` are the sources of the load before, ``loads`` the times of all
    loads so far.  A touched cell keeps the time of the load that made it; one
    that is left without lines keeps its measures too.  The result equals a
    full reload.
    """
    touched = touched_cells(ctx, before, now, since).checkpoint()
    lines = lines_of_orders(now, _LINES, ["territory_id", "order_date"], lambda h: h.where(F.col("order_date").isNotNull()))
    cells = sales.sum_cells(sales.keyed_lines(ctx, lines).join(touched, KEYS, "left_semi"))
    old = newest_cells(ctx, loads).drop("touched").join(touched, KEYS, "left_semi")
    old = old.select(*KEYS, F.struct("total_quantity", "total_amount", "load_time").alias("old"))
    both = cells.select(*KEYS, F.struct("total_quantity", "total_amount").alias("new")).join(old, KEYS, "full_outer")
    measures = [F.coalesce(F.col(f"new.{c}"), F.col(f"old.{c}")).alias(c) for c in ("total_quantity", "total_amount")]
    made = F.coalesce("old.load_time", ts_literal(ctx.load_time)).alias("load_time")
    ctx.run(load_table(ctx.load_time), lambda _: both.select(*KEYS, *measures, made), dims=sales.DIMS)
