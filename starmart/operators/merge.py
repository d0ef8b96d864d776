"""Load operators: the next state of a warehouse table from its current state
and a source.

Parquet files cannot be updated in place, so every operator returns the
target's complete next state; the caller writes it as a new version.  Each
result carries a boolean ``_affected`` column marking rows this load matched
or inserted, which the writer counts while writing.

Business keys match null-safely, so a key holding NULL (for example an
unknown year) matches itself and is never inserted twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import fold, ts_literal
from starmart.operators.keys import assign_keys, max_key

AFFECTED = "_affected"


def _key_match(left: str, right: str, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def _stamp(df: DataFrame, load_time_col: str | None, load_time: datetime | None) -> DataFrame:
    if load_time_col and load_time is not None:
        return df.withColumn(load_time_col, ts_literal(load_time))
    return df


def _new_rows(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    surrogate: str | None,
    load_time_col: str | None,
    load_time: datetime | None,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Source rows whose key is absent from the target, keyed and stamped."""
    fresh = source.alias("s").join(target.select(*keys).alias("t"), _key_match("s", "t", keys), "left_anti")
    fresh = _stamp(fresh, load_time_col, load_time)
    if surrogate:
        fresh = assign_keys(fresh, surrogate, order_by or keys, start=max_key(target, surrogate))
    return fresh.select(*columns).withColumn(AFFECTED, F.lit(True))


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    load_time: datetime | None = None,
    surrogate: str | None = None,
    load_time_col: str | None = "load_time",
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Type 1 upsert on ``keys``.

    A matched row takes every source value, NULL included, and keeps its
    surrogate key and first load time.  A new row is inserted with a fresh
    surrogate key and ``load_time``.  Target-only rows stay as they are.
    Facts use the same operator with no surrogate: recomputed measures
    replace the old ones and stale cells stay.
    """
    columns = target.columns
    keep = {k for k in keys} | ({surrogate} if surrogate else set()) | ({load_time_col} if load_time_col else set())
    attrs = [c for c in columns if c not in keep]
    src = source.select(*keys, *attrs)
    if surrogate:
        # Dimension sources may repeat a row exactly; a copy is one row.
        src = src.distinct()

    flagged = src.withColumn("_hit", F.lit(True))
    if not surrogate:
        return _merge_without_keys(target, flagged, keys, attrs, columns, load_time_col, load_time)

    # Existing rows, overwritten where the source matches.  The choice is by
    # a presence flag, not coalesce, so a matched NULL replaces the old value.
    old = target.alias("t").join(flagged.alias("s"), _key_match("t", "s", keys), "left")
    hit = F.col("s._hit").isNotNull()
    existing = old.select(
        *[
            (F.when(hit, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) if c in attrs else F.col(f"t.{c}").alias(c))
            for c in columns
        ],
        hit.alias(AFFECTED),
    )
    return existing.unionByName(_new_rows(src, target, keys, columns, surrogate, load_time_col, load_time, order_by))


def _merge_without_keys(target, flagged, keys, attrs, columns, load_time_col, load_time) -> DataFrame:
    """Upsert without surrogate keys (facts, calendars) as one full outer
    join: each side is shuffled once, and presence flags decide every
    column."""
    j = target.withColumn("_old", F.lit(True)).alias("t").join(flagged.alias("s"), _key_match("t", "s", keys), "full_outer")
    hit, old = F.col("s._hit").isNotNull(), F.col("t._old").isNotNull()
    out = []
    for c in columns:
        if c in keys or c in attrs:
            out.append(F.when(hit, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c == load_time_col and load_time is not None:
            out.append(F.when(old, F.col(f"t.{c}")).otherwise(ts_literal(load_time)).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return j.select(*out, hit.alias(AFFECTED))


def insert_missing(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    load_time: datetime | None = None,
    surrogate: str | None = None,
    load_time_col: str | None = "load_time",
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Insert source rows whose key is absent; existing rows stay untouched.

    New surrogate keys follow ``order_by`` (default: the business key)."""
    columns = target.columns
    src_cols = [c for c in columns if c != surrogate and c != load_time_col]
    src = source.select(*src_cols)
    if surrogate:
        src = src.distinct()
    existing = target.withColumn(AFFECTED, F.lit(False))
    return existing.unionByName(_new_rows(src, target, keys, columns, surrogate, load_time_col, load_time, order_by))


def changed(tracked: Sequence[str], left: str = "t", right: str = "s", null_safe: bool = False) -> Column:
    """True when any tracked column differs between two aliased sides.

    Texts compare ignoring letter case and trailing spaces.  By default a
    NULL on either side is no change (SQL ``<>``); with ``null_safe`` a NULL
    against a value is a change and two NULLs are equal.
    """
    tests = []
    for c in tracked:
        a, b = fold(F.col(f"{left}.{c}")), fold(F.col(f"{right}.{c}"))
        tests.append(~a.eqNullSafe(b) if null_safe else F.coalesce(a != b, F.lit(False)))
    return reduce(lambda x, y: x | y, tests)


def update_changed(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    load_time: datetime,
    null_safe: bool = False,
    load_time_col: str = "load_time",
) -> DataFrame:
    """Overwrite target rows whose tracked columns changed; never insert.

    A changed row takes every tracked source value and a new load time and
    keeps its surrogate key.  Other rows, and keys absent from the source,
    stay as they are.
    """
    columns = target.columns
    # Copies of a source row must not multiply target rows.
    src = source.select(*keys, *tracked).distinct().withColumn("_hit", F.lit(True))
    j = target.alias("t").join(src.alias("s"), _key_match("t", "s", keys), "left")
    hit = F.col("s._hit").isNotNull()
    is_changed = F.coalesce(hit & changed(tracked, "t", "s", null_safe), F.lit(False))
    out = []
    for c in columns:
        if c in tracked:
            out.append(F.when(is_changed, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c == load_time_col:
            out.append(F.when(is_changed, ts_literal(load_time)).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return j.select(*out, is_changed.alias(AFFECTED))


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set ``assignments`` on the rows where ``condition`` is true.

    Every other value and every other row is unchanged; row count and order
    of columns are kept.
    """
    cond = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})
