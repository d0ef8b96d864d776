"""Integrity checks: not-null, primary key, foreign key, domain and length.

Each check returns a DataFrame of violations (or their counts) so that the
caller can report them or refuse a load.  None collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class LoadRejected(Exception):
    """A load's output breaks a declared rule; nothing was committed."""


def null_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` is NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond) if cond is not None else df.limit(0)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values carried by more than one row, with the row count.

    Rows with a NULL key part are ignored, as a primary key cannot hold them.
    """
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")


def orphans(fact: DataFrame, dim: DataFrame, on: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Fact rows whose non-null key has no dimension row (a left anti join)."""
    pairs = dict(on) if isinstance(on, Mapping) else {c: c for c in on}
    d = dim.select(*[F.col(v).alias(f"_d_{k}") for k, v in pairs.items()]).distinct()
    cond = None
    for k in pairs:
        e = F.col(k) == F.col(f"_d_{k}")
        cond = e if cond is None else cond & e
    nonnull = None
    for k in pairs:
        e = F.col(k).isNotNull()
        nonnull = e if nonnull is None else nonnull & e
    return fact.where(nonnull).join(d, cond, "left_anti")


def check_violations(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is false; a NULL result passes, as in SQL."""
    return df.where(~F.coalesce(condition, F.lit(True)))


def length_rule(col: str, max_len: int) -> Column:
    """True when ``col`` holds at most ``max_len`` characters (NULL passes)."""
    return F.length(F.col(col)) <= max_len


def violation_summary(
    rows: DataFrame,
    required: Sequence[str],
    max_lengths: Mapping[str, int],
    keyed: DataFrame | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """One small DataFrame of (rule, rows breaking it): required values,
    text lengths, and business keys carrying two different rows in
    ``keyed``; the rule ``rows`` carries the row count.  Both parts are
    computed by one Spark job."""
    aggs = [F.sum(F.col(c).isNull().cast("long")).alias(f"null:{c}") for c in required]
    aggs += [F.sum((~length_rule(c, n)).cast("long")).alias(f"length:{c}") for c, n in max_lengths.items()]
    aggs.append(F.count(F.lit(1)).alias("rows"))
    parts = []
    if aggs:
        cells = F.array(*[F.struct(F.lit(a).alias("rule"), F.coalesce(F.col(f"`{a}`"), F.lit(0)).alias("n"))
                          for a in [f"null:{c}" for c in required] + [f"length:{c}" for c in max_lengths] + ["rows"]])
        parts.append(rows.agg(*aggs).select(F.explode(cells).alias("r")).select("r.rule", "r.n"))
    if keyed is not None and keys:
        conflicts = conflict_rows(keyed, keys).agg(F.count(F.lit(1)).alias("n"))
        parts.append(conflicts.select(F.lit("conflicting key").alias("rule"), F.col("n").cast("long")))
    if not parts:
        return rows.sparkSession.createDataFrame([], "rule string, n long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflict_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose rows are not all identical, found with one shuffle: the
    smallest and largest whole row per key differ exactly when the key
    carries two different rows.  Partial aggregation keeps a hot key cheap."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    row = F.struct(*[F.col(c) for c in df.columns])
    spread = present.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return spread.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(*keys)


def conflicting_keys(df: DataFrame, keys: Sequence[str]) -> int:
    """Number of business keys that carry two or more different rows.

    Exact repeats are not conflicts; they collapse to one row.
    """
    return duplicate_keys(df.distinct(), keys).count()
