"""Comparing a Spark result with a DuckDB statement over the same Parquet
tables, as multisets of typed rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = (
    "categories", "product_models", "territories", "ship_methods", "products", "shoppers",
    "order_headers", "order_lines", "employees", "polluters", "proceedings", "proceeding_violations",
    "shopper_extracts",
)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, (datetime, date, str, int)) or v is None:
        return v
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in values)


def duck(folder: str, sql: str):
    con = connect(folder)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(df, folder: str, sql: str) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB statement."""
    problems = []
    cols, expected = duck(folder, sql)
    if list(df.columns) != list(cols):
        problems.append(f"columns {df.columns} != {cols}")
    got = df.collect()
    a, b = rows_of(got), rows_of(expected)
    if a != b:
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        problems.append(f"rows {len(got)} vs {len(expected)}; extra {extra}; missing {missing}")
    return problems
