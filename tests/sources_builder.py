"""Small source tables built in tests.  Every row is made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from starmart.sources.reader import Sources
from starmart.sources.schemas import SOURCE_DDL

D = Decimal
TS = datetime(2024, 1, 1)


def tables(spark, **rows) -> Sources:
    """Sources holding the given rows per table and empty tables otherwise."""
    dfs = {name: spark.createDataFrame(rows.get(name, []), ddl) for name, ddl in SOURCE_DDL.items()}
    return Sources(spark, "/nonexistent", dfs)


def shop(spark, lines, headers=None, products=None, shoppers=None):
    """A tiny sales system: two territories, one ship method, category 1
    with subcategory 10, model 5, and the given orders."""
    return tables(
        spark,
        categories=[(1, "Bikes", None), (10, "Road", 1)],
        product_models=[(5, "Model A")],
        territories=[(1, "North", "NO", "Europe", D("1.0000"), None), (2, "South", "SO", "Europe", D("2.0000"), D("0"))],
        ship_methods=[(1, "Truck", D("1.0000"), D("0.5000"))],
        products=products
        or [(100, "Bike", "BK-1", None, None, None, D("1.0000"), D("2.0000"), 10, 5, 2020, TS)],
        shoppers=shoppers
        or [(7, 2, "Ana", "Lee", None, "a@x", "Main 1", "Town", "ST", None, TS)],
        order_headers=headers
        or [(1, 7, 1, 1, datetime(2024, 3, 1), datetime(2024, 3, 3), "shipped", None, TS)],
        order_lines=lines,
    )
