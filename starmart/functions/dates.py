"""Date expressions: integer day keys and quarter rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(ts) -> Column:
    """The calendar day of a timestamp, dropping the time of day."""
    return F.to_date(ts)


def date_key(d) -> Column:
    """Integer ``yyyyMMdd`` key of a date or timestamp; NULL stays NULL.

    Computed with integer arithmetic rather than string formatting, so it
    stays cheap and joins on an integer.
    """
    c = F.col(d) if isinstance(d, str) else d
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def quarter_by_months(d) -> Column:
    """Quarter from month thresholds: 1 for months 1-3, 2 for 4-6, 3 for 7-9
    and 4 otherwise.  "Otherwise" includes a NULL date, which therefore lands
    in quarter 4.  Unlike ``F.quarter``, this never returns NULL."""
    c = F.col(d) if isinstance(d, str) else d
    m = F.month(c)
    return (
        F.when(m <= 3, F.lit(1))
        .when(m <= 6, F.lit(2))
        .when(m <= 9, F.lit(3))
        .otherwise(F.lit(4))
        .cast("int")
    )


# The quarter rule for SQL callers: a SQL-bodied function, which Catalyst
# inlines like any built-in expression.
QUARTER_BY_MONTHS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION quarter_by_months(d TIMESTAMP_NTZ)
RETURNS INT
RETURN CASE WHEN month(d) <= 3 THEN 1 WHEN month(d) <= 6 THEN 2 WHEN month(d) <= 9 THEN 3 ELSE 4 END
"""


def register_sql_functions(spark) -> None:
    """Make ``quarter_by_months`` callable from ``spark.sql``."""
    spark.sql(QUARTER_BY_MONTHS_SQL)
