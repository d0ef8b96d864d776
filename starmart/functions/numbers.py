"""Exact numeric conversions.

Money stays decimal until the final conversion, and every conversion here is
computed on integers so that no intermediate rounding can move a result
across a half.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(c) -> Column:
    """Round a decimal half away from zero to four places (``decimal(19,4)``)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(19,4)")


def int_div(numer, denom) -> Column:
    """Integer average: ``numer / denom`` truncated toward zero, as a bigint."""
    n = F.col(numer) if isinstance(numer, str) else numer
    d = F.col(denom) if isinstance(denom, str) else denom
    nd = n.cast("decimal(38,0)")
    dd = d.cast("decimal(38,0)")
    # The remainder takes the sign of the dividend, so removing it truncates
    # toward zero, and the remaining quotient is exact.
    return F.when(d != 0, ((nd - nd % dd) / dd).cast("long"))


def round_half_away_div(numer, denom, scale: int, precision: int = 18) -> Column:
    """``numer / denom`` rounded half away from zero to a whole number.

    ``numer`` is a decimal with ``scale`` fraction digits and ``denom`` a
    positive integer count.  Both are lifted to integers (``numer * 10^scale``
    and ``denom * 10^scale``), so the half test is exact:
    ``sign(p) * ((2|p| + q) div 2q)``.  The result is ``decimal(precision, 0)``.
    """
    n = F.col(numer) if isinstance(numer, str) else numer
    d = F.col(denom) if isinstance(denom, str) else denom
    factor = 10**scale
    p = (n * F.lit(factor)).cast("decimal(38,0)")
    q = (d.cast("decimal(20,0)") * F.lit(factor)).cast("decimal(38,0)")
    magnitude = (F.abs(p) * 2 + q).cast("decimal(38,0)")
    twice_q = (q * 2).cast("decimal(38,0)")
    # Exact integral division: the remainder is removed first, so the
    # decimal quotient below is a whole number and nothing is rounded.
    whole = ((magnitude - magnitude % twice_q) / twice_q).cast("decimal(38,0)")
    signed = F.when(p < 0, -whole).otherwise(whole)
    return F.when(d > 0, signed.cast(f"decimal({precision},0)"))
