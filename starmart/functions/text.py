"""Text expressions."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(c) -> Column:
    """Comparison form of a text: lower case with trailing spaces removed.

    Two values are "the same" for change detection when their folded forms
    are equal, so ``'Fox'`` equals ``'FOX  '`` but not ``' Fox'``.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(c))


def full_name(first, last) -> Column:
    """``first + ' ' + last`` as stored; NULL when either part is NULL."""
    f = F.col(first) if isinstance(first, str) else first
    last_c = F.col(last) if isinstance(last, str) else last
    return F.concat(f, F.lit(" "), last_c)


def ts_literal(t: datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
