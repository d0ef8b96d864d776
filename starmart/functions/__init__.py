"""Column expressions shared by the loads.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from starmart.functions.dates import date_key, quarter_by_months, day_of
from starmart.functions.numbers import round_half_away_div, int_div, money
from starmart.functions.text import fold, full_name, ts_literal

__all__ = [
    "date_key",
    "quarter_by_months",
    "day_of",
    "round_half_away_div",
    "int_div",
    "money",
    "fold",
    "full_name",
    "ts_literal",
]
