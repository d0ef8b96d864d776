"""Each job against its SQL statement on DuckDB, over the same tables."""

import os

import pytest
from starmart.plans import incremental as inc
from starmart.plans import  reports


def test_sorted_quarters_come_in_year_order(spark, sf001):
    years = [r.year for r in inc.quarters_sorted_by_year(spark, sf001).collect()]
    assert years[0] is None and years[1:] == sorted(years[1:])


def test_approximate_distinct_within_five_percent(spark, sf01):
    from oracle import duck

    got = {(r.territory_id, r.year, r.month): r.approx_customers for r in reports.approx_distinct_shoppers_by_territory_month(spark, sf01).collect()}
    _, exact = duck(sf01, reports.APPROX_DISTINCT_SHOPPERS_EXACT_SQL)
    want = {(t, y, m): v for t, y, m, v in exact}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in want.items())
