from datetime import datetime

from pyspark.sql import functions as F

from starmart.operators.calendar import daily_calendar, observed_quarters
from starmart.operators.merge import AFFECTED, insert_missing, update_changed, update_where, upsert

T0 = datetime(2024, 1, 1)
T1 = datetime(2024, 1, 2)
DDL = "k long, id int, value string, load_time timestamp_ntz"


def test_upsert_overwrites_with_null_keeps_keys_and_inserts_in_order(spark):
    target = spark.createDataFrame([(1, 10, "a", T0), (2, 20, "b", T0), (3, 30, "c", T0)], DDL)
    source = spark.createDataFrame([(10, "a"), (20, None), (50, "e"), (40, "d")], "id int, value string")
    out = upsert(target, source, ["id"], T1, surrogate="k")
    rows = {(r.k, r.id, r.value, r.load_time) for r in out.collect()}
    assert rows == {(1, 10, "a", T0), (2, 20, None, T0), (3, 30, "c", T0), (4, 40, "d", T1), (5, 50, "e", T1)}
    # Rows affected: matched plus inserted, unchanged matches included.
    assert out.where(F.col(AFFECTED)).count() == 4


def test_upsert_matches_null_keys(spark):
    target = spark.createDataFrame([(1, None, 1), (2, 2020, 1)], "k long, year int, quarter int")
    source = spark.createDataFrame([(None, 1), (2020, 1), (2021, 2)], "year int, quarter int")
    out = upsert(target, source, ["year", "quarter"], surrogate="k", load_time_col=None)
    assert sorted((r.k, r.year) for r in out.collect()) == [(1, None), (2, 2020), (3, 2021)]


def test_fact_upsert_replaces_measures_and_keeps_stale_cells(spark):
    # An order of 5 units on day 1 is moved to day 2 and reloaded.
    target = spark.createDataFrame([(1, 5, T0)], "day int, qty long, load_time timestamp_ntz")
    source = spark.createDataFrame([(2, 5)], "day int, qty long")
    out = upsert(target, source, ["day"], T1)
    assert sorted((r.day, r.qty, r.load_time) for r in out.collect()) == [(1, 5, T0), (2, 5, T1)]


def test_insert_missing_leaves_existing_rows(spark):
    target = spark.createDataFrame([(1, 10, "old", T0)], DDL)
    source = spark.createDataFrame([(10, "new"), (5, "x")], "id int, value string")
    out = insert_missing(target, source, ["id"], T1, surrogate="k")
    assert sorted((r.k, r.id, r.value, r.load_time) for r in out.collect()) == [(1, 10, "old", T0), (2, 5, "x", T1)]


def test_change_detection_cases(spark):
    ddl = "k long, id int, last_name string, phone string, load_time timestamp_ntz"
    target = spark.createDataFrame(
        [(1, 1, "Lee", "1", T0), (2, 2, "Kim", None, T0), (3, 3, "Roy", None, T0), (4, 4, "Fox", "4", T0),
         (5, 5, "Zed", "5", T0)],
        ddl,
    )
    source = spark.createDataFrame(
        [(1, "Hello", "1"), (2, "Kim", "2"), (3, "Ray", "3"), (4, "FOX  ", "4"), (6, "New", "6")],
        "id int, last_name string, phone string",
    )
    plain = {r.id: r for r in update_changed(target, source, ["id"], ["last_name", "phone"], T1).collect()}
    assert (plain[1].last_name, plain[1].load_time) == ("Hello", T1)
    assert (plain[2].phone, plain[2].load_time) == (None, T0)
    assert (plain[3].last_name, plain[3].phone, plain[3].load_time) == ("Ray", "3", T1)
    assert (plain[4].last_name, plain[4].load_time) == ("Fox", T0)
    assert plain[5].load_time == T0 and 6 not in plain
    safe = {r.id: r for r in update_changed(target, source, ["id"], ["last_name", "phone"], T1, null_safe=True).collect()}
    assert (safe[2].phone, safe[2].load_time) == ("2", T1)
    assert safe[4].load_time == T0


def test_update_where_keeps_rows_and_repeats(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id int, name string")
    out = update_where(df, F.col("id") == 1, {"name": F.lit("Hello")})
    assert sorted(map(tuple, out.collect())) == [(1, "Hello"), (1, "Hello"), (2, "b")]


def test_daily_calendar_gap_free_and_empty(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 2, 28, 23),), (datetime(2024, 3, 1, 1),), (None,)], "ts timestamp_ntz"
    )
    assert [r.date_key for r in daily_calendar(df, "ts").orderBy("date_key").collect()] == [20240228, 20240229, 20240301]
    nulls = spark.createDataFrame([(None,)], "ts timestamp_ntz")
    assert daily_calendar(nulls, "ts").count() == 0
    assert daily_calendar(nulls.limit(0), "ts").count() == 0


def test_observed_quarters_keep_gaps(spark):
    df = spark.createDataFrame([(datetime(2020, 1, 5),), (datetime(2020, 11, 5),), (None,)], "ts timestamp_ntz")
    got = sorted(observed_quarters(df, "ts").collect(), key=lambda r: (r.year or 0, r.quarter or 0))
    assert [(r.year, r.quarter) for r in got] == [(None, None), (2020, 1), (2020, 4)]


def test_row_checks(spark):
    from starmart.operators.checks import check_violations, conflict_rows, duplicate_keys, null_violations, orphans

    df = spark.createDataFrame(
        [(1, "a", 10), (1, "a", 10), (2, None, 20), (3, "toolong", None), (3, "x", 30), (None, "n", 5)],
        "id int, name string, ref int",
    )
    assert null_violations(df, ["name"]).count() == 1
    assert sorted(r.id for r in duplicate_keys(df, ["id"]).collect()) == [1, 3]
    assert [r.id for r in conflict_rows(df, ["id"]).collect()] == [3]
    assert check_violations(df, F.length("name") <= 5).count() == 1
    dim = spark.createDataFrame([(10,), (20,)], "ref int")
    assert sorted(r.ref for r in orphans(df, dim, ["ref"]).collect()) == [5, 30]
