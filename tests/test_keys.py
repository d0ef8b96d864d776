from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.keys import assign_keys


def _expected(df, start):
    w = Window.orderBy(F.col("id").asc_nulls_first())
    return {(r.id, r.k) for r in df.withColumn("k", F.row_number().over(w) + start).collect()}


def test_numbers_in_key_order(spark):
    df = spark.createDataFrame([(30,), (10,), (None,), (20,)], "id long")
    got = {(r.id, r.k) for r in assign_keys(df, "k", ["id"], start=5).collect()}
    assert got == {(None, 6), (10, 7), (20, 8), (30, 9)}


def test_many_ranges_equal_global_ranking(spark):
    # Skewed ids: many small values, a long sparse tail, and a NULL.
    ids = [i for i in range(200)] + [10_000 + 37 * i for i in range(300)] + [None]
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(7)
    got = {(r.id, r.k) for r in assign_keys(df, "k", ["id"], start=100, partitions=23).collect()}
    assert got == _expected(df, 100)


def test_many_ranges_with_composite_key(spark):
    rows = [(y, q) for y in (None, 2019, 2020, 2021) for q in (1, 2, 3, 4)]
    df = spark.createDataFrame(rows, "year int, quarter int")
    got = {(r.year, r.quarter, r.k) for r in assign_keys(df, "k", ["year", "quarter"], partitions=5).collect()}
    w = Window.orderBy(F.col("year").asc_nulls_first(), F.col("quarter").asc_nulls_first())
    want = {(r.year, r.quarter, r.k) for r in df.withColumn("k", F.row_number().over(w)).collect()}
    assert got == want


def test_empty_rows(spark):
    df = spark.createDataFrame([], "id long")
    assert assign_keys(df, "k", ["id"]).count() == 0


def test_text_keys(spark):
    names = [f"{'abcxyz'[i % 6]}{i}" for i in range(300)] + [None, "", "Ж"]
    df = spark.createDataFrame([(n,) for n in names], "id string").repartition(5)
    assert {(r.id, r.k) for r in assign_keys(df, "k", ["id"], partitions=12).collect()} == _expected(df, 0)
