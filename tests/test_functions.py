from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions import date_key, fold, full_name, int_div, quarter_by_months, round_half_away_div


def test_date_key_and_quarter_rule(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 2, 29, 23, 0),), (datetime(2024, 3, 1),), (datetime(2019, 4, 1),), (datetime(2020, 6, 30),),
         (datetime(2020, 7, 1),), (datetime(2020, 9, 30),), (datetime(2020, 10, 1),), (None,)],
        "ts timestamp_ntz",
    )
    got = df.select(date_key("ts").alias("k"), quarter_by_months("ts").alias("q")).collect()
    assert [r.k for r in got] == [20240229, 20240301, 20190401, 20200630, 20200701, 20200930, 20201001, None]
    # Months 3, 4, 6, 7, 9, 10 and a missing date.
    assert [r.q for r in got] == [1, 1, 2, 2, 3, 3, 4, 4]


def test_round_half_away_div_is_exact(spark):
    rows = [
        (Decimal("4104.00"), 5, 821),  # 820.8
        (Decimal("2.50"), 1, 3),
        (Decimal("-2.50"), 1, -3),
        (Decimal("3.49"), 1, 3),
        (Decimal("1.00"), 3, 0),  # 0.333...
        (Decimal("2.00"), 3, 1),  # 0.666...
        (Decimal("1.00"), 2, 1),  # exactly a half
    ]
    df = spark.createDataFrame(rows, "n decimal(20,2), d long, want long")
    got = df.select(round_half_away_div("n", "d", 2).alias("r"), "want").collect()
    assert all(int(r.r) == r.want for r in got)
    assert str(df.select(round_half_away_div("n", "d", 2).alias("r")).schema["r"].dataType) == "DecimalType(18,0)"


def test_int_div_truncates(spark):
    df = spark.createDataFrame([(17, 5), (-17, 5), (4, 0)], "n long, d long")
    assert [r.q for r in df.select(int_div("n", "d").alias("q")).collect()] == [3, -3, None]


def test_full_name_and_fold(spark):
    df = spark.createDataFrame([("Ana", None), ("Ana", "Lee "), (" Bo", "X")], "f string, l string")
    got = df.select(full_name("f", "l").alias("n"), fold("l").alias("k")).collect()
    assert [r.n for r in got] == [None, "Ana Lee ", " Bo X"]
    assert [r.k for r in got] == [None, "lee", "x"]
    assert df.select(F.lit(1)).count() == 3


def test_quarter_rule_from_sql(spark):
    from starmart.functions.dates import register_sql_functions

    register_sql_functions(spark)
    got = spark.sql(
        "SELECT quarter_by_months(d) AS q FROM VALUES (TIMESTAMP_NTZ'2024-05-01 00:00:00'), (CAST(NULL AS TIMESTAMP_NTZ)) AS t(d)"
    ).collect()
    assert [r.q for r in got] == [2, 4]
