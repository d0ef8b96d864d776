"""The polluter's record at each inspection: what was found over the year before it.

A proceeding counts for the 365 days after its own, so it is a change up on the
next day and a change down a year later.  All counts are running sums of such
changes by day.  A polluter therefore never has more rows than the calendar has
days, however many proceedings it has, and no proceeding is joined to earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.reader import Sources, read_sources

DAYS = 365
COUNTS = ("proceedings", "violations", "fines")


def _changes(rows: DataFrame, until: Column, **amounts: Column) -> DataFrame:
    """Each row's amounts, added from the day after its own on and taken back after the day ``until``."""
    of = {c: amounts.get(c, F.lit(0)).cast("decimal(38,2)") for c in COUNTS}
    up = F.struct(F.date_add("day", 1).alias("at"), *[v.alias(c) for c, v in of.items()])
    down = F.struct(F.date_add(until, 1).alias("at"), *[(-v).cast("decimal(38,2)").alias(c) for c, v in of.items()])
    return rows.select("polluter_id", F.inline(F.array(up, down)))


def polluter_record(src: Sources, days: int = DAYS) -> DataFrame:
    """One row per proceeding with its polluter's record over the ``days`` before it.

    Other proceedings of the same day don't count.  A proceeding without a
    polluter or a date has an empty record.
    """
    proceedings = src["proceedings"].select("proceeding_id", "polluter_id", F.to_date("proceeding_date").alias("day")).distinct()
    known = proceedings.where("polluter_id is not null and day is not null")
    found = src["proceeding_violations"].distinct().join(known, "proceeding_id")

    end = F.date_add("day", days)
    inspected = known.groupBy("polluter_id", "day").agg(F.count(F.lit(1)).alias("n"))
    fined = found.groupBy("polluter_id", "day").agg(F.sum("fine").alias("fine"))
    # A violation counts once at a time: until it is found again, or for the whole period.
    of_violation = Window.partitionBy("polluter_id", "violation_id").orderBy("day")
    violations = (
        found.groupBy("polluter_id", "violation_id", "day")
        .agg(F.count(F.lit(1)))
        .withColumn("next", F.lead("day").over(of_violation))
        .withColumn("repeated", F.coalesce(F.datediff("day", F.lag("day").over(of_violation)) <= days, F.lit(False)))
    )
    changes = (
        _changes(inspected, end, proceedings=F.col("n"))
        .union(_changes(fined, end, fines=F.col("fine")))
        .union(_changes(violations, F.least(end, "next"), violations=F.lit(1)))
        .withColumn("inspected", F.lit(False))
        .union(inspected.select("polluter_id", "day", *[F.lit(0).cast("decimal(38,2)")] * len(COUNTS), F.lit(True)))
        .groupBy("polluter_id", "at")
        .agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("inspected").alias("inspected"))
    )
    by_day = Window.partitionBy("polluter_id").orderBy("at")
    so_far, earlier = by_day.rowsBetween(Window.unboundedPreceding, 0), by_day.rowsBetween(Window.unboundedPreceding, -1)
    records = changes.select(
        "polluter_id", F.col("at").alias("day"), "inspected", *[F.sum(c).over(so_far).alias(c) for c in COUNTS],
        F.datediff("at", F.max(F.when(F.col("inspected"), F.col("at"))).over(earlier)).alias("days_since_last"),
    ).where("inspected")
    again = (
        found.join(violations.where("repeated").select("polluter_id", "violation_id", "day"), ["polluter_id", "violation_id", "day"])
        .groupBy("proceeding_id")
        .agg(F.count_distinct("violation_id").alias("repeated"))
    )
    return (
        proceedings.join(records, ["polluter_id", "day"], "left")
        .join(again, "proceeding_id", "left")
        .select(
            "proceeding_id",
            "polluter_id",
            F.coalesce("proceedings", F.lit(0)).cast("long").alias("prior_proceedings"),
            F.coalesce("violations", F.lit(0)).cast("long").alias("prior_violations"),
            F.coalesce("fines", F.lit(0)).cast("decimal(20,2)").alias("prior_fines"),
            F.coalesce("repeated", F.lit(0)).cast("long").alias("repeated_violations"),
            "days_since_last",
        )
    )


def polluter_record_at_inspection(spark: SparkSession, folder: str) -> DataFrame:
    """For each proceeding, the polluter's record over the year before it, as known that day."""
    return polluter_record(read_sources(spark, folder))


# ------------------------------------------------- the same result in SQL

POLLUTER_RECORD_AT_INSPECTION_SQL = """
WITH p AS (SELECT DISTINCT proceeding_id, polluter_id, CAST(proceeding_date AS DATE) AS day FROM proceedings),
v AS (SELECT DISTINCT * FROM proceeding_violations),
e AS (SELECT a.proceeding_id, b.proceeding_id AS earlier, a.day - b.day AS gap
      FROM p a JOIN p b ON a.polluter_id = b.polluter_id AND b.day < a.day),
n AS (SELECT proceeding_id, count(*) FILTER (gap <= 365) AS n, min(gap) AS last FROM e GROUP BY 1),
f AS (SELECT e.proceeding_id, count(DISTINCT v.violation_id) AS violations, sum(v.fine) AS fines,
             count(DISTINCT o.violation_id) AS repeated
      FROM e JOIN v ON v.proceeding_id = e.earlier
      LEFT JOIN (SELECT DISTINCT proceeding_id, violation_id FROM v) o
        ON o.proceeding_id = e.proceeding_id AND o.violation_id = v.violation_id
      WHERE e.gap <= 365 GROUP BY 1)
SELECT p.proceeding_id, p.polluter_id, coalesce(n.n, 0) AS prior_proceedings, coalesce(f.violations, 0) AS prior_violations,
       CAST(coalesce(f.fines, 0) AS DECIMAL(20,2)) AS prior_fines, coalesce(f.repeated, 0) AS repeated_violations,
       CAST(n.last AS INTEGER) AS days_since_last
FROM p LEFT JOIN n USING (proceeding_id) LEFT JOIN f USING (proceeding_id)
"""
