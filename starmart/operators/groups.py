"""Groups of rows that links hold together, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.locations import shared_root


def group_linked(links: DataFrame) -> DataFrame:
    """For each ``member`` of the links (``a``, ``b``), the smallest member of its group as ``first``.

    Members may be of any type that sorts.  The smallest members have no row
    of their own, nor has a member that is linked to itself alone.  In each
    round a member's links move to the smallest member it knows; the number of
    rounds grows with the logarithm of the longest chain, and every round is
    checkpointed.
    """
    shared_root(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("member"), F.least("a", "b").alias("first"))
    pairs = pairs.distinct().checkpoint()
    while True:
        back = pairs.select(F.col("first").alias("member"), F.col("member").alias("first"))
        known = pairs.union(back)
        smallest = known.groupBy("member").agg(F.min("first").alias("least")).select("member", F.least("member", "least").alias("least"))
        # Larger neighbours of a member go to the smallest one it knows ...
        moved = back.join(smallest, "member").select(F.col("first").alias("member"), F.col("least").alias("first")).distinct()
        # ... and of all that a member then hangs on, the smallest takes the others.
        own = moved.groupBy("member").agg(F.min("first").alias("least"))
        pairs = (
            moved.join(own, "member")
            .select(F.when(F.col("first") == F.col("least"), F.col("member")).otherwise(F.col("first")).alias("member"), F.col("least").alias("first"))
            .distinct()
            .checkpoint()
        )
        chained = pairs.join(pairs.select(F.col("first").alias("member")), "member", "left_semi")
        if chained.isEmpty() and pairs.groupBy("member").count().where("count > 1").isEmpty():
            return pairs
