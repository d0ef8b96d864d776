"""A Merkle manifest of a collection, with a proof for every document.

Every document is a leaf; the leaves of each group (a language) stand in
order, and eight neighbours at a time are joined into a node named by the
digest of its children, until one is left.  The groups' roots are joined the
same way into the root of the collection.

Nodes are stored by content: each digest leads to its children.  Proofs come
from a descent through these records.  Requests for leaves start at the root,
and at every node the next digit of a leaf's rank says which child to follow;
the children not followed are the proof.  Requests for leaves below one node
take the same way, so they travel as one row until their ways part, and the
work at each level is one row for each of its nodes.  Read in reverse, the
segments of the way lead from the leaf back to the root.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import assign_keys
from starmart.sources.locations import shared_root

FANOUT = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SEGMENT = "array<struct<before:string,after:string>>"


def digest(*values: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the values one after another."""
    return F.sha2(F.concat(*values), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes before it, so that no two rows read alike; ``-`` for null."""
    text = value.cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf_digest(values: Sequence[Column]) -> Column:
    return digest(*[field(v) for v in values])


def levels_above(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` and the nodes of each level above them.

    ``leaves`` has ``group``, ``n`` (a place from 0 within the group), ``size``
    (leaves in the group) and ``digest``.  Each further level has the same
    columns and the ``children`` of every node; a group whose last level has
    one node has no nodes above it.
    """
    levels = [leaves]
    widest = leaves.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        runs = levels[-1].where(F.col("size") > 1).groupBy(
            "group", F.floor(F.col("n") / FANOUT).alias("n"), F.ceil(F.col("size") / FANOUT).alias("size")
        )
        nodes = runs.agg(F.sort_array(F.collect_list(F.struct("n", "digest")))["digest"].alias("children"))
        levels.append(nodes.withColumn("digest", digest(F.array_join("children", ""))).checkpoint())
        widest = math.ceil(widest / FANOUT)
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    """The last node of each group: ``group``, ``level`` and ``digest``."""
    found = [x.where(F.col("size") == 1).select("group", F.lit(k).alias("level"), "digest") for k, x in enumerate(levels)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _followed(path: Column, children: Column, digit: Column) -> Column:
    """``path`` and the children left and right of the one followed."""
    before = F.array_join(F.slice(children, F.lit(1), digit), "")
    after = F.array_join(F.slice(children, digit + 2, F.lit(FANOUT)), "")
    return F.concat(path, F.array(F.struct(before.alias("before"), after.alias("after"))))


def descend(starts: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The ways from the groups' roots to the last nodes above the leaves.

    ``starts`` has ``group``, ``level``, ``digest`` and the ``path`` that led to
    each root.  The result has ``group``, ``run`` (a leaf's place divided by the
    fan-out), ``path`` and ``children``, which is null for a group of one leaf.
    """
    requests = None
    for k in range(len(levels) - 1, 0, -1):
        here = starts.where(F.col("level") == k).select("group", F.lit(0).cast("long").alias("n"), "digest", "path")
        requests = here if requests is None else requests.union(here)
        # Equal nodes are one record, wherever they stand.
        found = requests.join(levels[k].select("digest", "children").dropDuplicates(["digest"]), "digest")
        if k > 1:
            one = found.select("*", F.posexplode("children").alias("digit", "child"))
            requests = one.select(
                "group", (F.col("n") * FANOUT + F.col("digit")).alias("n"), F.col("child").alias("digest"),
                _followed(F.col("path"), F.col("children"), F.col("digit")).alias("path"),
            )
        else:
            requests = found.select("group", F.col("n").alias("run"), "path", "children")
    alone = starts.where(F.col("level") == 0).select(
        "group", F.lit(0).cast("long").alias("run"), "path", F.lit(None).cast("array<string>").alias("children")
    )
    return alone if requests is None else requests.union(alone)


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their place ``n`` from 0 in their group, and the group's ``size``."""
    numbered = assign_keys(rows, "_n", ["group", *order])
    sizes = numbered.groupBy("group").agg(F.min("_n").alias("_first"), F.count(F.lit(1)).alias("size"))
    return numbered.join(sizes, "group").withColumn("n", F.col("_n") - F.col("_first")).drop("_n", "_first")


def _on_the_way(leaves: DataFrame, ways: DataFrame) -> DataFrame:
    """``leaves`` with their whole ``path`` from the root."""
    digit = (F.col("n") % FANOUT).cast("int")
    met = leaves.withColumn("run", F.floor(F.col("n") / FANOUT)).join(ways, ["group", "run"])
    full = F.when(F.col("children").isNull(), F.col("path")).otherwise(_followed(F.col("path"), F.col("children"), digit))
    return met.withColumn("path", full).drop("run", "children")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(F.reverse(path), leaf, lambda h, s: digest(s["before"], h, s["after"]))


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``.

    ``leaves`` has ``group``, ``doc_id``, ``leaf`` and any further columns but
    ``n``, ``size``, ``digest``, ``run``, ``children`` and ``level``.  Groups are
    ordered by their name, leaves by ``doc_id`` (null first) and then by
    ``leaf``, so repeated rows have defined places.  ``path`` holds, from the
    root down, the digests left and right of the node followed.  An empty table
    gives an empty result.
    """
    shared_root(leaves.sparkSession)
    placed = _placed(leaves, ["doc_id", "leaf"]).checkpoint()
    levels = levels_above(placed.select("group", "n", "size", F.col("leaf").alias("digest")))
    subroots = roots(levels).checkpoint()

    # The groups' roots are the leaves of one more tree.
    top = subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), "level", F.col("digest").alias("subroot"))
    top = _placed(top, ["name"]).checkpoint()
    top_levels = levels_above(top.select("group", "n", "size", F.col("subroot").alias("digest")))
    start = roots(top_levels).withColumn("path", F.array().cast(SEGMENT))
    ways = _on_the_way(top.drop("size"), descend(start, top_levels)).join(start.select("group", F.col("digest").alias("root")), "group")
    ways = ways.select(F.col("name").alias("group"), "level", "subroot", "root", "path").checkpoint()

    down = descend(ways.select("group", "level", F.col("subroot").alias("digest"), "path"), levels)
    return _on_the_way(placed.drop("size"), down).join(ways.select("group", "subroot", "root"), "group").drop("n", "group")


def check_copy(docs: DataFrame, received: str) -> DataFrame:
    """Every document's leaf, roots and proof, and whether its text in a copy of the collection is still the same.

    ``received`` names the column with the text found in the copy.
    ``folded_root`` is where that text leads with the siblings of the
    original; ``verified`` is true if it is the collection's root.  A null in
    any column counts as a value of its own.
    """
    copied = [F.col(received if c == "text" else c) for c in COLUMNS]
    leaves = docs.select(
        F.when(F.col("lang").isNull(), "-").otherwise(F.concat(F.lit(":"), "lang")).alias("group"),
        F.col("doc_id").cast("long").alias("doc_id"), leaf_digest([F.col(c) for c in COLUMNS]).alias("leaf"),
        F.when(~F.col(received).eqNullSafe(F.col("text")), leaf_digest(copied)).alias("other_leaf"),
    )
    shared_root(docs.sparkSession)
    # Stored, so that texts are read and hashed once.
    proved = prove(leaves.checkpoint())
    siblings = F.array_join(F.transform(F.reverse("path"), lambda s: F.concat(s["before"], s["after"])), "")
    out = proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.coalesce("other_leaf", "leaf"), F.col("path")).alias("folded_root"),
    )
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
