"""Customer records that belong to one person, despite misspelt names and missing contact data.

Two records match if they share a phone number or an email address, and at
most two edits (one character inserted, removed or replaced) turn one name
into the other.  Only names under one phone number or address are compared.
A number that very many records share, such as a shop's own, is no exception:
its names find each other by marks, with no pairs formed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.groups import group_linked

# Names under one phone number or address that are compared pair by pair; more are linked by marks.
FEW_NAMES = 20


def _without(text: str, places: tuple[int, ...]) -> str:
    return "".join(c for i, c in enumerate(text) if i not in places)


def name_marks(name: str) -> list[tuple[str, bool]]:
    """Marks of a name, each with whether it stands for the ``whole`` name.

    Two names are at most two edits apart exactly if they share a mark that is
    whole for one of them.  There are about two for each pair of characters.
    """
    def replaced(text: str, n: int) -> set[str]:
        return {f"{p}{_without(text, p)}" for p in combinations(range(len(text)), min(n, len(text)))}

    def removed(text: str) -> set[str]:
        return {_without(text, (i,)) for i in range(len(text))}

    shorter = removed(name)
    marks = {f"two replaced {m}": True for m in replaced(name, 2)}
    marks |= {f"removed and inserted {m}": True for m in shorter}
    marks |= {f"removed and replaced {m}": False for s in shorter for m in replaced(s, 1)}
    marks |= {f"removed and replaced {m}": True for m in replaced(name, 1)}
    marks |= {f"two removed {m}": False for s in shorter for m in removed(s)}
    marks[f"two removed {name}"] = True
    return list(marks.items())


def _near_names(names: DataFrame, few: int) -> DataFrame:
    """Links between the first records of ``names`` that share a contact and are at most two edits apart."""
    sizes = names.groupBy("contact").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = names.join(sizes, "contact")
    some = shared.where(F.col("n") <= few)
    other = some.select("contact", F.col("name").alias("other_name"), F.col("first").alias("b"))
    near = (F.col("name") < F.col("other_name")) & (F.levenshtein("name", "other_name", 2) >= 0)
    pairs = some.join(other, "contact").where(near).select(F.col("first").alias("a"), "b")

    # Row by row, as a name has hundreds of marks and Arrow would hold those of thousands of names at once.
    marks = F.udf(name_marks, "array<struct<mark: string, whole: boolean>>", useArrow=False)
    marked = shared.where(F.col("n") > few).select("contact", "first", F.inline(marks("name")))
    whole = marked.where("whole").groupBy("contact", "mark").agg(F.min("first").alias("b"))
    return pairs.union(marked.join(whole, ["contact", "mark"]).where("first <> b").select(F.col("first").alias("a"), "b").distinct())


def match_people(records: DataFrame, few_names: int = FEW_NAMES) -> DataFrame:
    """The person of each record: ``record``, ``person`` (the person's first record) and ``person_records``.

    ``records`` has ``record`` (unique, of any type that sorts),
    ``first_name``, ``last_name``, ``phone`` and ``email``.  Case and outer
    spaces of names don't count; a NULL name part is empty, and a NULL phone
    or email equals no other.  A record without a match is a person of its own.
    """
    full = F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")))
    contacts = F.array(*[F.struct(F.lit(c).alias("kind"), F.lower(c).alias("value")) for c in ("phone", "email")])
    held = records.select("record", F.lower(F.trim(full)).alias("name"), F.explode(contacts).alias("contact"))
    held = held.where("contact.value is not null")
    # Stored, so that a number with very many records can be split in the join below.
    names = held.groupBy("contact", "name").agg(F.min("record").alias("first")).checkpoint()
    same = held.join(names, ["contact", "name"]).select(F.col("record").alias("a"), F.col("first").alias("b"))
    groups = group_linked(same.union(_near_names(names, few_names)))

    people = records.select("record").join(groups.withColumnRenamed("member", "record"), "record", "left")
    people = people.select("record", F.coalesce("first", "record").alias("person"))
    return people.join(people.groupBy("person").agg(F.count(F.lit(1)).alias("person_records")), "person").select("record", "person", "person_records")
