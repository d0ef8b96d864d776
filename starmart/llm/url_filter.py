"""Blocking pages by host: explicit rules, then a block list held in a Bloom filter cascade.

A Bloom filter never misses a key it holds but accepts some others.  The
cascade removes that error for every key that occurs: level 0 holds the
listed hosts, level 1 the unlisted hosts that level 0 accepts, level 2 the
listed hosts that level 1 accepts, and so on until a level accepts nothing
wrong.  A host is listed if the first level that turns it away is an odd one.
Because the levels are built over all hosts of the collection, the answer is
exact for each of its pages, and judging a page needs no join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.locations import shared_root

# Rules by host and path, applied before the block list; the longest that fits wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Words that advertisers, casinos and link farms carry in their names.
SUSPECT_WORDS = ("ads", "adult", "bets", "betting", "casino", "pills", "porn", "spam", "viagra", "xxx")
# A level's size in bytes, enough for about 50 million listed hosts.
MAX_LEVEL_BYTES = 64 << 20
# A host and all its parent domains.
_PARENTS = "transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', -i))"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without a ``://`` or for null."""
    parts = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], _UPPER, _LOWER), parts[1]


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits the host or a parent domain and begins the path; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


@dataclass(frozen=True)
class Level:
    """One Bloom filter: ``hashes`` bits for each key, in 64-bit words."""

    number: int
    hashes: int
    words: np.ndarray

    @property
    def positions(self) -> Column:
        """The bits of the column ``host``; each level hashes anew, so that levels err independently."""
        seeds = [F.lit(100 * self.number + i) for i in range(self.hashes)]
        return F.array(*[F.pmod(F.xxhash64("host", s), F.lit(64 * len(self.words))) for s in seeds])


def _build_level(hosts: DataFrame, number: int, n_hosts: int, n_others: int) -> Level:
    """A filter over ``hosts`` that lets through about half as many of the others as it holds hosts."""
    hashes = max(1, min(16, round(math.log2(2 * max(1.0, n_others / n_hosts)))))
    size = math.ceil(n_hosts * hashes / math.log(2) / 64)
    if 8 * size > MAX_LEVEL_BYTES:
        raise ValueError(f"{n_hosts} listed hosts need a filter of {8 * size} bytes; apply the list in parts")
    level = Level(number, hashes, np.zeros(size, np.int64))
    at = hosts.select(F.explode(level.positions).alias("at"))
    bit = F.expr("shiftleft(1L, cast(at % 64 as int))")
    # At most one row for each word of the filter, whose size was checked above.
    for word, bits in at.groupBy(F.expr("at div 64").alias("word")).agg(F.bit_or(bit)).toLocalIterator():
        level.words[word] = bits
    return level


def accepts(level: Level) -> Column:
    """Whether a level accepts the column ``host``."""
    words = level.words

    def look_up(positions: pd.Series) -> pd.Series:
        if not len(positions):
            return pd.Series([], dtype=bool)
        at = np.stack(positions.to_numpy())
        return pd.Series(((words[at >> 6] >> (at & 63)) & 1).all(axis=1))

    return F.pandas_udf(look_up, "boolean")(level.positions)


def build_cascade(hosts: DataFrame, domains: DataFrame) -> list[Level]:
    """Levels that tell the hosts under the listed ``domains`` from all others in ``hosts``.

    ``hosts`` (column ``host``) holds every host that will be asked for, in
    any number of copies; ``domains`` (column ``domain``) may be of any size.
    """
    shared_root(hosts.sparkSession)  # names the checkpoint folder if the session has none
    every = hosts.select("host").distinct()
    below = every.select("host", F.explode(F.expr(_PARENTS)).alias("domain")).join(domains.select("domain"), "domain", "left_semi")
    listed = below.select("host").distinct().withColumn("listed", F.lit(True))
    left = every.join(listed, "host", "left").select("host", F.coalesce("listed", F.lit(False)).alias("listed")).checkpoint()
    levels: list[Level] = []
    while True:
        held = len(levels) % 2 == 0  # even levels hold listed hosts, odd ones the others
        count = {r["listed"]: r["count"] for r in left.groupBy("listed").count().collect()}
        if not count.get(held):
            return levels
        level = _build_level(left.where(F.col("listed") == held), len(levels), count[held], count.get(not held, 0))
        levels.append(level)
        # What a level holds stays for the level after next, together with what this one wrongly accepts.
        left = left.where((F.col("listed") == held) | accepts(level)).checkpoint()


def is_listed(levels: Sequence[Level]) -> Column:
    """Whether the column ``host`` is listed; exact for the hosts that the cascade was built over."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        answer = F.when(accepts(level), answer).otherwise(F.lit(level.number % 2 == 1))
    return answer


def suspect_domains(urls: DataFrame, words: Sequence[str] = SUSPECT_WORDS) -> DataFrame:
    """Every ``domain`` in the column ``url`` whose own name has one of ``words`` among its hyphenated parts.

    Top-level domains are never listed, nor are null urls and those without a host.
    """
    hosts = urls.select(url_parts(F.col("url"))[0].alias("host")).distinct()
    domains = hosts.select(F.explode(F.expr(_PARENTS)).alias("domain")).where(F.col("domain").contains("."))
    name = F.split(F.substring_index("domain", ".", 1), "-")
    return domains.where(F.arrays_overlap(name, F.array(*map(F.lit, words)))).distinct()


def filter_pages(pages: DataFrame, domains: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits (or null) and ``verdict`` for each row of ``pages``.

    The verdict is the rule's, else ``block`` for hosts under a listed domain
    and ``allow`` for all others, pages without a host included.
    """
    host, path = url_parts(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    levels = build_cascade(split, domains)
    verdict = F.when(is_listed(levels), "block").otherwise("allow")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, said).otherwise(verdict)
    return ruled.withColumn("verdict", verdict)


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, rule and verdict, with the default rules and a block list of the pages' suspect domains."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return filter_pages(pages, suspect_domains(pages))
