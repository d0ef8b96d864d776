"""Quality rules with a ledger: every rule is evaluated once for each document.

The ledger holds the measurements and one integer whose bit *i* says that the
document fails rule *i*.  A policy is a set of rules; applying one, or asking
what a policy would keep without one of its rules, is integer arithmetic on
the ledger and reads no text again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.measures import COUNTS, COUNTS_DDL, count_texts


@dataclass(frozen=True)
class Rule:
    """``fails`` is an SQL condition over the measurements; bit ``bit`` records it."""

    bit: int
    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A version of the set of rules that a kept document must pass."""

    version: str
    rules: tuple[str, ...]


# A rule's bit never changes, so old ledgers stay readable; new rules take new bits.
RULES = (
    Rule(0, "few_words", "n_words < 50"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbols", "100 * n_symbols > 30 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 60 * n_lines"),
    Rule(4, "shouting", "100 * n_upper > 50 * word_chars"),
    Rule(5, "one_word", "100 * top_word > 30 * n_words"),
    Rule(6, "exclamations", "100 * n_exclamations > 30 * n_words"),
)
BASE = Policy("base", ("few_words", "repeated_windows"))
CURRENT = Policy("2", tuple(r.name for r in RULES))


def _counts(texts: pd.Series) -> pd.DataFrame:
    return count_texts(texts)


def mask(policy: Policy, rules: Sequence[Rule] = RULES) -> int:
    """The bits of a policy's rules."""
    bits = {r.name: 1 << r.bit for r in rules}
    return sum(bits[name] for name in set(policy.rules))


def rule_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id``, the measurements and ``failed`` (the bits of failed rules) for each row of ``docs``.

    Repeated rows give repeated entries, and an empty table an empty ledger.
    """
    counted = docs.select("doc_id", F.pandas_udf(_counts, COUNTS_DDL)("text").alias("c")).select("doc_id", *[F.col(f"c.{c}") for c in COUNTS])
    bits = [F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(F.lit(0)).cast("long") for r in rules]
    return counted.withColumn("failed", reduce(Column.bitwiseOR, bits))


def passes(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy, rules))) == 0


def ablations(ledger: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES) -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and documents that only it rejects.

    Documents are first counted by their failure bits, so what is compared
    with the rules has at most one row for each combination that occurs.
    """
    chosen = [r for r in rules if r.name in policy.rules]
    combos = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy, rules))).alias("bits")).count()
    table = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in chosen]))
    each = combos.select("bits", "count", table.alias("r")).where(F.col("bits").bitwiseAND(F.col("r.bit")) != 0)
    alone = F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)
    return each.groupBy(F.col("r.rule").alias("rule")).agg(F.sum("count").alias("n_failed"), F.sum(alone).alias("n_only_this"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its measurements, failure bits and the current policy's verdict."""
    ledger = rule_ledger(spark.read.parquet(f"{folder}/documents.parquet"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = (~passes(BASE)).alias("base_failed"), passes(CURRENT).alias("kept")
    return ledger.select(*first, *verdicts, *[c for c in ledger.columns if c not in first])
