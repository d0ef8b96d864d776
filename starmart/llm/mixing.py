"""Mixing documents so that domains meet target shares of the tokens.

A document belongs to each domain in part.  A naive Bayes classifier, learned
from a table of labels, gives the probabilities; its evidence are the most
telling words, and the shares of capitals, marks and repeated words in steps.
Nonnegative document rates are then fitted by least squares: the tokens
expected in each domain, over all documents at their rates, shall equal the
targets.  A rate above 1 repeats a document; rates go there only if a domain
has fewer tokens than its share.  A step of projected gradient descent moves a
document's rate by the domains' errors weighted with its probabilities, and
cuts it to the allowed range.  All documents with equal probabilities move alike, so the state of the
descent is one number for each domain, and a step is one aggregation.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.locations import shared_root

# Domains by their labels, and the share of tokens that each shall have.
DOMAINS = {"clean": "quality = 1 and toxic = 0", "low": "quality = 0", "toxic": "quality = 1 and toxic = 1"}
TARGETS = {"clean": 0.99, "low": 0.01, "toxic": 0.0}
# Labelled rows that the classifier learns from at most, and the words that it keeps.
MAX_ROWS, EVIDENCE = 10_000, 128
# Evidence is so many times as frequent in one domain as on the whole, and occurs in so many of its documents.
# Words that all domains use are left out: short texts lack many of them, whatever their domain.
LIFT, LEAST = 2.0, 5
STEPS = 40
# A scarce document is taken this often at most.
MOST_COPIES = 10.0
# White space and marks in ASCII.
WORD_ENDS = r"[\x00-\x2F:-@\[-`{-\x7F]+"


def _share(text: Column, chars: str) -> Column:
    """Tenths of a text's characters that are among ``chars``."""
    n = F.greatest(F.char_length(text), F.lit(1))
    return F.ceil(10 * (1 - F.char_length(F.translate(text, chars, "")) / n)).cast("string")


def with_evidence(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words without ASCII marks) and ``evidence``, the distinct words and shape marks."""
    text = F.coalesce("text", F.lit(""))
    cut = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(F.lower(text), WORD_ENDS), "").alias("words"))
    several = cut.select("doc_id", "text", F.size("words").cast("long").alias("n_tokens"), F.array_distinct("words").alias("words"))
    distinct = F.ceil(10 * F.size("words") / F.greatest("n_tokens", F.lit(1))).cast("string")
    shape = [
        F.concat(F.lit("marks "), _share(F.col("text"), "#*$%&|<>!")),
        F.concat(F.lit("capitals "), _share(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        F.concat(F.lit("distinct "), distinct),
    ]
    return several.select("doc_id", "n_tokens", F.concat("words", F.array(*shape)).alias("evidence"))


def _total(found: str, rate: Mapping[str, float]) -> Column:
    """The evidence that the words in ``found`` give for a domain, by each word's rate there."""
    if not rate:
        return F.lit(0.0)
    weights = F.create_map(*[F.lit(v) for word, x in rate.items() for v in (word, math.log(x / (1 - x)))])
    return F.aggregate(found, F.lit(0.0), lambda total, word: total + weights[word])


def learn(
    docs: DataFrame, labels: DataFrame, domains: Mapping[str, str] = DOMAINS, max_rows: int = MAX_ROWS
) -> Callable[[DataFrame], DataFrame]:
    """A function that gives ``doc_id``, ``n_tokens`` and the probability of each domain for each row of a table.

    It only passes ``doc_id`` on, which may be of any type.
    """
    domain = reduce(lambda found, d: F.when(F.expr(d[1]), d[0]).otherwise(found), domains.items(), F.lit(None).cast("string"))
    known = labels.select("doc_id", domain.alias("domain")).where("domain is not null").dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # At most max_rows short rows: always small enough to broadcast.
    learned = with_evidence(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))
    seen = learned.join(F.broadcast(chosen), "doc_id").select("domain", F.explode(F.concat("evidence", F.array(F.lit("")))).alias("word"))
    counts = seen.groupBy("word").agg(*[F.count(F.when(F.col("domain") == d, 1)).alias(d) for d in domains])
    # The empty word stands for all documents of a domain.
    shared_root(docs.sparkSession)
    counts = counts.checkpoint()
    total = counts.where("word = ''").first()
    size = {d: (total[d] if total else 0) + 1.0 for d in domains}
    rate = {d: (F.col(d) + 0.5) / size[d] for d in domains}
    mean = sum((F.col(d) for d in domains), F.lit(0.5 * len(domains))) / sum(size.values())
    telling = reduce(Column.__add__, [size[d] * (rate[d] - mean) * (rate[d] - mean) / mean for d in domains])
    marked = (F.greatest(*rate.values()) >= LIFT * mean) & (F.greatest(*domains) >= LEAST)
    words = counts.where("word <> ''").where(marked).orderBy(telling.desc(), "word").limit(EVIDENCE).collect()

    logits = []
    for d in domains:
        p = {w["word"]: (w[d] + 0.5) / (size[d] + 1) for w in words}
        absent = math.log(size[d] / sum(size.values())) + sum(math.log(1 - x) for x in p.values())
        logits.append((F.lit(absent) + _total("found", p)).alias(d))

    def posteriors(rows: DataFrame) -> DataFrame:
        found = F.array_intersect("evidence", F.array(*[F.lit(w["word"]) for w in words]).cast("array<string>"))
        scored = with_evidence(rows).select("doc_id", "n_tokens", found.alias("found")).select("doc_id", "n_tokens", *logits)
        top = F.greatest(*domains)
        powers = scored.select("doc_id", "n_tokens", *[F.exp(F.col(d) - top).alias(d) for d in domains])
        whole = reduce(Column.__add__, [F.col(d) for d in domains])
        return powers.select("doc_id", "n_tokens", *[(F.col(d) / whole).alias(d) for d in domains])

    return posteriors


@dataclass(frozen=True)
class Fit:
    """How far to move the rates for each domain, the highest rate, and the shares of the tokens that this reaches."""

    moves: Mapping[str, float]
    highest: float
    reached: Mapping[str, float]

    @property
    def rate(self) -> Column:
        return _rate(self.moves, self.highest)

    def copies(self, doc_id: Column) -> Column:
        """How often a document is taken: its rate, rounded up or down by a hash of its ``doc_id``."""
        chance = F.pmod(F.xxhash64(doc_id, F.lit("mixing")), F.lit(1 << 30)) / float(1 << 30)
        return (F.floor(self.rate) + F.when(chance < self.rate - F.floor(self.rate), 1).otherwise(0)).cast("long")


def _rate(moves: Mapping[str, float], highest: float) -> Column:
    """A document's rate after the descent has moved each domain by ``moves``."""
    moved = reduce(Column.__add__, [F.col(d) * F.lit(m) for d, m in moves.items()], F.lit(1.0))
    return F.least(F.lit(highest), F.greatest(F.lit(0.0), moved))


def fit_rates(mixed: DataFrame, targets: Mapping[str, float] = TARGETS, steps: int = STEPS, most_copies: float = MOST_COPIES) -> Fit:
    """The rates at which expected tokens have the ``targets`` as shares, or come nearest to them.

    The total leaves the domain with the largest share whole, and of equal
    ones the domain with the most tokens.  Documents of a domain that has
    fewer tokens than its share are repeated, ``most_copies`` times at most; if
    that is not enough, or a domain has no documents, its share stays below the target.
    """
    def expected(rate: Column) -> dict[str, float]:
        return mixed.agg(*[F.coalesce(F.sum(F.col(d) * F.col("n_tokens") * rate), F.lit(0.0)).alias(d) for d in targets]).first().asDict()

    has = expected(F.lit(1.0))
    lead = max(targets, key=lambda d: (targets[d], has[d]))
    total = has[lead] / targets[lead]
    wanted = {d: share * total for d, share in targets.items()}
    highest = 1.0 if all(wanted[d] <= has[d] * (1 + 1e-9) for d in targets) else float(most_copies)
    moves, before = dict.fromkeys(targets, 0.0), dict.fromkeys(targets, math.inf)
    now = has
    for _ in range(steps):
        errors = {d: now[d] - wanted[d] for d in targets}
        # Done, or as near as documents that belong to several domains allow.
        if max(abs(before[d] - e) for d, e in errors.items()) <= 5e-4 * total:
            break
        before = errors
        # Each error counts for its domain's tokens, but a domain with next to none must not outweigh the others.
        moves = {d: m - errors[d] / max(has[d], wanted[d] / most_copies, 1.0) for d, m in moves.items()}
        now = expected(_rate(moves, highest))
    return Fit(moves, highest, {d: n / (sum(now.values()) or 1.0) for d, n in now.items()})


def mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS, domains: Mapping[str, str] = DOMAINS) -> DataFrame:
    """``doc_id``, ``n_tokens``, the domains' probabilities, ``rate``, ``copies`` and ``kept`` for each row of ``docs``.

    A document is taken ``copies`` times, which is its rate on average, and
    kept if that is not 0.  ``target_`` and ``reached_`` with a domain's name
    are its shares of the tokens, equal in all rows.  Null texts count as
    empty, and without any labels all domains are equally likely.
    """
    mixed = learn(docs, labels, domains)(docs).checkpoint()
    fit = fit_rates(mixed, targets)
    shares = [F.lit(float(x)).alias(f"{name}_{d}") for name, of in (("target", targets), ("reached", fit.reached)) for d, x in of.items()]
    taken = mixed.withColumn("rate", fit.rate).withColumn("copies", fit.copies(F.col("doc_id")))
    return taken.withColumn("kept", F.col("copies") > 0).select("*", *shares)


def keep_mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, as often as the mix takes them."""
    posteriors = learn(docs, labels)
    fit = fit_rates(posteriors(docs).checkpoint(), targets)
    # The whole row goes along in place of its doc_id, so rows need no join and may lack one.
    rows = posteriors(docs.select(F.struct(*docs.columns).alias("doc_id"), "text"))
    taken = rows.select(F.col("doc_id").alias("row"), fit.copies(F.col("doc_id.doc_id")).alias("copies"))
    # No filter on the copies: it would be moved below the scoring and repeat it.
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's domains, rate and verdict for the default targets."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
