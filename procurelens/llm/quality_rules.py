"""Rule ledger for document quality.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule, so that a policy (a named, versioned set of
rules) is a bit mask applied afterwards, and the effect of dropping a rule is
a count over the distinct bit patterns instead of another pass over the texts.

Everything here is a Spark expression over one row, so a document of any
source or size is handled where it is read and nothing is shuffled.

Defined results for odd input: a null text counts as an empty one (no words,
fails ``few_words``); repeated rows each get their own ledger row; an empty
table gives an empty ledger; columns named like a measurement are replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space between words: the space and the characters 9 to 13.
SPACE = r"[ \x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_lines",
)


@dataclass(frozen=True)
class Rule:
    """A named SQL condition over the measurements that marks a failure."""

    name: str
    fails: str


# The order fixes each rule's bit; append new rules at the end.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "2 * n_symbols > n_words"),
    Rule("repeated_lines", "n_lines >= 4 AND 2 * n_dup_lines > n_lines"),
    Rule("word_length", "word_chars > 25 * n_words OR word_chars < 2 * n_words"),
    Rule("capitals", "n_words >= 10 AND 2 * n_capitals > word_chars"),
)

BASE_RULES = ("few_words", "repeated_passages")

# Published policies stay as they are; a change gets a new version.
POLICIES = {
    "base-1": BASE_RULES,
    "prose-1": tuple(rule.name for rule in RULES),
}


def mask(names: tuple[str, ...]) -> int:
    """The failure bits of the named rules."""
    known = [rule.name for rule in RULES]
    return sum(1 << known.index(name) for name in names)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also inside lambdas."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column) -> Column:
    """Words lying in a window of five words that the text holds at least twice."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    hashes = F.transform(
        starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)])
    )

    def covered(positions: Column) -> Column:
        reach = F.transform(
            positions,
            lambda p, k: F.least(
                F.lit(WINDOW_WORDS), F.coalesce(F.get(positions, k + 1) - p, F.lit(WINDOW_WORDS))
            ),
        )
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def positions(ordered: Column) -> Column:
        def same(k: Column, e: Column) -> Column:
            return F.coalesce(F.get(ordered, k)["h"] == e["h"], F.lit(False))

        twice = F.filter(ordered, lambda e, k: same(k - 1, e) | same(k + 1, e))
        return F.sort_array(F.transform(twice, lambda e: e["at"]))

    def count(h: Column) -> Column:
        marked = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            bound(F.sort_array(marked), lambda s: bound(positions(s), covered))
        )

    return F.when(F.size(words) <= WINDOW_WORDS, F.lit(0)).otherwise(bound(hashes, count))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of ``MEASURES`` (all bigint) to every document."""
    body = F.coalesce(F.col(text), F.lit(""))

    def facts(words: Column) -> Column:
        lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).alias("n_symbols"),
            bound(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).alias("n_dup_lines"),
            repeated_window_words(words).alias("n_repeat_words"),
            (F.length(body) - F.length(F.regexp_replace(body, "[A-Z]", ""))).alias("n_capitals"),
            F.size(lines).alias("n_lines"),
        )

    words = F.array_remove(F.split(body, SPACE), "")
    kept = [c for c in docs.columns if c not in (*MEASURES, "_facts")]
    return docs.select(*kept, bound(words, facts).alias("_facts")).select(
        *kept, *[F.col(f"_facts.{name}").cast("bigint").alias(name) for name in MEASURES]
    )


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """The measurements and ``failures``, one bit per failed rule of ``RULES``."""
    bits = [f"IF({rule.fails}, {1 << k}L, 0L)" for k, rule in enumerate(RULES)]
    return measure(docs, text).withColumn("failures", F.expr(" | ".join(bits)))


def apply_policy(entries: DataFrame, policy: str = "prose-1") -> DataFrame:
    """Add ``base_failed`` and ``kept`` under a named policy; base failures always reject."""
    base = F.col("failures").bitwiseAND(F.lit(mask(BASE_RULES))) != 0
    own = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0
    return entries.withColumns({"base_failed": base, "kept": ~(base | own)})


def passing(docs: DataFrame, policy: str = "prose-1", text: str = "text") -> DataFrame:
    """The documents that a policy keeps, all columns unchanged."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text).alias("text"))
    return apply_policy(ledger(rows), policy).where("kept").select("doc.*")


def ablation(entries: DataFrame, policy: str = "prose-1") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The documents are first counted per bit pattern, of which there are at
    most two to the number of rules.
    """
    wanted = mask(POLICIES[policy])
    patterns = entries.groupBy(F.col("failures").bitwiseAND(F.lit(wanted)).alias("bits")).count()
    rules = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.lit(mask((name,))).cast("bigint").alias("bit"))
            for name in POLICIES[policy]
        ]
    )
    return (
        patterns.select("bits", "count", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.expr("bits & r.bit") != 0, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.expr("bits = r.bit"), F.col("count")).otherwise(0)).alias("only_this"),
        )
    )
