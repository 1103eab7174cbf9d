"""Credentials in documents, told apart by who else has them.

Patterns find candidates in every text.  A candidate's value is hashed, and the
distinct repositories and owners holding each hash are counted over the whole
corpus: an example key from a manual is copied by many owners, while a real
credential belongs to one.  Counting combines within each task before the
shuffle, so a value found in a third of all documents is no burden.

Everything is a Spark expression, an aggregation or a join of small span rows.

Defined results for odd input: null texts count as empty; a null owner or
repository counts as none; repeated rows each get their own result; an empty
table gives an empty result; other columns of the documents are kept by
``redacted`` and ignored by ``scan``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.stored import stored


@dataclass(frozen=True)
class Pattern:
    """A credential pattern; ``value`` is the group that holds the credential."""

    kind: str
    regex: str
    value: int = 0
    shortest: int = 1


PATTERNS = (
    Pattern(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value=2,
        shortest=6,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{16,}"),
    Pattern("hex", r"[0-9a-f]{24,}"),
    # Prefixes that issuers put before their tokens, and headers of key files.
    Pattern(
        "issued",
        r"gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|glpat-[A-Za-z0-9_-]{20,}"
        r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
    ),
)
BASE_KINDS = ("assign", "access", "hex")
# Owners and repositories from which on a value is a copied example.
WIDELY = 5
MARK = "[SECRET]"
SLICE = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed only once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def shifted(span: Column, by: Column) -> Column:
    return span.withField("start", span["start"] + by).withField("end", span["end"] + by).withField(
        "value_start", span["value_start"] + by
    )


def matches(body: Column, pattern: Pattern, rank: int) -> Column:
    """Spans (start, rank, kind, end, value_start, value) of all matches of a pattern.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions, in code points.
    """
    # Matches are added up in slices: one growing list would be copied for every match.
    whole = F.regexp_extract_all(body, F.lit(pattern.regex), F.lit(0))
    values = F.regexp_extract_all(body, F.lit(pattern.regex), F.lit(pattern.value))
    between = F.split(body, pattern.regex)
    parts = F.arrays_zip(between.alias("gap"), whole.alias("all"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value_start:int,value:string>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["all"])
        span = F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            F.lit(pattern.kind).alias("kind"),
            end.alias("end"),
            (end - F.length(part["value"])).alias("value_start"),
            part["value"].alias("value"),
        )
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(part["all"].isNull(), done["found"])
            .otherwise(F.concat(done["found"], F.array(span)))
            .alias("found"),
        )

    def sliced(parts: Column) -> Column:
        """Per slice its length in characters and its spans, counted from its start."""
        starts = F.sequence(F.lit(1), F.size(parts), F.lit(SLICE))
        empty = F.struct(F.lit(0).alias("at"), none.alias("found"))
        return F.transform(starts, lambda at: F.aggregate(F.slice(parts, at, SLICE), empty, add))

    def moved(slices: Column) -> Column:
        """All spans, counted from the start of the text."""
        begins = F.aggregate(
            slices, F.array(F.lit(0)), lambda done, part: F.concat(done, F.array(F.element_at(done, -1) + part["at"]))
        )
        return once(begins, lambda begins: F.flatten(F.transform(slices, lambda part, n: F.transform(part["found"], lambda s: shifted(s, F.get(begins, n))))))

    found = once(once(parts, sliced), moved)
    long_enough = F.filter(found, lambda s: F.length(s["value"]) >= pattern.shortest)
    return F.when(body.rlike(pattern.regex), long_enough).otherwise(none)


def all_spans(text: str) -> Column:
    """The spans of every pattern in a text, by start and then by kind."""
    body = F.coalesce(F.col(text), F.lit(""))
    return F.sort_array(F.concat(*[matches(body, p, rank) for rank, p in enumerate(PATTERNS)]))


def ownership(found: DataFrame) -> DataFrame:
    """Per value hash: distinct repositories and owners, and whether it is an example."""
    return (
        found.select("repository", "owner", F.explode("spans.hash").alias("hash"))
        .groupBy("hash")
        .agg(
            F.count_distinct("repository").alias("repositories"),
            F.count_distinct("owner").alias("owners"),
        )
        .withColumn("example", (F.col("owners") >= WIDELY) & (F.col("repositories") >= WIDELY))
    )


def with_hashes(spans: Column) -> Column:
    """Spans with the value replaced by its hash, so that no credential is stored."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"),
            s["rank"].alias("rank"),
            s["kind"].alias("kind"),
            s["end"].alias("end"),
            s["value_start"].alias("value_start"),
            F.xxhash64(s["value"]).alias("hash"),
        ),
    )


def judged(found: DataFrame) -> DataFrame:
    """(row, spans) with ``example`` added to each span; rows without spans are absent."""
    each = found.select("row", F.explode("spans").alias("span"), F.col("span.hash").alias("hash"))
    return (
        each.join(ownership(found).select("hash", "example"), "hash")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("span", "example"))).alias("judged"))
    )


def scan(
    spark: SparkSession,
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    repository: str = "source",
    owner: str = "source",
) -> DataFrame:
    """(key, spans, n_live, n_example) for every row of ``docs``.

    ``spans`` are ordered by start and then by the order of ``PATTERNS``.
    """
    found = stored(
        spark,
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(key).alias("key"),
            F.col(repository).alias("repository"),
            F.col(owner).alias("owner"),
            with_hashes(all_spans(text)).alias("spans"),
        ),
        "secret-spans",
    )
    examples = F.size(F.filter("judged", lambda j: j["example"]))
    return found.join(judged(found), "row", "left").select(
        F.col("key").alias(key),
        "spans",
        F.coalesce(F.size("judged") - examples, F.lit(0)).cast("bigint").alias("n_live"),
        F.coalesce(examples, F.lit(0)).cast("bigint").alias("n_example"),
    )


def masked(body: Column, stretches: Column) -> Column:
    """``body`` with a mark in place of its ``stretches`` (start, end), which come in order and may overlap.

    The text is cut before it is marked, one piece per slice of stretches: a text that
    grew with every mark would be copied for each."""

    def cut(piece: Column, begin: Column) -> Callable[[Column, Column], Column]:
        def add(done: Column, stretch: Column) -> Column:
            kept = F.substring(piece, done["at"] - begin + 1, stretch["start"] - done["at"])
            return F.struct(
                F.when(stretch["start"] >= done["at"], F.concat(done["out"], kept, F.lit(MARK)))
                .otherwise(done["out"])
                .alias("out"),
                F.greatest(done["at"], stretch["end"]).alias("at"),
            )

        return add

    def marked(part: Column, begin: Column, end: Column) -> Column:
        start = F.struct(F.lit("").alias("out"), begin.alias("at"))
        piece = F.substring(body, begin + 1, end - begin)
        return once(piece, lambda piece: F.aggregate(part, start, cut(piece, begin), lambda done: done["out"]))

    def joined(parts: Column) -> Column:
        """All slices marked, each from where those before it end, and the rest of the text."""
        ends = F.aggregate(
            parts,
            F.array(F.lit(0)),
            lambda done, part: F.concat(done, F.array(F.greatest(F.element_at(done, -1), F.array_max(part["end"])))),
        )
        return once(
            ends,
            lambda ends: F.concat(
                F.array_join(F.transform(parts, lambda part, n: marked(part, F.get(ends, n), F.get(ends, n + 1))), ""),
                F.substring(body, F.element_at(ends, -1) + 1, F.length(body)),
            ),
        )

    starts = F.sequence(F.lit(1), F.greatest(F.size(stretches), F.lit(1)), F.lit(SLICE))
    return once(F.transform(starts, lambda at: F.slice(stretches, at, SLICE)), joined)


def redacted(
    spark: SparkSession,
    docs: DataFrame,
    text: str = "text",
    repository: str = "source",
    owner: str = "source",
) -> DataFrame:
    """All documents, with every credential that is not a copied example replaced by a mark.

    Only documents with a candidate take part in the joins; all others pass
    through where they are read.
    """
    anything = F.coalesce(F.col(text).rlike("|".join(p.regex for p in PATTERNS)), F.lit(False))
    found = stored(
        spark,
        docs.where(anything).select(
            F.struct(*docs.columns).alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            F.col(repository).alias("repository"),
            F.col(owner).alias("owner"),
            with_hashes(all_spans(text)).alias("spans"),
        ),
        "secret-documents",
    )
    live = F.filter(F.coalesce("judged", F.array()), lambda j: ~j["example"])
    values = F.transform(live, lambda j: F.struct(j["span"]["value_start"].alias("start"), j["span"]["end"].alias("end")))
    clean = masked(F.col("doc")[text], F.sort_array(values))
    mended = (
        found.join(judged(found), "row", "left")
        .select("doc", clean.alias("clean"))
        .select(*[F.col("clean").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])
    )
    return docs.where(~anything).union(mended)
