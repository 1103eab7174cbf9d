"""Web archives: writing WARC/1.1 records with Spark, and reading them back whole.

Pages become response records; a page whose payload equals that of a page with
a smaller key becomes a revisit of it.  Payloads carry chunked transfer framing,
and a record longer than ``SEGMENT_BYTES`` continues in further records.

Archives are read by splitting the files at the version line that starts every
record, so one large archive is shared out over many tasks.  The writer keeps
that line out of payloads by ending a transfer chunk in its middle.  Segments
are grouped by the record they continue, ordered by number and verified against
the stated total length; a group is never more than one record, because pages
that repeat a key are numbered in their record ids.

Defined results for odd input: a null page has an empty payload; equal payloads
under ``SHARED_BYTES`` are all stored in full; repeated rows are each archived; a
record that is cut short or lacks a segment is returned with ``intact`` false;
an empty table gives an archive without records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from procurelens.llm.stored import stored

VERSION = "WARC/1.1"
SHARED_BYTES = 100
SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def named(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The rows with a ``name`` of their own: the key, and a number where the key was used before."""
    again = stored(spark, rows.groupBy("key").count().where("count > 1").select(F.col("key").alias("again")), "repeated-keys")
    name = F.coalesce(F.col("key").cast("string"), F.lit("None"))
    if again.isEmpty():
        return rows.withColumn("name", name)
    same = F.col("key").eqNullSafe(F.col("again"))
    # Stored, so that every later step sees the same numbers.
    many = stored(
        spark, rows.join(again, same, "left_semi").withColumn("number", F.monotonically_increasing_id()), "numbered-pages"
    )
    plain = many.groupBy("key").agg(F.min("number").alias("number")).select("number", F.lit(True).alias("plain"))
    numbered = many.join(plain, "number", "left").withColumn(
        "name", F.when(F.col("plain"), name).otherwise(F.concat(name, F.lit(":copy:"), F.col("number")))
    )
    return rows.join(again, same, "left_anti").withColumn("name", name).unionByName(numbered.drop("number", "plain"))


def roles(spark: SparkSession, pages: DataFrame, key: str, url: str, html: str) -> DataFrame:
    """(name, url, html, digest, refers_to): which page each repeated payload refers to."""
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(
        F.col(key).alias("key"),
        F.col(url).alias("url"),
        payload.alias("html"),
        F.sha2(payload, 256).alias("digest"),
    )
    rows = named(spark, rows)
    repeated = stored(
        spark,
        rows.where(F.octet_length("html") >= SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min(F.expr("IF(key IS NULL, NULL, struct(key, name))")).alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("digest", "first"),
        "repeated-payloads",
    )
    return rows.join(repeated, "digest", "left").select(
        "name", "url", "html", "digest", F.expr("IF(key <=> first.key, NULL, first.name)").alias("refers_to")
    )


def pieces(data: bytes, size: int, also: list[int]) -> Iterator[bytes]:
    """``data`` cut at the given places and every ``size`` bytes, between characters."""
    cuts = {0, len(data), *also}
    for at in range(size, len(data), size):
        while at and data[at] & 0xC0 == 0x80:
            at -= 1
        cuts.add(at)
    ordered = sorted(cuts)
    return (data[a:b] for a, b in zip(ordered, ordered[1:], strict=False))


def chunked(payload: bytes) -> bytes:
    """The payload in HTTP chunked framing, free of the version line."""
    inside = [m.start() + len(VERSION) - 2 for m in re.finditer(re.escape(VERSION.encode()), payload)]
    framed = [b"%x\r\n%b\r\n" % (len(part), part) for part in pieces(payload, CHUNK_BYTES, inside)]
    return b"".join([*framed, b"0\r\n\r\n"])


def header(fields: dict[str, object]) -> bytes:
    lines = [VERSION, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def page_records(name: str, url: str | None, html: str, digest: str, first: str | None, date: str) -> Iterator[bytes]:
    """The record of one page, or its segments."""
    payload = html.encode()
    identity = f"<urn:page:{name}>"
    target = None if url is None else re.sub(r"[\x00-\x20]", "%20", url).replace(VERSION, "WARC%2F1.1")
    common = {"WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{digest}"}
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    kind = {"Content-Type": "application/http; msgtype=response"}
    if first is not None:
        block = status + b"Content-Length: %d\r\n\r\n" % len(payload)
        more = {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": PROFILE}
        start = {"WARC-Type": "revisit", "WARC-Record-ID": identity}
        yield header(start | common | more | kind | {"Content-Length": len(block)}) + block
        return
    block = status + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = list(pieces(block, SEGMENT_BYTES, []))
    for number, part in enumerate(parts, 1):
        if number == 1:
            fields = {"WARC-Type": "response", "WARC-Record-ID": identity} | common | kind
            fields |= {"WARC-Segment-Number": 1} if len(parts) > 1 else {}
        else:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<urn:page:{name}:segment:{number}>",
                "WARC-Date": date,
                "WARC-Segment-Origin-ID": identity,
                "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
            }
        yield header(fields | {"Content-Length": len(part)}) + part


def write_archives(
    spark: SparkSession, pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html"
) -> None:
    """Archive every page in uncompressed WARC files under ``path``."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [r for row in zip(*map(pa.Array.to_pylist, batch.columns), strict=True) for r in page_records(*row, date)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary()).cast(pa.string())], ["value"])

    # The text writer ends each record with the two line ends that WARC asks for.
    roles(spark, pages, key, url, html).mapInArrow(
        records, StructType([StructField("value", StringType())])
    ).write.option("lineSep", "\r\n\r\n").text(path)


def field(name: str) -> Column:
    """A header field's value, null where the record has none."""
    return F.nullif(F.regexp_extract("head", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1), F.lit(""))


def payload_of(block: bytes) -> bytes | None:
    """The HTTP body of a response block, chunked framing removed; null if it is cut short."""
    head, _, body = block.partition(b"\r\n\r\n")
    if not re.search(rb"(?im)^transfer-encoding:[ \t]*chunked", head):
        return body
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.match(rb"[0-9A-Fa-f]+", body[at:end]) if end >= 0 else None
        if size is None:
            return None
        length = int(size[0], 16)
        if not length:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + length])
        at = end + 2 + length + 2


@pandas_udf(BinaryType())
def payloads(blocks: pd.Series) -> pd.Series:
    return blocks.map(lambda parts: payload_of(b"".join(parts)))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, target_uri, refers_to, payload_digest, payload_bytes, payload, intact).

    A revisit has no payload of its own; its digest and length are those stated
    for the payload it refers to.
    """
    raw = spark.read.option("lineSep", f"{VERSION}\r\n").text(path).where("value <> ''")
    head = F.substring_index("value", "\r\n\r\n", 1)
    data = F.col("value").cast("binary")
    names = {
        "record_type": "WARC-Type",
        "record_id": "WARC-Record-ID",
        "target_uri": "WARC-Target-URI",
        "refers_to": "WARC-Refers-To",
        "stated_digest": "WARC-Payload-Digest",
        "origin": "WARC-Segment-Origin-ID",
        "segment": "WARC-Segment-Number",
        "total": "WARC-Segment-Total-Length",
        "length": "Content-Length",
    }
    records = raw.select(head.alias("head"), data.alias("data")).select(
        *[field(name).alias(alias) for alias, name in names.items()],
        F.expr("substring(data, octet_length(head) + 5)").alias("rest"),
    )
    records = records.select(
        *[c for c in names if c != "length"],
        F.expr("substring(rest, 1, CAST(length AS INT))").alias("block"),
        F.expr("octet_length(rest) >= CAST(length AS INT)").alias("complete"),
    )
    lone = records.where("segment IS NULL").select(
        "record_id", "record_type", "target_uri", "refers_to", "stated_digest",
        F.array("block").alias("blocks"), "complete",
    )
    whole = (
        records.where("segment IS NOT NULL")
        .withColumn("segment", F.col("segment").cast("int"))
        .groupBy(F.coalesce("origin", "record_id").alias("record_id"))
        .agg(
            *[
                F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
                for c in ("record_type", "target_uri", "refers_to", "stated_digest")
            ],
            F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"),
            F.max(F.col("total").cast("bigint")).alias("total"),
            F.min("complete").alias("complete"),
        )
        .select(
            "record_id", "record_type", "target_uri", "refers_to", "stated_digest",
            F.col("parts.block").alias("blocks"),
            F.expr(
                "complete AND total <=> aggregate(parts, 0L, (n, p) -> n + octet_length(p.block))"
            ).alias("complete"),
        )
    )
    stated = F.regexp_extract(F.col("blocks")[0].cast("string"), r"(?im)^Content-Length:[ \t]*(\d+)", 1)
    revisit = F.col("record_type") == "revisit"
    return (
        lone.union(whole)
        .withColumn("stated_bytes", F.when(revisit, stated.try_cast("bigint")))
        .withColumn("payload", payloads("blocks"))
        .select(
            "record_id",
            "record_type",
            "target_uri",
            "refers_to",
            F.when(revisit, F.regexp_replace("stated_digest", "^sha256:", ""))
            .otherwise(F.sha2("payload", 256))
            .alias("payload_digest"),
            F.when(revisit, F.col("stated_bytes"))
            .otherwise(F.octet_length("payload").cast("bigint"))
            .alias("payload_bytes"),
            F.when(~revisit, F.col("payload")).alias("payload"),
            F.expr(
                "complete AND payload IS NOT NULL AND (record_type = 'revisit' OR stated_digest IS NULL"
                " OR stated_digest = concat('sha256:', sha2(payload, 256)))"
            ).alias("intact"),
        )
    )
