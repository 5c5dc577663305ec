"""Content-addressed WARC archive.

An archive is two tables. `payloads` holds each distinct payload once under its SHA-256
digest, `records` holds the exact header of every record and the digest of its payload. A join
on the digest gives the original records back, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.corpus import read_table
from strata.session import new_run_dir

#: Payloads of at least so many bytes are revisited when they come again.
MIN_REVISIT_BYTES = 0
CAPTURED_AT = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:%s>"


def base32_sha1(data: Column) -> Column:
    """SHA-1 as 32 characters of RFC 4648 base32: five hexadecimal digits are four of them."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _uri(url: str) -> Column:
    """A URL that can't end its header line: control characters are percent-encoded, byte by byte."""
    controls = [*range(32), 127]
    out = F.coalesce(url, F.lit(""))
    kept = F.when(out.rlike("[\\x00-\\x1f\\x7f]"), _replaced(out, {chr(c): f"%{c:02X}" for c in controls}))
    return kept.otherwise(out)


def _replaced(text: Column, by: dict[str, str]) -> Column:
    for old, new in by.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def write_archive(pages: DataFrame, path: str, captured_at: str = CAPTURED_AT, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write a record for each row of `pages` (page_id, url, html) under `path`.

    The payload is html in UTF-8, a null one is empty. Of the records with equal payloads the
    one with the smallest page_id is the response and the others revisit it. Repeats of that
    row are responses too, and a record without a page_id revisits the response if there is one.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    addressed = pages.select("page_id", _uri("url").alias("url"), payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    # Copies meet within each task before the shuffle, so a payload of many pages travels once
    # per task. A second digest and the length verify that equal addresses mean equal bytes.
    sha1 = F.sha1("payload")
    stored = addressed.groupBy("digest").agg(
        F.first("payload").alias("payload"), F.min("page_id").alias("first_id"), F.min(sha1).alias("least"), F.max(sha1).alias("most"))
    same = F.when(F.col("least") == F.col("most"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("different payloads under digest "), "digest")))
    stored.select("digest", same.alias("payload"), "first_id").write.parquet(f"{path}/payloads")

    firsts = pages.sparkSession.read.parquet(f"{path}/payloads").select("digest", "first_id", F.length("payload").alias("size"))
    captures = addressed.select("page_id", "url", "digest", base32_sha1(F.col("payload")).alias("sha1"))
    revisits = (F.col("size") >= min_bytes) & F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    http = F.format_string("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n", "size")
    name = F.coalesce(F.col("page_id").cast("string"), F.lit("unknown"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisits, F.lit("revisit")).otherwise(F.lit("response")),
        F.format_string(f"\r\nWARC-Record-ID: {RECORD_ID}\r\nWARC-Date: {captured_at}\r\nWARC-Target-URI: ", name), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(revisits, F.format_string(f"\r\nWARC-Refers-To: {RECORD_ID}\r\nWARC-Profile: {REVISIT_PROFILE}",
                                         F.col("first_id").cast("string"))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.length(http) + F.when(revisits, F.lit(0)).otherwise(F.col("size"))).cast("string"), F.lit("\r\n\r\n"), http)
    captures.join(firsts, "digest").select("page_id", "digest", header.alias("header")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its payload: (page_id, header, payload, payload_bytes, payload_digest, intact, record).

    `record` is the record as a WARC file holds it. `intact` tells whether the payload still
    has the digest it is stored under. What is not selected is not read.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest", "payload", F.length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"), (F.sha2("payload", 256) == F.col("digest")).alias("intact"))
    body = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return (spark.read.parquet(f"{path}/records").join(payloads, "digest")
            .withColumn("record", F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n"))))


def header_field(name: str) -> Column:
    """A field of `header`, null if it is not there."""
    found = F.regexp_extract("header", f"\r\n{name}: ([^\r]*)", 1)
    return F.when(found != "", found)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and list its records."""
    path = new_run_dir(spark, "web-archive")
    write_archive(read_table(spark, source_dir, "pages"), path)
    before, after = RECORD_ID.split("%s")
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", header_field("WARC-Type").alias("record_type"),
        F.regexp_extract(header_field("WARC-Refers-To"), f"{before}(.*){after}", 1).cast("long").alias("refers_to"), "intact")
