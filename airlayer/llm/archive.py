"""A content-addressed archive of web captures.

Payload bytes are stored once, under their SHA-256 digest.  The exact header
block of every WARC record is stored beside them, and a join of the two gives
back each original record byte for byte.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlayer.llm.common import read_table
from airlayer.operators.lineage import work_root

BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def base32_sha1(data: str) -> F.Column:
    """SHA-1 of a binary column in upper-case base32: 40 hex digits in groups of
    ten, each group being eight base32 digits."""
    groups = [
        F.expr(f"lpad(conv(substring(sha1({data}), {at}, 10), 16, 32), 8, '0')") for at in (1, 11, 21, 31)
    ]
    return F.translate(F.concat(*groups), CONV_DIGITS, BASE32_DIGITS)


def field(name: str) -> F.Column:
    """A named field of a WARC header block, or null."""
    found = F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.nullif(found, F.lit(""))


def write_archive(pages: DataFrame, folder: str, captured_at: str, smallest_revisit: int = 0) -> None:
    """Archive the html of ``pages`` (page_id, url, html) in a new folder.

    Among captures with equal payloads of at least ``smallest_revisit`` bytes,
    the one with the smallest page_id is a response record and the others
    revisit it; a null page_id comes last, and of repeated page_ids one row
    responds.  Null html is an empty payload, a null url an empty address.
    """
    captures = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("payload_key", F.sha2("payload", 256))

    # Sorted and combined before the shuffle, so that copies travel once per task.
    captures.select("payload_key", "payload").dropDuplicates(["payload_key"]).write.parquet(
        os.path.join(folder, "payloads")
    )
    captures.select(
        "page_id", "url", "payload_key",
        F.octet_length("payload").cast("long").alias("size"),
        base32_sha1("payload").alias("sha1"),
        F.monotonically_increasing_id().alias("capture"),
    ).write.parquet(os.path.join(folder, "captures"))

    stored = pages.sparkSession.read.parquet(os.path.join(folder, "captures"))
    first = stored.groupBy("payload_key").agg(
        F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "capture")).alias("first")
    )
    revisits = (F.col("size") >= smallest_revisit) & (F.col("capture") != F.col("first.capture"))
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisits, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:capture:"), F.col("capture"), F.lit(">")),
        F.concat(F.lit("WARC-Page-ID: "), F.col("page_id")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisits, F.concat(F.lit("WARC-Refers-To: <urn:capture:"), F.col("first.capture"), F.lit(">"))),
        F.when(revisits, F.concat(F.lit("WARC-Refers-To-Page-ID: "), F.col("first.page_id"))),
        F.when(revisits, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Length: "), F.when(revisits, F.lit(0)).otherwise(F.col("size"))),
        F.lit("\r\n"),
    )
    stored.join(first, "payload_key").select(
        "payload_key", F.encode(lines, "UTF-8").alias("header")
    ).write.parquet(os.path.join(folder, "headers"))


def verified_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Stored payloads.  One that no longer matches its digest fails the job."""
    payloads = spark.read.parquet(os.path.join(folder, "payloads"))
    sound = F.sha2("payload", 256) == F.col("payload_key")
    return payloads.withColumn(
        "payload",
        F.when(sound, F.col("payload")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), "payload_key")).cast("binary")
        ),
    )


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every original WARC record: its header, its block and two line ends.

    The full payload stands beside it, for revisits too.
    """
    headers = spark.read.parquet(os.path.join(folder, "headers"))
    block = F.when(field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return headers.join(verified_payloads(spark, folder), "payload_key").select(
        F.concat("header", block, F.lit(b"\r\n\r\n")).alias("record"), "payload"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the session's shared work folder and read them back.

    All columns come from the restored records: types and page ids from their
    headers, sizes and digests from their full payloads.
    """
    archive = os.path.join(work_root(spark), f"archive-{uuid.uuid4().hex}")
    write_archive(read_table(spark, folder, "pages"), archive, "2026-01-01T00:00:00Z")
    # The header ends at the first empty line; a payload may hold lines like a header's.
    header = F.concat(F.substring_index(F.col("record").cast("string"), "\r\n\r\n", 1), F.lit("\r\n"))
    return restore_records(spark, archive).withColumn("header", header).select(
        field("WARC-Page-ID").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1("payload").alias("payload_digest"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To-Page-ID").cast("long").alias("refers_to"),
    )
