"""A content-addressed archive of web records.

Payload bytes are stored once under their SHA-256 digest. Each record's WARC
header is stored apart, exactly as written, and names its payload by digest.
Records are put together again by a join. Both parts are Parquet tables below
one folder: ``headers`` and ``payloads``.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_END = "\r\n"
#: What a revisit record means: the same payload as the record it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(
    pages: DataFrame, folder: str, revisit_from_bytes: int = 100, captured_at: datetime | None = None
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) below ``folder``.

    All records carry the time ``captured_at``, or that of this call.

    A null html is an empty payload. Of records with equal payloads of at least
    ``revisit_from_bytes`` bytes, the one with the smallest page_id (nulls last)
    is the response and the others revisit it; of repeated rows, one is the
    response. Shorter payloads are always responses.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digested = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))

    (
        digested.groupBy("digest")
        .agg(F.any_value("payload").alias("payload"))
        .write.parquet(f"{folder}/payloads")
    )
    digested.select(
        F.monotonically_increasing_id().alias("record_no"), "page_id", "url", "digest",
        F.octet_length("payload").cast("long").alias("n_bytes"),
    ).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")

    order = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "record_no")
    firsts = (
        records.where(F.col("n_bytes") >= revisit_from_bytes)
        .groupBy("digest")
        .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    revisits = F.coalesce(F.col("first.record_no") != F.col("record_no"), F.lit(False))
    typed = records.join(firsts, "digest", "left").select(
        "record_no", "page_id", "url", "digest", "n_bytes",
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, F.col("first.page_id")).alias("refers_to"),
        F.when(revisits, F.col("first.record_no")).alias("refers_to_record"),
    )
    header = _header((captured_at or datetime.now(UTC)).astimezone(UTC), uuid.uuid4().hex)
    typed.select("*", header.alias("header")).write.parquet(f"{folder}/headers")


def _record_id(record_no: str, archive_id: str) -> Column:
    """A record's own address, made from the archive's id and the record's number in it."""
    digits = F.md5(F.concat_ws(":", F.lit(archive_id), record_no))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _digest_line() -> Column:
    return F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest")


def _header(captured_at: datetime, archive_id: str) -> Column:
    """The WARC header block of a typed record, up to and with its last line end; a null url has no line."""
    revisit = F.col("record_type") == "revisit"
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: "), _record_id("record_no", archive_id)),
        F.lit(f"WARC-Date: {captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", " ")),
        _digest_line(),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id("refers_to_record", archive_id))),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("n_bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws(LINE_END, *fields), F.lit(LINE_END))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive with its full payload, revisits included.

    ``payload_digest`` and ``payload_bytes`` are taken from the stored bytes, and
    ``verified`` tells whether they match the record's own header.
    """
    stored = spark.read.parquet(f"{folder}/payloads").select(
        F.col("digest").alias("stored_under"), "payload", F.sha2("payload", 256).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
    )
    headers = spark.read.parquet(f"{folder}/headers")
    named = F.contains("header", F.concat(F.lit(LINE_END), _digest_line(), F.lit(LINE_END)))
    intact = F.col("payload_digest").eqNullSafe(F.col("digest")) & (F.col("payload_bytes") == F.col("n_bytes"))
    return headers.join(stored, F.col("digest") == F.col("stored_under"), "left").select(
        "page_id", "url", "record_type", "refers_to", "header", "payload", "payload_digest", "payload_bytes",
        (intact & named).alias("verified"),
    )


def record_text(records: DataFrame) -> DataFrame:
    """(page_id, record): each record as it stands in a WARC file, header, payload and closing lines."""
    end = F.encode(F.lit(LINE_END), "UTF-8")
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.encode(F.lit(""), "UTF-8"))
    return records.select("page_id", F.concat(F.encode("header", "UTF-8"), end, body, end, end).alias("record"))
