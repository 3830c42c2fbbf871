"""A content-addressed archive of WARC records.

Payload bytes are stored once each, under their SHA-256 digest. The header block of every record is stored apart, byte
for byte. Records are put together again by a join on the digest, which is checked against the bytes on the way.

Among records with equal payloads of at least ``REVISIT_BYTES``, the one with the smallest page_id is a ``response`` and
the others are ``revisit`` records that refer to it. Smaller payloads are always responses.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smallest payload for which a revisit record is worth its header.
REVISIT_BYTES = 100


#: What a revisit record states: its payload is that of the record it refers to.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: Column) -> Column:
    """A UUID URN made from the page's id, so that a rerun writes the same records."""
    parts = F.regexp_replace(F.md5(page_id.cast("string")), r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", r"$1-$2-$3-$4-$5")
    return F.concat(F.lit("<urn:uuid:"), parts, F.lit(">"))


def header(kind: Column, refers_to: Column, bytes_in_block: Column, date: str) -> Column:
    """Header block of a page's record, with its closing empty line; a field without a value is left out."""
    nameless = F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.coalesce(record_id(F.col("page_id")), nameless)),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        F.coalesce(line("WARC-Refers-To", record_id(refers_to)), F.lit("")),
        F.when(kind == "revisit", line("WARC-Profile", F.lit(IDENTICAL_PAYLOAD))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", bytes_in_block.cast("string")),
        F.lit("\r\n"),
    )


def write_archive(pages: DataFrame, path: str, captured_at: datetime | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as the tables ``headers`` and ``payloads`` under the unused folder ``path``.

    ``captured_at`` is the date that all records bear, in UTC; by default, it is now. A null html is an empty payload, a null url leaves its header line out, other columns are ignored. Rows equal in
    page_id are records of their own; if their page_id is the smallest of a payload, all of them are responses. Rows
    with a null page_id are responses unless another page has their payload. Only digests and ids are grouped, so a
    payload that a third of all pages share is no hot spot.
    """
    date = captured_at or datetime.now(UTC)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    first = records.groupBy(F.col("payload_digest").alias("digest")).agg(F.min("page_id").alias("first_id"))
    headers = records.drop("payload").join(first, F.col("payload_digest") == F.col("digest")).drop("digest")
    revisit = (F.col("payload_bytes") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    kind = F.when(revisit, "revisit").otherwise("response")
    headers = headers.withColumns({"record_type": kind, "refers_to": F.when(revisit, F.col("first_id"))})
    stored = F.when(F.col("record_type") == "revisit", 0).otherwise(F.col("payload_bytes"))
    headers = headers.withColumn("header", header(F.col("record_type"), F.col("refers_to"), stored, f"{date:%Y-%m-%dT%H:%M:%SZ}"))
    headers.select("page_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "header").write.parquet(f"{path}/headers")
    # Joined and made distinct on the same keys, so that payload bytes are exchanged once.
    known = lambda page_id: F.coalesce(page_id, F.lit(-(2**63)))
    first = first.select(known("first_id").alias("_first"), "digest")
    kept = records.select(known("page_id").alias("_page"), "payload_digest", "payload")
    kept = kept.join(first, (F.col("_page") == F.col("_first")) & (F.col("payload_digest") == F.col("digest")))
    kept.dropDuplicates(["_page", "payload_digest"]).select("digest", "payload").write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive with its header, payload and, as a WARC file holds it, ``record``.

    ``payload`` is the full payload of revisits too, taken from the response they refer to. A payload whose bytes don't
    match its digest stops the job.
    """
    sound = F.sha2("payload", 256) == F.col("digest")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    payloads = spark.read.parquet(f"{path}/payloads").select("digest", F.when(sound, F.col("payload")).otherwise(damaged).alias("payload"))
    headers = spark.read.parquet(f"{path}/headers")
    records = headers.join(payloads, headers["payload_digest"] == payloads["digest"], "left").drop("digest")
    missing = F.raise_error(F.concat(F.lit("missing payload "), F.col("payload_digest"))).cast("binary")
    records = records.withColumn("payload", F.coalesce("payload", missing))
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.withColumn("record", F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n")))
