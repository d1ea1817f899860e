"""A web archive that stores each payload once.

An archive is a folder with two Parquet tables.  ``payloads`` holds the bytes
of each distinct payload under their SHA-256; ``records`` holds the exact
header of every WARC record with the digest of its payload.  Joining the two
gives the original records back, byte for byte.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.plans import storage

#: A record refers to an earlier one with an equal payload from this many bytes on.
LEAST_REVISIT = 100

_PAGE = "urn:page:"
_CONTENT = "urn:sha256:"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(pages: DataFrame, folder: str, date: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> None:
    """Archives one WARC record per page in the new folder ``folder``.

    The payload is the page's content in UTF-8, empty for null.  Of pages with
    equal payloads of ``LEAST_REVISIT`` bytes or more, the one with the
    smallest id is a response and the others are revisits that refer to it;
    all other records are responses.  ``date`` is the records' WARC date.
    Ids are integers; a page without one is a response whose record is named by
    the digest of its URL and payload.  Line breaks in URLs are percent-encoded
    and a null URL is empty.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    pages = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    pages.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(posixpath.join(folder, "payloads"))
    facts = pages.select("id", "url", "digest", F.length("payload").cast("long").alias("size"))
    first = facts.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.min("id").alias("first"))
    first = storage.cut_lineage(spark, first, storage.job_root(spark, "web-archive"))
    records = facts.join(first, "digest", "left").withColumn("revisit", F.coalesce(F.col("first") < F.col("id"), F.lit(False)))
    records.select(_header(date).alias("header"), "digest").write.parquet(posixpath.join(folder, "records"))


def _header(date: str) -> Column:
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    revisit = F.concat(F.lit(f"WARC-Profile: {_PROFILE}\r\nWARC-Refers-To: <{_PAGE}"), F.col("first"), F.lit(">\r\n"))
    content = F.sha2(F.concat_ws(" ", "digest", "url"), 256)
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <"),
        F.coalesce(F.concat(F.lit(_PAGE), F.col("id")), F.concat(F.lit(_CONTENT), content)),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        url,
        F.lit("\r\nWARC-Payload-Digest: sha256:"),
        F.col("digest"),
        F.lit("\r\n"),
        F.when(F.col("revisit"), revisit).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.when(F.col("revisit"), 0).otherwise(F.col("size")) + len(_HTTP),
        F.lit(f"\r\n\r\n{_HTTP}"),
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's records, one row each.

    ``page_id`` (null for pages without one), ``url``, ``record_type`` and ``refers_to`` (a page id; null
    for responses) are read from the record's header.  ``payload``,
    ``payload_bytes`` and ``payload_digest`` belong to the full payload, for
    revisits too.  ``record`` is the whole WARC record as written to a file.
    Stored bytes whose digest has changed raise an error.
    """
    records = spark.read.parquet(posixpath.join(folder, "records"))
    stored = spark.read.parquet(posixpath.join(folder, "payloads"))
    actual = F.sha2("payload", 256)
    checked = F.when(actual == F.col("digest"), actual).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    stored = stored.select("digest", "payload", F.length("payload").cast("long").alias("payload_bytes"), checked.alias("payload_digest"))

    def field(pattern: str) -> Column:
        return F.regexp_extract("header", rf"\r\n{pattern}", 1)

    kind = field(r"?WARC-Type: (\w+)")
    own = F.when(kind == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.join(stored, "digest").select(
        field(rf"WARC-Record-ID: <{_PAGE}(-?\d+)>").try_cast("long").alias("page_id"),
        field(r"WARC-Target-URI: ([^\r]*)").alias("url"),
        kind.alias("record_type"),
        F.when(kind == "revisit", field(rf"WARC-Refers-To: <{_PAGE}(-?\d+)>").cast("long")).alias("refers_to"),
        "payload_bytes",
        "payload_digest",
        "payload",
        F.concat(F.col("header").cast("binary"), own, F.lit(b"\r\n\r\n")).alias("record"),
    )
