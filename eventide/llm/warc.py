"""Web archives that store each payload once.

Pages become WARC records. Records with equal payloads keep one response, and the others
become revisit records that refer to it. Archives are written by Spark's text writer with one
record per "line", so they work on any store that Spark reaches, as gzip files that any WARC
reader can open.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import saved
from eventide.session import scratch_path

VERSION = "WARC/1.1\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads below this size are stored in full each time; a revisit would save nothing.
LEAST_BYTES = 100
_RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                  "payload_digest string, payload string")


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                   least_bytes: int = LEAST_BYTES) -> None:
    """Write a WARC record for every row of (page_id, url, html) to gzip archives in ``path``.

    Headers are grouped by payload digest to find the smallest page_id of each payload that
    occurs again; joined to that table, its record becomes the response and the others become
    revisits. Every record gets fresh headers. A null html is an empty payload, a null url an
    empty one; white space in a URL is written as %20. Rows repeated with the same page_id are
    responses. A null page_id is written as response. ``date`` stands in every record.
    """
    text = F.coalesce(F.col("html").cast("string"), F.lit(""))
    headers = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
                           text.alias("payload"), F.octet_length(text).alias("size"), F.sha2(text, 256).alias("digest"))
    originals = saved(headers.filter(F.col("size") >= least_bytes).groupBy("digest")
                      .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
                      .filter("copies > 1").select("digest", "original"))
    records = headers.join(originals, "digest", "left")
    revisit = F.coalesce(F.col("page_id") > F.col("original"), F.lit(False))
    records.select(_record(revisit, date)).write.text(path, compression="gzip", lineSep="\n")


def _record(revisit: Column, date: str) -> Column:
    """The record's text without its last line feed, which the writer adds."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    return F.concat(
        F.lit(VERSION + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), number, F.lit(">\r\nWARC-Target-URI: "), F.col("url"),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {IDENTICAL}\r\nWARC-Refers-To: <urn:page:"),
                                 F.col("original").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        length.cast("string"), F.lit("\r\n\r\n"), http, F.when(revisit, "").otherwise(F.col("payload")),
        F.lit("\r\n\r")).alias("value")


def _field(head: bytes, name: bytes) -> bytes | None:
    found = re.search(rb"(?:^|\r\n)" + name + rb": ([^\r]*)", head)
    return found and found[1]


def _parse(record: bytes, with_payload: bool) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    http, _, payload = block[:int(_field(head, b"Content-Length"))].partition(b"\r\n\r\n")
    number = lambda name: int(x) if (x := (_field(head, name) or b"<urn:page:>")[10:-1]) else None
    kind = _field(head, b"WARC-Type").decode()
    if kind == "revisit":
        size, digest, payload = int(_field(http, b"Content-Length")), _field(head, b"WARC-Payload-Digest")[7:].decode(), None
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    text = payload.decode() if with_payload and payload is not None else None
    return number(b"WARC-Record-ID"), _field(head, b"WARC-Target-URI").decode(), kind, number(b"WARC-Refers-To"), size, digest, text


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in ``path``, whatever text their payloads hold.

    Size and digest are measured on the payload of a response and read from the headers of a
    revisit, whose ``payload`` is null. ``with_payload`` false leaves all payloads null.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A file is read whole and in order, so pieces that the separator cut out of a
        # payload are joined again until the record has its stated length.
        held, missing, rows, size = [], 0, [], 0

        def result():
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        names = [x.split()[0] for x in _RECORD_SCHEMA.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            for piece in batch["value"]:
                piece = piece.as_py()
                if not held:
                    if not piece:
                        continue  # before the first separator of a file
                    head = piece.find(b"\r\n\r\n")
                    missing = head + 4 + int(_field(piece[:head], b"Content-Length")) + 4
                else:
                    piece = VERSION.encode() + piece
                held.append(piece)
                missing -= len(piece)
                if missing <= 0:
                    rows.append(_parse(b"".join(held), with_payload))
                    size += len(rows[-1][-1] or "") + 200
                    held = []
                    if size > 4_000_000:
                        yield result()
                        rows, size = [], 0
        if rows:
            yield result()

    pieces = spark.read.text(path, lineSep=VERSION).select(F.col("value").cast("binary").alias("value"))
    return pieces.mapInArrow(records, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit the payload of the response that it refers to."""
    responses = records.filter("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload").alias("original"))
    revisits = records.filter("record_type = 'revisit'").join(responses, "refers_to", "left")
    filled = revisits.select(*[F.col("original").alias(c) if c == "payload" else F.col(c) for c in records.columns])
    return records.filter("record_type = 'response'").union(filled)


#: Which pages are responses and which revisit an earlier one, in DuckDB SQL.
PAGE_RECORDS_SQL = """
WITH headers AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages),
firsts AS (
  SELECT *, CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY payload_digest) ELSE page_id END AS first
  FROM headers)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN first = page_id THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN first <> page_id THEN first END AS refers_to
FROM firsts
"""


def archive_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list the records that the archives hold."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
