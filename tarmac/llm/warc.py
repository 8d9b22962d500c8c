"""A content-addressed archive of web records.

Payload bytes are stored once under their SHA-256 digest; record headers are
stored apart, byte for byte. Joining the two gives the original WARC records.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.llm.words import utf8
from tarmac.plans.sink import join
from tarmac.plans.workspace import fresh_dir

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = re.compile(rb"\r\nWARC-Record-ID: <urn:page:(-?\d+)>\r\n")
_TYPE = re.compile(rb"\r\nWARC-Type: (\w+)\r\n")
_REFERS_TO = re.compile(rb"\r\nWARC-Refers-To: <urn:page:(-?\d+)>\r\n")
_DIGEST = re.compile(rb"\r\nWARC-Payload-Digest: sha1:([A-Z2-7]{32})\r\n")


def _header(page: int | None, url: str | None, date: str, digest: str, size: int, refers_to: int | None) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    lines += [f"WARC-Record-ID: <urn:page:{page}>"] if page is not None else []
    # A line break inside a URL would end the header field.
    lines += [f"WARC-Target-URI: {re.sub(r'[\r\n]', lambda m: f'%{ord(m[0]):02X}', url)}"] if url else []
    lines += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"] if refers_to is not None else []
    lines += ["Content-Type: text/html", f"Content-Length: {size if refers_to is None else 0}", "", ""]
    return "\r\n".join(lines).encode()


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html) under the new folder ``path``.

    Writes ``records`` (header, content: digest) and ``payloads`` (content,
    payload). Of equal payloads of at least ``min_revisit_bytes``, the record
    with the smallest page_id is the response and the others revisit it. A null
    html is an empty payload. Records without a page_id are always responses;
    records that repeat the smallest page_id are responses too.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = [x or b"" for x in utf8(batch.column("html"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(map(len, payloads), pa.int64()),
                 pa.array([b32encode(sha1(x).digest()).decode() for x in payloads], pa.string()),
                 pa.array([sha256(x).digest() for x in payloads], pa.binary())],
                ["page_id", "url", "size", "digest", "content"])

    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "size", "refers_to")))
            out = [_header(page, url, date, digest, size, refers) for page, url, digest, size, refers in rows]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), batch.column("content")],
                                             ["header", "content"])

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    listed = stored(pages.mapInArrow(digests, "page_id long, url string, size long, digest string, content binary"),
                    "digests")
    first = listed.groupBy("content").agg(F.min("page_id").alias("first"))
    refers = F.when((F.col("size") >= min_revisit_bytes) & (F.col("page_id") != F.col("first")), F.col("first"))
    (listed.join(first, "content").withColumn("refers_to", refers)
     .mapInArrow(headers, "header binary, content binary").write.parquet(join(path, "records")))
    # Copies meet map-side first, so a very common payload crosses the network once per task.
    payload = F.coalesce("html", F.lit("")).cast("binary")
    (pages.select(F.unhex(F.sha2(payload, 256)).alias("content"), payload.alias("payload"))
     .groupBy("content").agg(F.first("payload").alias("payload")).write.parquet(join(path, "payloads")))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(header, payload) of every record in the archive: the stored header and the whole payload it stands for."""
    records = spark.read.schema("header binary, content binary").parquet(join(path, "records"))
    payloads = spark.read.schema("content binary, payload binary").parquet(join(path, "payloads"))
    return records.join(payloads, "content").select("header", "payload")


def warc_record(header: str = "header", payload: str = "payload") -> F.Column:
    """The bytes of the original WARC record; a revisit has no body."""
    body = F.when(F.instr(F.decode(header, "UTF-8"), "\r\nWARC-Type: revisit\r\n") > 0, F.lit(b"")).otherwise(F.col(payload))
    return F.concat(F.col(header), body, F.lit(b"\r\n\r\n"))


def record_listing(restored: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) from records read back.

    Hashes every payload again and fails if one isn't what its header says.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda m: m and int(m[1])
        for batch in batches:
            rows = []
            for header, payload in zip(batch.column("header").to_pylist(), batch.column("payload").to_pylist()):
                digest = b32encode(sha1(payload).digest())
                if digest != _DIGEST.search(header)[1]:
                    raise ValueError(f"the payload differs from its record: {header[:300]!r}")
                rows.append((number(_ID.search(header)), len(payload), digest.decode(),
                             _TYPE.search(header)[1].decode(), number(_REFERS_TO.search(header))))
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return restored.mapInArrow(
        parse, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new folder under the shared checkpoint folder, and list the records read back."""
    spark = pages.sparkSession
    path = fresh_dir(spark, "archive")
    write_archive(pages, path)
    return record_listing(read_archive(spark, path))
