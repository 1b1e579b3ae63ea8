"""Web archives in which equal payloads are stored once and later copies refer to them.

Headers, without payloads, meet by payload digest; of the pages with one payload, that with the
largest id is written as a response and the others as revisits of it.  Every record gets a new
header.  Spark's text writer stores the records, so each archive file is one gzip stream of WARC 1.1
records, and a lost task writes its own file again.

A null payload is an empty one, and empty payloads are equal.  A null URL leaves its header field
out; control characters and spaces in a URL are dropped.  A page without an id is a response of its
own.  Rows that repeat both page id and payload are treated alike: all responses, or all revisits.
Every record has an id of its own all the same; those of repeated rows are random, and revisits of such
a response name its page and payload only.  An empty table gives no records.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.storage import read_table
from shelfcast.session import fresh_path

END = "\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = {"record": "WARC-Record-ID", "type": "WARC-Type", "url": "WARC-Target-URI",
          "digest": "WARC-Payload-Digest", "refers": "WARC-Refers-To", "length": "Content-Length",
          "payload": "X-Payload-Length", "page": "X-Page-ID", "refers_page": "X-Refers-To-Page-ID"}
#: Most records of one archive file; a file is read by one task.
RECORDS_PER_ARCHIVE = 20_000


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1: every 5 of the 40 hexadecimal digits make 4 base32 digits."""
    digits = F.sha1(text.cast("binary"))
    fours = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.upper(F.concat(*fours)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """The (page_id, digest) that are no sole response: revisits of a page with a larger id, or repeated rows.

    ``refers_to`` is the page with the largest id and the same payload, null for that page itself;
    ``repeated`` and ``refers_to_repeated`` tell whether several rows have the pair, or its response's.
    """
    pairs = (headers.where(F.col("page_id").isNotNull()).groupBy("page_id", "digest")
             .agg((F.count(F.lit(1)) > 1).alias("repeated")))
    originals = (pairs.groupBy("digest").agg(F.max(F.struct("page_id", "repeated")).alias("last"),
                                             F.min("page_id").alias("smallest"))
                 .where("smallest < last.page_id or last.repeated").drop("smallest"))
    return pairs.join(originals, "digest").select(
        "page_id", "digest", "repeated", F.col("last.repeated").alias("refers_to_repeated"),
        F.when(F.col("page_id") < F.col("last.page_id"), F.col("last.page_id")).alias("refers_to"))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(":"), F.col("digest"), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """One header line; nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{FIELDS.get(name, name)}: "), value, F.lit(END)), F.lit(""))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of (page_id, url, html) as gzip archives under ``path``."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                         base32_sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    known = resolve_revisits(pages.select("page_id", "digest"))
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.lit("")).otherwise(F.concat(F.lit(HTTP_HEAD), "html"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                        "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = F.concat(
        F.lit("WARC/1.1" + END),
        _field("type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _field("record", F.coalesce(
            F.when(~F.coalesce("repeated", F.lit(False)), _record_id(F.col("page_id"))),
            F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        _field("page", F.col("page_id").cast("string")), _field("WARC-Date", now),
        _field("url", F.regexp_replace("url", r"[\x00-\x20\x7F]", "")),
        _field("digest", F.concat(F.lit("sha1:"), "digest")),
        _field("refers", F.when(~F.col("refers_to_repeated"), _record_id(F.col("refers_to")))),
        _field("refers_page", F.col("refers_to").cast("string")),
        _field("WARC-Profile", F.when(revisit, F.lit(SAME_PAYLOAD))),
        _field("payload", F.octet_length("html").cast("string")),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("length", F.octet_length("block").cast("string")), F.lit(END))
    (pages.join(known, ["page_id", "digest"], "left").withColumn("block", block)
     .select(F.concat(head, "block").alias("value"))
     .write.option("lineSep", END + END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
     .option("zlib.compress.level", "BEST_SPEED").text(path))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields[FIELDS["length"]]))
        stream.read(4)


class _Unzipped(io.RawIOBase):
    """A gzip file held as bytes, unpacked a little at a time."""

    def __init__(self, packed: memoryview):
        self._packed, self._at, self._zip = packed, 0, zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, into) -> int:
        while not self._zip.eof:
            data = self._zip.unconsumed_tail
            if not data:
                data = self._packed[self._at:self._at + (1 << 16)]
                self._at += len(data)
            out = self._zip.decompress(data, len(into))
            if out or not len(data):
                into[:len(out)] = out
                return len(out)
        return 0


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record; size and digest of a response are taken from its payload as stored."""

    def number(fields: dict[str, str], name: str) -> int | None:
        return int(fields[FIELDS[name]]) if FIELDS[name] in fields else None

    def row(fields: dict[str, str], block: bytes) -> dict:
        digest, size = fields[FIELDS["digest"]].removeprefix("sha1:"), int(fields[FIELDS["payload"]])
        payload = None
        if fields[FIELDS["type"]] == "response":
            payload = block.partition(b"\r\n\r\n")[2]
            digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        return {"record_id": fields[FIELDS["record"]], "page_id": number(fields, "page"), "url": fields.get(FIELDS["url"]),
                "payload_bytes": size, "payload_digest": digest,
                "record_type": fields[FIELDS["type"]], "refers_to": number(fields, "refers_page"),
                "refers_to_record": fields.get(FIELDS["refers"]),
                "payload": payload if with_payload else None}

    schema = pa.schema({"record_id": pa.string(), "page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(),
                        "payload_digest": pa.string(), "record_type": pa.string(),
                        "refers_to": pa.int64(), "refers_to_record": pa.string(), "payload": pa.binary()})

    def parse(batches):
        for batch in batches:
            for packed in batch.column(0):
                stream = io.BufferedReader(_Unzipped(memoryview(packed.as_buffer())), 1 << 16)
                rows = []
                for fields, block in parse_records(stream):
                    rows.append(row(fields, block))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(parse, "record_id string, page_id bigint, url string, payload_bytes bigint, "
                               "payload_digest string, record_type string, refers_to bigint, "
                               "refers_to_record string, payload binary"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with equal payloads stored once, and list the records read back."""
    path = fresh_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
