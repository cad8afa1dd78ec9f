"""Web archives: writing WARC files and reading them back, damaged or not.

The writer gives each page one record. Of pages with equal payloads of at least
100 bytes, the one with the smallest page_id is stored and the others become
revisit records that refer to it.

The reader checks each record's version line, header, length and payload hash.
Where a check fails it searches for the next place that holds a whole record
header (or, in a compressed file, the next gzip member), goes on from there, and
reports the bytes in between as a gap. One task reads one archive file, so files
must fit into a task's memory; the writer bounds them by ``records_per_file``.

Rules for odd rows: a null html counts as empty; a null url is written as
about:blank, and white space in a url as %20; rows without a page_id are left out.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.llm.copies import mark_copies
from panelmill.sources.tables import read_table
from panelmill.sources.workspace import materialize, run_dir

VERSION = b"WARC/1."
SHARED_BYTES = 100
RECORDS_PER_FILE = 2000
SCHEMA = (
    "file string, offset long, length long, problem string, record_id string, record_type string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)
_KINDS = (
    pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.string(), pa.string(),
    pa.int64(), pa.binary(),
)
_NAMES = [part.split()[0] for part in SCHEMA.split(", ")]


def write_archive(pages: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write pages (page_id, url, html) as WARC files into a new folder.

    Every record ends in two line breaks, which Spark's text writer puts after
    each row, so the files go to any storage that Spark can write.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.where("page_id is not null").select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"))
    hashed = rows.select("page_id", F.when(F.octet_length("html") >= SHARED_BYTES, F.unhex(F.sha2("html", 256))).alias("key"))
    # Written first, so that the planner knows how small this table is.
    revisits = materialize(
        mark_copies(hashed, "page_id", "key").where("page_id <> first_id").select("page_id", "first_id").distinct(),
        run_dir(pages.sparkSession, "revisits"),
    )
    record = rows.join(revisits, "page_id", "left").withColumn(
        "http",
        F.concat(
            F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.octet_length("html"), F.lit("\r\n\r\n")
        ),
    )
    again = F.col("first_id").isNotNull()
    block = F.concat("http", F.when(again, "").otherwise(F.col("html")))
    refers = F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
        F.col("first_id"), F.lit(">\r\n"),
    )
    text = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("page_id"),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.lit("about:blank")),
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.sha2("html", 256), F.lit("\r\n"), F.when(again, refers).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit("\r\n\r\n"), block,
    )
    record.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).text(path)


def _header(data: bytes, at: int) -> tuple[dict[str, str], int] | None:
    """Fields of a header that starts at ``at`` and the place after it."""
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        return None
    fields = {}
    for line in data[at:end].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            return None
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    return fields, end + 4


def _record(data: bytes, at: int) -> tuple[tuple, int] | str:
    """The record at ``at`` and the place after it, or what is wrong with it."""
    if not data.startswith(VERSION, at):
        return "no version line"
    header = _header(data, at)
    if header is None or not header[0].get("content-length", "").isdigit() or "warc-type" not in header[0]:
        return "bad header"
    fields, body = header
    end = body + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return "wrong length"
    payload, size = data[body:end], None
    if fields.get("content-type", "").startswith("application/http"):
        http = _header(data, body)
        if http is None or http[1] > end:
            return "bad HTTP header"
        payload, size = data[http[1] : end], http[0].get("content-length")
    digest = fields.get("warc-payload-digest", "")
    if fields["warc-type"] == "revisit":
        payload = None
    elif digest.startswith("sha256:") and digest[7:] != hashlib.sha256(payload).hexdigest():
        return "wrong payload hash"
    full = int(size) if payload is None and size and size.isdigit() else None if payload is None else len(payload)
    found = (
        fields.get("warc-record-id"), fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-refers-to"),
        digest.partition(":")[2] or None, full, payload,
    )
    return found, end + 4


def _plausible(data: bytes, at: int) -> bool:
    """True if a whole record header starts at ``at``."""
    header = _header(data, at)
    return header is not None and "warc-type" in header[0] and header[0].get("content-length", "").isdigit()


def salvage_records(data: bytes) -> Iterator[tuple]:
    """Records and gaps of uncompressed archive bytes, in order: offset, length,
    problem (null for a record) and the record's fields."""
    at = 0
    while at < len(data):
        found = _record(data, at)
        if not isinstance(found, str):
            yield (at, found[1] - at, None, *found[0])
            at = found[1]
            continue
        after = data.find(VERSION, at + 1)
        while after >= 0 and not _plausible(data, after):
            after = data.find(VERSION, after + 1)
        after = after if after >= 0 else len(data)
        yield (at, after - at, found, *[None] * 7)
        at = after


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """A whole gzip member at ``at`` and the place after it."""
    reader = zlib.decompressobj(31)
    try:
        out = reader.decompress(memoryview(data)[at:])
    except zlib.error:
        return None
    return (out, len(data) - len(reader.unused_data)) if reader.eof else None


def salvage_members(data: bytes) -> Iterator[tuple]:
    """Like salvage_records, for files of gzip members; offsets are those of the members."""
    at = 0
    while at < len(data):
        member = _member(data, at)
        if member is not None:
            for _, _, *rest in salvage_records(member[0]):
                yield (at, member[1] - at, *rest)
            at = member[1]
            continue
        after = data.find(b"\x1f\x8b\x08", at + 1)
        while after >= 0 and _member(data, after) is None:
            after = data.find(b"\x1f\x8b\x08", after + 1)
        after = after if after >= 0 else len(data)
        yield (at, after - at, "damaged gzip member", *[None] * 7)
        at = after


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(batch.column(0), batch.column(1), strict=True):
            data = content.as_py()
            found = salvage_members(data) if data.startswith(b"\x1f\x8b") else salvage_records(data)
            rows, held = [], 0
            for row in found:
                rows.append((file.as_py(), *row))
                held += row[1]
                if held > 1 << 22:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), _KINDS, strict=True)], _NAMES)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archive files in a folder.

    A row with a ``problem`` is a gap of ``length`` bytes at ``offset`` of
    ``file``; all others are records. A revisit has no payload, but its size and
    hash. Log the gaps with ``where("problem is not null")``.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read, SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to an archive and read back: size, hash and kind of each."""
    path = run_dir(spark, "archive") + "/warc"
    write_archive(read_table(spark, data_dir, "pages"), path)
    page = r"^<urn:page:(-?[0-9]+)>$"
    return read_archive(spark, path).where("problem is null").select(
        F.regexp_extract("record_id", page, 1).cast("long").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.regexp_extract("refers_to", page, 1).cast("long")).alias("refers_to"),
    )
