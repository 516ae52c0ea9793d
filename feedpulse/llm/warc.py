"""WARC archives of web pages: a writer that stores equal payloads once, and a reader that survives damage.

The reader checks every record. After one that fails it looks for the next
compressed member or version line that starts a sound record, goes on from
there, and reports the bytes in between as quarantined.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.tables import read_table, record_batch, scratch_folder

REVISIT_BYTES = 1_000
RECORDS_PER_FILE = 10_000
ROWS_OUT = 200
READ_BYTES = 16_384
CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
START = re.compile(VERSION.pattern + rb"|\x1f\x8b\x08")
CHUNK = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")
CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\b")
DIGESTS = ("md5", "sha1", "sha256", "sha512")
RECORDS = (
    "path string, position long, length long, status string, record_type string, record_id string, "
    "refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"
)


def _lines(*parts: str | Column) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def _record(kind: Column, block: Column, date: str) -> Column:
    """The text of a page's record; ``kind`` is its type with the headers that belong to it."""
    return _lines(
        f"WARC/1.1{CRLF}WARC-Type: ", kind, f"{CRLF}WARC-Record-ID: <urn:page:", F.col("id"),
        f">{CRLF}WARC-Date: {date}{CRLF}WARC-Target-URI: ", F.col("url"), f"{CRLF}WARC-Payload-Digest: sha1:",
        F.col("digest"), f"{CRLF}Content-Type: application/http;msgtype=response{CRLF}Content-Length: ",
        F.octet_length(block).cast("string"), CRLF * 2, block, CRLF * 2,
    )


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column, a record's text, as a gzip member without its last byte, which is zero.

    A text that is NULL leaves the member that the column before has.
    """
    for batch in batches:
        *others, records = batch.columns
        for at in range(0, batch.num_rows, ROWS_OUT):
            members = []
            for i in range(at, min(at + ROWS_OUT, batch.num_rows)):
                record = records[i].as_py()
                member = others[-1][i].as_py() if record is None else gzip.compress(record.encode(), 1, mtime=0)[:-1]
                if record is not None and len(record) >= 1 << 22 and len(record.encode()) >= 1 << 24:
                    # The last byte counts units of 16 MB. An empty member after it ends in zero.
                    member = gzip.compress(record.encode(), 1, mtime=0) + gzip.compress(b"", mtime=0)[:-1]
                members.append(member)
            kept = [c.slice(at, ROWS_OUT) for c in others[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(members, pa.binary())], [*batch.schema.names[:-2], "member"])


def _records(pages: DataFrame, date: str) -> DataFrame:
    """One gzip member for each page, without its last byte."""
    html = F.coalesce("html", F.lit(""))
    digested = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]+", "%20").alias("url"),
        F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).cast("long").alias("bytes"), html.alias("html"),
    )
    # Small columns only: payload digests that more than one page has.
    kept = (
        digested.where(F.col("bytes") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    http = _lines(
        f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: ",
        F.col("bytes").cast("string"), CRLF * 2,
    )
    # Pages move to their digests as finished, compressed responses. Those that turn out to be revisits are written anew.
    small = "page_id long, id string, url string, digest string, bytes long"
    nothing = F.lit(None).cast("binary").alias("member")
    response = _record(F.lit("response"), F.concat(http, "html"), date).alias("record")
    responses = digested.select(*digested.columns[:-1], nothing, response).mapInArrow(_members, f"{small}, member binary")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    refers = _lines(
        f"revisit{CRLF}WARC-Profile: {PROFILE}{CRLF}WARC-Refers-To: <urn:page:", F.col("first").cast("string"), ">"
    )
    rows = responses.join(kept, "digest", "left")
    return rows.select("member", F.when(revisit, _record(refers, http, date)).alias("record")).mapInArrow(
        _members, "member binary"
    )


def write_warc(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per page to WARC files in the new folder ``path``, each record a gzip member.

    Of pages with equal HTML of at least 1000 bytes, the one with the largest
    ``page_id`` is a response and the others are revisits of it. NULL HTML is an
    empty payload, and a NULL ``page_id`` gives an id without a number. Repeated
    rows give repeated records; other columns are ignored.
    """
    # The writer ends each value with a separator, which is the last byte of a member.
    members = _records(pages, date).select(F.col("member").cast("string").alias("value"))
    members.write.option("maxRecordsPerFile", RECORDS_PER_FILE).option("lineSep", "\0").text(path)


def _unchunked(body: bytes) -> bytes:
    """An HTTP body without the lines that give the length of its chunks."""
    parts, at = [], 0
    while (size := CHUNK.match(body, at)) and int(size[1], 16):
        end = size.end() + int(size[1], 16)
        parts.append(body[size.end() : end])
        at = end + 2
    return b"".join(parts)


def _has_digest(payload: bytes, digest: str) -> bool:
    """Whether ``payload`` has the ``digest``, in hexadecimal or base 32; one in another form is not judged."""
    name, _, value = digest.rpartition(":")
    name, value = name.lower().replace("-", "") or "sha1", value.rstrip("=")
    if name not in DIGESTS:
        return True
    found = hashlib.new(name, payload).digest()
    forms = {len(form): form for form in (found.hex().upper(), base64.b32encode(found).decode().rstrip("="))}
    return forms.get(len(value), value.upper()) == value.upper()


def _parse(data: bytes, at: int) -> tuple[int, dict, bytes] | None:
    """End, headers and block of the plain record that starts at ``at``, or None if it fails a check."""
    head = data.find(b"\r\n\r\n", at)
    if not VERSION.match(data, at) or head < 0:
        return None
    lines = data[at:head].decode("utf-8", "replace").split(CRLF)[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = headers.get("content-length", "")
    end = head + 4 + int(size) if size.isascii() and size.isdigit() else len(data)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    block = data[head + 4 : end]
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and not _has_digest(payload := _payload(headers, block), digest):
        # Some writers take the digest of a chunked body after joining its chunks.
        chunked = CHUNKED.search(block[: len(block) - len(payload)])
        if not chunked or not _has_digest(_unchunked(payload), digest):
            return None
    return end + 4, headers, block


def _payload(headers: dict, block: bytes) -> bytes:
    """The block without its HTTP header, where it has one."""
    return block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block


def _member(data: bytes, at: int) -> tuple[int, Iterator[tuple[dict | None, bytes]]] | None:
    """End and contents of the gzip member that starts at ``at``, or None if it is torn or has bytes but no sound record."""
    member, pieces, end = zlib.decompressobj(31), [], at
    try:
        # In steps, since what follows the member is copied each time.
        while not member.eof and end < len(data):
            pieces.append(member.decompress(data[end : end + READ_BYTES]))
            end = min(end + READ_BYTES, len(data))
    except zlib.error:
        return None
    inner = b"".join(pieces)
    records = ((headers, block) for _, _, headers, block in salvage(inner, VERSION))
    first = list(itertools.islice(records, 2))  # a damaged stretch is followed by a sound record or by nothing
    if not member.eof or (inner and all(headers is None for headers, _ in first)):
        return None
    return end - len(member.unused_data), itertools.chain(first, records)


def salvage(data: bytes, start: re.Pattern = START) -> Iterator[tuple[int, int, dict | None, bytes]]:
    """Position, length, headers and block of each sound record; for a damaged stretch the headers are None.

    What lies in one gzip member has the member's position and length.
    """
    at = damaged = 0
    while at < len(data):
        if start is START and data.startswith(b"\x1f\x8b", at):
            found = _member(data, at)
        else:
            found = _parse(data, at)
            found = found and (found[0], [found[1:]])
        if found:
            if damaged < at:
                yield damaged, at - damaged, None, b""
            for headers, block in found[1]:
                yield at, found[0] - at, headers, block
            at = damaged = found[0]
        else:
            after = start.search(data, at + 1)
            at = after.start() if after else len(data)
    if damaged < len(data):
        yield damaged, len(data) - damaged, None, b""


def _row(path: str, at: int, length: int, headers: dict | None, block: bytes) -> tuple:
    if headers is None:
        return path, at, length, "quarantined", None, None, None, None, None, None, None
    http = re.search(rb"(?im)^content-length: *(\d+)", block.partition(b"\r\n\r\n")[0])
    kind, payload = headers.get("warc-type"), _payload(headers, block)
    size = int(http[1]) if kind == "revisit" and http else len(payload)
    names = ("warc-record-id", "warc-refers-to", "warc-target-uri", "warc-payload-digest")
    return path, at, length, "record", kind, *map(headers.get, names), size, None if kind == "revisit" else payload


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns, strict=True):
            found = (_row(path.as_py(), *x) for x in salvage(content.as_py()))
            while rows := list(itertools.islice(found, ROWS_OUT)):
                yield record_batch(rows, RECORDS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every sound record of the WARC files in ``path``, plain or in gzip members of one or more records.

    Damaged stretches are rows with ``status`` 'quarantined', their position and
    their length; inside a gzip member these are the member's. A file passes through one task, so files should stay below about
    a gigabyte. An empty file gives no row.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content").where("length(content) > 0")
    return files.mapInArrow(_read, RECORDS)


def _page(record_id: str) -> Column:
    return F.regexp_extract(record_id, r"(-?\d+)>$", 1)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report each page's record."""
    path = scratch_folder(spark, "warc")
    write_warc(read_table(spark, tables_dir, "pages"), path)
    records = read_warc(spark, path).where("status = 'record'")
    digest = F.coalesce(F.sha1("payload"), F.regexp_replace("payload_digest", "^sha1:", ""))
    return records.select(
        F.when(_page("record_id") != "", _page("record_id").cast("long")).alias("page_id"), "payload_bytes",
        digest.alias("payload_digest"), "record_type",
        F.when(F.col("refers_to").isNotNull(), _page("refers_to").cast("long")).alias("refers_to"),
    )
