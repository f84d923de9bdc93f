"""Write web pages as WARC 1.1 archives and read archives back, damaged ones too.

Writing: a record ends with two line breaks, so a text table whose rows are
records and whose line separator is two line breaks *is* an archive; Spark
writes it to any store. Of pages with equal payloads only one is stored in
full, the others are revisit records that refer to it.

Reading: files are parsed record by record. When a check fails (version line,
header, length or block digest), the reader looks for the next gzip member or
version line after the damage, goes on from there, and reports the bytes in
between as a gap. A file is read whole by one task, so archives should be
rolled at a moderate size, as ``write_archives`` does.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.scratch import written
from tidemark.session import run_folder, table_path

# Records per file for payloads up to so many bytes: about 256 MB a file. A larger payload has a file of its own.
RECORDS_PER_FILE = {64 << 10: 4_000, 1 << 20: 250, 16 << 20: 16}
STEP = 16 << 10
BREAK = "\r\n"
_VERSION = b"WARC/1."
_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
_GZIP = b"\x1f\x8b\x08"
_START = re.compile(b"|".join(re.escape(start) for start in (_VERSION, _GZIP)))
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "file string, start long, end long, gap string, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_digest string, payload_bytes long, payload binary"
)


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1: every 20 bits become four characters."""
    digits = F.sha1(data)
    quads = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    """A header line; nothing for a null value. Line breaks in values become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit(BREAK)), F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def archive_records(pages: DataFrame) -> DataFrame:
    """The WARC record of each row of ``pages`` (page_id, url, html) as text in ``value``, and its page's ``size`` in bytes.

    The page with the largest id among equal payloads is the response;
    repeated rows of that id are responses too. A null html is an empty
    payload; a null id counts as smaller than any other.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"))
    holders = pages.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("pages"))
    # Few payloads repeat: their table is small next to the pages, and written, so the planner knows its size.
    holders = written(holders.filter("pages > 1").select(F.col("digest").alias("repeated"), "holder"), "repeated-payloads")
    pages = pages.join(holders, F.col("digest") == F.col("repeated"), "left")
    revisit = F.col("repeated").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    size = F.octet_length("html")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), size, F.lit(BREAK * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    return pages.select(
        F.concat(
            F.lit(f"WARC/1.1{BREAK}"),
            _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            _header("WARC-Record-ID", _record_id(F.col("page_id"))),
            _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            _header("WARC-Target-URI", F.col("url")),
            _header("WARC-Profile", F.when(revisit, _REVISIT)),
            _header("WARC-Refers-To", F.when(revisit, _record_id(F.col("holder")))),
            _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            _header("WARC-Block-Digest", F.concat(F.lit("sha1:"), base32_sha1(block.cast("binary")))),
            F.lit(f"Content-Type: application/http; msgtype=response{BREAK}"),
            _header("Content-Length", F.octet_length(block)),
            F.lit(BREAK),
            block,
        ).alias("value"),
        size.alias("size"),
    )


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` as plain WARC files to a new folder.

    A file is read back as one value, so pages are written by size, and files
    of larger ones take fewer records (``RECORDS_PER_FILE``).
    """

    def limit(size: Column) -> Column:
        return F.coalesce(*[F.when(size <= most, most) for most in RECORDS_PER_FILE], F.lit(0))

    records = archive_records(pages)
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    found = {row["most"] for row in pages.select(limit(size).alias("most")).distinct().collect()}
    # The folder has to exist, also without pages.
    for most in sorted(found) or [0]:
        chosen = records.filter(limit(F.col("size")) == most).select("value")
        writer = chosen.write.mode("append").option("lineSep", BREAK * 2)
        writer.option("maxRecordsPerFile", RECORDS_PER_FILE.get(most, 1)).text(path)


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in lines}


def _parse(data: bytes, at: int) -> tuple[int, dict[str, str], bytes] | str:
    """(end, fields, block) of the record at ``at``, or why there is none."""
    if not data.startswith(_VERSION, at):
        return "no version line"
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        return "header has no end"
    if _VERSION_LINE.search(data, at + len(_VERSION), head):
        return "header is cut off"
    fields = _fields(data[at:head])
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return "no content length"
    end = head + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return "block has another length"
    block = data[head + 4 : end]
    method, _, digest = fields.get("warc-block-digest", "").partition(":")
    if method.lower() == "sha1" and digest.upper() != _digest(block):
        return "block digest differs"
    return end + 4, fields, block


def _member(data: bytes, at: int) -> tuple[int, bytes] | str:
    """(end, content) of the gzip member at ``at``, or why there is none."""
    reader, content, rest = zlib.decompressobj(31), [], memoryview(data)
    # Small steps: the reader copies what it is given beyond the member's end.
    for end in range(at + STEP, len(data) + STEP, STEP):
        try:
            content.append(reader.decompress(rest[end - STEP : end]))
        except zlib.error:
            return "gzip member is damaged"
        if reader.eof:
            return min(end, len(data)) - len(reader.unused_data), b"".join(content)
    return "gzip member is cut off"


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """Records and gaps of one archive as (start, end, gap reason, fields, block), in file order.

    Together they cover the file. Members may be gzipped or plain, also mixed.
    """
    at, lost, reason = 0, -1, ""
    while at < len(data):
        member = _member(data, at) if data.startswith(_GZIP, at) else None
        if member is None:
            found = _parse(data, at)
            records = [] if isinstance(found, str) else [found[1:]]
            end = found if isinstance(found, str) else found[0]
        elif isinstance(member, str):
            records, end = [], member
        else:
            inner = list(salvage(member[1]))
            records = [(fields, block) for _, _, gap, fields, block in inner if gap is None]
            broken = next((gap for _, _, gap, _, _ in inner if gap), "gzip member is empty")
            end = member[0]
            if len(records) < max(1, len(inner)):
                yield at, end, broken, {}, b""
        if isinstance(end, str):
            if lost < 0:
                lost, reason = at, end
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost >= 0:
            yield lost, at, reason, {}, b""
            lost = -1
        for fields, block in records:
            yield at, end, None, fields, block
        at = end
    if lost >= 0:
        yield lost, len(data), reason, {}, b""


def _row(file: str, start: int, end: int, gap: str | None, fields: dict[str, str], block: bytes) -> dict:
    head, split, payload = block.partition(b"\r\n\r\n")
    if gap is None and not (split and head.startswith(b"HTTP/")):
        head, payload = b"", block
    length = _fields(head).get("content-length") if fields.get("warc-type") == "revisit" else None
    return {
        "file": file,
        "start": start,
        "end": end,
        "gap": gap,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
        "payload_bytes": None if gap else int(length) if length and length.isdigit() else len(payload),
        "payload": None if gap else payload,
    }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in the folder ``path``, and a row with ``gap`` set for each damaged range.

    ``start`` and ``end`` are byte positions in the file (of the member, if
    gzipped). A revisit has no payload; its payload_bytes is the full size
    that its HTTP header states. Empty files give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    rows.append(_row(file.as_py(), *found))
                    size += found[1] - found[0]
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    longs, binary = {"start", "end", "payload_bytes"}, {"payload"}
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    schema = pa.schema([(n, pa.int64() if n in longs else pa.binary() if n in binary else pa.string()) for n in names])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list each page's record."""
    path = run_folder(spark, "page-archives")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html"), path)

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "gap",
    )
