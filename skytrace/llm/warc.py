"""Legacy ARC archives converted to WARC.

An ARC file is a version block and then records, each a header line and as
many bytes as the line declares.  Version 1 lines have five fields, version 2
lines ten.  The converter gives every record what WARC asks for and ARC lacks:
an identifier, an ISO timestamp, a type and digests.  Of records with equal
payloads, the earliest is the response and later ones revisit it.

WARC records end with two line breaks, so Spark's text writer, told to
separate rows by them, writes valid archives with its usual commit protocol.
Files, gzipped or not, are read whole and split by declared lengths, never by
searching.  They are read twice: first for digests alone, which tell the
revisits, then to convert each file with the list of its own.  So payloads are
never staged or shuffled by themselves.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.staging import staged

# Fields of a header line by version; both end with the length.
ARC_FIELDS = {
    1: ("url", "ip", "date", "type", "length"),
    2: ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
LEAST_REVISIT = 100
RECORDS_PER_FILE = 1_000
BATCH_BYTES = 32 << 20
BREAK = "\r\n\r\n"

REPEATABLE = "file string, offset bigint, date string, payload_digest string"
RECORDS = "record_id string, type string, target string, date string, refers_to string, payload_digest string, headers binary, payload binary"


def _header(line: bytes, version: int) -> dict[str, str] | None:
    """The fields of a header line, or None if it isn't one."""
    values = line.decode("utf-8", "replace").split(" ")
    names = ARC_FIELDS[version]
    if len(values) != len(names) or not values[-1].isdigit() or not (values[2].isdigit() and len(values[2]) == 14):
        return None
    return dict(zip(names, values))


def parse_arc(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """``(offset, header, body)`` of each capture.  Bytes that no header line
    declares, as after a damaged record, come as one record without a URL."""
    version, at, lost = 1, 0, None

    def unclaimed(end: int):
        if lost is not None and content[lost:end].strip():
            yield lost, {"url": "", "ip": "", "date": "", "type": ""}, content[lost:end]

    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end]
        if line.startswith(b"filedesc:"):
            # The version line follows the header line of the first record.
            found = content[end + 1 : end + 2]
            version = int(found) if found in (b"1", b"2") else version
            # A version block's own line has the fields of version 1 or 2.
            header = _header(line, 1) or _header(line, 2)
        else:
            header = _header(line, version)
        if header is None:
            lost = at if lost is None and line.strip() else lost
            at = end + 1
            continue
        yield from unclaimed(at)
        lost, start = None, end + 1
        stop = min(start + int(header["length"]), len(content))
        if not line.startswith(b"filedesc:"):
            yield at, header, content[start:stop]
        at = stop + 1
    yield from unclaimed(len(content))


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """Response headers, with their closing blank line, and the payload."""
    if not body.startswith(b"HTTP/"):
        return b"", body
    cut = body.find(b"\r\n\r\n")
    return (body, b"") if cut < 0 else (body[: cut + 4], body[cut + 4 :])


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def _tables(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows in batches of some ``BATCH_BYTES``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, bytes))
        if size >= BATCH_BYTES:
            yield _table(held, schema)
            held, size = [], 0
    yield _table(held, schema)


def _plain(content: bytes) -> bytes:
    """The content of an archive file, compressed or not."""
    return gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The ARC files of a folder: ``path`` and ``content``."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def record_id(file: str, offset: int) -> str:
    """The same identifier for the same place in the same archive."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{offset}')}>"


def warc_date(date: str) -> str:
    """An ARC date as WARC writes it; one that is no date counts as 1970."""
    try:
        return dt.datetime.strptime(date, "%Y%m%d%H%M%S").isoformat() + "Z"
    except ValueError:
        return "1970-01-01T00:00:00Z"


def _repeatable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, date and digest of the captures that may be or have revisits."""
    for batch in batches:
        for file, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            rows = []
            for offset, header, body in parse_arc(_plain(content)):
                payload = split_http(body)[1]
                if header["url"] and len(payload) >= LEAST_REVISIT:
                    rows.append((file, offset, warc_date(header["date"]), hashlib.sha256(payload).hexdigest()))
            yield _table(rows, REPEATABLE)


def _converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records(file: str, content: bytes, revisits: list[dict] | None) -> Iterator[tuple]:
        first = {r["offset"]: record_id(r["first"]["file"], r["first"]["offset"]) for r in revisits or ()}
        for offset, header, body in parse_arc(_plain(content)):
            headers, payload = split_http(body)
            digest, refers_to = hashlib.sha256(payload).hexdigest(), first.get(offset)
            kind = "revisit" if refers_to else "response" if header["url"] else "resource"
            target = header["url"] or f"urn:arc:{offset}"
            yield record_id(file, offset), kind, target, warc_date(header["date"]), refers_to, digest, headers, b"" if refers_to else payload

    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("path", "content", "revisits"))):
            yield from _tables(records(*(value.as_py() for value in row)), RECORDS)


def to_records(files: DataFrame) -> DataFrame:
    """WARC records of the captures in ARC files (``path``, ``content``).

    Payloads of at least ``LEAST_REVISIT`` bytes that occur more than once are
    stored with their earliest capture (ties: by file and offset); the others
    refer to it.  Captures without a URL become ``resource`` records."""
    places = staged(files.mapInArrow(_repeatable, REPEATABLE), "digests")
    repeated = (
        places.groupBy("payload_digest")
        .agg(F.min(F.struct("date", "file", "offset")).alias("first"), F.count(F.lit(1)).alias("captures"))
        .where("captures > 1")
        .select("payload_digest", "first")
    )
    later = places.join(repeated, "payload_digest").where((F.col("file") != F.col("first.file")) | (F.col("offset") != F.col("first.offset")))
    # A file's list is never longer than the file itself.
    revisits = later.groupBy(F.col("file").alias("path")).agg(F.collect_list(F.struct("offset", "first")).alias("revisits"))
    return files.join(staged(revisits, "revisits"), "path", "left").mapInArrow(_converted, RECORDS)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC 1.1 files into the new folder ``path``."""

    def field(name: str, value) -> F.Column:
        return F.concat(F.lit(f"\r\n{name}: "), value)

    block = F.concat("headers", "payload")
    http = F.when(F.octet_length("headers") > 0, "application/http; msgtype=response").otherwise("application/octet-stream")
    profile = F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head = F.concat(
        F.lit("WARC/1.1"),
        field("WARC-Type", F.col("type")),
        field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("target")),
        F.when(F.col("type") == "revisit", F.concat(field("WARC-Refers-To", F.col("refers_to")), field("WARC-Profile", profile))).otherwise(""),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        field("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(block, 256))),
        field("Content-Type", http),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit(BREAK),
    )
    rows = records.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
    rows.write.option("lineSep", BREAK).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip")


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record."""
    at = 0
    while at < len(content):
        if not content.startswith(b"WARC/", at):
            raise ValueError(f"no WARC record at byte {at}")
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + 4
        at = start + int(fields["content-length"])
        yield fields, content[start:at]
        at += len(BREAK)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records(content: bytes) -> Iterator[tuple]:
        for fields, block in parse_warc(_plain(content)):
            headers, payload = split_http(block)
            digest = fields["warc-payload-digest"].removeprefix("sha256:")
            if fields["warc-type"] != "revisit" and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
            yield (
                fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"], fields["warc-date"],
                fields.get("warc-refers-to"), digest, headers, payload,
            )

    for batch in batches:
        for content in batch.column("content"):
            yield from _tables(records(content.as_py()), RECORDS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records in all WARC files of a folder; payloads are checked
    against their digests."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(_records, RECORDS)


def with_referred(records: DataFrame, name: str, *values: str) -> DataFrame:
    """``records`` (``record_id``, ``type``, ``refers_to`` and others) with
    ``name``: a struct of the ``values`` of the response that a revisit refers
    to, null for all other records."""
    first = records.where("type = 'response'").select(F.col("record_id").alias("refers_to"), F.struct(*values).alias(name))
    return records.join(first, "refers_to", "left")


def convert(spark: SparkSession, arc_path: str, warc_path: str) -> None:
    """Convert a folder of ARC files to a new folder of WARC files."""
    write_warc(to_records(read_arc(spark, arc_path)), warc_path)
