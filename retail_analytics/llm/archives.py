"""Web archives (WARC): writing pages, and reading that survives damage.

``write_archives`` stores each page as a record in a gzip member of its own.
Pages with equal payloads are stored once; the others are ``revisit`` records
that refer to it.  Spark's text writer puts the files in place, so that any file
system Spark knows will do and a repeated task leaves no half-written file.  It
ends each row with a separator; a gzip member of less than 16 MB ends with a
zero byte, and that byte is the separator.

``read_archives`` checks every record: the member's checksum, the header, the
lengths and the payload's digest.  After a failed check it searches for the next
gzip member or version line that starts a valid record and goes on from there,
also within a member that holds several records or unpacks only in part.  The bytes
between are returned as a row of kind ``gap``, never silently lost.

A null payload counts as empty.  Records with a null id are written without one.
Repeated rows are written each.  An empty table gives an empty archive.  Very long
payloads are written and read whole, one at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics.llm.tables import sized
from retail_analytics.session import new_run_dir
from retail_analytics.sources.snapshots import materialize

RECORDS = pa.schema(
    [
        ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("kind", pa.string()),
        ("reason", pa.string()), ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
        ("uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ]
)
_DDL = (
    "path string, offset long, length long, kind string, reason string, record_type string, record_id string,"
    " refers_to string, uri string, payload_digest string, payload_bytes long, payload binary"
)
_START = re.compile(rb"\x1f\x8b\x08|WARC/\d")
_END = b"\r\n\r\n"
#: Bytes after which a task begins a new archive, as each is later read as one value.
_FILE_BYTES = 64_000_000


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str | None, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One uncompressed record.  With ``refers_to`` the payload itself is left out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + _END
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id and f"<urn:page:{record_id}>",
        "WARC-Refers-To": refers_to and f"<urn:page:{refers_to}>",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Target-URI": uri and re.sub(r"\s", "%20", uri),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"\r\n{name}: {value}" for name, value in fields.items() if value)
    return b"WARC/1.1" + head.encode() + _END + block + _END


def member(data: bytes) -> bytes:
    """``data`` as a gzip member that ends with a zero byte."""
    pack = lambda part: (z := zlib.compressobj(1, zlib.DEFLATED, 31)).compress(part) + z.flush()
    packed = pack(data)
    return packed if packed[-1] == 0 else packed + pack(b"")


def write_archives(df: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write rows of ``record_id`` (long), ``uri`` and ``payload`` (text) to a new folder.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest id holds the payload and the others refer to it.
    """
    df = df.select("record_id", "uri", F.coalesce("payload", F.lit("")).alias("payload")).withColumn("sha", F.sha1("payload"))
    first = (
        df.where(F.octet_length("payload") >= least_bytes)
        .groupBy("sha")
        .agg(F.max("record_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("sha", "first")
    )
    rows = df.join(sized(materialize(first)), "sha", "left").select(
        "record_id", "uri", "payload", F.when(F.col("first") != F.col("record_id"), F.col("first")).alias("refers_to")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, size = lambda value: None if value is None else str(value), 0
        for batch in batches:
            out, files = [], []
            for record_id, uri, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                out.append(member(record(text(record_id), uri, payload.encode(), text(refers_to), date))[:-1])
                files.append(size // _FILE_BYTES)
                size += len(out[-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), pa.array(files, pa.int64())], ["member", "part"])

    members = rows.mapInArrow(run, "member binary, part long").select(F.col("member").cast("string").alias("value"), "part")
    members.write.partitionBy("part").option("lineSep", "\0").text(folder)


def _inflate(data: memoryview, at: int) -> tuple[bytes, int, str | None]:
    """The content of the gzip member at ``at``, where it ends, and what is wrong with it.

    Of a damaged or cut-off member, all that unpacks before the damage is content.
    """
    unpack, out, step = zlib.decompressobj(31), [], 65_536
    while not unpack.eof:
        if at >= len(data):
            return b"".join(out), at, "gzip member is cut off"
        part, before = data[at : at + step], unpack.copy()
        try:
            out.append(unpack.decompress(part))
        except zlib.error:
            if step == 1:
                return b"".join(out), at, "gzip member is damaged"
            unpack, step = before, max(1, step // 16)
            continue
        at += len(part) - len(unpack.unused_data)
    return b"".join(out), at, None


def _parse(data: bytes | memoryview, at: int) -> tuple[dict, int]:
    """The record at ``at``, and where it ends; ``ValueError`` if a check fails."""
    head = bytes(data[at : at + 65_536])
    end = head.find(_END)
    if not re.match(rb"WARC/\d\.\d\r\n", head) or end < 0:
        raise ValueError("no record header")
    pairs = (line.partition(b":") for line in head[:end].split(b"\r\n")[1:])
    fields = {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    start = at + end + 4
    stop = start + int(fields["content-length"])
    if bytes(data[stop : stop + 4]) != _END:
        raise ValueError("record does not end where its header says")
    payload, size = bytes(data[start:stop]), None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(_END)
        stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        size = int(stated[1]) if stated else None
    kind, stated = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    found = digest(payload)
    if kind != "revisit" and stated and stated != found:
        raise ValueError("payload does not match its digest")
    bare = lambda name: fields.get(name, "").strip("<>").removeprefix("urn:page:") or None
    return {
        "record_type": kind, "record_id": bare("warc-record-id"), "refers_to": bare("warc-refers-to"),
        "uri": fields.get("warc-target-uri"), "payload_digest": stated or found,
        "payload_bytes": size if kind == "revisit" else len(payload), "payload": payload,
    }, stop + 4


def _unpacked(content: bytes) -> Iterator[dict]:
    """The valid records of a member's content, and the gaps between them."""
    at, gap, reason = 0, None, None
    while at < len(content) or gap is not None:
        one = None
        if at < len(content):
            try:
                one, end = _parse(content, at)
            except ValueError as error:
                if gap is None:
                    gap, reason = at, str(error)
                following = content.find(b"WARC/", at + 1)
                at = following if following >= 0 else len(content)
                continue
        if gap is not None:
            yield {"kind": "gap", "reason": f"{reason} (unpacked bytes {gap} to {at})"}
            gap = None
        if one:
            yield one | {"kind": "record"}
            at = end


def _rows_at(data: memoryview, at: int) -> tuple[list[dict], int, str | None]:
    """The rows of what starts at ``at``, where it ends, and what is wrong with it if the
    search for the next record must go on from here."""
    if data[at : at + 3] != b"\x1f\x8b\x08":
        try:
            found, end = _parse(data, at)
        except ValueError as error:
            return [], at, str(error)
        return [found | {"kind": "record"}], end, None
    content, end, wrong = _inflate(data, at)
    rows = list(_unpacked(content))
    if not any(row["kind"] == "record" for row in rows) and (rows or wrong):
        return [], at, wrong or rows[0]["reason"]
    return rows if not wrong else [row for row in rows if row["kind"] == "record"], end, wrong


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive, and the gaps between them.

    Records of a gzip member have the place of the member, and so has the gap that follows
    those saved from a damaged one.  A gap inside a member that unpacks says which bytes of
    its content are lost.
    """
    view, at, gap, reason = memoryview(data), 0, None, None
    while at < len(data):
        rows, end, wrong = _rows_at(view, at)
        if gap is not None and (rows or not wrong):
            yield {"kind": "gap", "offset": gap, "length": at - gap, "reason": reason}
            gap = None
        for row in rows:
            yield row | {"offset": at, "length": end - at}
        if wrong:
            if gap is None:
                gap, reason = at, wrong
            following = _START.search(data, max(at + 1, end))
            end = following.start() if following else len(data)
        at = end
    if gap is not None:
        yield {"kind": "gap", "offset": gap, "length": len(data) - gap, "reason": reason}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid record and per gap of all files in ``folder``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, held = [], 0
                for row in salvage(content.as_py()):
                    rows.append(row | {"path": path})
                    held += len(row.get("payload", b""))
                    if held > 16_000_000:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(run, _DDL)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    folder = new_run_dir(spark, "archives")
    write_archives(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload")), folder)
    return (
        read_archives(spark, folder)
        .where("kind = 'record'")
        .select(
            F.col("record_id").cast("long").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            F.col("refers_to").cast("long").alias("refers_to"),
        )
    )
