"""Web archives: converts legacy ARC files to WARC, and reads WARC files.

An ARC file starts with a block that names its version, and the version fixes which fields
each record's header line has. The line ends with the length of what follows. WARC needs
more than ARC has, so record identifiers, ISO timestamps, record types and SHA-1 digests
are made from what is there. Of records with the same payload one is stored in full and
the others refer to it.

Executors write archives with Spark's text writer: a WARC record is a row, and the two
line ends that close it are the line separator.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdscore.llm.tables import keep

# Fields of a record's header line by ARC version. A URL may hold spaces; the others do not.
ARC_FIELDS = {
    1: ["url", "ip", "date", "mime", "length"],
    2: ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WARC_END = "\r\n\r\n"
_BATCH_BYTES = 8 << 20


def digest(data: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _open(content: bytes) -> BinaryIO:
    """The archive's bytes, unpacked as they are read if it is compressed."""
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 16) if content[:2] == b"\x1f\x8b" else raw


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its blank line, and payload; without a header all is payload."""
    if block.startswith(b"HTTP/"):
        end = block.find(b"\r\n\r\n")
        if end >= 0:
            return block[: end + 4], block[end + 4 :]
    return b"", block


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """Records of one ARC file in order, without its version block.

    A record cut off by the file's end is marked truncated. Lines between records that are
    no header are skipped.
    """
    source = _open(content)
    fields = ARC_FIELDS[1]
    number = 0
    while line := source.readline():
        if not line.strip():
            continue
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text.startswith("filedesc://"):
            block = source.read(int(text.rsplit(" ", 1)[1]))
            fields = ARC_FIELDS[2 if block.startswith(b"2") else 1]
            continue
        values = text.rsplit(" ", len(fields) - 1)
        if len(values) < len(fields) or not values[-1].isdigit():
            continue
        record = dict(zip(fields, values, strict=True))
        size = int(record["length"])
        block = source.read(size)
        head, payload = _split_http(block)
        day = (record["date"] + "0" * 14)[:14]
        number += 1
        yield {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {number} {text}')}>",
            "url": record["url"],
            "ip": record["ip"],
            "date": f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:]}Z",
            "mime": record["mime"],
            "http_header": head.decode("utf-8", "replace"),
            "payload_bytes": len(payload),
            "payload_digest": digest(payload),
            "header_digest": digest(head),
            "block_digest": digest(block),
            "truncated": len(block) < size,
            "header_bytes": len(head),
            "block": block,
        }


def warc_records(name: str, content: bytes) -> Iterator[dict]:
    """Records of one WARC file in order. payload_digest is made anew from a stored payload."""
    source = _open(content)
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            continue
        named = {}
        while (line := source.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            named[key.strip().lower()] = value.strip()
        block = source.read(int(named.get("content-length", 0)))
        head, payload = _split_http(block)
        stored = named.get("warc-type") != "revisit"
        yield {
            "record_id": named.get("warc-record-id"),
            "record_type": named.get("warc-type"),
            "url": named.get("warc-target-uri"),
            "date": named.get("warc-date"),
            "refers_to": named.get("warc-refers-to"),
            "http_header": head.decode("utf-8", "replace"),
            "payload_bytes": len(payload) if stored else None,
            "payload_digest": digest(payload) if stored else named.get("warc-payload-digest", "").removeprefix("sha1:"),
            "payload": payload,
        }


def _read(spark: SparkSession, path: str, parse, schema: str, columns: list[str]) -> DataFrame:
    """Records of all archive files under path, a file per task at least."""
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    types = {c.split()[0]: kinds[c.split()[1]] for c in schema.split(", ")}
    wanted = [n for n in names if n in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], types[n]) for n in wanted], wanted)

        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, size = [], 0
                for record in parse(name.as_py().rsplit("/", 1)[-1], content.as_py()):
                    rows.append({n: record[n] for n in wanted})
                    size += record["payload_bytes"] or 0
                    if size > _BATCH_BYTES or len(rows) == 10_000:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    return files.mapInArrow(run, ", ".join(f"{n} {next(c.split()[1] for c in schema.split(', ') if c.split()[0] == n)}" for n in wanted))


ARC_SCHEMA = (
    "record_id string, url string, ip string, date string, mime string, http_header string, payload_bytes long, "
    "payload_digest string, header_digest string, block_digest string, truncated boolean, header_bytes long, block binary"
)
WARC_SCHEMA = (
    "record_id string, record_type string, url string, date string, refers_to string, http_header string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def read_arc(spark: SparkSession, path: str, without: tuple[str, ...] = ()) -> DataFrame:
    """Records of the ARC files under path, with the fields that WARC needs."""
    return _read(spark, path, arc_records, ARC_SCHEMA, [c.split()[0] for c in ARC_SCHEMA.split(", ") if c.split()[0] not in without])


def read_warc(spark: SparkSession, path: str, without: tuple[str, ...] = ()) -> DataFrame:
    """Records of the WARC files under path; a revisit has no payload_bytes and an empty payload."""
    return _read(spark, path, warc_records, WARC_SCHEMA, [c.split()[0] for c in WARC_SCHEMA.split(", ") if c.split()[0] not in without])


def revisits(records: DataFrame, rank: Column, least_bytes: int = 0) -> DataFrame:
    """Records whose payload another record has too: record_id, and id, url and date of the one to refer to.

    The record with the lowest rank holds the payload; of equal ranks, that with the lowest
    id. Payloads under least_bytes are stored every time.
    """
    known = keep(
        records.where(F.col("payload_bytes") >= least_bytes).select(
            "payload_digest", "payload_bytes", "record_id", F.struct(rank.alias("rank"), "record_id", "url", "date").alias("own")
        ),
        "archived",
    )
    shared = keep(
        known.groupBy("payload_digest", "payload_bytes").agg(F.min("own").alias("first"), F.count("*").alias("n")).where("n > 1"),
        "shared",
    )
    return keep(
        known.join(shared, ["payload_digest", "payload_bytes"])
        .where("record_id <> first.record_id")
        .select("record_id", F.col("first.record_id").alias("first_id"), F.col("first.url").alias("first_url"), F.col("first.date").alias("first_date")),
        "revisits",
    )


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def convert(spark: SparkSession, arc_path: str, warc_path: str, rank: Column | None = None, least_bytes: int = 0) -> None:
    """Write the ARC files under arc_path as WARC files into the new folder warc_path.

    rank orders records with equal payloads, see revisits(); by default the earliest
    capture holds the payload. It may use every column of read_arc() but `block`.
    """
    rank = F.col("date") if rank is None else rank
    copies = revisits(read_arc(spark, arc_path, without=("block",)), rank, least_bytes)
    records = read_arc(spark, arc_path).join(copies, "record_id", "left")
    copy, http = F.col("first_id").isNotNull(), F.col("header_bytes") > 0
    block = F.when(copy, F.substring("block", F.lit(1), F.col("header_bytes").cast("int"))).otherwise(F.col("block"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(copy, "revisit").when(http, "response").otherwise("resource")),
        _line("WARC-Record-ID", F.col("record_id")),
        _line("WARC-Date", F.col("date")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-IP-Address", F.col("ip")),
        _line("WARC-Profile", F.when(copy, REVISIT_PROFILE)),
        _line("WARC-Refers-To", F.col("first_id")),
        _line("WARC-Refers-To-Target-URI", F.col("first_url")),
        _line("WARC-Refers-To-Date", F.col("first_date")),
        _line("WARC-Truncated", F.when(F.col("truncated"), "unspecified")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _line("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.when(copy, F.col("header_digest")).otherwise(F.col("block_digest")))),
        _line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        _line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
    )
    about = "software: crowdscore\r\nformat: WARC File Format 1.1\r\n"
    opening = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: warcinfo\r\n"),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))),
        _line("WARC-Date", F.col("date")),
        F.lit(f"Content-Type: application/warc-fields\r\nContent-Length: {len(about)}\r\n\r\n{about}{WARC_END}"),
    )
    write_archives(records, F.concat(header.cast("binary"), block), opening, warc_path, WARC_END)


def write_archives(rows: DataFrame, record: Column, opening: Column, path: str, end: str) -> None:
    """Write one compressed archive file per partition: its opening, then a record for each row, all closed by `end`."""
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    text = F.concat(F.when(first, opening).otherwise("").cast("binary"), record).cast("string")
    rows.select(text.alias("value")).write.option("lineSep", end).option("compression", "gzip").text(path)
