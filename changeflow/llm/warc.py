"""Web archives in ZIP packages: write them, and read single records in place.

A package holds ``archive/data.warc.gz`` and ``indexes/index.cdx``, both stored
without ZIP compression, so every record has a fixed byte range in the package.
The reader finds the members through the central directory (ZIP64 included) at
the end of the file and then reads only the ranges it needs.  Pages with equal
content are stored once; the others become revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.rows import expand

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: A package is closed once its records reach this size.
PACKAGE_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_IDS, NO_ID = 0x7061676573004000 << 64, 0x7061676573004001 << 64


def record_id(page_id: int | None) -> str:
    """Record name that holds the page id in its lower half."""
    number = NO_ID | 1 << 63 if page_id is None else PAGE_IDS | page_id % (1 << 64)
    return f"<urn:uuid:{uuid.UUID(int=number)}>"


def page_id_of(name: str) -> int | None:
    number = uuid.UUID(name.strip("<>").removeprefix("urn:uuid:")).int
    low = number % (1 << 64)
    return None if number - low == NO_ID else low - (low >> 63 << 64)


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; with ``refers_to`` a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url) if url else None,
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to),
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def package(records: list[bytes]) -> bytes:
    """A ZIP package of the records.  Its comment is a newline, so the file may end a line of text."""
    lines, at = [], 0
    for record in records:
        lines.append(f"{at} {len(record)}\n")
        at += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr(zipfile.ZipInfo(ARCHIVE), b"".join(records))
        z.writestr(zipfile.ZipInfo(INDEX), "".join(lines))
        z.comment = b"\n"
    return out.getvalue()


def write_archives(pages: DataFrame, path: str, least: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as ZIP packages into the new folder ``path``.

    Of pages with equal content of at least ``least`` bytes, the one with the
    largest id is stored in full (rows that repeat this id as well) and the
    others refer to it.  Null html is an empty payload.  Rows without an id
    refer to the stored page too; if no row of a group has an id, all are
    stored in full.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    source = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", body.alias("body")).withColumn("digest", F.sha1("body"))
    groups = source.filter(F.length("body") >= least).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    repeated = groups.filter("n > 1").select("digest", "stored")
    linked = source.join(repeated, "digest", "left").withColumn("refers_to", F.expr("if(page_id <=> stored, null, stored)"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for values in zip(*(c for c in batch.columns)):
                held.append(write_record(*(v.as_py() for v in values), date))
                size += len(held[-1])
                if size >= PACKAGE_BYTES:
                    yield pa.record_batch([pa.array([package(held)], pa.binary())], ["package"])
                    held, size = [], 0
        if held:
            yield pa.record_batch([pa.array([package(held)], pa.binary())], ["package"])

    packages = linked.select("page_id", "url", "body", "refers_to").mapInArrow(run, "package binary")
    # Spark's text writer ends the file with the newline that is the ZIP comment, and commits whole files only.
    line = F.expr("substring(package, 1, length(package) - 1)").cast("string")
    packages.select(line.alias("value")).write.option("maxRecordsPerFile", 1).text(path)


class Member(NamedTuple):
    """Where the bytes of a stored member lie in its package."""

    name: str
    start: int
    size: int


def _read(f: BinaryIO, start: int, size: int) -> bytes:
    f.seek(start)
    return f.read(size)


def members(f: BinaryIO, length: int) -> list[Member]:
    """The stored members of a ZIP file of ``length`` bytes, from its directories alone."""
    tail_at = max(0, length - 65_557)  # the end record and the longest comment
    tail = _read(f, tail_at, length - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    size, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail_at + end - 20
    if locator >= 0 and (found := _read(f, locator, 20))[:4] == b"PK\x06\x07":
        size, start = struct.unpack_from("<QQ", _read(f, struct.unpack_from("<Q", found, 8)[0], 56), 40)
    directory, at, out = _read(f, start, size), 0, []
    while at < len(directory):
        method, packed, full, names, extras, comments, offset = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + names].decode()
        extra = directory[at + 46 + names : at + 46 + names + extras]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only of the fields that are full in the entry itself
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + n :]
        if method == 0:
            name_size, extra_size = struct.unpack("<HH", _read(f, offset + 26, 4))
            out.append(Member(name, offset + 30 + name_size + extra_size, packed))
        at += 46 + names + extras + comments
    return out


def read_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Headers of a record and its payload (empty for a revisit).

    ``Payload-Length`` is added: the length of the page as the server sent it.
    """
    head, block = gzip.decompress(member).split(b"\r\n\r\n", 1)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[: int(headers["Content-Length"])].split(b"\r\n\r\n", 1)
    headers["Payload-Length"] = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1].decode()
    return headers, payload


def _open(path: str) -> BinaryIO:
    store, name = pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return store.open_input_file(name)


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per record of all packages below ``path``.

    Returns ``page_id, url, record_type, payload_digest, payload_bytes,
    refers_to`` and, if asked for, the ``payload`` (null for revisits).  Digests
    of stored pages are computed from what was read.
    """
    fields = "page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint, payload binary"

    def records(path: str, length: int) -> Iterator[tuple]:
        with _open(path) as f:
            at = {m.name: m for m in members(f, length)}
            for line in _read(f, at[INDEX].start, at[INDEX].size).splitlines():
                start, size = map(int, line.split())
                headers, payload = read_record(_read(f, at[ARCHIVE].start + start, size))
                revisit = headers["WARC-Type"] == "revisit"
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest_of(payload)
                refers_to = page_id_of(headers["WARC-Refers-To"]) if revisit else None
                content = payload if payloads and not revisit else None
                yield page_id_of(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"], digest, int(headers["Payload-Length"]), refers_to, content

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    found = expand(files, ["path", "length"], fields, lambda: records)
    return found if payloads else found.drop("payload")
