"""WARC records in ZIP packages: written by tasks, and read back by ranges without unpacking.

A package holds two stored members: the records, each compressed on its own,
and an index with the place of each.  A reader finds them by the package's
central directory and then reads single records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytiles.llm.files import open_for_reading, open_for_writing
from skytiles.session import new_output_dir, written
from skytiles.sources.tables import read_table

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.txt"
#: Compressed bytes after which a package is closed.
PACKAGE_BYTES = 64 << 20
#: Payloads from this size on are stored once; equal ones refer to the first.
LEAST_SHARED = 0
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ZipPackage:
    """The directory of a ZIP file, ZIP64 included, and ranges of its stored members."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        tail_at = max(0, size - 22 - 65535)
        tail = self._read(tail_at, size - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
            end = tail.rfind(b"PK\x05\x06", 0, end)
        if end < 0:
            raise ValueError("not a ZIP file")
        count, length, at = struct.unpack("<HII", tail[end + 10 : end + 20])
        if 0xFFFF == count or 0xFFFFFFFF in (length, at):
            locator = self._read(tail_at + end - 20, 20)
            if locator[:4] != b"PK\x06\x07":
                raise ValueError("the ZIP64 directory is missing")
            count, length, at = struct.unpack("<QQQ", self._read(int.from_bytes(locator[8:16], "little"), 56)[32:56])
        self.members: dict[str, tuple[int, int, int]] = {}
        directory, place = self._read(at, length), 0
        for _ in range(count):
            if directory[place : place + 4] != b"PK\x01\x02":
                raise ValueError("a directory entry is damaged")
            flags, method = struct.unpack("<HH", directory[place + 8 : place + 12])
            packed, full, n, m, k = struct.unpack("<IIHHH", directory[place + 20 : place + 34])
            header = int.from_bytes(directory[place + 42 : place + 46], "little")
            name = directory[place + 46 : place + 46 + n].decode("utf-8" if flags & 0x800 else "cp437")
            extra = directory[place + 46 + n : place + 46 + n + m]
            while len(extra) >= 4:
                kind, size = struct.unpack("<HH", extra[:4])
                if kind == 1:  # the values that don't fit above, in this order
                    large = iter(struct.unpack(f"<{size // 8}Q", extra[4 : 4 + size // 8 * 8]))
                    full, packed, header = (next(large) if v == 0xFFFFFFFF else v for v in (full, packed, header))
                extra = extra[4 + size :]
            self.members[name] = (header, packed, method)
            place += 46 + n + m + k
        self._starts: dict[str, int] = {}

    def _read(self, at: int, length: int) -> bytes:
        self.source.seek(at)
        return self.source.read(length)

    def read(self, name: str, at: int = 0, length: int | None = None) -> bytes:
        """A range of a stored member, by default all of it."""
        header, size, method = self.members[name]
        if method:
            raise ValueError(f"{name} is compressed, so it has no ranges")
        if name not in self._starts:
            n, m = struct.unpack("<HH", self._read(header, 30)[26:30])
            self._starts[name] = header + 30 + n + m
        length = size - at if length is None else min(length, size - at)
        return self._read(self._starts[name] + at, length)


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(number: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with refers_to it is a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if number is None else number}>", "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    block = http if refers_to is not None else http + payload
    fields |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"".join([b"WARC/1.1\r\n", *(f"{k}: {v}\r\n".encode() for k, v in fields.items()), b"\r\n", block, b"\r\n\r\n"])


def read_record(data: bytes) -> dict:
    """The fields and the payload of one record; a revisit's payload is None, its size that of the response's."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"

    def number(name: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
        return int(found[1]) if found else None

    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload),
        "payload": None if revisit else payload,
    }


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per page into packages in the folder; returns one row per package: path and records.

    Of pages with equal payloads the one with the smallest id is a response,
    and the others are revisits of it.  A null page has an empty payload.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    large = F.octet_length("html") >= LEAST_SHARED
    shared = rows.where(large).groupBy("sha1").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("sha1", "first")
    marked = rows.join(written(shared, "shared-payloads"), "sha1", "left").select("id", "url", "html", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield tuple(c[i].as_py() for c in batch.columns)

        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        left = records()
        following = next(left, None)
        while following is not None:
            out, path = open_for_writing(folder, ".wacz")
            places, at = [], 0
            with out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS, "w", force_zip64=True) as member:
                    while following is not None and at < PACKAGE_BYTES:
                        number, url, page, refers_to = following
                        packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                        data = packer.compress(record(number, url, page.encode(), refers_to, date)) + packer.flush()
                        member.write(data)
                        places.append(f"{at} {len(data)}\n")
                        at += len(data)
                        following = next(left, None)
                package.writestr(INDEX, "".join(places))
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(places)], pa.int64())], names=["path", "records"])

    return written(marked.mapInArrow(run, "path string, records long"), "packages")


def read_packages(packages: DataFrame) -> DataFrame:
    """One row per record of the packages, read one by one at the places that the index gives."""
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    kinds = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_for_reading(path) as source:
                    package = ZipPackage(source)
                    rows, size = [], 0
                    for line in package.read(INDEX).splitlines():
                        at, length = map(int, line.split())
                        rows.append(read_record(zlib.decompress(package.read(RECORDS, at, length), 31)))
                        size += len(rows[-1]["payload"] or b"")
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    return packages.select("path").repartition(max(1, packages.count())).mapInArrow(run, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC packages and read the records back, with the size and digest of each payload."""
    packages = write_packages(read_table(spark, data_dir, "pages"), new_output_dir(spark, "archives"))
    return read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
