"""WARC packages: the directory reader against zipfile, and the round trip of pages."""

from __future__ import annotations

import base64
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from skytiles.llm import warc


@pytest.mark.parametrize("zip64", [False, True])
def test_ranges_of_stored_members(monkeypatch, zip64):
    if zip64:  # make the writer put every size and the directory in their ZIP64 form
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("ä.txt", b"0123456789abcdef")
        package.writestr("b/packed", b"x" * 100, zipfile.ZIP_DEFLATED)
        package.comment = b"PK\x05\x06 a comment"
    package = warc.ZipPackage(pa.BufferReader(out.getvalue()))
    assert set(package.members) == {"ä.txt", "b/packed"}
    assert package.read("ä.txt") == b"0123456789abcdef" and package.read("ä.txt", 4, 3) == b"456"
    with pytest.raises(ValueError):
        package.read("b/packed")
    with pytest.raises(ValueError):
        warc.ZipPackage(pa.BufferReader(b"no package"))


def test_pages_come_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "PACKAGE_BYTES", 2000)
    pages = [(5, "http://a/ b\r\nx", "<p>é\r\n\r\nx</p>"), (2, None, "<p>é\r\n\r\nx</p>"), (9, "u", None), (7, "u", ""), (8, "v", "y" * 100_000), (3, "w", "<p>é\r\n\r\nx</p>")]
    pages += [(i, f"http://h/{i}", f"page {i} " * i) for i in range(20, 90)]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, first string")
    packages = warc.write_packages(df, str(tmp_path))
    assert packages.count() > 2
    found = {r.page_id: r for r in warc.read_packages(packages).collect()}
    assert len(found) == len(pages)
    for number, _, text in pages:
        row, payload = found[number], (text or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert row.refers_to == {5: 2, 3: 2, 9: 7}.get(number)
        assert row.record_type == ("revisit" if row.refers_to is not None else "response")
        assert row.payload is None if row.refers_to is not None else bytes(row.payload) == payload


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_packages(warc.write_packages(empty, str(tmp_path))).count() == 0
