"""Exact round trips of pages, with and without ZIP64 numbers."""

from __future__ import annotations

import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from encore.llm import web_archives as wa


def test_pages_come_back(spark, tmp_path):
    long, odd = "é<p>" * 60, "x\r\n\r\nWARC/1.1\r\n" * 9
    pages = [(5, "http://a.b/c d\r\nX: y", long), (3, None, long), (9, "u", long), (4, "u", None), (6, "u", ""), (7, "u", "short"), (8, "u", "short"), (10, "é", odd)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in wa.read_packages(spark, wa.write_packages(spark, frame, str(tmp_path / "out"))).collect()}
    assert found.keys() == {p[0] for p in pages}
    for page_id, _, html in pages:
        row, raw = found[page_id], (html or "").encode()
        revisit = page_id in (5, 9)
        assert (row.record_type, row.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert (row.stated_bytes, row.stated_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert revisit or bytes(row.payload) == raw
    loose = spark.createDataFrame([(None, "u", long), (None, None, "a"), (2, "u", long), (2, "u", long)], frame.schema)
    found = wa.read_packages(spark, wa.write_packages(spark, loose, str(tmp_path / "loose"))).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in found) == [
        (0, "response", 0), (0, "revisit", 2), (2, "response", 0), (2, "response", 0)]
    none = wa.write_packages(spark, frame.limit(0), str(tmp_path / "none"))
    assert wa.read_packages(spark, none).count() == 0


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_directory(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("squeezed", b"a" * 99, zipfile.ZIP_DEFLATED)
        for name in ("one", "two"):
            package.writestr(name, name.encode() * 20)
        package.comment = b"a note"
    file = pa.BufferReader(out.getvalue())
    members = wa.stored_members(file)
    assert {name: file.read_at(size, at) for name, (at, size) in members.items()} == {"one": b"one" * 20, "two": b"two" * 20}
