"""Web archives: round trips through packages, and directories in ZIP64 form."""

from __future__ import annotations

import io
import zipfile
from hashlib import sha256

import pyarrow as pa

from xsmom.llm import archives


def test_round_trip(spark, scratch):
    page = "<p>" + "ö" * 60 + "</p>"
    rows = [(4, "http://a/", page), (2, None, page), (7, "http://b/", page), (1, "u\r\nv", "short"), (3, "w", "short"), (5, "x", None)]
    paths = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch)
    got = {r.page_id: r for r in archives.read_archives(paths).collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        raw = (html or "").encode()
        first = 2 if html == page and i != 2 else None
        assert tuple(got[i]) == (i, len(raw), sha256(raw).hexdigest(), "revisit" if first else "response", first)


def test_no_pages(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert archives.read_archives(archives.write_archives(none, scratch)).count() == 0


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)  # as if every size were beyond 4 GB
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    records = [archives.record(i, "u", b"payload %d" % i, "d", None) for i in range(5)]
    archives.write_package(out, iter(records))
    raw = out.getvalue()
    assert b"PK\6\7" in raw
    start, size = archives.members(pa.PythonFile(io.BytesIO(raw), "r"))[archives.DATA]
    assert raw[start : start + size] == b"".join(records)
    assert archives.parse(records[3])[1] == b"payload 3"
