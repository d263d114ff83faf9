"""ARC to WARC: both versions, plain and compressed files, repeated payloads, damaged files."""

from __future__ import annotations

import gzip

import pytest

from leadlens.llm.legacy_archives import convert, read_warc


def _arc(path, version, rows, packed):
    fields = "URL IP-address Archive-date Content-type " + ("" if version == "1" else
                                                            "Result-code Checksum Location Offset Filename ")
    about = f"{version} 0 made-up\n{fields}Archive-length\n\n".encode()
    records = [f"filedesc://x 0.0.0.0 20010203040506 text/plain {len(about)}\n".encode() + about]
    for url, date, content in rows:
        more = "" if version == "1" else "200 - - 0 x "
        records.append(f"{url} 1.2.3.4 {date} text/html {more}{len(content)}\n".encode() + content + b"\n")
    path.write_bytes(b"".join(map(gzip.compress, records)) if packed else b"".join(records))
    return str(path)


def test_conversion_keeps_every_capture(spark, tmp_path):
    page = b"HTTP/1.0 200 OK\r\nServer: a\r\n\r\n"
    first = _arc(tmp_path / "a.arc.gz", "1", [("http://a/with space", "20010101000000", page + b"same"),
                                              ("http://a/2", "20010102000000", page), ("dns:a", "20010103000000", b"9.9")],
                 True)
    second = _arc(tmp_path / "b.arc", "2", [("http://b/1", "20020101000000", page + b"same"),
                                            ("http://b/2", "20020102000000", page + b"\x00\xff" * 2_000_000)], False)
    empty = _arc(tmp_path / "c.arc", "2", [], False)
    archives = spark.createDataFrame([(first,), (second,), (empty,)], "archive string")
    rows = {row.uri: row for row in read_warc(convert(archives)).collect()}
    assert {uri: (row.record_type, row.payload_bytes, row.date) for uri, row in rows.items()} == {
        "http://a/with space": ("revisit", 4, "2001-01-01T00:00:00Z"), "http://a/2": ("response", 0, "2001-01-02T00:00:00Z"),
        "dns:a": ("resource", 3, "2001-01-03T00:00:00Z"), "http://b/1": ("response", 4, "2002-01-01T00:00:00Z"),
        "http://b/2": ("response", 4_000_000, "2002-01-02T00:00:00Z")}
    assert rows["http://a/with space"].refers_to == rows["http://b/1"].record_id
    assert read_warc(convert(archives.limit(0))).collect() == []


def test_a_file_cut_short_is_an_error(spark, tmp_path):
    path = tmp_path / "cut.arc"
    _arc(path, "1", [("http://a/1", "20010101000000", b"x" * 100)], False)
    path.write_bytes(path.read_bytes()[:-50])
    with pytest.raises(Exception, match="ends within a record"):
        convert(spark.createDataFrame([(str(path),)], "archive string"))
