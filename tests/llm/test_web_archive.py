"""Round trip of pages through archives, split at every kind of place."""

import base64
import gzip
import hashlib
import os

import pyarrow as pa
import pytest

from ledgerloom.llm.web_archive import parsed, read_archives, record, records_of_range, write_archives

PAGES = [(1, "http://a.example/x y\n", "<p>one</p>"), (2, None, None), (3, "http://b.example", "<p>one</p>"), (4, "u", ""),
         (5, "u", "é" * 70_000), (6, "u", "<p>two\r\n\r\nWARC/1.1</p>"), (7, "u", "<p>one</p>")] + [
         (i, "u", str(hashlib.sha256(str(i).encode()).hexdigest()) * (i % 50)) for i in range(8, 200)]


@pytest.mark.parametrize("split", [997, 1 << 26])
def test_round_trip(spark, scratch, split):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    files = write_archives(df, os.path.join(scratch, "archive"))
    assert sum(r.records for r in files.collect()) == len(PAGES)
    got = {r.record_id: r for r in read_archives(files, split).collect()}
    assert len(got) == len(PAGES) == read_archives(files, split).count()
    first = {}
    for i, url, html in PAGES:
        payload = (html or "").encode()
        r = got[f"<urn:page:{i}>"]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and r.payload_bytes == len(payload)
        if payload in first:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"<urn:page:{first[payload]}>", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        first.setdefault(payload, i)
        assert (r.target_uri is None) == (url is None)


def test_each_record_belongs_to_one_range():
    members = [gzip.compress(record(i, "u", bytes([i]) * i, None, "d"), mtime=0) for i in range(40)]
    # Between the records: another gzip file, and a magic number without one.
    data = b"".join(m + (gzip.compress(b"other") if i % 3 else b"\x1f\x8b\x08") for i, m in enumerate(members))
    file = pa.BufferReader(data)
    for size in (1, 50, 333, len(data)):
        got = [r for at in range(0, len(data), size) for r in records_of_range(file, at, min(at + size, len(data)))]
        assert got == [gzip.decompress(m) for m in members]


def test_small_payloads_and_empty_table(spark, scratch):
    df = spark.createDataFrame([(1, "u", "a"), (2, "u", "a"), (3, "u", "bb"), (None, "u", "bb")], "page_id long, url string, html string")
    got = read_archives(write_archives(df, os.path.join(scratch, "a"), least_revisit_bytes=2)).collect()
    assert sorted((r.record_id, r.record_type) for r in got) == [
        ("<urn:page:1>", "response"), ("<urn:page:2>", "response"), ("<urn:page:3>", "response"), ("<urn:page:>", "revisit")]
    assert read_archives(write_archives(df.limit(0), os.path.join(scratch, "b"))).count() == 0


def test_records_of_all_types():
    """Only HTTP messages have a header before their payload."""
    def one(kind, content_type, block):
        head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:1>\r\n{content_type}Content-Length: {len(block)}\r\n\r\n"
        return parsed(head.encode() + block + b"\r\n\r\n")

    info = b"software: test\r\nformat: WARC\r\n\r\nmore"
    http = b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n"
    for kind, content_type, block, payload in (
            ("warcinfo", "Content-Type: application/warc-fields\r\n", info, info), ("resource", "Content-Type: text/html\r\n", b"<p>\r\n\r\n</p>", b"<p>\r\n\r\n</p>"),
            ("metadata", "", b"a: b", b"a: b"), ("request", "Content-Type: application/http; msgtype=request\r\n", http, b""),
            ("response", "Content-Type: application/http\r\n", b"HTTP/1.1 200 OK\r\n\r\nbody", b"body")):
        got = one(kind, content_type, block)
        assert (got[1], got[5], got[6]) == (kind, len(payload), payload)


def test_one_payload_on_most_pages(spark, scratch):
    """Each partition writes its own pages; those with the common payload don't meet in one."""
    df = spark.range(0, 4000, 1, 8).selectExpr("id page_id", "'u' url", "if(id % 10 = 0, string(id), 'same') html")
    files = write_archives(df, os.path.join(scratch, "a"))
    assert sorted(r.records for r in files.collect()) == [500] * 8
    got = read_archives(files)
    assert got.where("record_type = 'revisit'").count() == 3599 and got.where("refers_to = '<urn:page:1>'").count() == 3599
