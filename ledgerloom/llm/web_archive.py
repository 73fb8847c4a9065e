"""Web archives (WARC): write pages as records and read archives in parallel splits.

Each record is a gzip member of its own.  A reading task owns the members that start inside
its byte range: it scans the range for gzip's magic number, accepts a place only if a WARC
header can be decoded there, and follows the last member beyond the range's end.
So one large archive is read by many tasks, with no index.

Pages with equal payloads are stored once: the first is a ``response``, the others are
``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.frames import text_or_empty, written
from ledgerloom.operators.sizing import broadcast_if_small
from ledgerloom.session import run_dir
from ledgerloom.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLOCK = 1 << 20


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that all executors reach."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(id_: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One record; a revisit has the HTTP header of the page but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if id_ is None else id_}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_revisit_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write ``pages`` as compressed archives into the new ``folder``; returns ``path``,
    ``length`` and ``records`` of each file.

    Of equal payloads with ``least_revisit_bytes`` or more, the page with the smallest id is the
    response.

    - A NULL payload is empty, a NULL address is left out.  A page without an id revisits
      like any other; without a page that has one, it is a response.
    - Rows that repeat an id and its payload are all written.
    - An empty table gives no files."""
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = text_or_empty(html_col).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    first = rows.where(F.length("payload") >= least_revisit_bytes).groupBy("sha1").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    # Only payloads that repeat matter.  While these are few, the pages stay where they are, however many share one.
    first = broadcast_if_small(written(first.where("n > 1").drop("n"), "repeated-payloads"))
    rows = rows.join(first, "sha1", "left").select(
        "id", "url", "payload", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, path, out, length, records = *open_folder(folder), None, 0, 0
        # A name of its own per attempt: one that fails leaves a file that no result lists.
        path = f"{path}/pages-{TaskContext.get().taskAttemptId():08d}.warc.gz"
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                member = gzip.compress(record(*row, date), 6, mtime=0)
                out.write(member)
                length, records = length + len(member), records + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path.rpartition("/")[2]], "length": [length], "records": [records]})

    files = written(rows.mapInArrow(write, "path string, length long, records long"), "archive-list")
    return files.withColumn("path", F.concat(F.lit(folder.rstrip("/") + "/"), "path"))


def decoded_member(file: pa.NativeFile, at: int) -> tuple[bytes, int] | None:
    """The record that starts at a byte and where the next one does, or None if none starts there."""
    stream, parts, place = zlib.decompressobj(31), [], at
    while not stream.eof:
        data = file.read_at(_BLOCK if parts else 1 << 14, place)
        try:
            parts.append(stream.decompress(data))
        except zlib.error:
            return None
        place += len(data)
        if not b"".join(parts[:2])[:5] == b"WARC/"[: sum(map(len, parts[:2]))] or not data:
            return None
    return b"".join(parts), place - len(stream.unused_data)


def records_of_range(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The records whose first byte lies in a range of the file."""
    at = start
    while at < end:
        data = file.read_at(min(_BLOCK, end - at) + len(MAGIC) - 1, at)
        hit = data.find(MAGIC)
        if hit < 0:
            at += _BLOCK
            continue
        at += hit
        found = decoded_member(file, at)
        if found is None:
            at += 1
        while found:
            yield found[0]
            at = found[1]
            found = decoded_member(file, at) if at < end else None


def parsed(data: bytes) -> tuple:
    """record_id, record_type, target_uri, refers_to, payload_digest, payload_bytes and payload.  Records of
    HTTP messages begin with an HTTP header, which is no part of the payload; all others are payload as a whole."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").lower().startswith("application/http") else (b"", b"", block)
    kind, stated = fields["warc-type"], re.search(rb"(?i)content-length: *(\d+)", http)
    whole = kind != "revisit"
    return (fields["warc-record-id"], kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"),
            digest(payload) if whole else fields.get("warc-payload-digest", "").rpartition(":")[2],
            len(payload) if whole else int(stated[1]) if stated else None, payload if whole else None)


def read_archives(files: DataFrame, split_bytes: int = 64 << 20) -> DataFrame:
    """The records of the archives in ``files`` (``path`` and ``length``), in ranges of
    ``split_bytes``.  The digest and length of a response are those of the payload as
    read; a revisit has no payload and states those of the page it refers to."""
    ranges = files.where("length > 0").select(
        "path", "length", F.explode(F.expr(f"sequence(0L, length - 1, {split_bytes}L)")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [*[pa.string()] * 5, pa.int64(), pa.binary()]
        for batch in batches:
            for path, length, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, place = open_folder(path)
                rows, size = [], 0
                with store.open_input_file(place) as file:
                    for data in records_of_range(file, start, min(start + split_bytes, length)):
                        rows.append(parsed(data))
                        size += len(data)
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], NAMES)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], NAMES)

    # A partition per range: the rows are tiny, the work behind them is not.
    return ranges.repartition(max(ranges.count(), 1)).mapInArrow(
        read, "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
              "payload_bytes long, payload binary")


NAMES = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload"]


def run_page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then list what the archives hold."""
    files = write_archives(read_table(spark, root, "pages"), run_dir(spark, "page-archive"))
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(.*)>$", 1).try_cast("long")
    return read_archives(files).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                       page("refers_to").alias("refers_to"))
