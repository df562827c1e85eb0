"""Web pages as WARC archives with a two-level capture index.

Every task writes one archive of separately compressed records. Of pages with equal payloads only the one with the
smallest id is stored in full; the others are revisit records that refer to it. The captures' keys (the URL with
its host reversed, so that a site's pages are neighbours) are sorted into compressed blocks, and a
sparse directory keeps the first key and the position of each block. A look-up searches the directory,
reads one block, and then reads the record itself by its position.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import itertools
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinloom.llm.files import make_folder, open_store, read_range
from kinloom.llm.tables import BROADCAST_ROWS
from kinloom.session import written

BLOCK_LINES = 3000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "key string, file string, start long, length long"


def url_key(url: str | None, page: int | None) -> str:
    """Sort key of a capture: host in reverse, port, path and query, then the page's id."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split("."))) + (f":{parts.port}" if parts.port else "")
        place = f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")
    except ValueError:
        place = url or ""
    return f"{''.join(c if c > ' ' else '%20' for c in place)} {'-' if page is None else f'{page + (1 << 63):020d}'}"


def _record(page: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if original is not None else http + payload
    head = {
        "WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date, "WARC-Target-URI": "".join((url or "about:blank").split()), "WARC-Payload-Digest": f"sha1:{digest}",
        **({} if original is None else {"WARC-Refers-To": f"<urn:page:{original}>", "WARC-Profile": PROFILE}),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> dict:
    """Headers and payload of one compressed record; a full payload is checked against its digest."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, number = fields["WARC-Payload-Digest"].removeprefix("sha1:"), lambda name: fields[name][len("<urn:page:"):-1]
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": int(number("WARC-Record-ID")) if number("WARC-Record-ID") else None, "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "payload_digest": digest, "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "refers_to": int(number("WARC-Refers-To")) if "WARC-Refers-To" in fields else None, "payload": payload}


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
                   min_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write every page to archives in ``folder``; returns the captures (key, file, start, length).

    Payloads of at least ``min_bytes`` are stored once. A NULL payload is an empty one. Rows without id or URL
    are written too; the former are always stored in full. Rows that repeat an id are written each, with their own payload;
    of equal payloads, all rows with the smallest id are stored in full.
    """
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("long").alias("page"), F.col(url_column).alias("url"), payload.alias("payload"),
                        F.unhex(F.sha1(payload)).alias("digest"))
    digests = rows.where(F.octet_length("payload") >= min_bytes).select("page", "digest")
    digests = written(digests.where("page is not null"), "digests")
    first = written(digests.groupBy("digest").agg(F.min("page").alias("original"), F.count("*").alias("n")).where("n > 1"), "originals")
    again = written(digests.join(first, "digest").where("page > original").select("page", "digest", "original").distinct(), "revisits")
    rows = rows.join(F.broadcast(again) if again.count() <= BROADCAST_ROWS else again, ["page", "digest"], "left")
    make_folder(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                found = []
                for page, url, data, original in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    record = _record(page, url, data, original, date)
                    out.write(record)
                    found.append({"key": url_key(url, page), "file": name, "start": at, "length": len(record)})
                    at += len(record)
                if found:
                    yield pa.RecordBatch.from_pylist(found)

    return written(rows.select("page", "url", "payload", "original").mapInArrow(run, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures into compressed blocks in ``folder``; returns one row (file, first_key) per index file.

    Beside each index file lies its directory: first key, position and length of each block.
    """
    make_folder(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        name, at, lines, directory = uuid.uuid4().hex, 0, [], []

        def close_block(out) -> int:
            data = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
            out.write(data)
            directory.append(f"{lines[0].rsplit(' ', 3)[0]} {at} {len(data)}")
            lines.clear()
            return len(data)

        with store.open_output_stream(f"{path}/{name}.cdx.gz", compression=None) as out:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    lines.append(" ".join(map(str, row)))
                    if len(lines) == BLOCK_LINES:
                        at += close_block(out)
            if lines:
                close_block(out)
        if directory:
            with store.open_output_stream(f"{path}/{name}.directory") as out:
                out.write("\n".join(directory).encode())
            yield pa.RecordBatch.from_pylist([{"file": name, "first_key": directory[0].rsplit(" ", 2)[0]}])

    dealt = captures.repartitionByRange("key").sortWithinPartitions("key")
    return written(dealt.mapInArrow(run, "file string, first_key string"), "index-files")


class CaptureIndex:
    """Finds captures by key: index file, then block, then line, each by binary search."""

    def __init__(self, folder: str, files: list[tuple[str, str]]):
        self.store, self.path = open_store(folder)
        self.files = sorted((first, name) for name, first in files)
        self.file = self.place = None

    def find(self, key: str) -> Iterator[tuple[str, int, int]]:
        """(archive, start, length) of each capture with this key. Neighbouring keys share what was read."""
        at = bisect.bisect_right(self.files, (key, "~")) - 1
        if at < 0:
            return
        if self.file != (name := self.files[at][1]):
            with self.store.open_input_file(f"{self.path}/{name}.directory") as source:
                self.blocks = [line.rsplit(" ", 2) for line in source.read().decode().split("\n")]
            self.file, self.place = name, None
        # Captures with one key may begin at the end of one block and go on in the next ones.
        for at in range(max(0, bisect.bisect_left(self.blocks, key, key=lambda b: b[0]) - 1), len(self.blocks)):
            if self.blocks[at][0] > key:
                return
            if self.place != at:
                data = read_range(self.store, f"{self.path}/{name}.cdx.gz", int(self.blocks[at][1]), int(self.blocks[at][2]))
                self.lines, self.place = [line.rsplit(" ", 3) for line in gzip.decompress(data).decode().split("\n")], at
            first = bisect.bisect_left(self.lines, key, key=lambda x: x[0])
            for line in itertools.takewhile(lambda x: x[0] == key, itertools.islice(self.lines, first, None)):
                yield line[1], int(line[2]), int(line[3])


def look_up(pages: DataFrame, index: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Captures (file, start, length) of the given (id, url) rows, searched in order of their keys.

    Rows that share id and URL are looked up once and give all captures of both.
    """
    files = [tuple(r) for r in index.select("file", "first_key").collect()]  # one row per index file

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(url_key, batch.column(1).to_pylist(), batch.column(0).to_pylist()), pa.string())], ["key"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = CaptureIndex(folder, files)
        for batch in batches:
            rows = [r for key in batch.column(0).to_pylist() for r in found.find(key)]
            columns = zip(*rows, strict=True) if rows else ([],) * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)],
                                             ["file", "start", "length"])

    wanted = pages.select(F.col(id_column).cast("long"), url_column).mapInArrow(keys, "key string").distinct()
    return wanted.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, "file string, start long, length long")


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records at the given places, read by range; a revisit has an empty payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        name = source = None
        for batch in batches:
            rows = []
            for file, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file != name:
                    name, source = file, store.open_input_file(f"{path}/{file}")
                rows.append(parse_record(source.read_at(length, start)))
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    # As many tasks as there are archives: what they read is large, but Spark sees only the small index rows.
    store, path = open_store(folder)
    archives = len(store.get_file_info(FileSelector(path)))
    ordered = captures.select("file", "start", "length").repartitionByRange(max(1, archives), "file", "start").sortWithinPartitions("file", "start")
    return ordered.mapInArrow(run, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary")
