"""Web archives: writing pages, normalising compression, reading by offset.

Some crawlers compress an archive as one gzip stream, so that reaching a record
means inflating everything before it.  :func:`normalise_archives` inflates such
a stream once and rewrites each record as a gzip member of its own, next to an
index of their offsets.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import settle, ship_package

CHUNK = 1 << 20
CAPTURED = "1970-01-01T00:00:00Z"  # pages carry no capture time
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


class Output:
    """A file that appears under its name when complete, so a retried task replaces it whole."""

    def __init__(self, uri: str):
        self.store, self.path = fs.FileSystem.from_uri(uri)
        self.draft = f"{self.path}.{uuid.uuid4().hex}.tmp"

    def __enter__(self) -> BinaryIO:
        self.file = self.store.open_output_stream(self.draft, compression=None)
        return self.file

    def __exit__(self, kind, *_) -> None:
        self.file.close()
        if kind is None:
            self.store.move(self.draft, self.path)
        else:
            self.store.delete_file(self.draft)


def _open(uri: str) -> pa.NativeFile:
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def _digest(html: str) -> Column:
    return F.sha2(F.coalesce(F.col(html), F.lit("")).cast("binary"), 256)


def mark_revisits(pages: DataFrame, key: str = "page_id", html: str = "html", least: int = 100) -> DataFrame:
    """(``key``, _digest, refers_to) of payloads that a page with a smaller key has too.

    A key may come with several payloads, so a page is known by both.  Payloads under
    ``least`` bytes are never revisits.  Only digests are shuffled.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    digests = (pages.select(F.col(key), _digest(html).alias("_digest"), F.length(payload).alias("_bytes"))
               .filter(F.col("_bytes") >= least).select(key, "_digest"))
    first = digests.groupBy("_digest").agg(F.min(key).alias("refers_to"), F.count("*").alias("_n")).filter("_n > 1")
    return digests.join(first, "_digest").filter(F.col(key) != F.col("refers_to")).select(
        key, "_digest", "refers_to").distinct()


def _record(name: str, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    payload = (html or "").encode("utf-8", "surrogatepass")
    http = HTTP.format(len(payload)).encode()
    block = http if refers_to is not None else http + payload
    address = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url) if url else name
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{name}>",
        "WARC-Date": CAPTURED, "WARC-Target-URI": address, "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}", "Content-Length": len(block)}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Writes ``pages`` as archives of one gzip stream each, one per task; returns (archive, records).

    A repeated payload becomes a revisit of the page with the smallest key.  Null
    and empty pages have an empty payload.  A page without a key is a response named
    ``urn:unnamed-page:`` with its archive's number and its place in there.
    ``folder`` must be one that all executors reach; a scheme other than
    ``file:`` needs pyarrow's support for it.
    """
    ship_package(pages)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        uri = f"{folder}/crawl-{part:05d}.warc.gz"
        count = 0
        with Output(uri) as file:
            press = zlib.compressobj(level=4, wbits=31)
            for batch in batches:
                for row in zip(*batch.columns, strict=True):
                    page, *rest = (value.as_py() for value in row)
                    name = f"urn:unnamed-page:{part}-{count}" if page is None else f"urn:page:{page}"
                    file.write(press.compress(_record(name, *rest)))
                    count += 1
            file.write(press.flush())
        yield pa.RecordBatch.from_pydict({"archive": [uri], "records": [count]})

    _make_folder(folder)
    marks = mark_revisits(pages, key, html).withColumnRenamed(key, "_page")
    # The digest of a page is computed where the join needs it and not shuffled.
    rows = pages.select(key, url, html).join(
        marks, (F.col(key) == F.col("_page")) & (_digest(html) == F.col("_digest")), "left").select(key, url, html, "refers_to")
    return settle(rows.mapInArrow(run, "archive string, records long"))


def _make_folder(folder: str) -> None:
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)


class _Inflated:
    """The inflated bytes of a gzip file of one or more members, read once from front to back."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.left, self.press, self.raw = file, bytearray(), zlib.decompressobj(wbits=31), b""

    def _more(self) -> bool:
        """Adds up to a chunk of inflated bytes; false at the end."""
        while True:
            if self.press.eof:
                self.raw = self.press.unused_data
                self.press = zlib.decompressobj(wbits=31)
            if not self.raw:
                self.raw = self.file.read(CHUNK)
                if not self.raw:
                    return False
            got = self.press.decompress(self.raw, CHUNK)
            self.raw = b"" if self.press.eof else self.press.unconsumed_tail
            if got:
                self.left += got
                return True

    def line(self) -> bytes:
        """The next line with its end; empty at the end of the file."""
        looked = 0
        while (end := self.left.find(b"\n", looked)) < 0:
            looked = len(self.left)
            if not self._more():
                end = len(self.left) - 1
                break
        out = bytes(self.left[:end + 1])
        del self.left[:end + 1]
        return out

    def pieces(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size:
            if not self.left and not self._more():
                raise EOFError("the archive ends within a record")
            out = bytes(self.left[:size])
            del self.left[:size]
            size -= len(out)
            yield out


def _head(source: _Inflated) -> tuple[bytes, dict[str, str]]:
    """The next record's header, as it is and by lower-case name; empty at the end."""
    raw = line = source.line()
    while line in (b"\r\n", b"\n"):
        raw = line = source.line()
    if raw and not raw.startswith(b"WARC/"):
        raise ValueError(f"no record starts with {raw[:40]!r}")
    fields = {}
    while line.strip():
        line = source.line()
        raw += line
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return raw, fields


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrites each ``archive`` into ``folder`` with a gzip member per record.

    Returns the index, one row per record: archive, record_id, offset, length.
    The same rows lie beside each archive as ``.index.jsonl``.  A record streams
    through in pieces, whatever its size.  Archives that already have members are
    fine too; a damaged one is an error.
    """
    ship_package(archives)
    def one(uri: str) -> Iterator[dict]:
        target = f"{folder}/{os.path.basename(uri)}"
        with _open(uri) as file, Output(target) as out, Output(f"{target}.index.jsonl") as index:
            source, offset = _Inflated(file), 0
            while True:
                head, fields = _head(source)
                if not head:
                    return
                press = zlib.compressobj(level=6, wbits=31)
                out.write(press.compress(head))
                for piece in source.pieces(int(fields["content-length"])):
                    out.write(press.compress(piece))
                out.write(press.compress(b"\r\n\r\n") + press.flush())
                row = {"archive": target, "record_id": fields["warc-record-id"], "offset": offset,
                       "length": out.tell() - offset}
                offset = out.tell()
                index.write((json.dumps(row) + "\n").encode())
                yield row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                rows = one(uri)
                while some := list(islice(rows, 10_000)):
                    yield pa.RecordBatch.from_pylist(some, schema=schema)

    schema = pa.schema([("archive", pa.string()), ("record_id", pa.string()), ("offset", pa.int64()),
                        ("length", pa.int64())])
    _make_folder(folder)
    return settle(archives.select("archive").mapInArrow(run, "archive string, record_id string, offset long, length long"))


def read_records(index: DataFrame) -> DataFrame:
    """One row per indexed record: record_id, payload_bytes, payload_digest, record_type, refers_to.

    Each record is reached by its offset.  A response's payload is measured and
    hashed, and a digest that differs from its header is an error.  A revisit has
    the figures of the payload that it stands for.
    """
    ship_package(index)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, name = None, None
        for batch in batches:
            rows = []
            for archive, record, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if archive != name:
                    file, name = _open(archive), archive
                file.seek(offset)
                source = _Inflated(pa.BufferReader(file.read(length)))
                _, fields = _head(source)
                size = int(fields["content-length"])
                digest, http, stated = hashlib.sha256(), 0, 0
                while (line := source.line()).strip():
                    http += len(line)
                    if line.lower().startswith(b"content-length:"):
                        stated = int(line.split(b":")[1])
                body = size - http - len(line)
                for piece in source.pieces(body):
                    digest.update(piece)
                kind, promised = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha256:")
                if kind == "response" and (digest.hexdigest(), body) != (promised, stated):
                    raise ValueError(f"{record} in {archive} is damaged")
                rows.append((record, stated, promised, kind, fields.get("warc-refers-to")))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["record_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return index.select("archive", "record_id", "offset", "length").mapInArrow(
        run, "record_id string, payload_bytes long, payload_digest string, record_type string, refers_to string")
