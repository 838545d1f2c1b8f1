"""WARC archives: write pages as records and read archives back one record at a time.

Every record is a gzip member of its own. The reader decompresses a file in small steps, cuts records by their stated
lengths and compares payloads with their digests, so it holds one record in memory however large the file is.

Tasks write archives straight into a shared folder, each under a new name. The table of files that comes back names
those of successful tasks only, so what a lost task left behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.text import free_name, save

STEP = 1 << 20
RECORD = pa.schema([
    ("path", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("target_uri", pa.string()), ("date", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("payload", pa.binary()), ("intact", pa.bool_())])
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI; Hadoop writes local ones with a single slash."""
    path = re.sub(r"^(\w+):/(?!/)", r"\1:///", path)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None,
           date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One gzip member. With ``refers_to`` it is a revisit: the payload's HTTP headers without the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    block += payload if refers_to is None else b""
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    if uri is not None:  # a line break in an address would end the field
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", uri)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class _Members:
    """The decompressed bytes of a file of gzip members, read on demand."""

    def __init__(self, stream):
        self.stream, self.packed, self.plain, self.inflater = stream, b"", bytearray(), None

    def more(self) -> bool:
        """Decompress a further step; False at the end of the file."""
        if not self.packed:
            self.packed = self.stream.read(STEP)
        if not self.packed:
            if self.inflater is not None:
                raise EOFError("the file ends inside a record")
            return False
        self.inflater = self.inflater or zlib.decompressobj(31)
        self.plain += self.inflater.decompress(self.packed, STEP)
        self.packed = self.inflater.unconsumed_tail
        if self.inflater.eof:
            self.packed, self.inflater = self.inflater.unused_data, None
        return True

    def take(self, size: int) -> bytes:
        while len(self.plain) < size:
            if not self.more():
                raise EOFError("the file ends inside a record")
        out = bytes(self.plain[:size])
        del self.plain[:size]
        return out

    def head(self) -> list[str] | None:
        """The lines before the next empty line, or None at the end of the file."""
        seen = 0
        while (end := self.plain.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(self.plain)
            if not self.more():
                if self.plain.strip():
                    raise EOFError("the file ends inside a header")
                return None
        return self.take(end + 4).decode("utf-8", "replace").strip().split("\r\n")


def _agrees(stated: str | None, data: bytes) -> bool:
    """Whether a digest field (hexadecimal or base32) fits the data; an absent or unknown one can't disagree."""
    name, _, value = (stated or "").partition(":")
    if name.lower().replace("-", "") not in ("sha1", "sha256", "md5"):
        return True
    digest = hashlib.new(name.lower().replace("-", ""), data).digest()
    return value.lower() == digest.hex() or value.upper() == base64.b32encode(digest).decode()


def records(stream) -> Iterator[dict]:
    """The records of an open archive, in order. Damage ends the reading with a record that isn't ``intact``."""
    members = _Members(stream)
    try:
        while (lines := members.head()) is not None:
            field = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
            block = members.take(int(field.get("content-length", 0)))
            members.take(4)
            head, payload, size = "", block, len(block)
            if field.get("content-type", "").startswith("application/http"):
                start = block.find(b"\r\n\r\n") + 4
                head, payload = block[:start].decode("latin-1"), block[start:]
                size = len(payload)
            kind, digest = field.get("warc-type"), field.get("warc-payload-digest")
            if kind == "revisit":
                stated = re.search(r"(?im)^content-length:\s*(\d+)", head)
                size = int(stated[1]) if stated else None
            elif digest is None:
                digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
            yield {"record_id": field.get("warc-record-id", "").strip("<>"), "record_type": kind,
                   "refers_to": field["warc-refers-to"].strip("<>") if "warc-refers-to" in field else None,
                   "target_uri": field.get("warc-target-uri"), "date": field.get("warc-date"), "payload_bytes": size,
                   "payload_digest": digest.partition(":")[2] if digest else None, "payload": payload,
                   "intact": _agrees(field.get("warc-block-digest"), block) and (
                       kind == "revisit" or _agrees(digest, payload))}
    except (EOFError, ValueError, zlib.error):
        yield {"intact": False}


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of all archives that column ``path`` names, a file to a task; with the columns of ``RECORD``.

    A damaged file gives its records up to the damage and then a row in which only ``path`` and ``intact`` are set.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            system, name = _open(path)
            with system.open_input_stream(name, compression=None) as stream:
                rows, size = [], 0
                for row in records(stream):
                    size += len(row.get("payload") or b"")
                    rows.append({"path": path} | row | ({} if with_payload else {"payload": None}))
                    if size > 16 * STEP or len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, from_arrow_schema(RECORD))


def _revisits(pages: DataFrame, payload: Column, min_bytes: int) -> DataFrame:
    """``(id, digest, first)`` of the pages whose payload an earlier page has too."""
    slim = pages.filter(F.octet_length(payload) >= min_bytes).select(
        F.col("page_id").alias("id"), F.sha2(payload, 256).alias("digest"))
    firsts = slim.groupBy("digest").agg(F.min("id").alias("first"), F.count("id").alias("n")).filter("n > 1").drop("n")
    return slim.join(firsts, "digest").filter("id != first").distinct()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 100, file_bytes: int = 256 << 20) -> DataFrame:
    """Write each page's ``html`` as a record into archives under ``folder``; returns their paths and record counts.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the smallest ``page_id`` is stored and
    the others refer to it. A null payload is stored as an empty one; a page without an id is always stored whole, and
    so is each row that repeats the smallest id. Record ids are ``urn:page:<page_id>``.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    names = {c: free_name(pages, c) for c in ("id", "digest", "first")}
    again = _revisits(pages, payload, min_bytes).select(*[F.col(c).alias(x) for c, x in names.items()])
    id_, digest, first = (F.col(c) for c in names.values())
    found = pages.join(again.hint("shuffle_hash"), (F.col("page_id") == id_) & (F.sha2(payload, 256) == digest), "left")
    rows = found.select(F.col("page_id").cast("string").alias("id"), "url", payload.alias("payload"),
                        first.cast("string").alias("first"))

    def written(name: str, n: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "n_records": n}])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = _open(folder)
        system.create_dir(top, recursive=True)
        stream, name, n, size = None, "", 0, 0
        for batch in batches:
            for page, url, data, refers in zip(*batch.columns, strict=True):
                page, url, data, refers = page.as_py(), url.as_py(), data.as_py(), refers.as_py()
                if stream is None:
                    name, n, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    stream = system.open_output_stream(f"{top}/{name}", compression=None)
                member = record(f"urn:page:{page or ''}", url, data, hashlib.sha256(data).hexdigest(),
                                f"urn:page:{refers}" if refers else None)
                stream.write(member)
                n, size = n + 1, size + len(member)
                if size >= file_bytes:
                    stream.close()
                    stream = None
                    yield written(name, n)
        if stream is not None:
            stream.close()
            yield written(name, n)

    return save(rows.mapInArrow(write, "path string, n_records long"), "archives")
