"""Web archives: pages written as WARC records and read back record by record.

Every record is one gzip member. A page whose content equals that of an
earlier page becomes a ``revisit`` record that names the record holding it.
The reader goes through a file from start to end, decompresses in small
pieces, frames each block by its content length, and verifies its digest.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import create_file, open_file, small, texts
from tessera.session import work_dir

PIECE = 1 << 18
#: A file is closed once it holds this many bytes.
FILE_BYTES = 1 << 30
SHARES = 1024
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _headers(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def record(number: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str, level: int = 6) -> bytes:
    """A response record for a page, or a revisit record if ``refers_to`` is given, as one gzip member."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    head = _headers("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{number}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()) if url else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


class _Members:
    """Decompressed bytes of a file of gzip members, read in small pieces."""

    def __init__(self, source):
        self.source, self.packed, self.plain, self.unpacker = source, b"", bytearray(), None

    def _more(self) -> bool:
        if not self.packed:
            self.packed = self.source.read(PIECE)
            if not self.packed:
                if self.unpacker:
                    raise ValueError("the archive ends within a record")
                return False
        self.unpacker = self.unpacker or zlib.decompressobj(31)
        self.plain += self.unpacker.decompress(self.packed, PIECE)
        if self.unpacker.eof:
            self.packed, self.unpacker = self.unpacker.unused_data, None
        else:
            self.packed = self.unpacker.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Bytes up to and with ``mark``; None at the end of the file."""
        seen = 0
        while (at := self.plain.find(mark, seen)) < 0:
            seen = max(0, len(self.plain) - len(mark))
            if not self._more():
                if self.plain:
                    raise ValueError("the archive ends within a header")
                return None
        return self._take(at + len(mark))

    def _take(self, size: int) -> bytes:
        out = bytes(self.plain[:size])
        del self.plain[:size]
        return out

    def pieces(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, piece by piece."""
        while size:
            if not self.plain and not self._more():
                raise ValueError("the archive ends within a record")
            piece = self._take(min(size, len(self.plain)))
            size -= len(piece)
            yield piece


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def read_records(source, keep_payload: bool = False) -> Iterator[dict]:
    """Records of an open archive: header fields, payload size and digest, and on request the payload.

    Raises ValueError where a response's payload differs from its digest or the file is cut off.
    """
    members = _Members(source)
    while (head := members.until(b"\r\n\r\n")) is not None:
        if not head.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its version")
        fields = _fields(head)
        http = members.until(b"\r\n\r\n")
        size, digest, kept = int(fields["content-length"]) - len(http), hashlib.sha256(), []
        for piece in members.pieces(size):
            digest.update(piece)
            if keep_payload:
                kept.append(piece)
        if b"".join(members.pieces(4)) != b"\r\n\r\n":
            raise ValueError("a record is longer than its content length")
        stated = fields["warc-payload-digest"].removeprefix("sha256:")
        if fields["warc-type"] == "response" and digest.hexdigest() != stated:
            raise ValueError(f"payload of {fields['warc-record-id']} differs from its digest")
        yield {
            "fields": fields, "payload_digest": stated,
            "payload_bytes": int(_fields(http)["content-length"]),
            "payload": b"".join(kept) if keep_payload else None,
        }


def with_first_copy(pages: DataFrame, key: str, payload: str, least_bytes: int) -> DataFrame:
    """Add ``digest`` and ``refers_to``: the smallest key among pages with the same payload, null on that page
    itself, on pages without copies and on payloads below ``least_bytes``.

    Pages with the same payload are dealt to ``SHARES`` shares by key, so no task gets all copies of a page that is everywhere.
    """
    hashed = pages.withColumn("digest", F.sha2(F.col(payload).cast("binary"), 256)).withColumn("share", F.pmod(F.xxhash64(key), F.lit(SHARES)))
    shares = hashed.where(F.octet_length(payload) >= least_bytes).groupBy("digest", "share").agg(F.min(key).alias("first"), F.count(F.lit(1)).alias("copies"))
    same = Window.partitionBy("digest")
    first = shares.select("digest", "share", F.min("first").over(same).alias("first"), F.sum("copies").over(same).alias("copies"))
    joined = hashed.join(first.where("copies > 1").drop("copies"), ["digest", "share"], "left")
    return joined.withColumn("refers_to", F.when(~F.col(key).eqNullSafe(F.col("first")), F.col("first"))).drop("first", "share")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", html: str = "html", url: str = "url",
                   least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record for each page and return the stored list of archives ``(path, records)``.

    Null html counts as empty. Only listed archives count, so files left by a lost or repeated task are never read.
    """
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html"))

    def write(batches):
        out, size, count, path = None, 0, 0, ""
        for batch in small(batches):
            columns = [batch.column(n).to_pylist() for n in ("page", "url", "digest", "refers_to")]
            for page, link, digest, refers_to, text in zip(*columns, texts(batch.column("html"))):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, size, count, path = create_file(folder, name), 0, 0, f"{folder}/{name}"
                data = record("null" if page is None else page, link, text.encode(), digest, refers_to, date)
                out.write(data)
                size, count = size + len(data), count + 1
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pylist([{"path": path, "records": count}])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "records": count}])

    listed = f"{folder}/archives.parquet"
    marked = with_first_copy(rows, "page", "html", least_bytes)
    marked.select("page", "url", "digest", "refers_to", "html").mapInArrow(write, "path string, records long").write.parquet(listed)
    return pages.sparkSession.read.parquet(listed)


def read_archives(archives: DataFrame, key: str = "page_id") -> DataFrame:
    """One row per record: key, payload size and digest, record type, and the record that a revisit refers to."""
    def number(name: str | None) -> int | None:
        tail = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(tail) if tail not in ("", "null") else None

    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                with open_file(path) as source:
                    for r in read_records(source):
                        f = r["fields"]
                        rows.append((number(f["warc-record-id"]), r["payload_bytes"], r["payload_digest"], f["warc-type"], number(f.get("warc-refers-to"))))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["key", "size", "digest", "kind", "refers"])

    found = archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, "key long, size long, digest string, kind string, refers long")
    return found.toDF(key, "payload_bytes", "payload_digest", "record_type", "refers_to")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive pages in the session's shared folder and describe each record from the archives."""
    return read_archives(write_archives(pages, work_dir(pages.sparkSession, "warc")))
