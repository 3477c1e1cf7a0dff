"""Dictionary-compressed WARC archives of web pages.

Every archive starts with a skippable Zstandard frame that holds a dictionary
built from the archive's own first records; each record follows as a frame of
its own, compressed with that dictionary. Pages with equal content are stored
once: the page with the smallest id as a response, the others as revisits.

Tasks write archives under names of their own and return a manifest row for
each. A task that is run again writes new files, so only archives named in the
manifest count.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklab.llm.batches import materialise

SKIPPABLE = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Records from which an archive's dictionary is built, in bytes.
SAMPLE_BYTES = 2 << 20
#: An archive is closed once it is this large.
ARCHIVE_BYTES = 1 << 30
LEVEL = 3
END = b"\r\n\r\n"
#: Characters that cannot stand in a header line or a URI.
UNSAFE = {c: f"%{c:02X}" for c in [*range(33), 127]}


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def link_revisits(pages: DataFrame) -> DataFrame:
    """Add refers_to to (page_id, url, html): the page that holds the same content, NULL for that page itself.

    Pages with equal html, NULL and empty being equal, form a group; its page
    with the smallest id is the original. If that id repeats, the row with the
    smallest url is. Groups are resolved on digests alone, and pages move by
    digest and id together, so a very common page spreads over many tasks.
    """
    content = F.sha1(F.coalesce("html", F.lit(""))).alias("content")
    # Equal for NULL ids too, so that the join and the window can use one and the same distribution.
    place = F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("place")
    ids = pages.select("page_id", place, content).distinct()
    first = ids.groupBy("content").agg(F.min("page_id").alias("original"))
    originals = ids.join(first, "content").select("content", "place", "original")
    same_id = Window.partitionBy("content", "place").orderBy("url")
    is_first = F.col("original").eqNullSafe(F.col("page_id")) & (F.row_number().over(same_id) == 1)
    joined = pages.select("page_id", "url", "html", content, place).join(originals, ["content", "place"])
    return joined.select("page_id", "url", "html", F.when(~is_first, F.col("original")).alias("refers_to"), (~is_first).alias("revisit"))


def format_record(page_id: int | None, url: str | None, payload: bytes, revisit: bool, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record; a revisit keeps the digest and length of the payload but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = (url or f"urn:page:{page_id}").translate(UNSAFE)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
        f"Page-ID: {'' if page_id is None else page_id}",
        f"Page-Length: {len(payload)}",
    ]
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"Refers-To-Page-ID: {'' if refers_to is None else refers_to}",
        ]
    return "\r\n".join(lines).encode() + END + block + END


def train_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from sample records; empty if there is too little to learn from."""
    import zstandard

    pieces = [r[i : i + 4096] for r in records for i in range(0, len(r), 4096)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


class ArchiveWriter:
    """Writes one archive. The first records are held back until the dictionary is built from them."""

    def __init__(self, files: arrow_fs.FileSystem, path: str):
        self.out = files.open_output_stream(path)
        self.held: list[bytes] = []
        self.held_bytes = self.written = self.records = 0
        self.compressor = None

    def _start(self) -> None:
        import zstandard

        trained = train_dictionary(self.held)
        if trained:
            self._put(struct.pack("<II", SKIPPABLE, len(trained)) + trained)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        for record in self.held:
            self._put(self.compressor.compress(record))
        self.held = []

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.written += len(data)

    def add(self, record: bytes) -> None:
        self.records += 1
        if self.compressor:
            self._put(self.compressor.compress(record))
            return
        self.held.append(record)
        self.held_bytes += len(record)
        if self.held_bytes >= SAMPLE_BYTES:
            self._start()

    def close(self) -> None:
        if not self.compressor:
            self._start()
        self.out.close()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as archives into folder and return their manifest.

    The manifest has one row per archive: path, records, bytes. folder is a URI
    that every executor can write to. A NULL html is an empty payload, a NULL
    url a page URN; repeated rows are records of their own. An empty table
    writes nothing.
    """
    linked = link_revisits(pages)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = arrow_fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        writer = name = None

        def closed() -> pa.RecordBatch:
            writer.close()
            return pa.record_batch([[name], [writer.records], [writer.written]], names=["path", "records", "bytes"])

        for batch in batches:
            columns = [batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary()).to_pylist(), batch.column(3).to_pylist(), batch.column(4).to_pylist()]
            for page_id, url, html, refers_to, revisit in zip(*columns):
                if writer is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    writer = ArchiveWriter(files, f"{base}/{name}")
                writer.add(format_record(page_id, url, html or b"", revisit, refers_to, date))
                if writer.written >= ARCHIVE_BYTES:
                    yield closed()
                    writer = None
        if writer is not None:
            yield closed()

    return materialise(linked.mapInArrow(run, "path string, records long, bytes long"))


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, read in turn from a binary stream."""
    import zstandard

    head = stream.read(8)
    trained = None
    if len(head) == 8 and struct.unpack("<II", head)[0] == SKIPPABLE:
        trained = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<II", head)[1]))
        head = b""
    source = io.BufferedReader(_Joined(head, stream))
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=trained).stream_reader(source, read_across_frames=True), 1 << 20)
    while line := plain.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := plain.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = plain.read(int(headers["Content-Length"]))
        plain.read(len(END))
        yield headers, block


class _Joined(io.RawIOBase):
    """The bytes already read from a stream, then the rest of it."""

    def __init__(self, head: bytes, rest):
        self.head, self.rest = head, rest

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.head[: len(buffer)] or self.rest.read(len(buffer))
        self.head = self.head[len(buffer) :]
        buffer[: len(data)] = data
        return len(data)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives in the manifest, one row each.

    page_id, url, record_type, refers_to, payload_bytes and payload_digest (of
    the full payload, also for revisits), html (NULL for revisits).
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("html", pa.string()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = arrow_fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_stream(f"{base}/{name}") as stream:
                    rows, size = [], 0
                    for headers, block in read_records(stream):
                        response = headers["WARC-Type"] == "response"
                        payload = block.partition(END)[2] if response else None
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if response and payload_digest(payload) != digest:
                            raise ValueError(f"{name}: page {headers['Page-ID']} does not match its digest")
                        ids = [int(headers[k]) if headers.get(k) else None for k in ("Page-ID", "Refers-To-Page-ID")]
                        rows.append((ids[0], headers["WARC-Target-URI"], headers["WARC-Type"], ids[1], int(headers["Page-Length"]), digest, payload.decode() if response else None))
                        size += len(block)
                        if size > 4 << 20:
                            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return manifest.select("path").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string"
    )
