"""Web archives with Zstandard compression: a writer, and a reader that checks what it reads.

An archive (``.warc.zst``) starts with a skippable frame that holds a compression dictionary; each
record follows as a frame of its own. Tasks write archives to a shared folder under names of their
own attempt and report them in a table of archives. The reader goes by that table, so what a lost
or repeated attempt leaves behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.llm.tables import settled
from sheetqc.session import run_dir

DICTIONARY_FRAME = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 1 << 15
SAMPLE_BYTES = 1 << 20  # of an archive's first records, from which its dictionary is trained
ARCHIVE_BYTES = 1 << 26
READ_BYTES = 1 << 16
RECORD_SCHEMA = ("path string, page_id long, url string, record_type string, refers_to long, "
                 "payload_bytes long, payload_digest string, payload binary, problem string")


def digest(payload: bytes) -> str:
    """SHA-1 as archives write it, in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if it refers to another page."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    fields["WARC-Payload-Digest"] = f"sha1:{digest(payload)}"
    if refers_to is not None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = http + (payload if refers_to is None else b"")
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in lines}


def parse_record(data: bytes) -> dict:
    """The columns of a record; ``problem`` says what is wrong with it, if anything."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    fields = parse_headers(head)
    if not head.startswith(b"WARC/1.") or not gap or not {"warc-type", "warc-record-id", "content-length"} <= fields.keys():
        return {"problem": "bad record header"}
    number = lambda k: int(n) if (n := fields.get(k, "").removeprefix("<urn:page:").removesuffix(">")).lstrip("-").isdigit() else None
    out = {"page_id": number("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
           "refers_to": number("warc-refers-to"), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")}
    if fields["content-length"] != str(len(rest) - 4) or not rest.endswith(b"\r\n\r\n"):
        return out | {"problem": "record length differs from its header"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = parse_headers(http).get("content-length", "")
    if not length.isdigit():
        return out | {"problem": "bad payload header"}
    out["payload_bytes"] = int(length)
    if out["record_type"] == "response":
        out["payload"] = payload
        if len(payload) != int(length):
            return out | {"problem": "payload length differs from its header"}
        if digest(payload) != out["payload_digest"]:
            return out | {"problem": "payload differs from its digest"}
    return out


class ArchiveWriter:
    """Writes records to archives ``<stem>-<n>.warc.zst``, each of about ``ARCHIVE_BYTES``."""

    def __init__(self, folder: str, stem: str):
        self.files, self.folder = FileSystem.from_uri(folder)
        self.files.create_dir(self.folder, recursive=True)
        self.stem, self.done, self.out = stem, [], None
        self.waiting: list[bytes] = []
        self.size = self.records = 0

    def add(self, data: bytes) -> None:
        """Append a record; an archive opens when its dictionary's sample is complete."""
        if self.out:
            self._write(data)
        else:
            self.waiting.append(data)
            self.size += len(data)
            if self.size >= SAMPLE_BYTES:
                self._open()

    def _open(self) -> None:
        path = f"{self.folder}/{self.stem}-{len(self.done)}.warc.zst"
        self.path, self.out, self.size, self.records = path, self.files.open_output_stream(path, compression=None), 0, 0
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [w[:READ_BYTES] for w in self.waiting])
            content = dictionary.as_bytes()
            self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        except zstandard.ZstdError:  # too few records to learn from: an archive without dictionary
            dictionary = None
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        waiting, self.waiting = self.waiting, []
        for data in waiting:
            self._write(data)

    def _write(self, data: bytes) -> None:
        if not self.out:
            self.add(data)
            return
        frame = self.compressor.compress(data)
        self.out.write(frame)
        self.size, self.records = self.size + len(frame), self.records + 1
        if self.size >= ARCHIVE_BYTES:
            self._close()

    def _close(self) -> None:
        self.out.close()
        self.done.append((self.path, self.records))
        self.out, self.size = None, 0

    def finish(self) -> list[tuple[str, int]]:
        """Close the last archive; returns the path and number of records of each."""
        if self.waiting:
            self._open()
        if self.out:
            self._close()
        return self.done


def frames(stream) -> Iterator[bytes]:
    """The records of an open archive, decompressed one frame at a time."""
    data, dictionary = stream.read(8), None
    if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_FRAME:
        content = stream.read(struct.unpack("<II", data)[1])
        if content.startswith(FRAME_MAGIC):  # dictionaries may be compressed themselves
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        data, dictionary = b"", zstandard.ZstdCompressionDict(content)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or stream.read(READ_BYTES):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else stream.read(READ_BYTES)
            if not data and not frame.eof:
                raise EOFError("archive ends within a record")
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to archives in
    ``folder``; returns the table of archives (``path``, ``records``).

    Of the pages with equal payloads the one with the smallest ``page_id`` is written whole; the
    others refer to it. A null ``html`` is an empty payload. A page without ``page_id`` is never
    referred to, and is written whole if all pages of its payload lack one. Rows that repeat the
    smallest ``page_id`` are written whole too.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha"))
    first = settled(pages.groupBy("sha").agg(F.min("page_id").alias("first")), "first-pages")
    refers = F.when(F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    pages = pages.join(first, "sha").select("page_id", "url", "payload", refers.alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        writer = ArchiveWriter(folder, f"{task.partitionId():06d}-{task.taskAttemptId()}")
        for batch in batches:
            for page_id, url, data, refers_to in zip(*batch.columns):
                writer.add(record(page_id.as_py(), url.as_py(), data.as_py(), refers_to.as_py(), date))
        paths, records = zip(*writer.finish()) if writer.waiting or writer.out or writer.done else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(records, pa.int64())], ["path", "records"])

    return settled(pages.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives named in ``archives.path`` (in ``folder``'s file system).

    ``payload_bytes`` and ``payload_digest`` describe the whole payload, which a revisit record
    leaves to the page it refers to. ``problem`` names a bad header, length or digest; an archive
    that is damaged or cut short gives its whole records and one row with a ``problem``.
    """
    kinds = {c.split()[0]: {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]] for c in RECORD_SCHEMA.split(", ")}

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema(list(kinds.items())))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            rows, size = [], 0
            with files.open_input_stream(path, compression=None) as stream:
                try:
                    for data in frames(stream):
                        rows.append({"path": path} | parse_record(data))
                        if not with_payload:
                            rows[-1].pop("payload", None)
                        size += len(data) * with_payload
                        if len(rows) >= 5000 or size >= 1 << 25:
                            yield batch_of(rows)
                            rows, size = [], 0
                except (zstandard.ZstdError, EOFError) as error:
                    rows.append({"path": path, "problem": str(error)})
            yield batch_of(rows)

    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then describe each from its record in the archives."""
    target = run_dir(spark, "warc")
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    found = read_archives(archives, target, with_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")
