"""Write pages as dictionary-compressed WARC archives, and read them back.

A Zstandard dictionary is built once from a bounded sample of the pages.  Every
archive begins with a skippable frame that holds it, and then has one compressed
frame per record, so a record can be read without the ones before it.

Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, the one with the
largest id is stored as a response and the others as revisits that name it.
Tasks write archives straight to a shared folder, under new names on every
attempt; only archives in the returned table count, so what a lost task leaves
behind is never read.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrail.llm.corpus import sliced
from gridtrail.sources.tables import storage_root

MIN_REVISIT_BYTES = 1000
DICTIONARY_BYTES = 64 << 10
# Pages that the dictionary is built from, at most, and bytes taken of each.
SAMPLE_PAGES = 400
SAMPLE_BYTES = 16 << 10
ARCHIVE_BYTES = 256 << 20
COMPRESSION_LEVEL = 3

_DICTIONARY_FRAME = 0x184D2A5D
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_number(urn: str | None) -> int | None:
    digits = (urn or "").strip("<>").rpartition(":")[2]
    return int(digits) if digits else None


def build_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary, or nothing where the samples are too few to build one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def page_record(page: dict, when: str) -> bytes:
    """One WARC record: the page's HTTP response, or a revisit without its body."""
    revisit = page["refers_to"] is not None
    body = b"" if revisit else page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n"
    block = http.encode() + body
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page["page_id"]),
        "WARC-Date": when,
        "WARC-Target-URI": "".join((page["url"] or "").split()) or f"urn:page:{page['page_id']}",
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Refers-To": record_id(page["refers_to"]), "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8") + block + b"\r\n\r\n"


class ArchiveWriter:
    """Appends records to an archive in any file system that Arrow can reach."""

    def __init__(self, folder: str, dictionary: bytes):
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = files.open_output_stream(f"{path}/{self.name}", compression=None)
        self.records = 0
        self.out.write(struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary)
        words = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.compressor = zstandard.ZstdCompressor(COMPRESSION_LEVEL, dict_data=words)

    def append(self, record: bytes) -> None:
        self.out.write(self.compressor.compress(record))
        self.records += 1

    def close(self) -> tuple[str, int]:
        self.out.close()
        return self.name, self.records


def _fields(reader: io.BufferedReader) -> dict[str, str]:
    found = {}
    while (line := reader.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        found[name.decode().lower()] = value.decode("utf-8", "replace").strip()
    return found


def read_archive(uri: str) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and body of each record, in order."""
    files, path = FileSystem.from_uri(uri)
    with files.open_input_stream(path, compression=None) as stream:
        magic, size = struct.unpack("<II", stream.read(8))
        if magic != _DICTIONARY_FRAME:
            raise ValueError(f"{uri} does not begin with a dictionary frame")
        dictionary = stream.read(size)
        words = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        frames = zstandard.ZstdDecompressor(dict_data=words).stream_reader(stream, read_across_frames=True)
        reader = io.BufferedReader(frames, 1 << 20)
        while reader.readline():
            fields = _fields(reader)
            block = io.BytesIO(reader.read(int(fields["content-length"])))
            block.readline()
            yield fields, _fields(block), block.read()
            reader.read(4)


def page_payloads(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload`` with the payload's size and bare hex SHA-1; null html is empty."""
    url = F.col("url") if "url" in pages.columns else F.lit(None)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    named = pages.select("page_id", url.cast("string").alias("url"), payload.alias("payload"))
    return named.select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )


def with_revisits(payloads: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``, the page that stores an equal payload, and drop the payload of revisits."""
    long_enough = payloads.where(F.col("payload_bytes") >= min_bytes)
    stored = long_enough.groupBy("payload_digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("copies"))
    repeated = stored.where("copies > 1").select(F.col("payload_digest").alias("_digest"), "stored")
    same = (F.col("payload_digest") == F.col("_digest")) & (F.col("payload_bytes") >= min_bytes)
    joined = payloads.join(repeated, same, "left")
    refers = F.when(F.col("stored") != F.col("page_id"), F.col("stored"))
    return joined.select(
        "page_id", "url", "payload_bytes", "payload_digest", refers.alias("refers_to"),
        F.when(refers.isNull(), F.col("payload")).alias("payload"),
    )


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write pages (``page_id``, ``html`` and perhaps ``url``) to new archives in ``folder``.

    Returns one row per archive: its ``uri`` and number of ``records``.  The
    rows are checkpointed, so reading them never writes again.
    """
    folder = folder.rstrip("/")
    payloads = page_payloads(pages)
    chosen = pages.where("html <> ''").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    sample = payloads.join(F.broadcast(chosen.distinct()), "page_id", "left_semi")
    when = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = build_dictionary(
        [bytes(r[0]) for r in sample.select(F.substring("payload", 1, SAMPLE_BYTES)).collect()]
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, writer, size = [], None, 0
        for batch in sliced(batches, 64):
            for page in batch.to_pylist():
                if writer is None:
                    writer, size = ArchiveWriter(folder, dictionary), 0
                record = page_record(page, when)
                writer.append(record)
                size += len(record)
                if size >= archive_bytes:
                    done.append(writer.close())
                    writer = None
        if writer is not None:
            done.append(writer.close())
        yield pa.RecordBatch.from_arrays(
            [pa.array([f"{folder}/{name}" for name, _ in done], pa.string()),
             pa.array([records for _, records in done], pa.int64())],
            ["uri", "records"],
        )

    return with_revisits(payloads).mapInArrow(write, "uri string, records long").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives named in ``uri``.

    Size and digest of a response are taken from the payload as read; those of a
    revisit are what its record says about the full payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        rows = []
        for batch in batches:
            for uri in batch["uri"].to_pylist():
                for fields, http, body in read_archive(uri):
                    kind = fields["warc-type"]
                    size, digest = int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
                    if kind == "response":
                        size, digest = len(body), hashlib.sha1(body).hexdigest()
                    rows.append((
                        page_number(fields["warc-record-id"]), size, digest, kind,
                        page_number(fields.get("warc-refers-to")), fields["warc-target-uri"],
                    ))
                    if len(rows) == 4096:
                        yield batch_of(rows)
                        rows = []
        if rows:
            yield batch_of(rows)

    return archives.select("uri").mapInArrow(
        read,
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page under the shared folder and list the records as read back."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    folder = f"{storage_root(spark)}/archives/{uuid.uuid4().hex}"
    return read_archives(write_archives(pages, folder)).drop("url")
