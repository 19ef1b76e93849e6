"""WARC archives: writing pages, splitting whole-file gzip into members, reading back.

An archive compressed as one gzip stream can only be read from its beginning.
``normalise`` inflates such a file once, as a stream, and writes every record
as a gzip member of its own, with an index file beside the archive that gives
each record's offset and length. Files are named anew by every attempt of a
task, and only those of successful attempts are listed, so a repeated task
does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.storage import saved, shared_folder

CHUNK = 1 << 20
ARCHIVE_BYTES = 64 << 20  # before compression; a record is never split
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the payload as an HTTP response, or a revisit of ``refers_to`` without it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}"}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def read_head(stream: io.BufferedIOBase) -> tuple[bytes, dict[str, str]]:
    """The version line and fields of the next record, as bytes and by name; empty at the end."""
    raw = b""
    while (line := stream.readline()).strip():
        raw += line
    fields = dict(x.split(": ", 1) for x in raw.decode().split("\r\n")[1:] if x)
    return raw + line if raw else b"", fields


def duplicates(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id`` and ``refers_to`` of pages whose payload a page with a larger id has too."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = saved(pages.select("page_id", F.unhex(F.sha1(payload)).alias("digest"), F.octet_length(payload).alias("bytes"))
                 .where(F.col("bytes") >= least_bytes), "payload_digests")
    last = rows.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return rows.join(last, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()


def file_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there. Spark's names for S3 are known too."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id, url, html`` as archives of one gzip stream each; returns their paths."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_store(folder)
        store.create_dir(root)
        out, size, paths = None, 0, []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                if out is None or size > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    paths.append(f"{uuid.uuid4().hex}.warc.gz")
                    sink = store.open_output_stream(f"{root}/{paths[-1]}", compression=None)
                    out, size = _GzipSink(sink), 0
                record = record_bytes(page_id, url, (html or "").encode(), refers_to, date)
                out.write(record)
                size += len(record)
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["archive"])

    rows = pages.select("page_id", "url", "html").join(duplicates(pages, least_bytes), "page_id", "left")
    return saved(rows.mapInArrow(write, "archive string"), "archives")


class _GzipSink:
    """Writes one gzip member to a stream."""

    def __init__(self, sink):
        self.sink, self.packer, self.bytes = sink, zlib.compressobj(wbits=31), 0

    def write(self, data: bytes) -> None:
        self._put(self.packer.compress(data))

    def finish(self) -> int:
        """End the member; the bytes it takes."""
        self._put(self.packer.flush())
        return self.bytes

    def close(self) -> None:
        self.finish()
        self.sink.close()

    def _put(self, data: bytes) -> None:
        self.bytes += len(data)
        self.sink.write(data)


def split_members(source, target) -> list[dict]:
    """Copy a gzip stream of WARC records to ``target`` with one member per record; their index."""
    index, offset = [], 0
    with io.BufferedReader(gzip.GzipFile(fileobj=source), CHUNK) as stream:
        while True:
            head, fields = read_head(stream)
            if not head:
                return index
            member = _GzipSink(target)
            member.write(head)
            left = int(fields["Content-Length"]) + 4  # records end in two line breaks
            while left:
                part = stream.read(min(left, CHUNK))
                if not part:
                    raise EOFError(f"record {fields['WARC-Record-ID']} ends early")
                member.write(part)
                left -= len(part)
            length = member.finish()
            index.append({"record": fields["WARC-Record-ID"], "offset": offset, "length": length})
            offset += length


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite every listed ``archive`` with one member per record, and an ``.idx`` file beside it."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_store(folder)
        for batch in batches:
            done = []
            for name in batch["archive"].to_pylist():
                done.append(f"{uuid.uuid4().hex}.warc.gz")
                with store.open_input_stream(f"{root}/{name}", compression=None) as source, \
                        store.open_output_stream(f"{root}/{done[-1]}", compression=None) as target:
                    index = split_members(source, target)
                with store.open_output_stream(f"{root}/{done[-1]}.idx", compression=None) as sidecar:
                    sidecar.write("".join(json.dumps(x) + "\n" for x in index).encode())
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], ["archive"])

    return saved(_spread(archives).mapInArrow(rewrite, "archive string"), "archives")


def _spread(archives: DataFrame) -> DataFrame:
    """One archive per task, or a few."""
    return archives.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "archive")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of normalised archives, found through their index files.

    A response's digest and size are taken from its payload, a revisit's from
    its header fields.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_store(folder)
        number = lambda urn: int(urn.strip("<>").rpartition(":")[2]) if urn else None
        for batch in batches:
            for name in batch["archive"].to_pylist():
                with store.open_input_stream(f"{root}/{name}.idx", compression=None) as sidecar:
                    index = [json.loads(x) for x in sidecar.read().splitlines()]
                rows = []
                with store.open_input_file(f"{root}/{name}") as archive:
                    for entry in index:
                        archive.seek(entry["offset"])
                        record = io.BytesIO(gzip.decompress(archive.read(entry["length"])))
                        _, fields = read_head(record)
                        http, digest = {}, fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        _, http = read_head(record)
                        size = int(http["Content-Length"])
                        if fields["WARC-Type"] == "response":
                            payload = record.read()[:-4]
                            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        rows.append((number(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
                                     number(fields.get("WARC-Refers-To"))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return _spread(archives).mapInArrow(read, RECORD_SCHEMA)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to WARC archives, normalise them and read every record back.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest ``page_id`` is a response and the others revisit it. A null
    ``html`` is an empty payload, a null ``url`` leaves out the target. Returns
    ``page_id, payload_bytes, payload_digest, record_type, refers_to``. The
    archives stay in ``folder``, by default a new one in the shared folder.
    """
    folder = folder or shared_folder(spark, "warc")
    return read_archives(normalise(write_archives(pages, folder, least_bytes), folder), folder)
