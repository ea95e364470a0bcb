"""WARC archives of web pages, compressed record by record with a shared dictionary."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import bounded_broadcast, new_run_dir

#: Marks the skippable frame that holds an archive's dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64_000
#: A dictionary is trained on the first records of its archive, up to so many bytes.
SAMPLE_BYTES = 2_000_000
#: An archive is closed once its records reach so many bytes.
ARCHIVE_BYTES = 256_000_000

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit without."""
    kind = "response" if refers_to is None else "revisit"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "about:blank").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary for records like these; too few give an empty one."""
    size = min(DICTIONARY_BYTES, sum(map(len, records)) // 10)
    try:
        return zstandard.train_dictionary(size, records, k=200, d=8).as_bytes() if size >= 1000 else b""
    except zstandard.ZstdError:
        return b""


def write_archive(file, records: Iterator[bytes], limit: int = ARCHIVE_BYTES) -> int:
    """Write records until ``limit`` bytes are reached; returns how many.

    The dictionary comes first, in a skippable frame. Then each record is a
    frame of its own, so that a reader can start at any of them.
    """
    sample, size = [], 0
    for one in records:
        sample.append(one)
        size += len(one)
        if size >= SAMPLE_BYTES:
            break
    dictionary = train_dictionary(sample)
    file.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    for one in sample:
        file.write(packer.compress(one))
    count = len(sample)
    while size < limit and (one := next(records, None)) is not None:
        file.write(packer.compress(one))
        count, size = count + 1, size + len(one)
    return count


def read_archive(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record, one at a time."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with its dictionary")
    dictionary = file.read(size)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    stream = io.BufferedReader(unpacker.stream_reader(file, read_across_frames=True), 1 << 20)
    while stream.readline():
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8").partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block


def page_of(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", least_bytes: int = 1000) -> DataFrame:
    """Write a record per row of ``pages(page_id, url, html)``; returns ``path`` and ``records`` of each archive.

    The payload is the html in UTF-8 (null: empty). Of records with equal
    payloads of at least ``least_bytes`` bytes, that with the largest
    ``page_id`` is a response and the others revisit it; rows that share that
    id are all responses. ``folder`` is a URI that every executor can write
    to. A task that runs twice writes other files, and only those of the run
    that counted are returned.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.when(F.octet_length("html") >= least_bytes, F.unhex(F.sha1(F.col("html").cast("binary")))))
    owners = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.max("page_id").alias("owner"), F.count("*").alias("n"))
    owners = bounded_broadcast(owners.where("n > 1").select("digest", "owner"), 200_000)
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("owner")), F.col("owner"))
    rows = rows.join(owners, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        records = (
            record(page_id.as_py(), url.as_py(), page.as_py().encode("utf-8", "replace"), owner.as_py(), date)
            for batch in batches
            for page_id, url, page, owner in zip(*batch.columns)
        )
        while (first := next(records, None)) is not None:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"

            def all_records(first=first):
                yield first
                yield from records

            with store.open_output_stream(f"{root}/{name}", compression=None) as file:
                count = write_archive(file, all_records())
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([count], pa.int64())})

    return rows.mapInArrow(write, "path string, records long").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives at ``path``: page, payload size and digest, kind and what it refers to.

    Fails if a response's payload does not have the digest that its header names.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch["path"]):
            store, name = pyarrow.fs.FileSystem.from_uri(path)
            rows = []
            with store.open_input_stream(name, compression=None) as file:
                for fields, block in read_archive(file):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).digest() != digest:
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {path}")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    owner = page_of(fields.get("WARC-Refers-To"))
                    rows.append((page_of(fields["WARC-Record-ID"]), size, digest.hex(), fields["WARC-Type"], owner))
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    tasks = max(1, min(archives.count(), 100_000))
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return archives.select("path").repartition(tasks).mapInArrow(read, schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the session's shared folder and read them back."""
    folder = new_run_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder if "://" in folder else f"file://{folder}"))
