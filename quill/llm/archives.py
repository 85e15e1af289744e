"""Write pages as WARC records into seekable Zstandard bundles, and read them back.

A bundle is a file of independent Zstandard frames, each with the records of
about ``FRAME_BYTES`` bytes, and a last skippable frame that lists the sizes of
all frames.  Any Zstandard reader reads it from end to end; with the list, one
record costs one frame.  An index maps each record to its bundle, its frame
and its place in the frame.

Pages with equal payloads are stored once: the one with the smallest page_id is
a response, the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.session import fresh_dir
from quill.sources.outputs import written

FRAME_BYTES = 1 << 20
LEVEL = 3
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id bigint, bundle string, frame int, at int, size int"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit holds the payload's length and digest but not the payload.

    The record is named after its page, or by a new UUID if the page has no id.
    """
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[dict]:
    """The records in ``data``: their fields, the HTTP length as ``payload_bytes`` and the ``payload``, None for revisits."""
    at = 0
    while at < len(data):
        split = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:split].decode().split("\r\n")[1:])
        at = split + 4 + int(fields["Content-Length"])
        head, _, payload = data[split + 4:at].partition(b"\r\n\r\n")
        fields["payload_bytes"] = int(re.search(rb"Content-Length: (\d+)", head)[1])
        fields["payload"] = payload if fields["WARC-Type"] == "response" else None
        if fields["payload"] is not None and f"sha1:{payload_digest(payload)}" != fields["WARC-Payload-Digest"]:
            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
        at += 4
        yield fields


def _open(path: str):
    store, inner = FileSystem.from_uri(path)
    return store.open_input_file(inner)


def frame_places(file) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame of an open bundle, from the list at its end."""
    end = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the file")
    sizes = struct.iter_unpack("<II", file.read_at(8 * count, end - 9 - 8 * count))
    out, at = [], 0
    for size, _ in sizes:
        out.append((at, size))
        at += size
    return out


def read_record(bundle: str, frame: int, at: int, size: int) -> dict:
    """The one record that an index row points to; only its frame is read."""
    with _open(bundle) as file:
        offset, packed = frame_places(file)[frame]
        return next(parse_records(zstandard.decompress(file.read_at(packed, offset))[at:at + size]))


def _write_bundle(path: str, records: Iterator[tuple[int | None, bytes]]) -> Iterator[tuple[int | None, int, int, int]]:
    """Write ``records`` (id, bytes) to ``path``; yields id, frame, place in the frame and size of each."""
    packer = zstandard.ZstdCompressor(level=LEVEL, write_content_size=True)
    store, inner = FileSystem.from_uri(path)
    frames: list[tuple[int, int]] = []
    with store.open_output_stream(inner, compression=None) as out:
        def close(parts: list[bytes]) -> None:
            packed = packer.compress(whole := b"".join(parts))
            out.write(packed)
            frames.append((len(packed), len(whole)))

        parts, filled = [], 0
        for page_id, record in records:
            if parts and filled + len(record) > FRAME_BYTES:
                close(parts)
                parts, filled = [], 0
            yield page_id, len(frames), filled, len(record)
            parts.append(record)
            filled += len(record)
        if parts:
            close(parts)
        table = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
        out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


def first_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, refers_to`` for every page whose payload an earlier page has as well."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    marks = (pages.where(F.col("page_id").isNotNull()).select("page_id", F.sha1(payload).alias("sha1"), F.length(payload).alias("n"))
             .where(F.col("n") >= least_bytes).select("page_id", "sha1"))
    firsts = marks.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to != last")
    return marks.join(firsts, "sha1").where("page_id != refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` as bundles; returns the index, one row for each record.

    The bundles lie in a new folder beside the session's checkpoints.  A task
    that is run again writes a new file, and the index names only files of
    tasks that ended well.  A null html is an empty payload, a null url is
    ``about:blank``; rows with one page_id are records of the same name.  A page
    without an id is always a response, under a generated name, and its page_id stays null.
    """
    folder = fresh_dir(pages.sparkSession, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
    # Pages without an id stay out of the join, which would send them all to one task.
    rows = (pages.where("page_id is not null").join(first_pages(pages, least_bytes), "page_id", "left")
            .unionByName(pages.where("page_id is null").withColumn("refers_to", F.lit(None).cast("bigint"))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                html = batch.column("html").cast(pa.binary())
                for page_id, url, payload, first in zip(*(c.to_pylist() for c in (
                        batch.column("page_id"), batch.column("url"), html, batch.column("refers_to")))):
                    yield page_id, warc_record(page_id, url, payload or b"", first, date)

        found = records()
        if (first := next(found, None)) is None:
            return
        path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1])
        index = [(page_id, path, *place) for page_id, *place in _write_bundle(path, chain([first], found))]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*index))), ["page_id", "bundle", "frame", "at", "size"]).cast(
            pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), ("at", pa.int32()), ("size", pa.int32())]))

    return written(rows.mapInArrow(write, INDEX), "warc-index")


def read_archives(index: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every record in the bundles of ``index``.

    Bundles are read frame by frame, and each payload is held against its digest.
    Records with a generated name have no page_id.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda name: int(name[len("<urn:page:"):-1]) if name and name.startswith("<urn:page:") else None
        for batch in batches:
            for bundle in batch.column("bundle").to_pylist():
                with _open(bundle) as file:
                    for offset, packed in frame_places(file):
                        found = [(number(r["WARC-Record-ID"]), r["payload_bytes"], r["WARC-Payload-Digest"].removeprefix("sha1:"),
                                  r["WARC-Type"], number(r.get("WARC-Refers-To")))
                                 for r in parse_records(zstandard.decompress(file.read_at(packed, offset)))]
                        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], [
                            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    bundles = index.groupBy("bundle").agg(F.sum("size")).select("bundle")
    # The names are few bytes: without a count of its own, adaptive execution would read all bundles in one task.
    return bundles.repartition(max(1, bundles.count())).mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
