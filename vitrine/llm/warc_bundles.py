"""WARC archives as seekable Zstandard bundles.

A bundle holds records in independent frames of about FRAME_BYTES and ends in the seek table of
the Zstandard seekable format, so a reader opens one frame without the ones before it. The index
beside the bundles maps each record to its bundle, frame and place in the frame.

Of records with equal payloads one is written whole and the others revisit it. Payloads that many
records share are reduced to one before they are moved.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 128 << 20
SKIPPABLE_FRAME, SEEK_TABLE_END = 0x184D2A5E, 0x8F92EAB1

INDEX = "record_id string, bundle string, frame bigint, at bigint, length bigint"
RECORDS = "record_id string, uri string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def store_address(folder: str) -> str:
    """The address by which pyarrow knows a folder that Spark names by one of Hadoop's schemes."""
    folder = re.sub(r"^s3[an]://", "s3://", folder)
    return re.sub(r"^wasb(s?)://([^/]+)\.blob\.", r"abfs\1://\2.dfs.", folder)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(
    record_id: str, date: str, uri: str | None, payload: bytes | None, size: int, digest: str, refers_to: str | None
) -> bytes:
    """A response record, or a revisit of the record refers_to if that is given.

    Both begin with the HTTP header of the whole payload; only a response goes on with it.
    """
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    if uri is not None:
        lines.append(f"WARC-Target-URI: {' '.join(uri.split())}")
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to:
        lines += [
            f"WARC-Refers-To: <{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    else:
        block += payload or b""
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(data: bytes, at: int) -> tuple[dict[str, object], int]:
    """The record at a place of a frame, and where the next one begins."""
    head_end = data.index(b"\r\n\r\n", at) + 4
    lines = data[at:head_end].decode().split("\r\n")[1:-2]
    head = dict(line.split(": ", 1) for line in lines)
    end = head_end + int(head["Content-Length"])
    body = data.index(b"\r\n\r\n", head_end) + 4
    size = int(data[head_end:body].rsplit(b"Content-Length: ", 1)[1])
    response = head["WARC-Type"] == "response"
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    if response and payload_digest(data[body:end]) != digest:
        raise ValueError(f"the payload of {head['WARC-Record-ID']} differs from its digest")
    return {
        "record_id": head["WARC-Record-ID"][1:-1],
        "uri": head.get("WARC-Target-URI"),
        "record_type": head["WARC-Type"],
        "refers_to": None if response else head["WARC-Refers-To"][1:-1],
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": data[body:end] if response else None,
    }, end + 4


class BundleWriter:
    """Writes records to one bundle and keeps their index rows."""

    def __init__(self, folder: str):
        system, path = fs.FileSystem.from_uri(store_address(folder))
        system.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.file = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.waiting: list[bytes] = []
        self.size = self.written = 0
        self.index: list[dict[str, object]] = []

    def add(self, record_id: str, record: bytes) -> None:
        self.index.append(
            {"record_id": record_id, "bundle": self.name, "frame": len(self.frames), "at": self.size, "length": len(record)}
        )
        self.waiting.append(record)
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        if self.size:
            frame = zstandard.compress(b"".join(self.waiting), 3)
            self.file.write(frame)
            self.frames.append((len(frame), self.size))
            self.written += len(frame)
            self.waiting, self.size = [], 0

    def close(self) -> None:
        self._end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE_END)
        self.file.write(struct.pack("<II", SKIPPABLE_FRAME, len(table)) + table)
        self.file.close()


class BundleReader:
    """Opens single frames of a bundle through its seek table."""

    def __init__(self, folder: str, name: str):
        system, path = fs.FileSystem.from_uri(store_address(folder))
        self.file = system.open_input_file(f"{path}/{name}")
        size = self.file.size()
        count, _, end = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if end != SEEK_TABLE_END:
            raise ValueError(f"{name} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, full in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, full))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, full = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=full)


def write_archive(pages: DataFrame, folder: str, captured: datetime | None = None) -> DataFrame:
    """Write a record for each row of pages (page_id, url, html) and return the index.

    Of rows with equal payloads, that with the smallest page_id is a response and the others
    revisit it; ids that are null come last, and of rows that repeat that id the one with the
    smallest url, or any of equal rows, is the response. The payload is the html in UTF-8, null is
    empty. A record's id is urn:page:<page_id>:<digest>:<number>, numbering equal rows.

    All records are dated captured, by default the time of this call. An empty table gives an empty
    index and no bundle.

    The index is stored in the folder index of the archive. A task that is run again writes new
    bundles; the index names those that count.
    """
    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", F.sha1(html).alias("digest"), F.octet_length(html).cast("bigint").alias("size"), html.alias("payload"))
    place = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "url")
    responses = rows.groupBy("digest").agg(
        F.min_by(F.struct("page_id", "url", "size", "payload"), place).alias("first")
    )
    copies = rows.groupBy("digest", "size", "page_id", "url").agg(F.count("*").alias("n"))
    firsts = rows.groupBy("digest").agg(F.min(place).alias("first"))
    same = F.col("page_id").eqNullSafe(F.col("first.page_id")) & F.col("url").eqNullSafe(F.col("first.url"))
    revisits = (
        copies.join(firsts, "digest")
        .withColumn("from", same.cast("bigint"))
        .where("from < n")
        .select(
            "page_id", "url", "digest", "size", F.lit(None).cast("binary").alias("payload"),
            F.explode(F.sequence("from", F.col("n") - 1)).alias("number"), F.col("first.page_id").alias("source_id"), F.lit(True).alias("revisit"),
        )
    )
    records = responses.select(
        "first.page_id", "first.url", "digest", "first.size", "first.payload", F.lit(0).cast("bigint").alias("number"),
        F.lit(None).cast(rows.schema["page_id"].dataType).alias("source_id"), F.lit(False).alias("revisit"),
    ).unionByName(revisits)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("record_id", pa.string()), ("bundle", pa.string()), *((n, pa.int64()) for n in ("frame", "at", "length"))])
        bundle = None
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                for row in batch.slice(at, 64).to_pylist():
                    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                    name = f"urn:page:{row['page_id']}:{digest}:{row['number']}"
                    source = f"urn:page:{row['source_id']}:{digest}:0" if row["revisit"] else None
                    bundle = bundle or BundleWriter(folder)
                    bundle.add(name, write_record(name, date, row["url"], row["payload"], row["size"], digest, source))
                    if bundle.written >= BUNDLE_BYTES:
                        bundle.close()
                        yield pa.RecordBatch.from_pylist(bundle.index, kinds)
                        bundle = None
        if bundle:
            bundle.close()
            yield pa.RecordBatch.from_pylist(bundle.index, kinds)

    records.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """The records that index lists, read from their frames; a revisit has no payload."""
    frames = index.groupBy("bundle", "frame").agg(F.collect_list("at").alias("places"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ("record_id", "uri", "record_type", "refers_to", "payload_digest")
        kinds = pa.schema([*((n, pa.string()) for n in texts), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        name = reader = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["bundle"] != name:
                    name, reader = row["bundle"], BundleReader(folder, row["bundle"])
                data = reader.frame(row["frame"])
                yield pa.RecordBatch.from_pylist([read_record(data, at)[0] for at in row["places"]], kinds)

    return frames.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame").mapInArrow(read, RECORDS)
