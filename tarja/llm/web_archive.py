"""WARC records in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A table of frame sizes
ends each bundle, in a skippable frame that plain decompressors pass over.
The index maps every record to its bundle, frame and offset within the frame, so one
record is fetched by decompressing one frame.

A payload seen before is stored once: the record with the smallest id is the
response, later ones are revisits that refer to it. Equal payloads are counted within
each task before they are shuffled.

Bundles are written by the tasks that hold the records, under new names. The index
lists only those of tasks that finished, so files left by a lost executor are
never read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import os
import re
import struct
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarja.session import fresh_dir
from tarja.sources.tables import read_table

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30

# Of the seekable Zstandard format.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "record_id long, bundle string, frame int, offset long, length long"
RECORDS = "record_id long, record_type string, url string, refers_to long, payload binary, payload_bytes long, payload_digest string"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record. A revisit keeps the payload's length and digest but not the payload."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(record_id)}", f"WARC-Date: {date}"]
    if url is not None:
        # A header ends at its line break, so control characters and spaces are percent-encoded.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if revisit:
        head += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    head += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of a decompressed frame, as rows of ``RECORDS``; raises where a digest does not match."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode("utf-8", "surrogatepass").split("\r\n")[1:])
        at = end + 4 + int(head["Content-Length"]) + 4
        http, payload = data[end + 4 : at - 4].split(b"\r\n\r\n", 1)
        size = int(re.search(rb"Content-Length: ([0-9]+)", http)[1])
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = head["WARC-Type"] == "revisit"
        if not revisit and (len(payload) != size or payload_digest(payload) != digest):
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        number = lambda name: int(name[10:-1]) if name and len(name) > 11 else None
        yield (
            number(head["WARC-Record-ID"]),
            head["WARC-Type"],
            head.get("WARC-Target-URI"),
            number(head.get("WARC-Refers-To")),
            None if revisit else payload,
            size,
            digest,
        )


class BundleWriter:
    """Collects records into frames and writes them, with the table of frames at the end."""

    def __init__(self, folder: str, frame_bytes: int):
        self.fs, path = pyarrow.fs.FileSystem.from_uri(folder)
        self.fs.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.bundle = f"{folder}/{name}"
        self.out = self.fs.open_output_stream(f"{path}/{name}", compression=None)
        self.frame_bytes, self.frame, self.sizes, self.index, self.written = frame_bytes, bytearray(), [], [], 0

    def add(self, record_id: int | None, data: bytes) -> None:
        if self.frame and len(self.frame) + len(data) > self.frame_bytes:
            self.end_frame()
        self.index.append((record_id, self.bundle, len(self.sizes), len(self.frame), len(data)))
        self.frame += data

    def end_frame(self) -> None:
        packed = zstandard.ZstdCompressor().compress(bytes(self.frame))
        self.out.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.written += len(packed)
        self.frame = bytearray()

    def close(self) -> list[tuple]:
        if self.frame:
            self.end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()
        return self.index


def frame_table(bundle: io.IOBase) -> list[tuple[int, int]]:
    """(position, compressed size) of each frame, read from the end of a bundle."""
    size = bundle.seek(0, 2)
    bundle.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", bundle.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("no table of frames at the end of the bundle")
    bundle.seek(size - 9 - 8 * frames)
    table, at = [], 0
    for packed, _ in struct.iter_unpack("<II", bundle.read(8 * frames)):
        table.append((at, packed))
        at += packed
    return table


def open_bundle(path: str) -> io.IOBase:
    fs, inside = pyarrow.fs.FileSystem.from_uri(path)
    return fs.open_input_file(inside)


def read_frame(bundle: io.IOBase, place: tuple[int, int]) -> bytes:
    bundle.seek(place[0])
    return zstandard.ZstdDecompressor().decompress(bundle.read(place[1]))


def _writer(folder: str, date: str, frame_bytes: int, bundle_bytes: int) -> Callable:
    columns = [c.split()[0] for c in INDEX.split(", ")]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for batch in batches:
            for r in batch.itertuples(index=False):
                bundle = bundle or BundleWriter(folder, frame_bytes)
                own, first = (None if pd.isna(i) else int(i) for i in (r.record_id, r.first_id))
                revisit = bool(r.revisit)
                bundle.add(own, record(own, r.url, bytes(r.payload), first if revisit else None, revisit, date))
                if bundle.written >= bundle_bytes:
                    yield pd.DataFrame(bundle.close(), columns=columns, dtype=object)
                    bundle = None
        if bundle:
            yield pd.DataFrame(bundle.close(), columns=columns, dtype=object)

    return write


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` under ``folder``, a new folder; returns the index, read from there.

    Payloads are text in UTF-8, null being empty. Payloads shorter than
    ``min_revisit_bytes`` are stored every time. A row that repeats the id of the response with the same
    payload is a response too. An empty table gives an empty index and no bundle.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("record_id"),
        F.col(url_col).alias("url"),
        F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    first = rows.groupBy("content").agg(F.min("record_id").alias("first_id"))
    revisit = ~F.col("record_id").eqNullSafe(F.col("first_id")) & (F.octet_length("payload") >= min_revisit_bytes)
    # As text, since pandas turns numbers into floating point next to nulls.
    ids = [F.col(c).cast("string").alias(c) for c in ("record_id", "first_id")]
    rows = rows.join(first, "content").select(*ids, "url", "payload", revisit.alias("revisit"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = rows.mapInPandas(_writer(f"{folder}/bundles", date, frame_bytes, bundle_bytes), INDEX)
    index.write.parquet(os.path.join(folder, "index"))
    return pages.sparkSession.read.schema(INDEX).parquet(os.path.join(folder, "index"))


def _rows(records: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(records, columns=[c.split()[0] for c in RECORDS.split(", ")], dtype=object)


def _read_bundles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path in batch["bundle"]:
            with open_bundle(path) as bundle:
                for place in frame_table(bundle):
                    yield _rows(list(parse_records(read_frame(bundle, place))))


def read_archive(index: DataFrame) -> DataFrame:
    """All records of the bundles that ``index`` lists, one task per bundle."""
    bundles = index.select("bundle").distinct()
    tasks = max(1, bundles.count())
    return bundles.repartition(tasks).mapInPandas(_read_bundles, RECORDS)


def _fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, wanted in batch.groupby("bundle"):
            with open_bundle(path) as bundle:
                table = frame_table(bundle)
                for number, places in wanted.groupby("frame"):
                    data = read_frame(bundle, table[number])
                    yield _rows([r for p in places.itertuples() for r in parse_records(data[p.offset : p.offset + p.length])])


def fetch_records(index: DataFrame) -> DataFrame:
    """The records of the given index rows alone, decompressing only the frames that hold them."""
    return index.mapInPandas(_fetch, RECORDS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all web pages, read the archive back and return what each record holds."""
    index = write_archive(read_table(spark, base_dir, "pages"), fresh_dir(spark, "web_archive"))
    return read_archive(index).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
