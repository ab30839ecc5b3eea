"""Web archives in seekable Zstandard bundles.

WARC records are packed into frames of about ``FRAME_BYTES``, each a Zstandard
frame of its own, so that any one can be read alone.  A bundle ends with the
seek table of the Zstandard seekable format: the sizes of all frames in a
frame that other readers skip.  An index maps each record to its bundle, its
frame and its place in the unpacked frame.

Of records with equal payloads, one holds the payload and the others refer to
it.  A task writes its bundles under names of its own and reports them
through the index, so a task that is run again leaves no record twice.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.sources.workspace import materialize

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
SKIPPABLE_FRAME = 0x184D2A5E
SEEK_TABLE = 0x8F92EAB1
INDEX = "record_id long, bundle string, frame_at long, frame_bytes long, offset long, length long"
RECORD = "record_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def classified(pages: DataFrame, id_col: str, url_col: str, payload_col: str, min_bytes: int) -> DataFrame:
    """``id, url, payload, digest, refers_to``; ``refers_to`` is null where the
    record keeps its payload."""
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    repeated = (rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
                .agg(F.min("id").alias("first"), F.max("id").alias("last")).where(F.col("first") != F.col("last")))
    return (rows.join(repeated.select("digest", "first"), "digest", "left")
            .select("id", "url", "payload", "digest", F.when(F.col("first") != F.col("id"), F.col("first")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_bytes: int = 100) -> DataFrame:
    """Write one record per row into bundles under ``folder``, a path or URI
    that all executors reach, and return the index of the records.

    Among payloads of at least ``min_bytes`` bytes that are equal, the record
    with the smallest id keeps the payload.  Null payloads are empty.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                bundle = bundle or Bundle(folder)
                refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                bundle.add(row.id, record(row.id, row.url, row.payload, row.digest, refers_to))
                if bundle.at >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    return materialize(classified(pages, id_col, url_col, payload_col, min_bytes).mapInPandas(write, INDEX), "index")


def record(record_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A WARC record with an HTTP response; a revisit has its header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:record:{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
             *([f"WARC-Target-URI: {target}"] if target else []),
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:record:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Bundle:
    """A file of independent frames that is being written."""

    def __init__(self, folder: str) -> None:
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.file, self.packer = system.open_output_stream(path, compression=None), zstandard.ZstdCompressor()
        self.at, self.open, self.size, self.waiting = 0, [], 0, []
        self.frames: list[tuple[int, int]] = []
        self.index: list[tuple] = []

    def add(self, record_id: int, data: bytes) -> None:
        self.waiting.append((record_id, self.size, len(data)))
        self.open.append(data)
        self.size += len(data)
        if self.size >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.open))
        self.file.write(packed)
        self.index += [(i, self.path, self.at, len(packed), offset, length) for i, offset, length in self.waiting]
        self.frames.append((len(packed), self.size))
        self.at, self.open, self.size, self.waiting = self.at + len(packed), [], 0, []

    def close(self) -> pd.DataFrame:
        if self.open:
            self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE)
        self.file.write(struct.pack("<II", SKIPPABLE_FRAME, len(table)) + table)
        self.file.close()
        return pd.DataFrame(self.index, columns=[c.split()[0] for c in INDEX.split(", ")])


def seek_table(data: bytes) -> list[tuple[int, int]]:
    """Packed and unpacked size of each frame, from the end of a bundle."""
    count, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEK_TABLE:
        raise ValueError("no seek table at the end")
    return list(struct.iter_unpack("<II", data[-9 - 8 * count:-9]))


def read_records(index: DataFrame) -> DataFrame:
    """The records that an index lists, each frame read once."""
    frames = (index.groupBy("bundle", "frame_at", "frame_bytes")
              .agg(F.collect_list("offset").alias("offsets"), F.collect_list("length").alias("lengths")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                system, path = fs.FileSystem.from_uri(row.bundle)
                with system.open_input_file(path) as file:
                    file.seek(row.frame_at)
                    data = zstandard.ZstdDecompressor().decompress(file.read(row.frame_bytes))
                yield parsed(data[o:o + n] for o, n in zip(row.offsets, row.lengths))

    return frames.mapInPandas(read, RECORD)


def parsed(records: Iterable[bytes]) -> pd.DataFrame:
    rows = []
    for data in records:
        head, _, block = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
        number = lambda name: int(fields[name].rstrip(">").rpartition(":")[2]) if name in fields else None
        kept = fields["WARC-Type"] == "response"
        rows.append((number("WARC-Record-ID"), fields["WARC-Type"], number("WARC-Refers-To"),
                     int(http.rpartition(b": ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                     payload if kept else None))
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])
    return frame.astype({"refers_to": "Int64"})
