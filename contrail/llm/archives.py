"""WARC archives in seekable Zstandard bundles.

A bundle is a row of independent frames, each with some whole records, and a
footer that lists the frames' sizes, itself a frame that decoders skip.  An index
maps each record to its bundle, its frame and its offset in the frame, so that one
record costs one short read.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import bound_batches
from contrail.session import fresh_dir
from contrail.sources.tables import read_table

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 26
# Shorter payloads are always stored, not referred to.
LEAST_REVISITED = 100

# Seekable format: a skippable frame's magic number, then one pair of sizes for
# each frame, their number, a descriptor byte and the closing magic number.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX_TYPE = ("page_id long, bundle string, frame_start long, frame_bytes long, "
              "record_start long, record_bytes long")
RECORD_TYPE = ("page_id long, url string, payload_bytes long, payload_digest string, "
               "record_type string, refers_to long")


def mark_revisits(pages: DataFrame, least: int = LEAST_REVISITED) -> DataFrame:
    """Add the payload, its digest and ``refers_to`` to ``page_id`` and ``url``.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    smallest id keeps the payload and the others refer to it.  Repeated rows of
    that page all keep it; a null ``html`` is an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumns({
        "digest": F.sha2("payload", 256), "bytes": F.length("payload").cast("long")})
    firsts = (hashed.where(F.col("bytes") >= least).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("digest").alias("n"))
              .where("n > 1").select("digest", "first"))
    other = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return (hashed.join(firsts, "digest", "left")
            .withColumn("refers_to", F.when(other, F.col("first")))
            .withColumn("payload", F.when(~other, F.col("payload")))
            .select("page_id", "url", "payload", "digest", "bytes", "refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes | None, digest: str,
           size: int, refers_to: int | None, captured: str) -> bytes:
    """One WARC record; a revisit has the response's headers but no payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    address = (url or "").replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    head = {"WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date": captured,
            "WARC-Target-URI": None if url is None else address,
            "WARC-Payload-Digest": f"sha256:{digest}",
            "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                            if revisit else None,
            "Content-Type": "application/http;msgtype=response",
            "Content-Length": len(http)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "surrogatepass") + http + b"\r\n\r\n"


class Bundle:
    """A bundle being written; ``add`` says where each record lies once its frame is out."""

    def __init__(self, folder: str) -> None:
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.path = f"{folder}/{name}"
        self.out = files.open_output_stream(f"{base}/{name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.at, self.records, self.ids, self.size = 0, [], [], 0

    def add(self, page_id: int | None, data: bytes) -> list[tuple]:
        self.records.append(data)
        self.ids.append(page_id)
        self.size += len(data)
        return self.flush() if self.size >= FRAME_BYTES else []

    def flush(self) -> list[tuple]:
        """Write the waiting records as one frame and return their index rows."""
        if not self.records:
            return []
        frame = zstandard.ZstdCompressor().compress(b"".join(self.records))
        rows, start = [], 0
        for page_id, data in zip(self.ids, self.records, strict=True):
            rows.append((page_id, self.path, self.at, len(frame), start, len(data)))
            start += len(data)
        self.out.write(frame)
        self.frames.append((len(frame), start))
        self.at += len(frame)
        self.records, self.ids, self.size = [], [], 0
        return rows

    def close(self) -> list[tuple]:
        rows = self.flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.out.close()
        return rows


def write_archives(pages: DataFrame, folder: str,
                   captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each page into bundles below ``folder``; return the index.

    The index is written as Parquet to ``folder/index``.  Each attempt of a task
    writes files of its own name, and only those of finished attempts are in the
    index, so a lost executor leaves at most files that nothing refers to.
    ``folder`` must be storage that all executors reach.
    """
    spark = pages.sparkSession
    bound_batches(spark)
    names = [field.split(" ")[0] for field in INDEX_TYPE.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                bundle = bundle or Bundle(f"{folder}/bundles")
                rows += bundle.add(page["page_id"], record(
                    page["page_id"], page["url"], page["payload"], page["digest"],
                    page["bytes"], page["refers_to"], captured))
                if bundle.at >= BUNDLE_BYTES:
                    rows += bundle.close()
                    bundle = None
            yield listed(rows)
        if bundle:
            yield listed(bundle.close())

    def listed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string() if n == "bundle" else pa.int64() for n in names]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    mark_revisits(pages).mapInArrow(write, INDEX_TYPE).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def frames(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, from the bundle's footer."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 8 * count)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", file.read(8 * count))]
    starts = [0]
    for packed in sizes:
        starts.append(starts[-1] + packed)
    return list(zip(starts, sizes, strict=False))


def parse(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers and payload of the record at ``at``, and where the next one starts."""
    end = data.index(b"\r\n\r\n", at)
    lines = data[at:end].decode("utf-8", "surrogatepass").split("\r\n")[1:]
    head = dict(line.split(": ", 1) for line in lines)
    stop = end + 4 + int(head["Content-Length"])
    body = data.index(b"\r\n\r\n", end + 4) + 4
    head["payload-bytes"] = data[end + 4:body].split(b"Content-Length: ")[1].split(b"\r")[0].decode()
    return head, data[body:stop], stop + 4


def page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def fetch(bundle: str, frame_start: int, frame_bytes: int, record_start: int,
          record_bytes: int) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record, from its index row; reads its frame only."""
    files, path = fs.FileSystem.from_uri(bundle)
    with files.open_input_file(path) as file:
        file.seek(frame_start)
        data = zstandard.ZstdDecompressor().decompress(file.read(frame_bytes))
    return parse(data[record_start:record_start + record_bytes])[:2]


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the indexed bundles, with its payload's size and digest.

    A response's are computed from the payload as read; a revisit's come from its
    headers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["bundle"].to_pylist()):
            files, name = fs.FileSystem.from_uri(path)
            with files.open_input_file(name) as file:
                for start, size in frames(file):
                    file.seek(start)
                    yield parsed(zstandard.ZstdDecompressor().decompress(file.read(size)))

    def parsed(data: bytes) -> pa.RecordBatch:
        rows, at = [], 0
        while at < len(data):
            head, payload, at = parse(data, at)
            kind, url = head["WARC-Type"], head.get("WARC-Target-URI")
            stored = kind == "response"
            rows.append({
                "page_id": page_of(head["WARC-Record-ID"]),
                "url": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
                "payload_bytes": len(payload) if stored else int(head["payload-bytes"]),
                "payload_digest": hashlib.sha256(payload).hexdigest() if stored
                else head["WARC-Payload-Digest"].removeprefix("sha256:"),
                "record_type": kind, "refers_to": page_of(head.get("WARC-Refers-To"))})
        return pa.RecordBatch.from_pylist(rows, pa.schema([
            (n, pa.int64() if kind == "long" else pa.string())
            for n, kind in (field.split(" ") for field in RECORD_TYPE.split(", "))]))

    # Names are few bytes for much work: only a given number of partitions keeps them apart.
    # Dealing them by another value than distinct() does makes sure that Spark moves them.
    bundles = index.select("bundle").distinct()
    return bundles.repartition(max(1, bundles.count()), F.xxhash64("bundle")).mapInArrow(read, RECORD_TYPE)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page in a new folder and read the archives back."""
    index = write_archives(read_table(spark, root, "pages"), fresh_dir(spark, "archives"))
    return read_archives(index).drop("url")
