"""Web pages as WARC records in seekable Zstandard bundles, and back.

Records are grouped into frames that are compressed apart from each other. A
bundle is a row of such frames with a seek table at its end, so any frame can be
read without the ones before it, and any Zstandard tool can read the whole. An
index maps each record to its bundle, frame and offset within the frame.

A page whose payload another page has too is stored as a revisit: a record
without payload that refers to the other page's.

Tasks write and read bundles themselves, so the folder must be one that
pyarrow.fs can open on every machine (a mounted folder, S3, GCS, HDFS).
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.plans.io import write_and_read
from velostat.session import new_run_dir

# The seekable format: a skippable frame that lists the sizes of all frames, and its closing number.
SEEK_TABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1

INDEX = "page_id bigint, bundle string, frame int, offset bigint, length bigint"
RECORD = (
    "page_id bigint, record_type string, url string, refers_to bigint,"
    " payload binary, payload_bytes bigint, payload_digest string"
)


INDEX_ARROW = pa.schema(
    [("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())]
)
RECORD_ARROW = pa.schema(
    [
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("url", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)


def _warc_record(row: dict, date: str) -> bytes:
    """One record; a response has the payload behind an HTTP header, a revisit has only the header."""
    payload = b"" if row["revisit"] else row["payload"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % row["bytes"]
    block += payload
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    head = {
        "WARC-Type": "revisit" if row["revisit"] else "response",
        "WARC-Record-ID": name(row["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((row["url"] or "").split()),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if row["revisit"]:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = name(row["first_page"])
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v != "")
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of an uncompressed frame, as rows of RECORD."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        head = dict(x.split(": ", 1) for x in data[at:body].decode().split("\r\n")[1:] if x)
        end = body + int(head["Content-Length"])
        http = data.index(b"\r\n\r\n", body) + 4
        page = lambda name: int(name[10:-1]) if name and name != "<urn:page:>" else None
        stated = data[body:http].rpartition(b"Content-Length: ")[2]
        yield {
            "page_id": page(head["WARC-Record-ID"]),
            "record_type": head["WARC-Type"],
            "url": head.get("WARC-Target-URI"),
            "refers_to": page(head.get("WARC-Refers-To")),
            "payload": data[http:end] if head["WARC-Type"] == "response" else None,
            "payload_bytes": int(stated),
            "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha256:"),
        }
        at = end + 4


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The table for frames of these compressed and uncompressed sizes."""
    entries = b"".join(struct.pack("<II", *x) for x in sizes)
    return struct.pack("<II", SEEK_TABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(sizes), 0, SEEKABLE)


def frame_places(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and size of every frame of an open bundle, from its seek table."""
    end = file.size()
    file.seek(end - 9)
    frames, flags, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    width = 12 if flags & 0x80 else 8
    file.seek(end - 9 - frames * width)
    table, places, at = file.read(frames * width), [], 0
    for i in range(frames):
        size = struct.unpack_from("<I", table, i * width)[0]
        places.append((at, size))
        at += size
    return places


def _writer(folder: str, frame_bytes: int, date: str):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        # A new name each time: a task that runs again never writes into the file of its first attempt.
        name = f"{uuid.uuid4().hex}.warc.zst"
        packer, out, sizes, frame, index = zstandard.ZstdCompressor(), None, [], bytearray(), []

        def close_frame() -> None:
            packed = packer.compress(bytes(frame))
            out.write(packed)
            sizes.append((len(packed), len(frame)))
            frame.clear()

        for batch in batches:
            for i in range(batch.num_rows):  # one row at a time: payloads can be long
                record = _warc_record(batch.slice(i, 1).to_pylist()[0], date)
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                page = batch.column("page_id")[i].as_py()
                index.append((page, name, len(sizes), len(frame), len(record)))
                frame += record
                if len(frame) >= frame_bytes:
                    close_frame()
            yield _batch(index, INDEX_ARROW)
            index = []
        if out:
            if frame:
                close_frame()
            out.write(seek_table(sizes))
            out.close()

    return write


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def write_bundles(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    least_revisit_bytes: int = 100,
    frame_bytes: int = 1 << 20,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record for every page into bundles under folder; return the index (see INDEX).

    Payloads are text, stored in UTF-8; a NULL is stored as an empty one. Of
    pages with equal payloads of least_revisit_bytes or more, that with the
    smallest id is stored whole and the others as revisits; rows that repeat
    that id are stored whole too. Every row of pages gives one record. date is
    the time of capture stated in every record. The index is stored beside the
    bundles and names only those of tasks that succeeded.
    """
    spark = pages.sparkSession
    whole = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"),
        F.col(url).cast("string").alias("url"),
        whole.alias("payload"),
        F.octet_length(whole).cast("long").alias("bytes"),
        F.sha2(whole, 256).alias("digest"),
    )
    shared = (
        rows.where(F.col("bytes") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("digest", "first_page")
    )
    # Stored, so that Spark knows its size: it leaves the pages where they are, or splits those of a widely copied one.
    shared = write_and_read(spark, shared, new_run_dir(spark, "shared_pages"))
    placed = rows.join(shared, "digest", "left").select(
        "page_id",
        "url",
        "bytes",
        "digest",
        "first_page",
        F.coalesce(F.col("page_id") != F.col("first_page"), F.col("first_page").isNotNull()).alias("revisit"),
        "payload",
    )
    _make_folder(folder)
    index = placed.mapInArrow(_writer(folder, frame_bytes, date), INDEX)
    return write_and_read(spark, index, f"{folder}/index")


def _make_folder(folder: str) -> None:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)


def _reader(folder: str):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        unpacker, name, file, places = zstandard.ZstdDecompressor(), None, None, []
        for batch in batches:
            for bundle, frame in zip(batch.column("bundle").to_pylist(), batch.column("frame").to_pylist()):
                if bundle != name:
                    name, file = bundle, store.open_input_file(f"{root}/{bundle}")
                    places = frame_places(file)
                at, size = places[frame]
                file.seek(at)
                records = parse_records(unpacker.decompress(file.read(size)))
                yield _batch([tuple(r.values()) for r in records], RECORD_ARROW)

    return read


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records (see RECORD) of all frames that index names; frames are spread over the tasks.

    Pass part of an index to read only the frames that hold its records. A
    revisit's payload is NULL; its size and digest are those of the page that
    it refers to.
    """
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frames = index.select("bundle", "frame").distinct().repartition(tasks, F.xxhash64("bundle", "frame"))
    return frames.sortWithinPartitions("bundle", "frame").mapInArrow(_reader(folder), RECORD)
