"""Web archives (WARC): writing records, and a reader that splits files anywhere.

Every record is a gzip member of its own. A read task gets a byte range. It looks
for the gzip magic number, decodes the start of each candidate, and accepts it if
the decoded text begins like a WARC record; chance matches inside compressed data
fail this test. A task reads every record that starts in its range to the end,
also beyond the range, so each record is read once wherever files are cut.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_by_value
from tidemark.llm.steps import written

ship_by_value(__name__)

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
RECORDS = ("file string, offset long, record_id string, record_type string, url string, refers_to string, "
           "payload_bytes long, payload_digest string, payload binary, problem string")


def mark_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``, the record whose equal payload came first.

    ``records`` has ``record_id`` (comparable) and ``payload`` (binary; null counts
    as empty). Of equal payloads of ``least_bytes`` or more, the record with the
    smallest id is stored and the others refer to it; rows that repeat that id are
    stored too. A null id refers to the first id there is. Digests are counted per
    task first, so one payload in very many records stays cheap.
    """
    keyed = records.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumn(
        "_digest", F.unhex(F.sha1("payload")))
    repeated = keyed.where(F.length("payload") >= least_bytes).groupBy("_digest").agg(
        F.min("record_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return keyed.join(repeated, "_digest", "left").withColumn(
        "refers_to", F.when((F.length("payload") >= least_bytes) &
                            ~F.col("record_id").eqNullSafe(F.col("_first")), F.col("_first"))).drop(
        "_first", "_digest")


def _record(record_id, url, payload: bytes, refers_to) -> bytes:
    """One compressed record; a revisit keeps the headers but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:record:{'' if record_id is None else record_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http;msgtype=response",
             f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    if url is not None:  # control characters would break the header's lines
        lines.append("WARC-Target-URI: " + "".join(
            c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:record:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress("\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``record_id``, ``url``, ``payload``, ``refers_to`` rows as archive files.

    Each task writes one file under ``folder``, a path or URI that executors can
    write to. Returns ``file`` and ``length`` of the finished files; what a lost
    or repeated task left behind isn't listed.
    """

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for record_id, url, payload, refers_to in zip(*(batch[c] for c in range(4))):
                    size += out.write(_record(record_id.as_py(), url.as_py(), payload.as_py() or b"", refers_to.as_py()))
        if size:
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "length": [size]})

    return written(records.select(F.col("record_id").cast("string"), "url", "payload",
                                  F.col("refers_to").cast("string")).mapInArrow(save, "file string, length long"),
                   "archive-files")


def read_archives(files: DataFrame, split_bytes: int = 64 << 20, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``files`` (``file``, ``length``).

    ``payload_bytes`` and ``payload_digest`` (bare base32 SHA-1) describe the full
    payload; a revisit, which has none, reports those of the response it refers
    to. With ``payloads`` false the payloads are digested but not returned. A
    damaged record is returned with its ``problem``, and reading goes on at the
    next one. An archive stored uncompressed inside a payload would be taken for
    records if a range starts in it.
    """
    ranges = files.select("file", "length", F.explode(F.sequence(
        F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))).alias("start"))
    count = max(1, ranges.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                            for name, kind in (x.split() for x in RECORDS.split(", "))])
        for batch in batches:
            for part in batch.to_pylist():
                rows, held = [], 0
                for row in records_between(part["file"], part["start"], part["start"] + split_bytes):
                    held += len(row["payload"] or b"")
                    rows.append(row if payloads else row | {"payload": None})
                    if held >= 16 * CHUNK or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition(count, "file", "start").mapInArrow(read, RECORDS)


def records_between(file: str, start: int, end: int) -> Iterator[dict]:
    """The records whose first byte lies in ``start`` to ``end`` (exclusive)."""
    store, path = fs.FileSystem.from_uri(file)
    with store.open_input_file(path) as source:
        at = _next_member(source, start, end)
        while at is not None:
            data, length = _member(source, at)
            row = dict.fromkeys(x.split()[0] for x in RECORDS.split(", ")) | {"file": file, "offset": at}
            try:
                if length is None:
                    raise ValueError("the record is cut short or damaged")
                row |= _parsed(data)
            except ValueError as error:
                row["problem"], length = str(error), length or len(MAGIC)
            yield row
            at = _next_member(source, at + length, end)


def _next_member(source, at: int, end: int) -> int | None:
    """Where the next record starts, before ``end``."""
    while at < end:
        source.seek(at)
        block = source.read(min(CHUNK, end - at) + len(MAGIC) - 1)
        found = block.find(MAGIC)
        while found >= 0:
            source.seek(at + found)
            try:
                if zlib.decompressobj(wbits=31).decompress(source.read(4096), 16).startswith(b"WARC/"):
                    return at + found
            except zlib.error:
                pass
            found = block.find(MAGIC, found + 1)
        at += CHUNK
    return None


def _member(source, at: int) -> tuple[bytes, int | None]:
    """The decoded gzip member at ``at`` and its compressed length (None: damaged)."""
    source.seek(at)
    unpacker, parts, used = zlib.decompressobj(wbits=31), [], 0
    try:
        while not unpacker.eof:
            block = source.read(CHUNK // 16)
            if not block:
                return b"", None
            parts.append(unpacker.decompress(block))
            used += len(block)
    except zlib.error:
        return b"", None
    return b"".join(parts), used - len(unpacker.unused_data)


def _parsed(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = rest[:int(fields.get("Content-Length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n")
    bare = lambda name: (fields[name].strip("<>").removeprefix("urn:record:") or None) if name in fields else None
    row = {"record_id": bare("WARC-Record-ID"), "record_type": fields.get("WARC-Type"),
           "url": fields.get("WARC-Target-URI"), "refers_to": bare("WARC-Refers-To")}
    stated = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
    if row["record_type"] == "revisit":
        sizes = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        return row | {"payload_bytes": int(sizes[0]) if sizes else None, "payload_digest": stated}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return row | {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest,
                  "problem": None if stated in (None, digest) else "the payload doesn't match its digest"}
