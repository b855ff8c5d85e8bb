"""Convert legacy ARC web archives to WARC, and read WARC files back.

An ARC file starts with a version block that names the fields of its record
headers: five in version 1, ten in version 2.  Every record is a header line and
as many bytes as its last field declares.  The converter reads records by these
lengths and writes for each the WARC record it would have been: an identifier
derived from its place in the archive, the fetch time in ISO form, a type and a
payload digest.  Records that repeat the payload of another become revisits of it.

Files are read and written record by record; every record is a gzip member of
its own.  A task that runs again writes the same bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcourier.llm.stored import stored
from tabcourier.llm.texts import rows_in_tasks
from tabcourier.runtime import broadcast_if_small
from tabcourier.sinks import storage

# Fields of a record's header line after its URL, by archive version.
FIELDS = {
    1: ("ip", "date", "type", "length"),
    2: ("ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"),
}
# Shorter payloads are always stored again: a reference would hardly be smaller.
LEAST_REVISIT = 1000
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Record:
    """One record of an ARC file; ``start`` is its place among the uncompressed bytes."""

    start: int
    url: str
    fields: dict[str, str]
    body: bytes

    @property
    def http(self) -> tuple[bytes, bytes]:
        """(HTTP header block, payload); without an HTTP header the whole body is payload."""
        if not self.body.startswith(b"HTTP/"):
            return b"", self.body
        head, gap, payload = self.body.partition(b"\r\n\r\n")
        return head + gap, payload


def _open(path: str) -> io.BufferedReader:
    files, name = storage.filesystem(path)
    stream = files.open_input_stream(name, compression=None)
    return io.BufferedReader(gzip.GzipFile(fileobj=stream) if name.endswith(".gz") else stream, 1 << 18)


def read_arc(path: str) -> Iterator[Record]:
    """The records of an ARC file after its version block."""
    with _open(path) as file:
        at, version = 0, 0
        while line := file.readline():
            start = at
            at += len(line)
            if not line.strip():
                continue
            header = line.decode("utf-8", "replace").rstrip("\r\n")
            if not version:
                if not header.startswith("filedesc://"):
                    raise ValueError(f"{path} does not start with an ARC version block")
                block = file.read(int(header.rsplit(" ", 1)[1]))
                at += len(block)
                version = int(block.split(b" ", 1)[0])
                continue
            url, *values = header.rsplit(" ", len(FIELDS[version]))
            if len(values) != len(FIELDS[version]):
                raise ValueError(f"{path}: no record header at byte {start}")
            fields = dict(zip(FIELDS[version], values, strict=True))
            body = file.read(int(fields["length"]))
            if len(body) != int(fields["length"]):
                raise ValueError(f"{path} ends inside the record at byte {start}")
            at += len(body)
            yield Record(start, url, fields, body)


def record_id(path: str, start: int) -> str:
    """The identifier that a record gets: always the same for its archive's name and its place there."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path.rsplit('/', 1)[-1]}#{start}')}"


def http_header(head: bytes, name: str) -> str | None:
    for line in head.split(b"\r\n")[1:]:
        key, colon, value = line.partition(b":")
        if colon and key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def _iso(date: str) -> str:
    date = date[:14].ljust(14, "0")
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def warc_record(record: Record, own_id: str, refers_to: str | None) -> bytes:
    """The record as a gzip member of a WARC file; a revisit keeps the HTTP header and leaves out the payload."""
    head, payload = record.http
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = [
        "WARC/1.0",
        f"WARC-Type: {'revisit' if refers_to else 'response' if head else 'resource'}",
        f"WARC-Record-ID: <{own_id}>",
        f"WARC-Date: {_iso(record.fields['date'])}",
        f"WARC-Target-URI: {record.url}",
        f"WARC-IP-Address: {record.fields['ip']}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Payload-Length: {len(payload)}",
        f"Content-Type: {'application/http; msgtype=response' if head else record.fields['type']}",
    ]
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    block = head if refers_to else head + payload
    lines.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(2, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_warc(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers by lower-case name, block) of every record of a WARC file."""
    with _open(path) as file:
        while line := file.readline():
            if not line.strip():
                continue
            headers = {}
            while field := file.readline().strip():
                name, _, value = field.decode("utf-8", "replace").partition(":")
                headers[name.strip().lower()] = value.strip()
            yield headers, file.read(int(headers["content-length"]))


def _spread(paths: DataFrame) -> DataFrame:
    """Deal files to tasks by number, which no optimisation merges again: a file is a small row, but much work."""
    n = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return paths.withColumn("_task", F.pmod(F.xxhash64("path"), F.lit(n)).cast("int")).repartitionById(n, "_task")


def arc_payloads(paths: DataFrame, order_header: str) -> DataFrame:
    """(path, id, digest, length, place) of every record in the ARC files of ``paths`` (path); place is an HTTP header's number."""
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("id", T.StringType()), T.StructField("digest", T.StringType()), T.StructField("length", T.LongType()), T.StructField("place", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                for record in read_arc(path):
                    head, payload = record.http
                    place = http_header(head, order_header)
                    rows.append((path, record_id(path, record.start), hashlib.sha1(payload).hexdigest(), len(payload), int(place) if place else None))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)], names=schema.names)

    return rows_in_tasks(_spread(paths.select("path")), run, schema)


def convert(paths: DataFrame, root: str, order_header: str) -> DataFrame:
    """Write every ARC file of ``paths`` (path) as a WARC file under ``root``; returns (path) of the files written.

    Of records with equal payloads of at least ``LEAST_REVISIT`` bytes, the one with
    the largest number in the HTTP header ``order_header`` keeps its payload and
    the others become revisits.  File names must differ.
    """
    payloads = stored(arc_payloads(paths, order_header), "arc-payloads")
    kept = payloads.where(F.col("length") >= LEAST_REVISIT).groupBy("digest", "length").agg(F.max(F.struct("place", "id"))["id"].alias("original"), F.count(F.lit(1)).alias("n"))
    repeats = payloads.join(broadcast_if_small(kept.where("n > 1").drop("n")), ["digest", "length"]).where("id <> original")
    # One row per file, with as many entries as the file has records at most.
    by_file = repeats.groupBy("path").agg(F.collect_list("id").alias("ids"), F.collect_list("original").alias("originals"))
    schema = T.StructType([T.StructField("path", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = TaskContext.get().taskAttemptId()
        for batch in batches:
            for path, ids, originals in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                refers = dict(zip(ids or (), originals or (), strict=True))
                name = path.rsplit("/", 1)[-1].removesuffix(".gz").removesuffix(".arc") + ".warc.gz"
                draft = f"{root}/_drafts/{attempt}-{name}"
                files, place = storage.filesystem(draft)
                storage.ensure_parent(files, place)
                with files.open_output_stream(place, compression=None) as out:
                    for record in read_arc(path):
                        own = record_id(path, record.start)
                        out.write(warc_record(record, own, refers.get(own)))
                storage.rename_file(draft, f"{root}/{name}")
                yield pa.RecordBatch.from_arrays([pa.array([f"{root}/{name}"])], names=["path"])

    return stored(rows_in_tasks(_spread(paths.select("path").join(by_file, "path", "left")), run, schema), "warc-files")


def warc_records(paths: DataFrame, order_header: str) -> DataFrame:
    """(id, place, payload_bytes, payload_digest, record_type, refers_to_id) of every record in WARC files.

    Length and digest (hexadecimal SHA-1) of a response are those of the payload
    found in the file; a revisit tells those of the payload it refers to.
    """
    names = {"id": pa.string(), "place": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to_id": pa.string()}
    kinds = {pa.string(): T.StringType(), pa.int64(): T.LongType()}
    schema = T.StructType([T.StructField(k, kinds[v]) for k, v in names.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                for headers, block in read_warc(path):
                    head, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    place = http_header(head, order_header)
                    if headers["warc-type"] == "revisit":
                        size = int(headers["warc-payload-length"])
                        digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
                    else:
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    refers = headers.get("warc-refers-to")
                    rows.append((headers["warc-record-id"].strip("<>"), int(place) if place else None, size, digest, headers["warc-type"], refers and refers.strip("<>")))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), names.values(), strict=True)], names=list(names))

    return rows_in_tasks(_spread(paths.select("path")), run, schema)


def with_referred(records: DataFrame) -> DataFrame:
    """Replace refers_to_id by ``refers_to``, the place of the record that a revisit refers to."""
    wanted = records.select("refers_to_id").dropna().distinct()
    known = wanted.join(records.select(F.col("id").alias("refers_to_id"), F.col("place").alias("refers_to")), "refers_to_id")
    return records.join(broadcast_if_small(known), "refers_to_id", "left").drop("refers_to_id")
