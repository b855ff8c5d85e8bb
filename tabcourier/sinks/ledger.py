"""Sending rows with a ledger, so that work that was done is not done again.

Rows have a stable key and go out in chunks.  Before a chunk is sent its keys are noted
in ``started``, afterwards its receipts are stored in ``receipts``, both in the shared
folder and by the task that sends.  A task or job that runs again skips every key with
a receipt, so at most the chunk that was under way is sent twice.  Keys that were
started but have no receipt are in doubt; ``in_doubt`` lists them.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcourier.runtime import ship_package
from tabcourier.sinks import storage
from tabcourier.sinks.transport import RECEIPT_FIELDS, call_transport

CHUNK_ROWS = 1000
# Keys of a bucket that a task remembers at once; the number of buckets is kept with the ledger.
BUCKET_ROWS = 200_000


def _write(folder: str, bucket: int, table: pa.Table) -> None:
    """Store a table as one file that appears whole or not at all where the file system can rename."""
    import pyarrow.parquet as pq

    sink = pa.BufferOutputStream()
    pq.write_table(table, sink)
    name = f"{bucket:08d}-{uuid.uuid4().hex}.parquet"
    storage.write_bytes(f"{folder}/_{name}", sink.getvalue())  # Spark skips names that start with _
    storage.rename_file(f"{folder}/_{name}", f"{folder}/{name}")


def _files(folder: str) -> dict[int, list[str]]:
    """The stored files of every bucket."""
    from pyarrow import fs

    files, path = storage.filesystem(folder)
    found: dict[int, list[str]] = {}
    for info in files.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        name = posixpath.basename(info.path)
        if name[:8].isdigit():
            found.setdefault(int(name[:8]), []).append(info.path)
    return found


def _known(folder: str, paths: Sequence[str], key: str) -> set:
    import pyarrow.parquet as pq

    files, _ = storage.filesystem(folder)
    return {k for path in paths for k in pq.read_table(path, columns=[key], filesystem=files, partitioning=None)[key].to_pylist()}


def _bucket_count(df: DataFrame, ledger: str) -> int:
    """The ledger's number of buckets; a new ledger gets as many as its first rows need."""
    path = f"{ledger}/buckets"
    if storage.exists(path):
        return int(storage.read_bytes(path))
    n = max(1, -(-df.count() // BUCKET_ROWS))
    storage.write_bytes(path, str(n).encode())
    return n


def send_once(
    df: DataFrame,
    key: str,
    transport: Callable[..., str],
    args: Sequence[str],
    ledger: str,
    *,
    chunk_rows: int = CHUNK_ROWS,
    serial: bool = False,
) -> DataFrame:
    """Call ``transport(*row[args])`` for every row whose key has no receipt in ``ledger``; returns all receipts.

    A receipt is the row with the ``reply``, or NULL and the ``error`` of a failed
    send.  Keys must be unique and not NULL.  ``serial`` sends all rows in one task in the
    order of their keys, as for a few large uploads.
    """
    spark = df.sparkSession
    ship_package(spark)
    ledger = ledger.rstrip("/")
    receipts, started = f"{ledger}/receipts", f"{ledger}/started"
    cores = spark.sparkContext.defaultParallelism
    buckets = 1 if serial else max(cores, _bucket_count(df, ledger))
    # An empty table makes the folders readable before the first receipt.
    df.limit(0).selectExpr("*", "string(null) AS reply", "string(null) AS error").write.mode("append").parquet(receipts)
    df.select(key).limit(0).write.mode("append").parquet(started)

    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(buckets)).cast("int"))
    placed = (rows.coalesce(1) if serial else rows.repartition(buckets, "_bucket")).sortWithinPartitions("_bucket", key)
    names = df.columns

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored, bucket, known, sent = _files(receipts), None, set(), 0
        for batch in batches:
            at = 0
            own = batch.column(len(names)).to_pylist()
            while at < batch.num_rows:
                if own[at] != bucket:
                    bucket = own[at]
                    known = _known(receipts, stored.get(bucket, ()), key)
                end = at
                while end < batch.num_rows and end - at < chunk_rows and own[end] == bucket:
                    end += 1
                chunk = pa.Table.from_batches([batch.slice(at, end - at)]).select(names)
                at = end
                chunk = chunk.filter(pa.array([k not in known for k in chunk[key].to_pylist()], pa.bool_()))
                if not chunk.num_rows:
                    continue
                _write(started, bucket, chunk.select([key]))
                results = [call_transport(transport, *values) for values in zip(*(chunk[a].to_pylist() for a in args), strict=True)]
                for k, name in enumerate(("reply", "error")):
                    chunk = chunk.append_column(name, pa.array([r[k] for r in results], pa.string()))
                _write(receipts, bucket, chunk)
                sent += chunk.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([sent])], names=["sent"])

    placed.mapInArrow(send, "sent long").agg(F.sum("sent")).collect()
    return stored_receipts(df, ledger, key)


def stored_receipts(df: DataFrame, ledger: str, key: str) -> DataFrame:
    """The receipts of a ledger, one for each key; ``df`` has the columns that were sent."""
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields), RECEIPT_FIELDS])
    return df.sparkSession.read.schema(schema).parquet(f"{ledger.rstrip('/')}/receipts").dropDuplicates([key])


def in_doubt(df: DataFrame, ledger: str, key: str) -> DataFrame:
    """Keys that a task began to send and for which no receipt was stored."""
    kind = df.schema[key].dataType.simpleString()
    started = df.sparkSession.read.schema(f"`{key}` {kind}").parquet(f"{ledger.rstrip('/')}/started").distinct()
    return started.join(stored_receipts(df, ledger, key).select(key), key, "left_anti")
