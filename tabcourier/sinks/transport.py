"""Sending rows or batches to an API through a caller-supplied ``transport`` function.

No vendor client is shipped: ``transport`` is any picklable function from
request text to reply text.  Sends run inside Spark tasks; the partition count
bounds concurrency.  A failed send is recorded (reply NULL, error text), never
raised.  The send runs as the single action that stores the receipts, and the
receipts are read back from storage, so summaries never trigger a second send.
Task retries can repeat a send: delivery is at least once, and each request
carries a stable key the receiver can use to drop repeats (the tracking
payload holds ``row_num``; a patch is keyed by ``update_id``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

from tabcourier.runtime import ship_package
from tabcourier.sinks import storage

RECEIPT_FIELDS = "reply string, error string"


def call_transport(transport: Callable, *args) -> tuple[str | None, str | None]:
    try:
        reply = transport(*args)
        return (None if reply is None else str(reply)), None
    except Exception as exc:
        # A failed send is part of the receipt, not a job failure.
        return None, f"{type(exc).__name__}: {exc}"


def _store(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder.rstrip('/')}/receipts-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def push_records(
    df: DataFrame,
    transport: Callable[..., str],
    arg_cols: list[str],
    receipts_dir: str,
    *,
    parallelism: int | None = None,
    order: list[str] | None = None,
    cluster_by: str | None = None,
) -> DataFrame:
    """Call ``transport(*row[arg_cols])`` once per row; returns the stored receipts (input + reply, error).

    ``cluster_by`` keeps each key's rows in one task, sent in ``order``.
    """
    ship_package(df.sparkSession)
    n = parallelism or df.sparkSession.sparkContext.defaultParallelism
    src = df.repartition(n, cluster_by) if cluster_by else df.repartition(n)
    if order:
        src = src.sortWithinPartitions(*order)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in df.schema.fields)}, {RECEIPT_FIELDS}"
    cols = list(arg_cols)

    def send(batches):
        for pdf in batches:
            results = [call_transport(transport, *args) for args in zip(*[pdf[c] for c in cols])]
            out = pdf.copy()
            out["reply"] = [r for r, _ in results]
            out["error"] = [e for _, e in results]
            yield out

    return _store(src.mapInPandas(send, schema), receipts_dir)


def _read_text(uri: str) -> str:
    return storage.read_bytes(uri).decode("utf-8")


def push_files_serially(manifest: DataFrame, root: str, transport: Callable[[str], str], receipts_dir: str) -> DataFrame:
    """Upload each written file (``object_key`` under ``root``) in ``split_id`` order, one at a time.

    The manifest has one row per file, so its single task holds only the file
    list; each upload reads one file.  Returns the stored receipts.
    """
    ship_package(manifest.sparkSession)
    base = root.rstrip("/") + "/"
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in manifest.schema.fields)}, {RECEIPT_FIELDS}"

    def send(batches):
        frames = [pdf for pdf in batches]
        if not frames:
            return
        pdf = pd.concat(frames).sort_values("split_id")
        results = [call_transport(transport, _read_text(base + key)) for key in pdf["object_key"]]
        pdf["reply"] = [r for r, _ in results]
        pdf["error"] = [e for _, e in results]
        yield pdf

    ordered = manifest.coalesce(1)
    return _store(ordered.mapInPandas(send, schema), receipts_dir)

