"""Named-file writer: one text, CSV or NDJSON object per key, in one shuffle and one write pass.

Callers hand over encoded lines tagged with an integer ``slot`` (one slot per
output object) and a target table mapping each slot to its ``object_key``,
an optional header line and its number of parts.  Lines are encoded in the
JVM, shuffled by ``(slot, part)`` and sorted, so each task sees every line of a
part contiguously; the task writes the Arrow buffer ranges of those lines
straight to the object (no per-row Python work, no staging rename).  A hot
slot spread over several parts has its parts written in parallel to a staging
folder and concatenated in part order afterwards; plain text and gzip members
both concatenate into a valid file.  Every task returns receipts (lines and
bytes per part), which give the line counts of the written files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcourier.runtime import run_folder, ship_package
from tabcourier.sinks import storage

RECEIPT_SCHEMA = "slot long, part int, dest string, staged boolean, object_key string, n_lines long, n_bytes long, parts int"

_RECEIPT_ARROW = pa.schema(
    [
        ("slot", pa.int64()),
        ("part", pa.int32()),
        ("dest", pa.string()),
        ("staged", pa.bool_()),
        ("object_key", pa.string()),
        ("n_lines", pa.int64()),
        ("n_bytes", pa.int64()),
        ("parts", pa.int32()),
    ]
)


class _Sink:
    """One open output object; local and HDFS targets are written in the staging folder and renamed."""

    def __init__(self, dest: str, staging: str, compression: str | None):
        self.dest = dest
        fsys, path = storage.filesystem(dest)
        storage.ensure_parent(fsys, path)
        self.fsys, self.path = fsys, path
        self.atomic_rename = type(fsys).__name__ in ("LocalFileSystem", "HadoopFileSystem")
        self.write_path = path
        if self.atomic_rename:
            self.write_path = storage.filesystem(f"{staging}/open/{uuid.uuid4().hex}")[1]
            storage.ensure_parent(fsys, self.write_path)
        self.stream = fsys.open_output_stream(self.write_path, compression=compression)
        self.n_lines = 0

    def write(self, data) -> None:
        self.stream.write(data)

    def close(self) -> int:
        self.stream.close()
        if self.atomic_rename:
            self.fsys.move(self.write_path, self.path)
        return self.fsys.get_file_info(self.path).size


def _line_ranges(column: pa.Array):
    """(offsets, data buffer) of a string column, whatever its offset width."""
    offset_type = pa.int64() if pa.types.is_large_string(column.type) else pa.int32()
    offsets = pa.Array.from_buffers(offset_type, len(column) + 1, [None, column.buffers()[1]], offset=column.offset)
    return offsets.to_numpy(zero_copy_only=False), column.buffers()[2]


def _writer(root: str, staging: str, compression: str | None):
    base = root.rstrip("/") + "/"

    def write_runs(batches):
        import numpy as np

        receipts = []
        state = {"sink": None, "run": None, "key": None, "staged": False, "parts": None}

        def finish():
            sink = state["sink"]
            size = sink.close()
            run = state["run"]
            receipts.append((run[0], run[1], sink.dest, state["staged"], state["key"], sink.n_lines, size, state["parts"]))

        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            slot = batch.column("slot").to_numpy(zero_copy_only=False)
            part = batch.column("part").to_numpy(zero_copy_only=False)
            first = batch.column("first").to_numpy(zero_copy_only=False)
            keys = batch.column("key")
            nparts = batch.column("nparts")
            offsets, data = _line_ranges(batch.column("line"))
            view = memoryview(data) if data is not None else None
            change = np.flatnonzero((slot[1:] != slot[:-1]) | (part[1:] != part[:-1])) + 1
            starts = np.concatenate([[0], change]).tolist()
            ends = np.concatenate([change, [n]]).tolist()
            for s, e in zip(starts, ends):
                run = (int(slot[s]), int(part[s]))
                if run != state["run"]:
                    if state["sink"] is not None:
                        finish()
                    key = keys[s].as_py() if first[s] == 0 else None
                    parts = nparts[s].as_py() if key is not None else None
                    direct = key is not None and run[1] == 0 and parts == 1
                    dest = base + key if direct else f"{staging}/slot={run[0]}/part={run[1]}"
                    state.update(sink=_Sink(dest, staging, compression), run=run, key=key, staged=not direct, parts=parts)
                lo, hi = int(offsets[s]), int(offsets[e])
                if hi > lo:
                    state["sink"].write(view[lo:hi])
                state["sink"].n_lines += int(np.count_nonzero(first[s:e] == 1))
        if state["sink"] is not None:
            finish()
        if receipts:
            cols = list(zip(*receipts))
            arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, _RECEIPT_ARROW)]
            yield pa.RecordBatch.from_arrays(arrays, schema=_RECEIPT_ARROW)

    return write_runs


def _concat_parts(batches):
    for pdf in batches:
        sizes = [storage.join_files(list(s), t, d, n) for t, s, d, n in zip(pdf["target"], pdf["sources"], pdf["draft"], pdf["n_bytes"])]
        yield pd.DataFrame({"slot": pdf["slot"], "n_bytes": sizes})


def write_line_files(
    body: DataFrame,
    targets: DataFrame,
    root: str,
    *,
    line: Column | None = None,
    order: Sequence[Column | str] = (),
    part: Column | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write the lines of ``body`` (a ``slot`` long column plus data) as one object per slot of ``targets``.

    ``line`` encodes a body row as text (default: the ``line`` column); it is
    evaluated after the shuffle, so encoding is spread over all partitions
    whatever the input layout.  ``targets`` has ``slot``, ``object_key``
    (relative to ``root``) and optionally ``header`` (first line, NULL for
    none) and ``parts`` (how many parallel parts the slot is spread over;
    default 1).  ``order`` sorts lines inside each part; ``part`` assigns a
    body row to a part.  Every target gets an object, even without lines.
    Returns the manifest: slot, object_key, n_lines (lines without the header)
    and n_bytes.
    """
    spark = body.sparkSession
    ship_package(spark)
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    encode = line if line is not None else F.col("line")
    data = body.select(
        "*",
        (part if part is not None else F.lit(0)).cast("int").alias("_part"),
        F.lit(1).alias("_first"),
        F.lit(None).cast("string").alias("_key"),
        F.lit(None).cast("int").alias("_nparts"),
        F.lit(None).cast("string").alias("_head"),
    ).withColumn("slot", F.col("slot").cast("long"))
    header = F.col("header") if "header" in targets.columns else F.lit(None).cast("string")
    parts = F.col("parts") if "parts" in targets.columns else F.lit(1)
    heads = targets.select(
        F.col("slot").cast("long").alias("slot"),
        F.lit(0).alias("_part"),
        F.lit(0).alias("_first"),
        F.col("object_key").alias("_key"),
        F.coalesce(parts, F.lit(1)).cast("int").alias("_nparts"),
        header.alias("_head"),
    )
    staged = (
        data.unionByName(heads, allowMissingColumns=True)
        .repartition("slot", "_part")
        .sortWithinPartitions("slot", "_part", "_first", *order)
        .select(
            "slot",
            F.col("_part").alias("part"),
            F.col("_first").alias("first"),
            F.concat(F.when(F.col("_first") == 0, F.col("_head")).otherwise(encode), F.lit("\n")).alias("line"),
            F.col("_key").alias("key"),
            F.col("_nparts").alias("nparts"),
        )
    )
    # Writing runs once, as the action that stores its receipts; they stay out of the export's folder.
    notes = run_folder(spark, "written-files")
    receipts_path = f"{notes}/receipts"
    staged.mapInArrow(_writer(root, staging, compression), RECEIPT_SCHEMA).write.parquet(receipts_path)
    receipts = spark.read.parquet(receipts_path)

    per_slot = receipts.groupBy("slot").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_bytes").alias("n_bytes"),
        F.bool_or("staged").alias("_staged"),
        (F.max("part") >= F.max("parts")).alias("_beyond"),
        F.transform(F.array_sort(F.collect_list(F.struct("part", "dest"))), lambda s: s["dest"]).alias("sources"),
    )
    keys = targets.select(F.col("slot").cast("long").alias("slot"), "object_key")
    hot = per_slot.where("_staged").join(keys, "slot")
    if hot.limit(1).count():
        beyond = hot.where("_beyond").first()
        if beyond is not None:
            raise ValueError(f"a row of {beyond['object_key']!r} lies in a part that its target does not have")
        plan = hot.select(
            "slot",
            "n_bytes",
            F.concat(F.lit(root.rstrip("/") + "/"), F.col("object_key")).alias("target"),
            F.concat(F.lit(f"{staging}/joined-"), F.col("slot").cast("string")).alias("draft"),
            "sources",
        )
        plan.mapInPandas(_concat_parts, "slot long, n_bytes long").write.parquet(f"{notes}/joined")
    storage.remove_tree(staging)
    manifest = per_slot.join(keys, "slot").select("slot", "object_key", "n_lines", "n_bytes")
    manifest_path = f"{notes}/placed"
    manifest.write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def csv_body(df: DataFrame, slot: Column, columns: Sequence[str] | None = None, keep: Sequence[str] = ()) -> tuple[DataFrame, Column]:
    """(rows tagged with ``slot``, the CSV line expression) for ``write_line_files``.

    The rows keep the written columns and ``keep`` (for ordering or parts); the
    line is encoded after the shuffle.
    """
    from tabcourier.functions.records import csv_line

    names = list(columns) if columns is not None else df.columns
    wanted = list(dict.fromkeys([*names, *keep]))
    rows = df.select(slot.cast("long").alias("slot"), *[F.col(f"`{c}`") for c in wanted])
    return rows, csv_line(df.select(*[F.col(f"`{c}`") for c in names]).schema, names)


def csv_header_line(names: Sequence[str]) -> Column:
    """The header line naming ``names``, for the ``header`` column of a target table."""
    from tabcourier.functions.records import csv_header

    return csv_header(list(names))
