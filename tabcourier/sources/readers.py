"""Readers: warehouse tables, CSV exports, raw numbered lines and stored objects."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabcourier.runtime import ship_package
from tabcourier.sinks import storage
from tabcourier.sources.csv_pieces import cut_at_records, lines_are_records, piece_files

# Writer and reader options that make a CSV round trip keep values: quotes are
# doubled, blanks kept, NULL and empty text both an empty field.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a table folder, read lazily so filters and projections push down."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """A headered UTF-8 CSV with inferred types; only empty fields are NULL ('NA' stays text).

    With ``multiline`` fields may hold line breaks.  Spark reads such a file whole in one task, so
    it is first cut into pieces; a file whose lines are all whole records is read in splits as it is.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if not multiline or lines_are_records(spark, path):
        return reader.option("inferSchema", "true").csv(path)
    reader = reader.option("multiLine", "true")
    pieces = cut_at_records(spark, path, reader.csv(path).columns)
    return reader.option("inferSchema", "true").option("recursiveFileLookup", "true").csv(pieces)


def count_csv_rows(spark: SparkSession, files: list[str]) -> DataFrame:
    """(file, n_rows) of headered CSV files whose fields may hold line breaks; files without rows are left out."""
    reader, n_rows = spark.read.options(**CSV_OPTIONS), F.count(F.lit(1)).alias("n_rows")
    if lines_are_records(spark, files):
        return reader.csv(files).select(F.input_file_name().alias("file")).groupBy("file").agg(n_rows)
    reader = reader.option("multiLine", "true")
    pieces = cut_at_records(spark, files, reader.csv(files).columns)
    per_piece = reader.csv(pieces).groupBy("piece").agg(n_rows)
    return per_piece.join(piece_files(spark, pieces), "piece").groupBy("file").agg(F.sum("n_rows").alias("n_rows"))


def load_csv_typed(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> DataFrame:
    """Load a headered CSV into a declared schema by position; any bad line fails the load.

    The header line is skipped, not matched by name.  A line with the wrong
    number of fields or a value that does not parse as its type raises when
    the load runs.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("enforceSchema", "true")
        .option("mode", "FAILFAST")
        .option("multiLine", "true" if multiline else "false")
        .schema(schema)
        .csv(path)
    )


def list_objects(spark: SparkSession, prefix: str) -> DataFrame:
    """(uri, path, size) of every file under ``prefix``, whatever its name; ``path`` is relative to it.

    Spark's own readers pass over names that start with '_' or '.' and report
    names in URL encoding, so the store is asked directly: the first level here,
    every folder below it in a task of its own.
    """
    from pyarrow import fs

    ship_package(spark)
    prefix = prefix.rstrip("/")
    files, base = storage.filesystem(prefix)
    top = files.get_file_info(fs.FileSelector(base))
    folders = [(base, False), *((f.path, True) for f in top if f.type == fs.FileType.Directory)]

    def run(batches):
        for batch in batches:
            store, _ = storage.filesystem(prefix)
            for folder, below in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = [f for f in store.get_file_info(fs.FileSelector(folder, recursive=below)) if f.type == fs.FileType.File]
                paths = [f.path[len(base) :].lstrip("/") for f in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{prefix}/{p}" for p in paths], pa.string()), pa.array(paths, pa.string()), pa.array([f.size for f in found], pa.int64())],
                    names=["uri", "path", "size"],
                )

    parts = min(len(folders), 4 * spark.sparkContext.defaultParallelism)
    return spark.createDataFrame(folders, "folder string, below boolean").repartition(parts).mapInArrow(run, "uri string, path string, size long")


def scan_objects(spark: SparkSession, prefix: str, with_content: bool = True) -> DataFrame:
    """Every file under ``prefix`` (recursively): relative path, size and, optionally, bytes.

    Without ``with_content`` only the listing is read, never the bytes.
    """
    listed = list_objects(spark, prefix)
    if not with_content:
        return listed.select("path", "size")

    def run(batches):
        for batch in batches:
            for uri, path, size in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                content = pa.array([storage.read_bytes(uri)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size], pa.int64()), content], names=["path", "size", "content"])

    spread = listed.repartition(4 * spark.sparkContext.defaultParallelism, "path")
    return spread.mapInArrow(run, "path string, size long, content binary")


def read_lines(spark: SparkSession, root: str, chunk_bytes: int = 16 << 20) -> DataFrame:
    """Every line of every file under ``root``: relative path, 1-based line_no and value.

    Lines end at LF; a CR before the LF is part of the terminator.  Files are cut
    into chunks of ``chunk_bytes``, and a line belongs to the chunk in which it
    starts.  The lines are counted per chunk first, which gives every chunk the
    number of its first line; bytes that are not UTF-8 become U+FFFD.
    """
    chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(chunk_bytes).cast("long"))).alias("start")
    chunks = list_objects(spark, root).where("size > 0").select("uri", "path", chunk)

    def lines_of(uri: str, start: int) -> list[bytes]:
        files, name = storage.filesystem(uri)
        with files.open_input_file(name) as file:
            size = file.size()
            begin, end = max(0, start - 1), min(size, start + chunk_bytes)
            file.seek(begin)
            data = file.read(end - begin)
            if start:  # what comes before the first LF belongs to the chunk before
                at = data.find(b"\n") + 1
                if not at:
                    return []
                data = data[at:]
            if not data:
                return []
            tail = [data]
            while end < size and not tail[-1].endswith(b"\n"):
                more = file.read(1 << 16)
                end += len(more)
                cut = more.find(b"\n") + 1
                tail.append(more[:cut] if cut else more)
                if cut:
                    break
            return b"".join(tail).removesuffix(b"\n").split(b"\n")

    def count(batches):
        for batch in batches:
            for uri, path, start in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                row = {"uri": uri, "path": path, "start": start, "n": len(lines_of(uri, start))}
                yield pa.RecordBatch.from_pylist([row], schema=pa.schema([("uri", pa.string()), ("path", pa.string()), ("start", pa.int64()), ("n", pa.int64())]))

    def read(batches):
        for batch in batches:
            for uri, path, start, before in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
                lines = lines_of(uri, start)
                for at in range(0, len(lines), 10_000):
                    part = [x.removesuffix(b"\r").decode("utf-8", "replace") for x in lines[at : at + 10_000]]
                    numbers = range(before + at + 1, before + at + 1 + len(part))
                    yield pa.RecordBatch.from_arrays([pa.array([path] * len(part)), pa.array(numbers, pa.int64()), pa.array(part, pa.string())], names=["path", "line_no", "value"])

    tasks = 4 * spark.sparkContext.defaultParallelism
    counted = chunks.repartition(tasks, "path", "start").mapInArrow(count, "uri string, path string, start long, n long")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counted.select("uri", "path", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return numbered.repartition(tasks, "path", "start").mapInArrow(read, "path string, line_no long, value string")
