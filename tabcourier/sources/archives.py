"""ZIP archives stored as objects, expanded to one row per member inside Spark tasks."""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcourier.runtime import ship_package

MEMBER_SCHEMA = "archive_path string, member_name string, member_size long, content binary, error string"


def _expand(batches):
    schema = pa.schema(
        [
            ("archive_path", pa.string()),
            ("member_name", pa.string()),
            ("member_size", pa.int64()),
            ("content", pa.binary()),
            ("error", pa.string()),
        ]
    )
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        out = {name: [] for name in schema.names}
        for path, blob in zip(paths, contents):
            try:
                with zipfile.ZipFile(io.BytesIO(blob)) as zf:
                    rows = [(i.filename, i.file_size, zf.read(i)) for i in zf.infolist() if not i.is_dir()]
            except Exception as exc:
                # Any archive that cannot be read goes to quarantine with its reason.
                rows = None
                out["archive_path"].append(path)
                out["member_name"].append(None)
                out["member_size"].append(None)
                out["content"].append(None)
                out["error"].append(f"{type(exc).__name__}: {exc}")
            for name, size, data in rows or []:
                out["archive_path"].append(path)
                out["member_name"].append(name)
                out["member_size"].append(size)
                out["content"].append(data)
                out["error"].append(None)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def expand_archives(objects: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """Members of every archive row, plus one row with ``error`` set for each unreadable archive.

    Each archive is read from its row's bytes inside a task; only one archive
    is held in memory at a time per task.
    """
    ship_package(objects.sparkSession)
    src = objects.select(F.col(path).alias("path"), F.col(content).alias("content"))
    return src.mapInArrow(_expand, MEMBER_SCHEMA)


def unpack_archives(objects: DataFrame, suffix: str = ".zip") -> tuple[DataFrame, DataFrame]:
    """(members, quarantine) of the objects whose path ends with ``suffix`` (case-sensitive)."""
    archives = objects.where(F.col("path").endswith(suffix))
    expanded = expand_archives(archives)
    members = expanded.where(F.col("error").isNull()).drop("error")
    quarantine = expanded.where(F.col("error").isNotNull()).select("archive_path", "error")
    return members, quarantine
