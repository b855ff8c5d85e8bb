"""ZIP bundles: one archive of CSV files per folder, streamed from sorted rows inside tasks.

Rows are clustered by folder and sorted by member name, so a task writes one
archive at a time and holds one member's bytes at a time.  Members are stored
uncompressed with a fixed timestamp and fixed attributes, so reruns give equal
bytes.  Each archive is written under a temporary name and then renamed.
"""

from __future__ import annotations

import uuid
import zipfile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcourier.runtime import ship_package
from tabcourier.sinks import storage

FIXED_TIME = (1980, 1, 1, 0, 0, 0)


class _Archive:
    def __init__(self, target: str):
        self.target = target
        self.tmp = f"{target}.{uuid.uuid4().hex}.tmp"
        fsys, path = storage.filesystem(self.tmp)
        storage.ensure_parent(fsys, path)
        self.stream = fsys.open_output_stream(path, compression=None)
        self.zf = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.size = 0

    def add(self, name: str, data: bytes) -> None:
        info = zipfile.ZipInfo(name, date_time=FIXED_TIME)
        info.compress_type = zipfile.ZIP_STORED
        info.external_attr = 0o644 << 16
        info.create_system = 3
        self.zf.writestr(info, data)
        self.size += len(data)

    def close(self) -> None:
        self.zf.close()
        self.stream.close()
        storage.move_file(self.tmp, self.target)


def _write_archives(batches):
    current, archive, done = None, None, []
    for pdf in batches:
        for target, name, data in zip(pdf["target"], pdf["member"], pdf["content"]):
            if target != current:
                if archive is not None:
                    archive.close()
                    done.append(current)
                current, archive = target, _Archive(target)
            archive.add(name, bytes(data))
    if archive is not None:
        archive.close()
        done.append(current)
    yield pd.DataFrame({"target": done})


def write_archives(members: DataFrame, root: str) -> DataFrame:
    """Write one ZIP per ``object_key`` from rows (object_key, member, content); returns the keys written."""
    ship_package(members.sparkSession)
    base = root.rstrip("/") + "/"
    staged = (
        members.select(F.concat(F.lit(base), F.col("object_key")).alias("target"), "member", "content")
        .repartition("target")
        .sortWithinPartitions("target", "member")
    )
    path = f"{base}_archives-{uuid.uuid4().hex}"
    staged.mapInPandas(_write_archives, "target string").write.mode("errorifexists").parquet(path)
    return members.sparkSession.read.parquet(path)
