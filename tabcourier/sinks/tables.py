"""Published tables: create or replace a Parquet table so readers see the old or the new version.

Each publish writes a new version folder; a small pointer file naming the
current version is then replaced by an atomic rename.  Readers resolve the
pointer first, so they never see a half-written version.  Old versions stay in
place for readers that already resolved them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tabcourier.sinks import storage

POINTER = "_CURRENT"


def publish_table(df: DataFrame, location: str) -> dict:
    """Write ``df`` as the new current version at ``location``; returns name, rows and columns.

    The row count is taken from the written files, not from the input plan.
    """
    spark = df.sparkSession
    base = location.rstrip("/")
    version = f"v-{uuid.uuid4().hex}"
    path = f"{base}/{version}"
    df.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    n_rows = written.count()
    info = {"version": version, "n_rows": n_rows, "n_columns": len(written.columns)}
    tmp = f"{base}/{POINTER}.{uuid.uuid4().hex}.tmp"
    storage.write_bytes(tmp, json.dumps(info).encode())
    storage.rename_file(tmp, f"{base}/{POINTER}")
    return info


def current_version(location: str) -> dict:
    return json.loads(storage.read_bytes(location.rstrip("/") + "/" + POINTER))


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """The current version of a published table."""
    info = current_version(location)
    return spark.read.parquet(f"{location.rstrip('/')}/{info['version']}")
