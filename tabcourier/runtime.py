"""Session helpers shared by the jobs: shared folders, run folders and checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Small dimension tables (audiences, tiles, per-partition offsets, hot keys) are
# broadcast only when they are proven to hold at most this many rows.
BROADCAST_ROW_LIMIT = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a folder shared by all executors")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has none yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tabcourier-runs/{job}/{uuid.uuid4().hex}"


def use_utc(spark: SparkSession) -> None:
    """Jobs render instants as UTC text; pin the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after counting that it holds at most ``max_rows`` rows.

    Beyond the limit the frame is returned unchanged, so the join falls back to
    a shuffle join chosen by Catalyst and AQE.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def all_pairs(left: DataFrame, right: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every (left row, right row) pair, as an equi-join instead of a nested loop.

    The right (larger) side is hashed into ``buckets`` buckets and the left
    (small) side is replicated once per bucket, so each pair meets in exactly
    one bucket and the join runs as a partitioned hash or sort-merge join.
    There are as many buckets as the session has shuffle partitions or cores,
    and a right row's bucket hashes the row with its input partition, so
    copies of one row spread over buckets.  Use it only where the pairs
    themselves are the requested output.
    """
    spark = right.sparkSession
    if buckets is None:
        cores = spark.sparkContext.defaultParallelism
        buckets = max(16, cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    key = "_pair_bucket"
    lhs = left.withColumn(key, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in right.columns], F.spark_partition_id())
    rhs = right.withColumn(key, F.pmod(row_hash, F.lit(buckets)).cast("int"))
    return lhs.join(rhs, key, "inner").drop(key)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Operators that run Python inside tasks (file placement, archives,
    transports) pickle functions of this package by reference.  The package is
    zipped into the shared folder and added with ``addPyFile``, which every
    executor fetches; clusters that install the package themselves lose nothing.
    """
    import io
    import os
    import zipfile

    from tabcourier.sinks import storage

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(pkg_dir):
            dirs[:] = sorted(d for d in dirs if d != "__pycache__")
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, parent))
    target = f"{shared_dir(spark)}/tabcourier-lib/{app}-{uuid.uuid4().hex[:8]}/tabcourier.zip"
    storage.write_bytes(target, buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)
