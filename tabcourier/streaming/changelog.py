"""A keyed table kept current by a stream: base snapshot plus per-batch change folders.

A streaming aggregation in update mode emits, per micro-batch, the complete
aggregate of every key that changed.  ``foreachBatch`` writes those rows to
``<table>/changes/batch=<id>``; a replayed batch (after a restart) overwrites
its own folder, so nothing is applied twice.  Reading the table takes each
key's row from its latest batch.  Every so many batches the latest rows are
stored together in ``<table>/snapshots/batch=<id>``, and readers take only later
changes beside the newest complete snapshot, so the work of a read does not grow
with the age of the stream.  The streaming state and source offsets live in the
query's checkpoint folder, so a restart resumes without loss.

Exact de-duplication and per-key merges keep one state entry per key seen, so
state grows with the keys.  Queries started here keep it in the RocksDB state
store (on local disk, off the JVM heap, checkpointed incrementally) unless the
session already names a provider; the provider is recorded in the checkpoint,
so a restarted query keeps the one it started with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabcourier.sinks import storage

# A snapshot follows every this many batches.
SNAPSHOT_EVERY = 20

# State store providers shipped with Spark.
DEFAULT_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store when the session is still on the in-memory default."""
    if spark.conf.get(STATE_PROVIDER_KEY, DEFAULT_STATE_PROVIDER) == DEFAULT_STATE_PROVIDER:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_STATE_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def change_writer(table_dir: str, keys: Sequence[str]):
    """A ``foreachBatch`` function that stores each batch's changed keys under its batch id."""
    base = table_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/changes/batch={batch_id}")
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            # A replayed batch builds its snapshot from the one before, never from itself.
            rows = latest_changes(batch.sparkSession, base, keys, batch.schema, newest_snapshot(base, before=batch_id))
            rows.write.mode("overwrite").parquet(f"{base}/snapshots/batch={batch_id}")

    return write


def newest_snapshot(table_dir: str, before: int | None = None) -> int | None:
    """The batch of the newest complete snapshot, None without one."""
    from pyarrow import fs

    folder = f"{table_dir.rstrip('/')}/snapshots"
    files, path = storage.filesystem(folder)
    found = [int(f.base_name.removeprefix("batch=")) for f in files.get_file_info(fs.FileSelector(path, allow_not_found=True)) if f.base_name.startswith("batch=")]
    for batch in sorted(found, reverse=True):
        if (before is None or batch < before) and storage.exists(f"{folder}/batch={batch}/_SUCCESS"):
            return batch
    return None


def run_to_end(
    aggregated: DataFrame, table_dir: str, checkpoint: str, keys: Sequence[str], available_now: bool = True, processing_time: str | None = None
):
    """Start the update-mode query; with ``available_now`` process what has arrived and stop."""
    prefer_rocksdb_state(aggregated.sparkSession)
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(change_writer(table_dir, keys))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def latest_changes(spark: SparkSession, table_dir: str, keys: Sequence[str], schema: StructType, snapshot: int | None = None) -> DataFrame:
    """Each key's row from its latest stored batch (empty with ``schema`` when nothing arrived yet).

    With a ``snapshot``, only changes stored after it are read beside it.
    """
    base = table_dir.rstrip("/")
    if not storage.exists(f"{base}/changes"):
        # No batch has been stored yet.
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType(list(schema.fields)).add("batch", "long")).parquet(f"{base}/changes")
    if snapshot is not None:
        earlier = spark.read.schema(schema).parquet(f"{base}/snapshots/batch={snapshot}").withColumn("batch", F.lit(snapshot).cast("long"))
        rows = rows.where(F.col("batch") > snapshot).unionByName(earlier)
    cols = [c for c in rows.columns if c not in set(keys) and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch").alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.`{c}`").alias(c) for c in cols])
