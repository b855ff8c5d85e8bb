"""Shards of near-equal size through a fixed number of virtual slots.

A record's slot is a hash of its key and never changes.  Bytes are summed per
slot, and a small versioned table maps slots to shards.  Rebalancing or adding a
shard edits that table and moves whole slots; no record is hashed anew.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcourier.llm.stored import stored
from tabcourier.runtime import run_folder

SLOTS = 8192


def slot_of(key: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a key; null keys have one as well."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")


def assign(slot_bytes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Map every slot to a shard so that bytes come out even.

    Without ``current`` the heaviest slots go first, each to the lightest shard.
    With it, slots stay where they are, except that shards above the mean hand
    slots to those below it while that brings both nearer to the mean; a new
    shard so receives slots and the others receive none from each other.
    """
    load = dict.fromkeys(range(shards), 0)
    by_weight = sorted(slot_bytes, key=lambda s: (-slot_bytes[s], s))
    if current is None:
        heap = [(0, k) for k in range(shards)]
        placed = {}
        for slot in by_weight:
            total, shard = heapq.heappop(heap)
            placed[slot] = shard
            heapq.heappush(heap, (total + slot_bytes[slot], shard))
        return placed
    placed = dict(current)
    for slot, shard in placed.items():
        load[shard] += slot_bytes.get(slot, 0)
    mean = sum(load.values()) / shards
    takers = [k for k in load if load[k] < mean]
    for slot in by_weight if takers else ():
        lightest = min(takers, key=lambda k: (load[k], k))
        own, size = placed[slot], slot_bytes[slot]
        if own not in takers and load[own] - size / 2 >= mean and load[lightest] + size / 2 <= mean:
            placed[slot] = lightest
            load[own] -= size
            load[lightest] += size
    return placed


def save_map(spark: SparkSession, path: str, placed: dict[int, int], version: int) -> None:
    """Store one version of the slot table beside the earlier ones."""
    rows = spark.createDataFrame(sorted(placed.items()), "slot int, shard int").coalesce(1)
    rows.write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """(slot, shard) of a version, the latest by default."""
    maps = spark.read.schema("slot int, shard int, version int").parquet(path)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.where(F.col("version") == version).select("slot", "shard")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> dict[int, int]:
    """Bytes per slot of a table of (slot, size); slots without records weigh nothing."""
    found = {r["slot"]: r["size"] for r in records.groupBy("slot").agg(F.sum("size").alias("size")).collect()}
    return {k: found.get(k, 0) for k in range(slots)}


def place_in_shards(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Append shard and the record's place in it, gapless from 0.

    Records are numbered within their slots in ``order``, slots follow each
    other by number; only one row per slot is needed to know where each begins.
    """
    table = F.broadcast(slot_map)  # as many rows as there are slots
    counts = records.groupBy("slot").agg(F.count(F.lit(1)).alias("_n")).join(table, "slot")
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("slot", "shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("slot").orderBy(*order)
    return records.join(F.broadcast(starts), "slot").withColumn("place", F.col("_start") + F.row_number().over(within) - 1).drop("_start")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Deal all documents to ``shards`` shards of near-equal bytes; a null text has none."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    checksum = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    records = stored(docs.select("doc_id", size.alias("size"), checksum.alias("text_crc32"), slot_of("doc_id").alias("slot")), "shard-records")
    path = run_folder(spark, "shard-map")
    save_map(spark, path, assign(slot_sizes(records), shards), 1)
    placed = place_in_shards(records, load_map(spark, path), ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"),
    )
