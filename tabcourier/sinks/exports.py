"""CSV exports: one named object per key, with hot keys spread over parallel parts.

A key's object is one file, but a key that holds a large share of the rows is
not encoded by one task: rows of a key with more than ``rows_per_part`` rows
are hashed into several parts that are encoded and written in parallel and
concatenated in order afterwards (byte copy only).  The hot-key table has at
most total_rows / rows_per_part rows, so broadcasting it is bounded by
construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcourier.runtime import broadcast_if_small
from tabcourier.sinks.files import csv_body, csv_header_line, write_line_files

DEFAULT_ROWS_PER_PART = 2_000_000
# A key is spread over parts only above this many rows, whatever the job size.
MIN_ROWS_PER_PART = 50_000


def spread_part(columns: Sequence[str], parts: Column) -> Column:
    """A row's part among ``parts``: a hash of the row and of the partition it is read in.

    Copies of one row read in different input partitions land in different
    parts, so a row repeated for a large share of the rows is not encoded or
    compressed by one task.  A row's partition does not change when a task is
    retried, so neither does its part.
    """
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in columns], F.spark_partition_id())
    return F.pmod(row_hash, parts.cast("long")).cast("int")


def part_size(counts: DataFrame, rows_per_part: int) -> int:
    """Rows per part for this job: about half a task's share of all rows, within fixed bounds.

    Reads one number (the total row count) from the per-key count table.
    """
    total = counts.agg(F.sum("n_rows")).first()[0] or 0
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    return int(min(rows_per_part, max(MIN_ROWS_PER_PART, total // max(1, 2 * parallelism))))


def write_keyed_csv(
    df: DataFrame,
    key: str,
    targets: DataFrame,
    root: str,
    columns: Sequence[str] | None = None,
    *,
    counts: DataFrame | None = None,
    rows_per_part: int = DEFAULT_ROWS_PER_PART,
    order: Sequence[Column | str] = (),
    keep: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write the rows of each key in ``targets`` (``key``, ``object_key``) as one headered CSV.

    ``columns`` are written in the given order; NULL and empty text are both
    empty fields; quotes are doubled.  ``counts`` (``key``, ``n_rows``) spreads
    large keys over parallel parts (see ``part_size``; at most ``rows_per_part``
    rows per part).  Returns
    the placed objects (slot, object_key, n_lines, n_bytes).
    """
    names = list(columns) if columns is not None else df.columns
    data = df.where(F.col(key).isNotNull())
    slots = targets.select(F.col(key).cast("long").alias("slot"), "object_key", csv_header_line(names).alias("header"))
    part = None
    if counts is not None:
        size = part_size(counts, rows_per_part)
        hot = counts.where(F.col("n_rows") > size).select(
            F.col(key).cast("long").alias("_hot_key"),
            F.ceil(F.col("n_rows") / F.lit(size)).cast("int").alias("_parts"),
        )
        hot = broadcast_if_small(hot)
        spread = spread_part(names, F.coalesce(F.col("_parts"), F.lit(1)))
        data = data.join(hot, F.col(key) == F.col("_hot_key"), "left").withColumn("_spread", spread)
        slots = slots.join(hot, F.col("slot") == F.col("_hot_key"), "left").select(
            "slot", "object_key", "header", F.coalesce("_parts", F.lit(1)).alias("parts")
        )
        keep = [*keep, "_spread"]
        part = F.col("_spread")
    body, line = csv_body(data, F.col(key), names, keep=keep)
    return write_line_files(body, slots, root, line=line, order=order, part=part, compression=compression)
