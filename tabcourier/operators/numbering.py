"""Gap-free row numbers and even contiguous splits, without moving all rows to one task.

``number_rows`` works in two passes over the data and never sorts it globally
in one task:

1. A small sample of the order keys is sorted by Spark and cut into range
   bounds, frozen as literals (the sample size depends on the bucket count,
   not on the data size).  Every row's bucket is a pure function of its key
   (a binary search over the bounds written as nested comparisons, so it is
   code-generated), which makes both passes agree and task retries exact.
   Every bound value gets a bucket of its own, so a value that fills a large
   share of the table is isolated in one bucket.
2. Rows per bucket are counted (only the key columns are read; partial
   aggregation, one row per bucket reaches the driver) and turned into offsets.
3. Rows are hash-partitioned by bucket and sorted by key inside each
   partition; ``row_number`` over each bucket plus the bucket's offset gives
   the global, gap-free number.

Rows with identical keys always share a bucket.  A large bucket holding a
single key (a key that fills, say, a third of the table) is left out of the
sort: its rows are counted per distinct whole row (partial aggregation), the
distinct rows are hashed over sub-buckets and ordered by all their columns,
and every distinct row is rebuilt from (row, count, offset) in parallel chunks.
Ties under a partial order thus get the order of the remaining columns, and a
row repeated for a third of the table never lands in one task.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Rows sampled per bucket to place the bounds.
SAMPLE_PER_BUCKET = 20
# Rows per bucket to aim for.
ROWS_PER_BUCKET = 1_000_000


def _sort_col(c: Column | str) -> Column:
    return F.col(f"`{c}`").asc_nulls_first() if isinstance(c, str) else c


def _key_names(order_by: Sequence[Column | str]) -> list[str]:
    names = [c for c in order_by if isinstance(c, str)]
    if len(names) != len(order_by):
        raise ValueError("number_rows orders by column names (ascending, NULLs first)")
    return names


def _bucket_of(key: Column, bounds: list[Column], lo: int = 0, hi: int | None = None) -> Column:
    """Bucket of a key: 2p for keys strictly between bound p-1 and bound p, 2p+1 for key == bound p.

    p is found by binary search written as a balanced tree of comparisons, so
    buckets follow key order and every bound value has a bucket of its own.
    """
    hi = len(bounds) if hi is None else hi
    if lo >= hi:
        # lo bounds are <= key; the key equals the last of them or lies above it.
        if lo == 0:
            return F.lit(0)
        return F.when(key == bounds[lo - 1], F.lit(2 * lo - 1)).otherwise(F.lit(2 * lo))
    mid = (lo + hi) // 2
    # key >= bounds[mid] means at least mid + 1 bounds are <= key.
    return F.when(key >= bounds[mid], _bucket_of(key, bounds, mid + 1, hi)).otherwise(_bucket_of(key, bounds, lo, mid))


def _range_bounds(df: DataFrame, names: list[str], total: int, buckets: int) -> list[Column]:
    """Frozen range bounds: every k-th key of a sorted sample, as struct literals."""
    if buckets <= 1 or total == 0:
        return []
    want = buckets * SAMPLE_PER_BUCKET
    fraction = min(1.0, want / total)
    sample = (
        df.select(*[F.col(f"`{n}`") for n in names])
        .sample(withReplacement=False, fraction=fraction, seed=17)
        .orderBy(*[_sort_col(n) for n in names])
        .collect()
    )
    if len(sample) < 2:
        return []
    types = {f.name: f.dataType for f in df.schema.fields}
    step = max(1, len(sample) // buckets)
    picks = [sample[i] for i in range(step, len(sample), step)][: buckets - 1]
    distinct = [row for i, row in enumerate(picks) if i == 0 or tuple(row) != tuple(picks[i - 1])]
    return [F.struct(*[F.lit(row[n]).cast(types[n]).alias(n) for n in names]) for row in distinct]


def number_rows_counted(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "row_num"
) -> tuple[DataFrame, int]:
    """``number_rows`` plus the total row count."""
    names = _key_names(order_by)
    spark = df.sparkSession
    keys = df.select(*[F.col(f"`{n}`") for n in names])
    total = keys.count()
    parallelism = spark.sparkContext.defaultParallelism
    # Enough buckets to use every core, more when buckets would exceed ROWS_PER_BUCKET rows.
    buckets = min(4 * parallelism, max(parallelism, -(-total // ROWS_PER_BUCKET))) if total >= 1000 else 1
    bounds = _range_bounds(df, names, total, buckets)
    key = F.struct(*[F.col(f"`{n}`").alias(n) for n in names])
    bucket = _bucket_of(key, bounds).cast("int")
    stats = (
        keys.select(bucket.alias("b"), key.alias("k"))
        .groupBy("b")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("k") == F.max("k")).alias("same"), F.min("k").alias("k"))
        .collect()
    )
    stats = sorted(stats, key=lambda r: r["b"])
    entries, running, single_key = [], 0, {}
    for r in stats:
        entries += [F.lit(r["b"]), F.lit(running)]
        # A large bucket holding one key is numbered apart instead of sorted in one task.
        if r["same"] and r["n"] > ROWS_PER_BUCKET:
            single_key[r["b"]] = (r["n"], running)
        running += r["n"]
    offset = F.element_at(F.create_map(*entries), F.col("_bucket")) if entries else F.lit(0)
    in_bucket = Window.partitionBy("_bucket").orderBy(*[_sort_col(n) for n in names])
    rest = df.withColumn("_bucket", bucket)
    if single_key:
        rest = rest.where(~F.col("_bucket").isin(list(single_key)))
    numbered = (
        rest.repartition(len(stats) or 1, "_bucket")
        .withColumn(name, (F.row_number().over(in_bucket) + offset).cast("long"))
        .drop("_bucket")
    )
    if single_key:
        numbered = numbered.unionByName(_number_single_key_buckets(df, bucket, single_key, name))
    return numbered, total


def _countable(c: str, dtype: DataType) -> Column:
    """A column as a value that groups hold apart exactly: maps, variants and floats become JSON text.

    Spark cannot group by maps, and takes -0.0 for 0.0.
    """
    if not re.search("map|variant|float|double", dtype.simpleString()):
        return F.col(f"`{c}`")
    exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.to_json(F.struct(F.col(f"`{c}`")), exact)


def _number_single_key_buckets(df: DataFrame, bucket: Column, single_key: dict[int, tuple[int, int]], name: str) -> DataFrame:
    """Number the rows of large one-key buckets; ties follow the order of all columns.

    ``single_key`` maps bucket -> (rows, offset).  Equal rows are counted once
    (map-side partial aggregation), distinct rows are spread by a hash of the
    row over sub-buckets whose row counts give their offsets, each sub-bucket
    orders its distinct rows by all columns, and a distinct row's numbers
    ``start + 1 .. start + count`` are expanded in chunks of at most
    ``ROWS_PER_BUCKET`` spread over all tasks.
    """
    spark = df.sparkSession
    plain = [_countable(f.name, f.dataType).alias(f"_c{i}") for i, f in enumerate(df.schema.fields)]
    names = [f"_c{i}" for i in range(len(plain))]
    subs = max(1, spark.sparkContext.defaultParallelism)
    heavy = (
        df.select(bucket.alias("_bucket"), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"), *plain)
        .where(F.col("_bucket").isin(list(single_key)))
        .withColumn("_sub", F.pmod(F.xxhash64(*names), F.lit(subs)).cast("int"))
    )
    distinct = heavy.groupBy("_bucket", "_sub", *names).agg(F.count(F.lit(1)).alias("_n"), F.first("_row").alias("_row"))
    sizes = distinct.groupBy("_bucket", "_sub").agg(F.sum("_n").alias("n")).collect()
    entries, running_by_bucket = [], {}
    for r in sorted(sizes, key=lambda r: (r["_bucket"], r["_sub"])):
        base = single_key[r["_bucket"]][1] + running_by_bucket.get(r["_bucket"], 0)
        entries += [F.lit(r["_bucket"] * subs + r["_sub"]), F.lit(base)]
        running_by_bucket[r["_bucket"]] = running_by_bucket.get(r["_bucket"], 0) + r["n"]
    sub_offset = F.element_at(F.create_map(*entries), F.col("_bucket") * F.lit(subs) + F.col("_sub"))
    before = Window.partitionBy("_bucket", "_sub").orderBy(*[_sort_col(c) for c in names]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = distinct.withColumn("_start", sub_offset + F.coalesce(F.sum("_n").over(before), F.lit(0)))
    chunks = starts.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("_n") / F.lit(ROWS_PER_BUCKET)).cast("long") - 1))
    )
    n_chunks = sum(-(-n_rows // ROWS_PER_BUCKET) for n_rows, _ in single_key.values())
    first = F.col("_start") + F.col("_chunk") * F.lit(ROWS_PER_BUCKET) + F.lit(1)
    last = F.least(F.col("_start") + F.col("_n"), F.col("_start") + (F.col("_chunk") + 1) * F.lit(ROWS_PER_BUCKET))
    out = chunks.repartition(max(subs, n_chunks), "_start", "_chunk").withColumn(name, F.explode(F.sequence(first, last)))
    return out.select(*[F.col("_row")[c].alias(c) for c in df.columns], F.col(name).cast("long").alias(name))


def number_rows(df: DataFrame, order_by: Sequence[Column | str], name: str = "row_num") -> DataFrame:
    """Append a 1-based, gap-free ``row_num`` in the order of ``order_by`` (ascending, NULLs first).

    The order should be unique; tied rows that are not identical get an
    arbitrary order.
    """
    return number_rows_counted(df, order_by, name)[0]


def split_of(row_num: Column, n: int, splits: int) -> Column:
    """0-based split of a 1-based row number among ``splits`` near-equal contiguous splits.

    With q = n div splits and r = n mod splits the first r splits hold q+1 rows
    and the rest q; this equals ``ntile(splits) - 1``.
    """
    q, r = divmod(n, splits)
    i = row_num - F.lit(1)
    big = r * (q + 1)
    rest = F.lit(r) + F.floor((i - F.lit(big)) / F.lit(max(q, 1)))
    return F.when(i < F.lit(big), F.floor(i / F.lit(q + 1))).otherwise(rest).cast("int")


def split_even(
    df: DataFrame, splits: int, order_by: Sequence[Column | str], selected: int | None = None
) -> DataFrame:
    """Number the rows once and add ``row_num`` and ``split_id`` for ``splits`` contiguous splits.

    ``selected`` keeps one split.
    """
    rows, total = number_rows_counted(df, order_by)
    out = rows.withColumn("split_id", split_of(F.col("row_num"), total, splits))
    if selected is not None:
        out = out.where(F.col("split_id") == selected)
    return out
