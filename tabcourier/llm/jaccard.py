"""Exact Jaccard join of documents on word n-grams, and the groups that its links form.

Texts with the same set of shingles are one set; only different sets are joined,
by a size-aware heavy-light join:

* Light sets (few shingles) enumerate subsets of fixed sizes.  Two sets that are
  similar enough share at least ``ceil(t * larger size)`` shingles, so they have
  an equal subset of that size.
* Heavy sets are found in inverted lists.  The hash range is cut into blocks, more
  than two similar sets can have differences, so some block holds the same
  shingles in both; the lists are kept by the content of such blocks.  The blocks
  with the fewest shingles are left out, as many as the count of blocks allows.

The boundary is the size at which the whole table needs the fewest keys.

Sets that share a key are first compared with the set that shares the most, which
links groups of near copies without comparing all pairs; then the others of each
key that are still in different groups.  Every pair is compared by bitmaps, whose
distance never exceeds the true one, and only those that pass by their shingles.
No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcourier.llm.stored import stored
from tabcourier.llm.texts import blocks, byte_texts, mix, rows_in_tasks, words_of
from tabcourier.runtime import broadcast_if_small

# Sizes considered for the boundary between light and heavy sets; beyond them subsets are too many.
LARGEST_LIGHT = 16
# Sizes of heavy sets that share one division into blocks differ at most by this factor.
LEVEL_WIDTH = 1.4
# Bits of the smallest and the largest bitmap; in between, a set has at least four bits for each shingle.
BITMAPS = 64, 2048
# Sets of one list that are compared pair by pair in one task; longer lists are split.
LIST_PART = 4000

# One odd factor for each place in a shingle, independent of each other, so that order counts.
_ODD = np.random.default_rng(4).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _ceil(size: int, percent: int) -> int:
    return -(-size * percent // 100)


def _differences(size: int, percent: int) -> int:
    """The most elements in which a set of ``size`` and a larger similar one can differ."""
    largest = size * 100 // percent
    return max(n + m - 2 * -(-percent * (n + m) // (100 + percent)) for n in (size,) for m in range(size, largest + 1))


@lru_cache(maxsize=100_000)
def _level(size: int, smallest: int, percent: int) -> tuple[int, int, int, int]:
    """(number, first size, blocks, spare blocks) of the level that heavy sets of ``size`` belong to."""
    number, first = 0, smallest
    while True:
        after = max(first + 1, int(first * LEVEL_WIDTH) + 1)
        if size < after:
            differences = _differences(after - 1, percent)
            count = int(differences * 1.4) + 2
            return number, first, count, count - differences - 1
        number, first = number + 1, after


@lru_cache(maxsize=1000)
def _subset_sizes(size: int, boundary: int, percent: int) -> tuple[int, ...]:
    return tuple(sorted({_ceil(m, percent) for m in range(size, min(boundary, size * 100 // percent) + 1)} & set(range(1, size + 1))))


@lru_cache(maxsize=1000)
def _subsets(size: int, take: int) -> np.ndarray:
    return np.array(list(combinations(range(size), take)))


def _can_differ(size: int, percent: int) -> bool:
    """Whether a set of ``size`` can be similar to another set at all."""
    return 100 * size >= percent * (size + 1) or 100 * (size - 1) >= percent * size


def keys_of(s: np.ndarray, boundary: int, percent: int) -> np.ndarray:
    """The keys under which a set (sorted 64-bit hashes) meets every similar set."""
    size = len(s)
    if not size or not _can_differ(size, percent):
        return np.empty(0, dtype=np.uint64)
    keys = []
    if size <= boundary:
        for take in _subset_sizes(size, boundary, percent):
            keys.append(mix(mix(s)[_subsets(size, take)].sum(1, dtype=np.uint64) + np.uint64(take)))
    smallest = _ceil(boundary + 1, percent)
    if size >= smallest:
        own = _level(size, smallest, percent)
        levels = [own]
        if own[0] and _ceil(size, percent) < own[1]:
            levels.append(_level(own[1] - 1, smallest, percent))
        mixed = mix(s)
        for number, _, count, spare in levels:
            block = ((s >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
            filled = np.bincount(block, minlength=count)
            sums = np.zeros(count, dtype=np.uint64)
            first = np.flatnonzero(np.diff(block, prepend=-1))
            sums[block[first]] = np.add.reduceat(mixed, first)
            kept = np.argsort(filled, kind="stable")[spare:]  # a block that two sets have in common ranks alike in both
            keys.append(mix(sums[kept] + mix((kept + (number + 1) * 1_000_003).astype(np.uint64))))
    return np.unique(np.concatenate(keys))


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words, A-Z as a-z; a shorter text is one run."""
    for first, last in blocks(texts):
        hashes, bounds = words_of(texts[first:last], fold_case=True)
        runs = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for k in range(words):
            runs += hashes[k : k + len(runs)] * _ODD[k]
        runs = mix(runs)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            elif b > a:
                yield mix((hashes[a:b] * _ODD[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, dtype=np.uint64)


def _set_id(s: np.ndarray) -> int:
    """One hash for a whole set."""
    return int(mix(mix(s ^ np.uint64(len(s))).sum(keepdims=True)).view(np.int64)[0]) if len(s) else 0


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(_set_id(s), len(s), _bitmap(s)) for s in shingle_sets(byte_texts(batch.column(1)), words)]
        columns = [pa.array([row[k] for row in found], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "set", "size", "bitmap"])


def _keys(batches: Iterator[pa.RecordBatch], words: int, boundary: int, percent: int) -> Iterator[pa.RecordBatch]:
    done: set[int] = set()  # copies within a task are one set
    for batch in batches:
        sets, keys = [], []
        for s in shingle_sets(byte_texts(batch.column(0)), words):
            own = _set_id(s)
            if own not in done:
                done.add(own)
                found = keys_of(s, boundary, percent)
                keys.append(found.view(np.int64))
                sets.append(np.full(len(found), own, dtype=np.int64))
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(sets))], names=["key", "set"])


def _bitmap(s: np.ndarray) -> bytes:
    """The parity of the shingles in every cell; two bitmaps differ in no more bits than the sets in shingles."""
    bits = min(BITMAPS[1], max(BITMAPS[0], 1 << max(0, 4 * len(s) - 1).bit_length()))
    return np.packbits((np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(bool)).tobytes()


def _folded(maps: list[bytes], size: int) -> np.ndarray:
    """Bitmaps, all of them at least ``size`` bytes long, as bitmaps of that length."""
    found = np.empty((len(maps), size // 8), dtype=np.uint64)
    lengths = np.array([len(m) for m in maps])
    for n in np.unique(lengths):
        same = np.flatnonzero(lengths == n)
        found[same] = np.bitwise_xor.reduce(np.frombuffer(b"".join([maps[k] for k in same]), dtype=np.uint64).reshape(len(same), -1, size // 8), axis=1)
    return found


def _shingles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(byte_texts(batch.column(0)), words))
        columns = [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["set", "shingles"])


def _most_different(total: np.ndarray, percent: int) -> np.ndarray:
    """The most shingles in which two similar sets with ``total`` shingles together can differ."""
    return total - 2 * -(-percent * total // (100 + percent))


def _screened(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Those pairs whose bitmaps and sizes allow a link."""
    for batch in batches:
        one, two = (batch.column(c).to_pylist() for c in ("bitmap_a", "bitmap_b"))
        n, m = (batch.column(c).to_numpy() for c in ("size_a", "size_b"))
        near = np.minimum(n, m) * 100 >= np.maximum(n, m) * percent
        lengths = np.array([min(len(x), len(y)) for x, y in zip(one, two, strict=True)])
        for length in np.unique(lengths[near]):
            same = np.flatnonzero(near & (lengths == length))
            distance = np.bitwise_count(_folded([one[k] for k in same], length) ^ _folded([two[k] for k in same], length)).sum(1, dtype=np.int64)
            near[same] = distance <= _most_different(n[same] + m[same], percent)
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _close_pairs(group: pa.Table, percent: int) -> pa.Table:
    """Pairs of one list, from different groups of links, whose bitmaps and sizes allow a link."""
    maps = group["bitmap"].to_pylist()
    order = np.argsort([len(m) for m in maps], kind="stable")
    sets, sizes, labels, part = (group[c].to_numpy()[order] for c in ("set", "size", "label", "part"))
    maps = [maps[k] for k in order]
    halves = part.min() != part.max()  # two parts of a split list meet here; each is compared within itself elsewhere
    left, right = [], []
    for i in range(len(sets)):
        if not i or len(maps[i]) != len(maps[i - 1]):
            begin, folded = i, _folded(maps[i:], len(maps[i]))
        other = np.arange(i + 1, len(sets))
        other = other[(labels[other] != labels[i]) & (np.minimum(sizes[other], sizes[i]) * 100 >= np.maximum(sizes[other], sizes[i]) * percent)]
        if halves:
            other = other[part[other] != part[i]]
        near = np.bitwise_count(folded[other - begin] ^ folded[i - begin]).sum(1, dtype=np.int64) <= _most_different(sizes[other] + sizes[i], percent)
        left.append(np.full(near.sum(), sets[i]))
        right.append(sets[other[near]])
    a, b = np.concatenate(left), np.concatenate(right)
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _linked(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingles are similar enough; only their texts are cut into shingles again."""
    pairs = stored(pairs, "jaccard-pairs")
    involved = stored(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(sets.select("set", "id"), "set"), "jaccard-involved")
    filled = T.StructType([T.StructField("set", T.LongType()), T.StructField("shingles", T.ArrayType(T.LongType()))])
    texts = docs.join(broadcast_if_small(involved.select("id").dropna().distinct()), "id").select("text")
    found = rows_in_tasks(texts, partial(_shingles, words=words), filled)
    # Sets that only rows without an id have are known by their hash alone.
    unnamed = involved.where("id is null").select("set")
    if not unnamed.isEmpty():
        others = rows_in_tasks(docs.where("id is null").select("text"), partial(_shingles, words=words), filled)
        found = found.union(others.join(broadcast_if_small(unnamed), "set", "left_semi").select("set", "shingles"))
    contents = stored(found, "jaccard-contents")
    if not contents.groupBy("set").count().where("count > 1").isEmpty():  # only where ids repeat or are missing
        contents = stored(contents.dropDuplicates(["set"]), "jaccard-contents")
    one = contents.select(F.col("set").alias("a"), F.col("shingles").alias("s"))
    two = contents.select(F.col("set").alias("b"), F.col("shingles").alias("t"))
    both = F.size(F.array_intersect("s", "t"))
    return pairs.join(one, "a").join(two, "b").where(100 * both >= percent * (F.size("s") + F.size("t") - both)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(set, label) of every linked set; label is the smallest set that links reach.

    Labels spread to neighbours and each label then takes on its own label, so
    the number of rounds grows with the logarithm of the longest chain.
    """
    both = stored(links.union(links.select("b", "a")).toDF("set", "other").distinct(), "jaccard-links")
    labels = stored(both.groupBy("set").agg(F.least("set", F.min("other")).alias("label")), "jaccard-labels")
    while True:
        near = both.join(labels.withColumnRenamed("set", "other"), "other").groupBy("set").agg(F.min("label").alias("_near"))
        spread = labels.join(near, "set").select("set", F.col("label").alias("_old"), F.least("label", "_near").alias("_mid"))
        onward = labels.select(F.col("set").alias("_mid"), F.col("label").alias("_far"))
        moved = stored(spread.join(onward, "_mid").select("set", "_old", F.least("_mid", "_far").alias("label")), "jaccard-labels")
        labels = moved.select("set", "label")
        if moved.where("label <> _old").isEmpty():
            return labels


def _boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest light size with the fewest keys in total, from the number of sets of each small size."""
    probe = {n: np.sort(mix(np.arange(1, n + 1, dtype=np.uint64))) for n in sizes if n}
    cost = {b: sum(count * len(keys_of(probe[n], b, percent)) for n, count in sizes.items() if n) for b in range(1, LARGEST_LIGHT + 1)}
    return min(cost, key=lambda b: (cost[b], b))


def link_groups(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """(key, n_shingles, component_id) of every row of ``df``.

    Two rows link if ``100 * |A & B| >= percent * |A | B|`` for their shingle sets;
    component_id is the smallest key that links reach.  Texts without words, and
    null texts, link with nothing.
    """
    docs = df.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    described = T.StructType([*(T.StructField(c, T.LongType()) for c in ("id", "set", "size")), T.StructField("bitmap", T.BinaryType())])
    rows = stored(rows_in_tasks(docs, partial(_describe, words=words), described), "jaccard-sets")
    one = [F.min("id").alias("id"), F.first("size").alias("size"), F.first("bitmap").alias("bitmap"), F.count(F.lit(1)).alias("copies")]
    sets = stored(rows.where("size > 0").groupBy("set").agg(*one), "jaccard-distinct")
    small = {r["size"]: r["n"] for r in sets.where(F.col("size") <= 2 * LARGEST_LIGHT).groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()}
    keyed = T.StructType([T.StructField("key", T.LongType()), T.StructField("set", T.LongType())])
    keys = rows_in_tasks(docs.select("text"), partial(_keys, words=words, boundary=_boundary(small, percent), percent=percent), keyed)
    # Keys of one set alone, by far the most, go; of equal rows at most those beside another set stay.
    run = Window.partitionBy("key").orderBy("set")
    beside = keys.select("key", "set", F.lag("set").over(run).alias("_a"), F.lead("set").over(run).alias("_b"))
    shared = stored(beside.where("_a <> set or _b <> set").select("key", "set"), "jaccard-keys")

    # First against the set of each list that shares the most keys with others.
    lists = shared.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    weight = shared.join(lists, "key").groupBy("set").agg(F.sum("n").alias("n"))
    weighed = shared.join(weight, "set")
    hubs = weighed.groupBy("key").agg(F.max(F.struct("n", "set")).alias("hub")).select("key", F.col("hub.set").alias("hub"))
    spokes = stored(shared.join(hubs, "key").where("set <> hub"), "jaccard-spokes")
    pairs = spokes.select(F.least("set", "hub").alias("a"), F.greatest("set", "hub").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set").alias(end), F.col("size").alias(f"size_{end}"), F.col("bitmap").alias(f"bitmap_{end}")), end)
    near = rows_in_tasks(pairs, partial(_screened, percent=percent), T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]))
    links = stored(_linked(near, docs, sets, words, percent), "jaccard-links")
    labels = components(links)

    # Then the others of each list that share no group yet.
    labelled = spokes.join(labels, "set", "left").select("key", "set", F.coalesce("label", "set").alias("label"))
    members = F.sum(F.xxhash64("set").cast("decimal(20,0)")).alias("members")  # a set may stand twice in a list
    mixed = labelled.groupBy("key").agg(F.min("label").alias("_a"), F.max("label").alias("_b"), F.count(F.lit(1)).alias("n"), members).where("_a <> _b")
    mixed = mixed.dropDuplicates(["members", "n"])  # near copies share many lists, and lists of the same sets have the same pairs
    parts = F.ceil(F.col("n") / LIST_PART).cast("int")
    open_lists = labelled.join(mixed.select("key", parts.alias("parts")), "key").withColumn("part", F.pmod(F.xxhash64("set"), F.col("parts")).cast("int"))
    meeting = open_lists.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "key", "set", "label", "part", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q")
    )
    compared = meeting.join(sets.select("set", "size", "bitmap"), "set")
    close = compared.groupBy("key", "p", "q").applyInArrow(lambda group: _close_pairs(group, percent), "a long, b long").distinct()
    more = stored(_linked(close, docs, sets, words, percent), "jaccard-links")
    if not more.isEmpty():
        labels = components(links.union(more))

    grouped = sets.join(labels, "set", "left").withColumn("label", F.coalesce("label", "set"))
    smallest = grouped.groupBy("label").agg(F.min("id").alias("component_id"), F.sum("copies").alias("n")).where("n > 1")
    named = grouped.select("set", "label").join(smallest, "label").select("set", "component_id")
    out = rows.join(broadcast_if_small(named), "set", "left")
    return out.select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents: four-word shingles, similarity 0.85 or more."""
    return link_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
