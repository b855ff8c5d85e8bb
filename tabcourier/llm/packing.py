"""Pack tokenized documents into as few fixed-length sequences as possible.

Pieces above a third of the capacity meet at most in pairs, so they are matched
first: the largest with the largest that still fits beside it.  Smaller pieces
then go, largest first, into the tightest gap that holds them.

Only the number of pieces of each length matters for this, and lengths are
bounded by the capacity.  The whole plan is therefore made from one count per
length, as runs of equally filled sequences, and each piece finds its place by
its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcourier.llm.encoding import encoder, tokenizer_file
from tabcourier.llm.stored import stored
from tabcourier.llm.texts import byte_texts, rows_in_tasks
from tabcourier.runtime import broadcast_if_small

CAPACITY = 1024
END_OF_DOCUMENT = 2

# One run of the plan: ``bins`` sequences from ``sequence`` on take ``each`` pieces of ``length`` each, from ``offset`` on.
RUN_SCHEMA = "length long, first_rank long, last_rank long, each long, sequence long, run_offset long"


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs (see ``RUN_SCHEMA``) that place every counted piece; lengths run from 1 to ``capacity``."""
    left = {size: n for size, n in counts.items() if n}
    ranks = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int, int]] = []
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # gap -> [(first sequence, sequences)]
    used = 0

    def place(size: int, each: int, sequence: int, bins: int, offset: int) -> None:
        n = each * bins
        runs.append((size, ranks[size], ranks[size] + n, each, sequence, offset))
        ranks[size] += n
        left[size] -= n

    large = sorted((s for s in left if 3 * s > capacity), reverse=True)
    for size in large:
        while left[size]:
            partner = next((b for b in large if b <= capacity - size and left[b] > (b == size)), None)
            if partner is None:
                bins, gap = left[size], capacity - size
                place(size, 1, used, bins, 0)
            elif partner == size:
                bins, gap = left[size] // 2, capacity - 2 * size
                place(size, 2, used, bins, 0)
            else:
                bins, gap = min(left[size], left[partner]), capacity - size - partner
                place(size, 1, used, bins, 0)
                place(partner, 1, used, bins, size)
            gaps[gap].append((used, bins))
            used += bins
    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        for gap in range(size, capacity + 1):
            while left[size] and gaps[gap]:
                sequence, bins = gaps[gap].pop()
                each = min(gap // size, left[size])
                filled = min(bins, left[size] // each)
                place(size, each, sequence, filled, capacity - gap)
                gaps[gap - each * size].append((sequence, filled))
                if filled < bins:
                    gaps[gap].append((sequence + filled, bins - filled))
        while left[size]:
            each = min(capacity // size, left[size])
            bins = left[size] // each
            place(size, each, used, bins, 0)
            gaps[capacity - each * size].append((used, bins))
            used += bins
    return runs


def tokenize(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Pieces of every document: (key, piece, start, length, ids), ids as little-endian unsigned 32-bit integers.

    A document's ids end with the end-of-document id; a null text is empty.  Only
    documents above the capacity are cut: all pieces but the first are full.
    """
    schema = T.StructType(
        [T.StructField(key, df.schema[key].dataType), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, found in enumerate(encoder(tokenizer).encode(byte_texts(part.column(1)))):
                    tokens = np.append(found, END_OF_DOCUMENT).astype("<u4")
                    first = len(tokens) % capacity or capacity
                    for piece, end in enumerate(range(first, len(tokens) + 1, capacity)):
                        start = max(0, end - capacity) if piece else 0
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(end - start)
                        ids.append(tokens[start:end].tobytes())
                arrays = [part.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return rows_in_tasks(df.select(key, text), run, schema)


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Append sequence_id and offset to a stored table of pieces with a ``length`` up to ``capacity``.

    Pieces are ranked among those of their length in hashed groups, in ``order``,
    so that a common length is spread over all tasks.  ``order`` must tell apart
    all pieces that differ.
    """
    spark = pieces.sparkSession
    groups = max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)).cast("int"))
    counts = stored(grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n")), "pack-counts")
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = F.broadcast(spark.createDataFrame(plan_sequences(lengths, capacity), RUN_SCHEMA))  # bounded by the capacity
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_begin"))
    within = Window.partitionBy("length", "_group").orderBy(*order)
    ranked = grouped.withColumn("_row", F.row_number().over(within) - 1).join(broadcast_if_small(begins), ["length", "_group"])
    placed = ranked.withColumn("_rank", F.col("_begin") + F.col("_row")).join(runs, "length")
    inside = F.col("_rank") - F.col("first_rank")
    return placed.where((inside >= 0) & (F.col("_rank") < F.col("last_rank"))).select(
        *[F.col(f"`{c}`") for c in pieces.columns],
        (F.col("sequence") + F.floor(inside / F.col("each"))).alias("sequence_id"),
        (F.col("run_offset") + (inside % F.col("each")) * F.col("length")).alias("offset"),
    )


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, n_tokens, ids) with the ids of all pieces in place; a sequence has at most ``capacity`` ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    joined = packed.groupBy("sequence_id").agg(parts.alias("p"))
    ids = F.aggregate("p", F.lit(b""), lambda a, x: F.concat(a, x["ids"]))
    return joined.select("sequence_id", F.aggregate("p", F.lit(0).cast("long"), lambda a, x: a + x["length"]).alias("n_tokens"), ids.alias("ids"))


def place_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where every piece of the documents lies, with a checksum of its ids instead of the ids."""
    pieces = tokenize(docs, tokenizer).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(pieces, "pack-pieces"), ["doc_id", "piece", "ids_crc32"])


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents of a table into sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return place_documents(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"))
