"""Token files with random access: directly addressable variable-length codes.

Each id is cut into chunks of eight bits.  The lowest chunks of all ids form the
first level; a bitmap says which ids go on, and only those have a chunk on the
next level.  The rank directory counts the bits before every 512th, so the place
of an id's next chunk, and with it any single token, is found without decoding
anything around it.

File layout, little-endian: ``DACTOK01``, unsigned 32-bit numbers of documents and
levels, the documents' ids (signed 64 bits, the smallest value for null), their
first tokens (unsigned 64 bits, one more than documents), then per level its
length (unsigned 64 bits), chunks, bitmap and rank directory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcourier.llm.encoding import encoder, tokenizer_file
from tabcourier.llm.stored import stored
from tabcourier.llm.texts import byte_texts, rows_in_tasks
from tabcourier.runtime import run_folder
from tabcourier.sinks import storage

MAGIC = b"DACTOK01"
BLOCK = 512
END_OF_DOCUMENT = 2
NULL_ID = -(2**63)

# A file is closed once it holds this many tokens.
TOKENS_PER_FILE = 4_000_000


def encode_file(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """The file that holds these documents."""
    tokens = np.concatenate(ids) if ids else np.empty(0, dtype=np.uint32)
    starts = np.zeros(len(ids) + 1, dtype="<u8")
    np.cumsum([len(x) for x in ids], out=starts[1:])
    levels = []
    rest = tokens.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        padded = np.zeros(-(-len(more) // BLOCK) * BLOCK // 8, dtype=np.uint8)
        padded[: len(bits)] = bits
        ones = np.bitwise_count(padded.reshape(-1, BLOCK // 8)).sum(1, dtype=np.int64)
        directory = (np.cumsum(ones) - ones).astype("<u4")
        levels.append(np.array([len(rest)], dtype="<u8").tobytes() + (rest & 0xFF).astype(np.uint8).tobytes() + padded.tobytes() + directory.tobytes())
        rest = rest[more] >> np.uint32(8)
    known = np.array([NULL_ID if d is None else d for d in doc_ids], dtype="<i8")
    return b"".join([MAGIC, np.array([len(ids), len(levels)], dtype="<u4").tobytes(), known.tobytes(), starts.tobytes(), *levels])


class TokenFile:
    """Reads documents and single tokens out of a token file's bytes."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        n, levels = np.frombuffer(data, "<u4", 2, 8)
        at = 16
        self.doc_ids = np.frombuffer(data, "<i8", n, at)
        at += 8 * int(n)
        self.starts = np.frombuffer(data, "<u8", n + 1, at).astype(np.int64)
        at += 8 * (int(n) + 1)
        self._levels = []
        for _ in range(levels):
            size = int(np.frombuffer(data, "<u8", 1, at)[0])
            blocks = -(-size // BLOCK)
            chunks = np.frombuffer(data, np.uint8, size, at + 8)
            bits = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at + 8 + size)
            directory = np.frombuffer(data, "<u4", blocks, at + 8 + size + blocks * BLOCK // 8)
            self._levels.append((chunks, bits, directory))
            at += 8 + size + blocks * (BLOCK // 8 + 4)

    def tokens(self, places: np.ndarray) -> np.ndarray:
        """The ids at any places of the file, each on its own."""
        value = np.zeros(len(places), dtype=np.uint32)
        who, at = np.arange(len(places)), np.asarray(places, dtype=np.int64)
        for level, (chunks, bits, directory) in enumerate(self._levels):
            value[who] |= chunks[at].astype(np.uint32) << np.uint32(8 * level)
            more = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            who, at = who[more], at[more]
            if not len(who):
                break
            # Bits set before the place: the directory up to its block, then the bytes and bits inside the block.
            inside = np.arange(BLOCK // 8) < ((at % BLOCK) >> 3)[:, None]
            block = np.bitwise_count(bits.reshape(-1, BLOCK // 8)[at // BLOCK])
            partial = bits[at >> 3] & ((1 << (at & 7)) - 1).astype(np.uint8)
            at = directory[at // BLOCK].astype(np.int64) + (block * inside).sum(1, dtype=np.int64) + np.bitwise_count(partial)
        return value

    def all_tokens(self) -> np.ndarray:
        """Every id of the file in order."""
        rest = None
        for chunks, bits, _ in reversed(self._levels):
            value = chunks.astype(np.uint32)
            if rest is not None:
                value[np.flatnonzero(np.unpackbits(bits, count=len(chunks), bitorder="little"))] |= rest << np.uint32(8)
            rest = value
        return rest


def write_tokens(df: DataFrame, tokenizer: str, root: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of all documents under ``root`` in ascending key order; one row per file.

    The rows are (path, file_start, n_docs, n_tokens), ``file_start`` being the
    number of ids in all files before.  Each document ends with the
    end-of-document id, a null text has no other, and null keys come first.  A
    task that runs again writes the same files under the same names.
    """
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.select(F.col(key).cast("long").alias(key), text).repartitionByRange(partitions, F.col(key).asc_nulls_first())
    schema = T.StructType(
        [T.StructField("part", T.IntegerType()), T.StructField("file", T.IntegerType()), T.StructField("path", T.StringType()), T.StructField("n_docs", T.LongType()), T.StructField("n_tokens", T.LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        part, files = context.partitionId(), 0
        keys: list[int | None] = []
        held: list[np.ndarray] = []
        size = 0

        def close() -> pa.RecordBatch:
            name = f"{root}/part-{part:05d}-{files:05d}.tok"
            draft = f"{root}/_drafts/{part:05d}-{files:05d}-{context.taskAttemptId()}"
            storage.write_bytes(draft, encode_file(keys, held))
            storage.rename_file(draft, name)
            return pa.RecordBatch.from_pylist([{"part": part, "file": files, "path": name, "n_docs": len(keys), "n_tokens": size}], schema=pa.schema([("part", pa.int32()), ("file", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                piece = batch.slice(at, 1000)
                for doc_id, ids in zip(piece.column(0).to_pylist(), encoder(tokenizer).encode(byte_texts(piece.column(1))), strict=True):
                    keys.append(doc_id)
                    held.append(np.append(ids, np.uint32(END_OF_DOCUMENT)))
                    size += len(ids) + 1
                    if size >= TOKENS_PER_FILE:
                        yield close()
                        files, keys, held, size = files + 1, [], [], 0
        if keys:
            yield close()

    written = stored(rows_in_tasks(ordered.sortWithinPartitions(F.col(key).asc_nulls_first(), F.xxhash64(text)), run, schema), "token-files")
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file of millions of tokens
    return written.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("file_start"), "n_docs", "n_tokens")


def read_documents(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids) of every document in the token files listed by :func:`write_tokens`."""
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, file_start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                file = TokenFile(storage.read_bytes(path))
                tokens = file.all_tokens().astype("<u4")
                bounds = file.starts
                for at in range(0, len(file.doc_ids), 1000):
                    last = min(at + 1000, len(file.doc_ids))
                    arrays = [
                        pa.array([None if d == NULL_ID else int(d) for d in file.doc_ids[at:last]], pa.int64()),
                        pa.array(bounds[at:last] + file_start),
                        pa.array(np.diff(bounds[at : last + 1])),
                        pa.array([tokens[bounds[i] : bounds[i + 1]].tobytes() for i in range(at, last)], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows_in_tasks(files.select("path", "file_start").repartition(partitions, "path"), run, schema)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum of each."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    files = write_tokens(docs, tokenizer or tokenizer_file("word_bpe_49k.json"), run_folder(spark, "tokens"))
    return read_documents(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
