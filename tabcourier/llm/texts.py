"""Shared text handling inside tasks: Arrow columns to byte blocks, and vectorised word hashes.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Hashing works on whole blocks of texts
with numpy, a quarter of a megabyte at a time, so memory stays flat for any batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabcourier.runtime import ship_package

BLOCK_BYTES = 1 << 18
# Tasks handle an Arrow batch in pieces of about this size, so that long texts make neither large copies nor large results.
PIECE_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_RADIX = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = {False: _byte_values(False), True: _byte_values(True)}
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the radix and of its inverse, at least ``n`` of them."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _RADIX), ("down", pow(_RADIX, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes of ``data`` (uint8) are white space."""
    return _SPACE[data]


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[first:last]``."""
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[fold_case][data] * up[: len(data)], out=total[1:])
    return mix((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64))


def hash_words(data: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(start position, 64-bit hash) of every word in ``data`` (uint8), in order.

    With ``fold_case``, A-Z count as a-z.  Long inputs are hashed in pieces that
    end at white space.
    """
    starts, hashes = [], []
    at, n = 0, len(data)
    while at < n:
        end = min(n, at + BLOCK_BYTES)
        if end < n:
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:  # one word longer than a block
                while end < n and not _SPACE[data[end]]:
                    end += 1
        piece = data[at:end]
        word = np.empty(len(piece) + 2, dtype=np.int8)
        word[0] = word[-1] = 0
        np.logical_not(_SPACE[piece], out=word[1:-1].view(bool))
        edge = np.diff(word)
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        if len(first):
            hashes.append(span_hashes(piece, first, last, fold_case))
            starts.append(first + at)
        at = end
    if not starts:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def byte_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; nulls are empty."""
    return [b"" if x is None else x for x in column.cast(pa.large_binary()).to_pylist()]


def blocks(texts: Sequence[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``limit`` bytes each (one text at least)."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def words_of(texts: Sequence[bytes], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words of ``texts``, bounds): text i owns ``hashes[bounds[i]:bounds[i + 1]]``."""
    starts, hashes = hash_words(np.frombuffer(b"\n".join(texts), dtype=np.uint8), fold_case)
    at = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=at[1:])
    return hashes, np.searchsorted(starts, at)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = max(1, batch.num_rows * PIECE_BYTES // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def rows_in_tasks(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType
) -> DataFrame:
    """``mapInArrow`` with this package made importable on the executors.

    Python workers outlive their tasks, so what a task no longer uses is given back at its end.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(_pieces(batches))
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc keeps freed memory otherwise
        if trim:
            trim(0)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def with_columns(
    df: DataFrame, fields: Sequence[T.StructField], function: Callable[[pa.RecordBatch], Sequence[pa.Array]]
) -> DataFrame:
    """Append columns computed per Arrow batch; a column of the same name is replaced, as ``withColumn`` does."""
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    schema = T.StructType([*kept, *fields])
    places = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in schema.fields]
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in places), *function(batch)], names=names)

    return rows_in_tasks(df, run, schema)
