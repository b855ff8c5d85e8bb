"""Document fingerprints by I-Match over randomised lexicons.

Terms are kept if they are neither frequent nor mere noise: their inverse document
frequency lies within a band.  A lexicon subset is a random part of those terms,
and a document's code in it is a hash of its distinct terms there, in order.
Documents that agree on most of their terms agree in many subsets.

A subset tells documents apart best if it holds one or two of their terms, so
subsets come in levels, each half as dense as the one before.  A fingerprint has
the codes of the two levels that suit its number of terms, and two fingerprints
are compared on the levels they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcourier.llm.texts import blocks, byte_texts, mix, rows_in_tasks, with_columns, words_of

# Document frequencies are counted in this many hashed cells, so their table never grows.  Rare terms
# that share a cell add less than a thousandth of all documents to it, well within the band.
CELLS = 1 << 20
CELL_PART = 1 << 14
# The band, as shares of all documents that have the term.
RAREST, COMMONEST = 0.0, 0.2
SUBSETS = 48


@dataclass(frozen=True)
class Lexicon:
    """Which cells hold terms of the band."""

    kept: np.ndarray


def _distinct_terms(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted distinct term hashes of each text."""
    for first, last in blocks(texts):
        hashes, bounds = words_of(texts[first:last], fold_case=True)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(hashes[a:b])


def _cell(terms: np.ndarray) -> np.ndarray:
    return (terms & np.uint64(CELLS - 1)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CELLS, dtype=np.int64)
    documents = 0
    for batch in batches:
        texts = byte_texts(batch.column(0))
        documents += len(texts)
        for first, last in blocks(texts):
            counts += np.bincount(_cell(np.concatenate(list(_distinct_terms(texts[first:last])))), minlength=CELLS)
    found = np.flatnonzero(counts)
    for part in np.split(found, np.searchsorted(found, np.arange(CELL_PART, CELLS, CELL_PART))):
        if len(part):
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(counts[part])], names=["cell", "n"])
    yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([documents], pa.int64())], names=["cell", "n"])


def lexicon(df: DataFrame, text: str = "text", rarest: float = RAREST, commonest: float = COMMONEST) -> Lexicon:
    """The terms whose share of documents lies in the band, counted over all texts."""
    schema = T.StructType([T.StructField("cell", T.IntegerType()), T.StructField("n", T.LongType())])
    totals = rows_in_tasks(df.select(text), _count, schema).groupBy("cell").agg(F.sum("n").alias("n"))
    documents = max(1, totals.where("cell = -1").agg(F.sum("n")).first()[0] or 0)
    # Only the cells outside the band are needed; frequent terms are few.
    outside = totals.where((F.col("cell") >= 0) & ((F.col("n") > commonest * documents) | (F.col("n") < rarest * documents)))
    kept = np.ones(CELLS, dtype=bool)
    kept[outside.select("cell").toArrow()["cell"].to_numpy()] = False
    return Lexicon(kept)


def _codes(terms: np.ndarray, level: int) -> str:
    """The codes of a document's terms in the subsets of a level, each with one in ``2 ** level`` terms; 0 for none."""
    sums = np.zeros(SUBSETS, dtype=np.uint64)
    if 1 << level < SUBSETS:  # dense subsets overlap: each draws from all terms
        drawn = mix(terms[None, :] + np.arange(1, SUBSETS + 1, dtype=np.uint64)[:, None] * np.uint64(0xD6E8FEB86659FD93) + np.uint64(level))
        subset, which = np.nonzero(drawn >> np.uint64(63 - level) < 2)
        drawn = drawn[subset, which]
    else:
        drawn = mix(terms + np.uint64(level))
        subset = drawn >> np.uint64(64 - level)
        drawn, subset = drawn[subset < SUBSETS], subset[subset < SUBSETS].astype(np.int64)
    np.add.at(sums, subset, mix(drawn) | np.uint64(1))
    codes = np.where(np.bincount(subset, minlength=SUBSETS) > 0, (mix(sums) >> np.uint64(48)) | np.uint64(1), np.uint64(0))
    return codes.astype(">u2").tobytes().hex()


def fingerprints(texts: list[bytes], frozen: Lexicon) -> list[str]:
    """The fingerprint of every text: its level and the codes of two levels, in hexadecimal.

    A text without terms in the band is judged by all its terms; one without words
    has the fingerprint ``-``.
    """
    out = []
    for terms in _distinct_terms(texts):
        own = terms[frozen.kept[_cell(terms)]]
        own = own if len(own) else terms
        if not len(own):
            out.append("-")
            continue
        level = int(np.log2(len(own)))
        codes = [_codes(own, dense) for dense in (level, level + 1)]
        out.append(f"{level:02d}" + "".join(codes))
    return out


def likeness(one: str, two: str) -> float:
    """Share of the subsets with terms of either document in which both have the same ones, from 0 to 1."""
    if one == two:
        return 1.0
    if "-" in (one, two):
        return 0.0
    size = 4 * SUBSETS
    codes = [{int(x[:2]) + k: np.frombuffer(bytes.fromhex(x[2 + k * size : 2 + (k + 1) * size]), dtype=">u2") for k in (0, 1)} for x in (one, two)]
    levels = codes[0].keys() & codes[1].keys()
    if not levels:
        return 0.0
    a, b = (np.concatenate([c[k] for k in sorted(levels)]) for c in codes)
    either = (a > 0) | (b > 0)
    return float(((a == b) & either).sum() / max(1, either.sum()))


def fingerprint(df: DataFrame, frozen: Lexicon, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Append the fingerprint of a text column; a null text is an empty one."""
    shared = df.sparkSession.sparkContext.broadcast(frozen)
    place = df.columns.index(text)
    return with_columns(df, [T.StructField(name, T.StringType())], lambda batch: [pa.array(fingerprints(byte_texts(batch.column(place)), shared.value), pa.string())])
