"""Benchmark passages in training documents, found through a positional inverted index.

The index has one row for each segment of documents: every distinct word of the
segment with the places where it occurs.  Segments are built where the documents
are read, so no word is shuffled and a frequent word is spread over all segments.

A search cuts every benchmark item into phrases.  In each segment a phrase starts
from the places of its rarest word there; each further word, the next rarest first,
keeps the places at which it occurs at its own offset.  With ``slack`` a word may
lie some places off, which finds edited passages as well.

The index is a table and serves any number of later benchmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tabcourier.llm.stored import stored
from tabcourier.llm.texts import byte_texts, rows_in_tasks
from tabcourier.llm.words import joined, separator_table, span_ids, word_spans

# Words are runs of digits, letters a-z and all characters beyond ASCII.
_TABLE = separator_table(bytes(b for b in range(128) if not chr(b).isalnum() or chr(b).isupper()))
PHRASE_WORDS = 10
# Benchmark words sent to the tasks at once; a larger benchmark is searched for in several passes over the index.
PASS_WORDS = 1_000_000
# Items longer than this are cut, with phrases overlapping the cut.
ITEM_WORDS = 10_000
# Places checked at once in a task.
CANDIDATES = 1 << 20


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all words, the number of words before each text and in total); A-Z count as a-z."""
    block, at = joined([t.lower() for t in texts])
    first, last = word_spans(block, _TABLE)
    return span_ids(block, first, last), np.searchsorted(first, at)


def _postings(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct words, where the list of each ends, places of all words list by list in ascending order)."""
    bits = np.uint64(max(1, len(ids).bit_length()))
    # The place takes the lowest bits of the word's id, so that one plain sort orders both.
    places = (np.sort(ids >> bits << bits | np.arange(len(ids), dtype=np.uint64)) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ordered = ids[places]
    if (ordered[1:] < ordered[:-1]).any():  # two words differ in the lowest bits only
        places = np.argsort(ids, kind="stable")
        ordered = ids[places]
    ends = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True)) + 1 if len(ids) else np.empty(0, dtype=np.int64)
    return ordered[ends - 1], ends, places


def build_index(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the positional index of a text column: a row (segment, keys, starts, words, ends, places) per segment.

    ``keys`` has the key of every document, also of those without words or with a
    null text, and ``starts`` the number of words before each.
    """
    docs = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = docs.schema["key"].dataType
    parts = {"segment": T.LongType(), "keys": T.ArrayType(kind), "starts": T.ArrayType(T.IntegerType())}
    schema = T.StructType([T.StructField(n, t) for n, t in (parts | dict.fromkeys(("words", "ends", "places"), T.BinaryType())).items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, starts = _words(byte_texts(batch.column(1)))
            words, ends, places = _postings(ids)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([segment]),
                    pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0).cast(to_arrow_type(kind))),
                    pa.array([starts.astype(np.int32)], pa.list_(pa.int32())),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (words, ends.astype(np.uint32), places.astype(np.uint32))),
                ],
                names=schema.names,
            )
            segment += 1

    return stored(rows_in_tasks(docs, run, schema), "phrase-index")


@dataclass(frozen=True)
class Phrases:
    """Distinct words, and for every phrase its item and the numbers of its words; -1 beyond its end."""

    words: np.ndarray
    items: list[str | None]
    item: np.ndarray
    terms: np.ndarray


def _phrases(items: list[str | None], texts: list[np.ndarray], length: int) -> Phrases:
    words, numbers = np.unique(np.concatenate(texts), return_inverse=True)
    item, terms, at = [], [], 0
    for k, text in enumerate(texts):
        own = numbers[at : at + len(text)]
        at += len(text)
        if len(own) < length:
            own = np.pad(own, (0, length - len(own)), constant_values=-1)
        found = np.lib.stride_tricks.sliding_window_view(own, length)
        terms.append(found)
        item.append(np.full(len(found), k))
    return Phrases(words, items, np.concatenate(item), np.concatenate(terms))


def _occurrences(phrases: Phrases, starts: np.ndarray, words: np.ndarray, ends: np.ndarray, places: np.ndarray, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(phrase, document, place of its first word) wherever a phrase occurs in a segment."""
    if not len(words):
        return
    own = np.minimum(np.searchsorted(words, phrases.words), len(words) - 1)
    begins = np.concatenate([[0], ends[:-1]])
    count = np.where(words[own] == phrases.words, (ends - begins)[own], 0)
    # Per phrase, its words from the rarest to the most frequent; places that it lacks come last.
    present = phrases.terms >= 0
    often = np.where(present, count[phrases.terms], np.iinfo(np.int64).max)
    order = np.argsort(often, axis=1, kind="stable")
    rarest = np.take_along_axis(often, order[:, :1], 1)[:, 0]
    alive = np.flatnonzero(rarest > 0)
    # One ascending array of (list, place), in which any word can be looked up at any place.
    listed = np.repeat(np.arange(len(words)) << 32, ends - begins) | places
    reach = np.cumsum(rarest[alive] * (2 * slack + 1))
    for part in np.split(alive, np.searchsorted(reach, np.arange(CANDIDATES, reach[-1] if len(reach) else 0, CANDIDATES))):
        if not len(part):
            continue
        n = rarest[part]
        lead = own[phrases.terms[part, order[part, 0]]]
        phrase = np.repeat(part, n)
        place = places[np.repeat(begins[lead] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        doc = np.searchsorted(starts, place, side="right") - 1
        base = place - order[phrase, 0]
        if slack:
            shifts = np.arange(-slack, slack + 1)
            phrase, doc = np.repeat(phrase, len(shifts)), np.repeat(doc, len(shifts))
            base = (base[:, None] + shifts).ravel()
        for k in range(1, phrases.terms.shape[1]):
            offset = order[phrase, k]
            term = phrases.terms[phrase, offset]
            low = np.maximum(base + offset - slack, starts[doc])
            high = np.minimum(base + offset + slack, starts[doc + 1] - 1)
            which = own[term] << 32
            at = np.searchsorted(listed, which | low)
            near = (low <= high) & (listed[np.minimum(at, len(listed) - 1)] <= (which | high)) & (at < len(listed))
            keep = near | (term < 0)
            phrase, doc, base = phrase[keep], doc[keep], base[keep]
        yield phrase, doc, base


def _passages(phrases: Phrases, found: tuple[np.ndarray, np.ndarray, np.ndarray], starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, item, first word, word after the last) of the passages that overlapping phrases of an item form."""
    phrase, doc, base = found
    item = phrases.item[phrase]
    end = np.minimum(base + (phrases.terms[phrase] >= 0).sum(1), starts[doc + 1])
    base = np.maximum(base, starts[doc])
    order = np.lexsort((end, base, doc, item))
    item, doc, base, end = item[order], doc[order], base[order], end[order]
    # All phrases of an item are equally long, so a passage goes on while the next phrase begins before the last one ends.
    new = np.ones(len(item), dtype=bool)
    new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (base[1:] > end[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(item)) - 1
    return doc[first], item[first], base[first] - starts[doc[first]], end[last] - starts[doc[first]]


def _items(df: DataFrame, item: str, text: str, length: int) -> DataFrame:
    """(item, n, words) of every item with words; long items are several rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = _words(byte_texts(batch.column(1)))
            rows = []
            for name, a, b in zip(batch.column(0).to_pylist(), bounds[:-1], bounds[1:], strict=True):
                cuts = range(a, max(a + 1, b - length + 1), ITEM_WORDS) if b > a else ()
                rows += [(name, ids[k : min(b, k + ITEM_WORDS + length - 1)]) for k in cuts]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.string()), pa.array([len(r[1]) for r in rows], pa.int64()), pa.array([r[1].tobytes() for r in rows], pa.binary())],
                    names=["item", "n", "words"],
                )

    return stored(rows_in_tasks(df.select(F.col(f"`{item}`").cast("string").alias("item"), F.col(f"`{text}`").alias("text")), run, "item string, n long, words binary"), "phrase-items")


def search(index: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text", length: int = PHRASE_WORDS, slack: int = 0) -> DataFrame:
    """Passages that documents share with benchmark items: (segment, place, item, first, last).

    A passage is a run of words of the document numbered ``place`` in ``segment``, from
    ``first`` to before ``last``, covered by phrases of ``length`` consecutive words of
    the item.  An item with fewer words is one phrase; one without words or with a null
    text has none.  With ``slack`` 0 phrases occur exactly; otherwise every word may
    lie up to ``slack`` words from its place in the phrase.
    """
    listed = _items(items, item, text, length)
    passes = max(1, -(-(listed.agg(F.sum("n")).first()[0] or 0) // PASS_WORDS))
    schema = "segment long, place int, item string, first int, last int"
    parts = []
    for k in range(passes):
        rows = listed.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == k).select("item", "words").toArrow()
        if not rows.num_rows:
            continue
        texts = [np.frombuffer(w, dtype=np.uint64) for w in rows["words"].to_pylist()]
        shared = index.sparkSession.sparkContext.broadcast(_phrases(rows["item"].to_pylist(), texts, length))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            phrases = shared.value
            for batch in batches:
                for row in range(batch.num_rows):
                    starts = batch.column(1)[row].values.to_numpy().astype(np.int64)
                    words = np.frombuffer(batch.column(2)[row].as_buffer(), dtype=np.uint64)
                    ends, places = (np.frombuffer(batch.column(c)[row].as_buffer(), dtype=np.uint32).astype(np.int64) for c in (3, 4))
                    found = list(_occurrences(phrases, starts, words, ends, places, slack))
                    if sum(len(f[0]) for f in found):
                        doc, own, first, last = _passages(phrases, tuple(np.concatenate(x) for x in zip(*found, strict=True)), starts)
                        names = pa.array(phrases.items, pa.string()).take(pa.array(own))
                        numbers = (pa.array(x.astype(np.int32)) for x in (first, last))
                        segment = pa.array(np.full(len(doc), batch.column(0)[row].as_py()))
                        yield pa.RecordBatch.from_arrays([segment, pa.array(doc.astype(np.int32)), names, *numbers], names=["segment", "place", "item", "first", "last"])

        parts.append(rows_in_tasks(index.select("segment", "starts", "words", "ends", "places"), run, schema))
    if not parts:
        return index.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, parts)


def contamination(index: DataFrame, passages: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document of the index: (key, n_words, n_hit, items), the words inside passages and the sorted items found.

    Words in several passages count once.  Items without an id hit words, but are not listed.
    """
    place = F.posexplode("keys").alias("place", key)
    docs = index.select("segment", "starts", place).select("segment", "place", key, (F.get("starts", F.col("place") + 1) - F.get("starts", "place")).cast("long").alias("n_words"))
    before = Window.partitionBy("segment", "place").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("first", F.coalesce(F.max("last").over(before), F.lit(0)))
    fresh = passages.withColumn("fresh", F.greatest(F.lit(0), F.col("last") - covered))
    hits = fresh.groupBy("segment", "place").agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    nothing = F.array().cast("array<string>")
    return docs.join(hits, ["segment", "place"], "left").select(key, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", nothing).alias("items"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages of ten words or more."""
    index = build_index(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    passages = stored(search(index, spark.read.parquet(f"{tables_dir}/benchmark.parquet")), "benchmark-passages")
    found = contamination(index, passages)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
