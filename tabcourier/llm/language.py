"""Language identification by prediction by partial matching (PPM).

Every language has a context tree over bytes: how often each byte followed the
two, one and zero bytes before it in that language's texts.  A byte's
probability comes from the longest context that has seen it; each shorter
context costs an escape, whose probability is the share of distinct followers
(method C), and bytes already ruled out by a longer context are excluded.  The
counts are frozen after training, so the code length of every (context, byte)
is a constant and a text's exact code length in a language is a sum of table
entries.  The language with the shortest code wins.

Bytes are folded first: A-Z to a-z, all ASCII characters other than letters to
one gap symbol.  Gaps after gaps cost nothing in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcourier.llm.texts import blocks, byte_texts, rows_in_tasks, with_columns

UNDETERMINED = "und"

# 0: gap, 1-26: a-z, 27-154: bytes of other characters.
SYMBOLS = 155
_SYMBOL = np.zeros(256, dtype=np.int32)
_SYMBOL[ord("a") : ord("z") + 1] = _SYMBOL[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, SYMBOLS)

# A task keeps counts of this many languages at once and hands them on beyond it.
LANGUAGES_IN_MEMORY = 50

# Bytes counted or looked up at once; every block has a fixed cost.
BLOCK = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Code lengths in bits, ``bits[context and byte, language]``, over the symbols seen in training."""

    languages: list[str]
    symbols: np.ndarray
    bits: np.ndarray


def _joined(texts: list[bytes]) -> np.ndarray:
    """All texts in one array of bytes, each after two gaps."""
    return np.frombuffer(b"  " + b"  ".join(texts) + b" ", dtype=np.uint8)


def _sequences(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(three-byte sequence, how often) of a block; the table of counts spans only the symbols that occur."""
    s = _SYMBOL[joined]
    used = np.flatnonzero(np.bincount(s, minlength=SYMBOLS))
    size = len(used)
    place = np.zeros(SYMBOLS, dtype=np.int32)
    place[used] = np.arange(size)
    s = place[s]
    counts = np.bincount((s[:-2] * size + s[1:-1]) * size + s[2:])
    found = np.flatnonzero(counts)
    codes = (used[found // size**2] * SYMBOLS + used[found // size % size]) * SYMBOLS + used[found % size]
    return codes.astype(np.int32), counts[found]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # (sequences seen, how often) per language: few of the possible ones ever occur.
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, (codes, n) in held.items():
            for i in range(0, len(codes), 50_000):
                part = codes[i : i + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part)), pa.array(part), pa.array(n[i : i + 50_000])], names=["lang", "gram", "n"]
                )
        held.clear()

    for batch in batches:
        texts, langs = byte_texts(batch.column(0)), batch.column(1).to_pylist()
        by_lang: dict[str, list[bytes]] = {}
        for text, lang in zip(texts, langs, strict=True):
            by_lang.setdefault(lang, []).append(text)
        for lang, own in by_lang.items():
            if lang not in held and len(held) >= LANGUAGES_IN_MEMORY:
                yield from flush()
            for first, last in blocks(own, BLOCK):
                joined = _joined(own[first:last])
                for begin in range(0, len(joined) - 2, BLOCK):
                    codes, n = _sequences(joined[begin : begin + BLOCK + 2])
                    if lang in held:
                        before, m = held[lang]
                        codes, place = np.unique(np.concatenate([before, codes]), return_inverse=True)
                        total = np.zeros(len(codes), dtype=np.int64)
                        np.add.at(total, place, np.concatenate([m, n]))
                        n = total
                    held[lang] = codes, n
    yield from flush()


def _bits(counts: np.ndarray) -> np.ndarray:
    """Code lengths of one language from its counts[byte before last, last byte, byte]."""
    size = counts.shape[-1]
    p = np.full(size, 1.0 / size)
    for level in (counts.sum((0, 1)), counts.sum(0), counts):
        seen = level > 0
        distinct, total = seen.sum(-1, keepdims=True), level.sum(-1, keepdims=True)
        shorter = np.broadcast_to(p, level.shape)
        left = np.where(seen, 0.0, shorter).sum(-1, keepdims=True)  # what exclusion leaves to the shorter context
        # A context that has seen nothing, or every symbol, has no use for an escape.
        escape = np.where(distinct == 0, 1.0, np.where(left > 0, distinct / np.maximum(total + distinct, 1), 0.0))
        own = level / np.maximum(total, 1) * (1 - escape)
        p = np.where(seen, own, escape * shorter / np.where(left > 0, left, 1.0))
    return -np.log2(np.maximum(p, 1e-12))


def train(df: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count every labelled text of ``df`` and freeze the code lengths.

    Rows without a text or a language are left out.  What reaches the caller is
    one count per language and distinct three-byte sequence, which the alphabet
    bounds.  Without any labelled text the model has no language and every text
    is undetermined.
    """
    labelled = df.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").cast("string").alias("lang")).dropna()
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("gram", T.IntegerType()), T.StructField("n", T.LongType())])
    table = rows_in_tasks(labelled, _count, schema).groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names, grams, n = np.array(table["lang"].to_pylist(), dtype=object), table["gram"].to_numpy(), table["n"].to_numpy()
    languages = sorted(set(names))
    # Only symbols that occur get a place; all others share one that was never seen.
    used = np.unique(np.concatenate([[0], grams % SYMBOLS, grams // SYMBOLS % SYMBOLS, grams // SYMBOLS**2])).astype(int)
    place = np.full(SYMBOLS, len(used), dtype=np.int32)
    place[used] = np.arange(len(used))
    size = len(used) + 1
    bits = np.zeros((size**3, len(languages)), dtype=np.float32)
    for k, language in enumerate(languages):
        own = names == language
        g = grams[own].astype(int)
        counts = np.zeros((size, size, size))
        counts[place[g // SYMBOLS**2], place[g // SYMBOLS % SYMBOLS], place[g % SYMBOLS]] = n[own]
        cost = _bits(counts)
        cost[:, 0, 0] = 0.0
        bits[:, k] = cost.reshape(-1)
    return LanguageModel(languages, place[_SYMBOL], bits)


def code_lengths(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """Bits that each text takes in each language."""
    out = np.zeros((len(texts), len(model.languages)))
    size = round(len(model.bits) ** (1 / 3))
    for first, last in blocks(texts, BLOCK):
        part = texts[first:last]
        joined = _joined(part)
        at = np.zeros(len(part), dtype=np.int64)
        np.cumsum([len(t) + 2 for t in part[:-1]], out=at[1:])
        # A long text is summed in pieces, so that memory stays flat.
        for begin in range(0, len(joined) - 2, BLOCK):
            s = model.symbols[joined[begin : begin + BLOCK + 2]]
            cost = model.bits[(s[:-2] * size + s[1:-1]) * size + s[2:]]
            inside = (at > begin) & (at < begin + len(cost))
            cuts = np.concatenate([[0], at[inside] - begin]).astype(np.int64)
            owner = np.searchsorted(at, begin, side="right") - 1
            out[first + owner : first + owner + len(cuts)] += np.add.reduceat(cost, cuts, axis=0, dtype=np.float64)
    return out


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def identify(
    df: DataFrame, model: LanguageModel, text: str = "text", lang_pred: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """Append the predicted language and the probability that the code lengths give it.

    Null texts, texts without a letter and any text under a model without
    languages get ``und`` with score 0.  Equal code lengths go to the language
    that sorts first.  Columns named like the new ones are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    place = df.columns.index(text)

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        frozen = shared.value
        texts = byte_texts(batch.column(place))
        if not frozen.languages:
            return [pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts)))]
        bits = code_lengths(frozen, texts)
        best = bits.argmin(1)
        sure = 1.0 / np.exp2(np.clip(bits.min(1, keepdims=True) - bits, -1000, 0)).sum(1)
        known = [_has_letter(t) for t in texts]
        return [
            pa.array([frozen.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known, strict=True)]),
            pa.array(np.where(known, sure, 0.0)),
        ]

    return with_columns(df, [T.StructField(lang_pred, T.StringType()), T.StructField(score, T.DoubleType())], predict)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Documents never learned from: one third, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predict the language of every document, learning from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(docs.where(~is_held_out()).select("text", "lang"))
    rows = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify(rows, model).select("doc_id", "held_out", "lang_pred", "score")
