"""Toxicity scores that see through obfuscated spelling.

Writers hide insults as ``1d10t``, ``s c u m`` or ``looooser``.  Such tokens are
treated as the output of a noisy channel: every character may stand for a letter
that it resembles, repeat the one before or merely separate letters.  A Viterbi
search finds the likeliest word in that lattice under a character language model,
which counts the letter sequences of the whole corpus.  Plain words have a lattice
with one path, so only tokens with such signs are decoded.

The restored text is scored by the words that set toxic documents apart.  They
are learned from a bounded sample of labelled documents.  A word must stand out in
many different surroundings: copies of one toxic document count once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcourier.llm.texts import blocks, byte_texts, is_space, mix, rows_in_tasks, span_hashes, with_columns

# Labelled documents to learn from, at most (plus what chance adds).
SAMPLE_DOCUMENTS = 20_000
# A word belongs to the lexicon if its log odds are at least this, and this many standard errors above zero.
LEAST_WEIGHT, LEAST_Z = 2.0, 3.2
TOXIC_FROM = 0.3

# Letters that a character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
# Natural logarithms of the channel's odds.
SUBSTITUTED, DROPPED, REPEATED, SEPARATED = 1.0, 2.5, 0.7, 0.1
# Longer tokens (chains, keys, links) hardly repeat, so their readings are not remembered.
LONGEST_KNOWN = 64

# Letter model: 0 anything between words, 1-26 a-z, 27 other letters.
LETTERS = 28
_PLACE = np.zeros(256, dtype=np.int32)
_PLACE[ord("a") : ord("z") + 1] = _PLACE[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_PLACE[128:] = 27

_IN_WORD = _PLACE > 0
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_LOOKALIKE = np.zeros(256, dtype=bool)
_LOOKALIKE[[ord(c) for c in LOOKALIKES if c != "("]] = True
_SPELLED = re.compile(r"(?<![^\W_])[^\W_](?:[\s.\-_*]{1,3}[^\W_](?![^\W_])){2,}")
_GAP = re.compile(r"[\s.\-_*]+")
_LONG_RUN = re.compile(r"(.)\1{3,}")


@dataclass(frozen=True)
class ToxicityModel:
    """Costs of letters after two others, word hashes with their weights, and the calibration of their sum."""

    letter_costs: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    sums: np.ndarray
    shares: np.ndarray


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(LETTERS**3, dtype=np.int64)
    for batch in batches:
        texts = byte_texts(batch.column(0))
        for first, last in blocks(texts):
            s = _PLACE[np.frombuffer(b"  " + b"  ".join(texts[first:last]) + b"  ", dtype=np.uint8)]
            counts += np.bincount((s[:-2] * LETTERS + s[1:-1]) * LETTERS + s[2:], minlength=LETTERS**3)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found])], names=["gram", "n"])


def letter_costs(df: DataFrame, text: str = "text") -> np.ndarray:
    """Negative log probabilities of a letter after two others, counted over all texts; the alphabet bounds the result."""
    schema = T.StructType([T.StructField("gram", T.IntegerType()), T.StructField("n", T.LongType())])
    table = rows_in_tasks(df.select(text), _count_letters, schema).groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(LETTERS**3)
    counts[table["gram"].to_numpy()] = table["n"].to_numpy()
    three = counts.reshape(LETTERS, LETTERS, LETTERS)
    two, one = three.sum(0), three.sum((0, 1))
    p = (one + 1) / (one.sum() + LETTERS)
    p = (two + 5 * p) / (two.sum(-1, keepdims=True) + 5)
    p = (three + 5 * p) / (three.sum(-1, keepdims=True) + 5)
    return -np.log(p)


def restore(token: str, costs: np.ndarray | list, breaks: bool = False) -> str:
    """The likeliest word behind an obfuscated token, as letters a-z; other letters stay as they are.

    With ``breaks``, characters other than letters and digits may also end a word,
    and the result is the likeliest words, separated by spaces.
    """
    token = _LONG_RUN.sub(r"\1\1\1", token.lower())
    # Best (cost, word) for every pair of last letters; a word is a chain of (all before, last letter), so long tokens take no copies.
    paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    before = ""
    for k, char in enumerate(token):
        if char.isalpha():
            options = [(0.0, char)] + ([(REPEATED, "")] if char == before else [])
        else:
            options = [(SUBSTITUTED, letter) for letter in LOOKALIKES.get(char, "")]
            dropped = DROPPED if options else SEPARATED
            if breaks and not char.isalnum():
                options.append((SEPARATED, " "))
                # Between single characters a separator belongs to the spelling, elsewhere it rather ends a word.
                if not (_is_single(token, k - 1) or _is_single(token, k + 1)):
                    dropped = DROPPED
            options.append((dropped, ""))
        reached: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (cost, word) in paths.items():
            for extra, letter in options:
                if letter and not (letter == " " and b == 0):
                    c = 0 if letter == " " else ord(letter[0]) - 96 if "a" <= letter <= "z" else 27
                    state, total, longer = (b, c), cost + extra + costs[a][b][c], (word, letter)
                else:
                    state, total, longer = (a, b), cost + extra, word
                if state not in reached or total < reached[state][0]:
                    reached[state] = (total, longer)
        paths, before = reached, char
    chain = min(((cost + costs[a][b][0], word) for (a, b), (cost, word) in paths.items()), key=lambda x: x[0])[1]
    letters = []
    while chain:
        chain, letter = chain
        letters.append(letter)
    return "".join(reversed(letters)).strip()


def _is_single(token: str, k: int) -> bool:
    """Whether the character at ``k`` is a letter or digit without another beside it."""
    return 0 <= k < len(token) and token[k].isalnum() and not token[max(0, k - 1) : k].isalnum() and not token[k + 1 : k + 2].isalnum()


def _readings(token: str, costs: list) -> str:
    """All words that a token may stand for: read as one word, and as several if it has separators."""
    one = restore(token, costs)
    if token.isalnum():
        return one
    several = restore(token, costs, breaks=True)
    return one if several == one else f"{one} {several}"


def _spelled_readings(token: str, costs: list) -> str:
    """The words behind single characters with separators between them; a wider gap than the others ends a word."""
    gaps = _GAP.findall(token)
    least = min(map(len, gaps))
    apart = _GAP.sub(lambda m: "" if len(m[0]) == least else " ", token)
    several = restore(_GAP.sub(" ", token), costs, breaks=True)
    return " ".join([restore(_GAP.sub("", token), costs), *(restore(w, costs) for w in apart.split() if " " in apart), several])


def _word_hashes(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of every run of letters, A-Z as a-z."""
    edge = np.diff(_IN_WORD[joined].astype(np.int8), prepend=0, append=0)
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return first, span_hashes(joined, first, last, fold_case=True)


def _restored(joined: bytes, data: np.ndarray, at: np.ndarray, costs: np.ndarray, known: dict[str, str]) -> tuple[list[int], list[str]]:
    """(text number, restored words) of every token in the joined texts that shows signs of obfuscation."""
    letter, symbol = _IN_WORD[data], _LOOKALIKE[data] & ~_DIGIT[data]
    signs = np.zeros(len(data), dtype=bool)
    signs[:-1] |= _LOOKALIKE[data[:-1]] & (letter | symbol)[1:]
    signs[1:] |= (_LOOKALIKE | _DIGIT)[data[1:]] & (letter | symbol)[:-1]
    signs[:-2] |= letter[:-2] & (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:])
    spaces = np.flatnonzero(is_space(data))
    cut = np.unique(np.searchsorted(spaces, np.flatnonzero(signs)))
    table = costs.tolist()  # single plain numbers are read faster than those of an array
    rows, words = [], []

    def add(row: int, token: str, read: Callable[[str, list], str]) -> None:
        found = known.get(token)
        if found is None:
            found = read(token, table)
            if len(token) <= LONGEST_KNOWN:
                if len(known) > 100_000:
                    known.clear()
                known[token] = found
        rows.append(row)
        words.append(found)

    for k in cut:
        start = int(spaces[k - 1]) + 1 if k else 0
        end = int(spaces[k]) if k < len(spaces) else len(data)
        add(int(np.searchsorted(at, start, side="right")) - 1, joined[start:end].decode("utf-8", "replace"), _readings)
    for row in range(len(at) - 1):
        for found in _SPELLED.finditer(joined[at[row] : at[row + 1]].decode("utf-8", "replace")):
            add(row, found[0], _spelled_readings)
    return rows, words


def _words(texts: list[bytes], costs: np.ndarray, known: dict[str, str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, hash, hash of the surroundings) of all words of the restored texts."""
    joined = b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined, dtype=np.uint8)
    at = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=at[1:])
    first, hashes = _word_hashes(data)
    row = np.searchsorted(at, first, side="right") - 1
    around = np.zeros(len(hashes), dtype=np.uint64)
    around[1:] += hashes[:-1]
    around[:-1] += mix(hashes[1:])
    rows, words = _restored(joined, data, at, costs, known)
    if not words:
        return row, hashes, around
    extra = b"\n".join(w.encode() for w in words)
    where, more = _word_hashes(np.frombuffer(extra, dtype=np.uint8))
    lines = np.cumsum([len(w.encode()) + 1 for w in words])
    owner = np.array(rows)[np.searchsorted(lines, where, side="right")]
    return np.concatenate([row, owner]), np.concatenate([hashes, more]), np.concatenate([around, mix(more) + owner.astype(np.uint64)])


def _evidence(batches: Iterator[pa.RecordBatch], costs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(word, surroundings) of the first place of each word in each text."""
    known: dict[str, str] = {}
    for batch in batches:
        texts = byte_texts(batch.column(0))
        for first, last in blocks(texts):
            row, hashes, around = _words(texts[first:last], costs, known)
            _, one = np.unique(mix(hashes) + row.astype(np.uint64), return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[one].view(np.int64)), pa.array(around[one].view(np.int64))], names=["word", "around"])


def _known_words(batches: Iterator[pa.RecordBatch], costs: np.ndarray, words: np.ndarray) -> Iterator[pa.RecordBatch]:
    """In how many texts each of ``words`` (sorted) occurs."""
    known: dict[str, str] = {}
    counts = np.zeros(len(words), dtype=np.int64)
    for batch in batches:
        texts = byte_texts(batch.column(0))
        for first, last in blocks(texts):
            row, hashes, _ = _words(texts[first:last], costs, known)
            place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
            hit = words[place] == hashes
            counts += np.bincount(np.unique(row[hit] * len(words) + place[hit]) % len(words), minlength=len(words))
    yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _sums(texts: list[bytes], model: ToxicityModel, known: dict[str, str]) -> np.ndarray:
    """Sum of the weights of each text's distinct lexicon words."""
    out = np.zeros(len(texts))
    if not len(model.words):
        return out
    for first, last in blocks(texts):
        row, hashes, _ = _words(texts[first:last], model.letter_costs, known)
        place = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
        hit = model.words[place] == hashes
        pairs = np.unique(row[hit] * len(model.words) + place[hit])
        np.add.at(out, first + pairs // len(model.words), model.weights[pairs % len(model.words)])
    return out


def _calibrate(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of toxic texts as a rising function of the sum ``x``: points to interpolate between.

    Neighbouring sums whose shares fall are pooled until none falls (isotonic regression).
    """
    pools: list[list[float]] = []
    for k in np.argsort(x):
        pools.append([x[k] * (toxic[k] + clean[k]), toxic[k], toxic[k] + clean[k]])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    share = toxic.sum() / max(1, toxic.sum() + clean.sum())
    points = np.array([[total / n, (hits + share) / (n + 1)] for total, hits, n in pools]).reshape(-1, 2)
    return points[:, 0], np.maximum.accumulate(points[:, 1])


def train(docs: DataFrame, labels: DataFrame, costs: np.ndarray, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn the lexicon from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most about ``sample`` labelled documents are used, chosen by a hash of
    their id.  Without toxic examples the lexicon is empty and every text gets the
    share of toxic documents.
    """
    spark = docs.sparkSession
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # As many rows as the sample has, so they fit a broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    schema = T.StructType([T.StructField("word", T.LongType()), T.StructField("around", T.LongType())])
    toxic = rows_in_tasks(rows.where("toxic = 1").select("text"), partial(_evidence, costs=costs), schema)
    seen = toxic.distinct().groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n >= 4").toArrow()
    words, t = seen["word"].to_numpy().view(np.uint64), seen["n"].to_numpy().astype(float)
    order = np.argsort(words)
    words, t, c = words[order], t[order], np.zeros(len(words))
    if len(words):
        counted = T.StructType([T.StructField("word", T.LongType()), T.StructField("n", T.LongType())])
        clean = rows_in_tasks(rows.where("toxic = 0").select("text"), partial(_known_words, costs=costs, words=words), counted)
        found = clean.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
        c[np.searchsorted(words, found["word"].to_numpy().view(np.uint64))] = found["n"].to_numpy()
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.countDistinct("text").alias("n")).collect()}
    weight = np.log((t + 0.5) / (sizes.get(1, 0) + 1)) - np.log((c + 0.5) / (sizes.get(0, 0) + 1))
    strong = (weight >= LEAST_WEIGHT) & (weight / np.sqrt(1 / (t + 0.5) + 1 / (c + 0.5)) >= LEAST_Z)
    model = ToxicityModel(costs, words[strong], weight[strong], np.zeros(1), np.zeros(1))
    shared = spark.sparkContext.broadcast(model)

    def sums(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(_sums(byte_texts(batch.column(0)), shared.value, {}))]

    scored = with_columns(rows.select("text", "toxic"), [T.StructField("x", T.DoubleType())], sums).groupBy("x")
    table = scored.agg(F.sum("toxic").cast("double").alias("toxic"), F.sum(1 - F.col("toxic")).cast("double").alias("clean")).toArrow()
    if not len(table):
        return model
    return ToxicityModel(costs, model.words, model.weights, *_calibrate(*(table[c].to_numpy() for c in ("x", "toxic", "clean"))))


def score(df: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Append the probability that a text is toxic; null and empty texts are scored as texts without words."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    place = df.columns.index(text)
    known: dict[str, str] = {}

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        frozen = shared.value
        return [pa.array(np.interp(_sums(byte_texts(batch.column(place)), frozen, known), frozen.sums, frozen.shares))]

    return with_columns(df, [T.StructField(name, T.DoubleType())], predict)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are never learned from: one quarter, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learned_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> ToxicityModel:
    """The model of a corpus and the labels beside it that are not held out."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~is_held_out())
    return train(docs, labels, letter_costs(docs))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scored = score(docs.select("doc_id", is_held_out().alias("held_out"), "text"), learned_model(spark, docs, tables_dir))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
