"""Phrases whose words belong together, mined with a multikey quicksort of suffixes.

Every word starts a suffix: itself and the words that follow it in its piece of text.
Suffixes are sent to groups by their first two words, so that all occurrences of a
phrase meet.  Each group is sorted by three-way partitioning: a part is split at a pivot
word into smaller, equal and greater ones; the equal part is a phrase, its size the
phrase's count, and goes on with the next word.  Parts with fewer suffixes than a
phrase must have are abandoned at once, which leaves little to sort.

Equal suffixes of a task travel as one with their number.  Pairs of words that hold a
large share of a text sample are spread by their third word too; the sample decides
where suffixes are counted, never what is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcourier.llm.stored import stored
from tabcourier.llm.texts import byte_texts, mix, rows_in_tasks
from tabcourier.llm.words import joined, separator_table, span_ids, word_spans

LONGEST = 3
_BETWEEN_PIECES = b".,;:!?\n\x0b\x0c\r"
_WORDS = separator_table(_BETWEEN_PIECES + b" \t")
_PIECES = bytes(1 - b for b in separator_table(_BETWEEN_PIECES))
# Text whose suffixes are sorted together, and text read to find pairs that need spreading: those with more than this share.
GROUP_BYTES = 8 << 20
SAMPLE_BYTES = 32 << 20
HEAVY_SHARE = 0.001

_ROUTED = "lang string, leading int, part int, words binary, counts binary, texts binary"
_FOUND = "lang string, words array<long>, n long, text string"


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first) + second)


def _suffixes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, words, suffixes): the spans and ids of all words, and ``LONGEST`` ids from each word on, 0 after the end of its piece."""
    first, last = word_spans(text, _WORDS)
    words = span_ids(text, first, last)
    piece = np.cumsum(np.frombuffer(text.translate(_PIECES), dtype=np.uint8), dtype=np.int64)[first]
    suffixes = np.zeros((LONGEST, len(words)), dtype=np.uint64)
    for k in range(LONGEST):
        suffixes[k, : len(words) - k] = np.where(piece[k:] == piece[: len(piece) - k], words[k:], np.uint64(0))
    return first, last, words, suffixes


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """(language, all its texts in lower case, each on a line of its own)."""
    texts = byte_texts(batch.column(1))
    names = batch.column(0).to_pylist()
    for lang in sorted(set(names)):
        yield lang, joined([t.lower() for t, own in zip(texts, names, strict=True) if own == lang])[0]


def _heavy_pairs(docs: DataFrame, fraction: float) -> np.ndarray:
    """Pairs of words that start more than ``HEAVY_SHARE`` of the suffixes in a sample of the texts: a thousand at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text in _by_language(batch):
                *_, suffixes = _suffixes(text)
                pairs, counts = np.unique(_pair(*suffixes[:2, suffixes[1] > 0]), return_counts=True)
                often = counts > HEAVY_SHARE / 4 * counts.sum()
                numbers = np.append(counts[often], counts.sum())
                yield pa.RecordBatch.from_arrays([pa.array([*pairs[often].view(np.int64).tolist(), None], pa.int64()), pa.array(numbers)], names=["pair", "n"])

    totals = rows_in_tasks(docs.sample(fraction, seed=1), run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    share = stored(totals, "phrase-pairs")
    total = share.where("pair is null").agg(F.sum("n")).first()[0] or 0
    heavy = share.where(F.col("pair").isNotNull() & (F.col("n") > HEAVY_SHARE * total)).select("pair").toArrow()["pair"].to_numpy()
    return np.sort(heavy.astype(np.int64).view(np.uint64))


def _route(batches: Iterator[pa.RecordBatch], groups: int, heavy: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The distinct words and suffixes of a block of text with their counts, in one row per language and group."""
    for batch in batches:
        rows = []
        for lang, text in _by_language(batch):
            first, last, words, suffixes = _suffixes(text)
            _, where, counts = np.unique(words, return_index=True, return_counts=True)
            rows += _parts(lang, 1, mix(words[where]), suffixes[:1, where], counts, groups, text, first[where], last[where])
            suffixes = suffixes[:, suffixes[1] > 0]
            whole, where, counts = np.unique(mix(_pair(*suffixes[:2]) + suffixes[2]), return_index=True, return_counts=True)
            suffixes = suffixes[:, where]
            pairs = _pair(*suffixes[:2])
            spread = np.isin(pairs, heavy)
            if spread.any():
                rows += _parts(lang, 3, whole[spread], suffixes[:, spread], counts[spread], groups)
                # The pair itself is counted with the other pairs, as a suffix that ends after two words.
                _, one, same = np.unique(pairs[spread], return_index=True, return_inverse=True)
                ended = suffixes[:, spread][:, one]
                ended[2] = 0
                suffixes = np.concatenate([suffixes[:, ~spread], ended], axis=1)
                counts = np.concatenate([counts[~spread], np.bincount(same, counts[spread]).astype(np.int64)])
                pairs = _pair(*suffixes[:2])
            rows += _parts(lang, 2, pairs, suffixes, counts, groups)
        if rows:
            names = ["lang", "leading", "part", "words", "counts", "texts"]
            kinds = [pa.string(), pa.int32(), pa.int32(), *[pa.binary()] * 3]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def _parts(lang: str, leading: int, route: np.ndarray, suffixes: np.ndarray, counts: np.ndarray, groups: int, text: bytes = b"", first=None, last=None) -> Iterator[tuple]:
    part = (route >> np.uint64(32)) % np.uint64(groups)
    bits = np.uint64(groups.bit_length())
    order = np.argsort(part << (np.uint64(64) - bits) | suffixes[0] >> bits)  # equal first words side by side take little space
    part = part[order]
    starts = np.flatnonzero(np.diff(part, prepend=np.uint64(groups)))
    for a, b in zip(starts, np.append(starts[1:], len(part)), strict=True):
        own = order[a:b]
        texts = b"\n".join([text[i:j] for i, j in zip(first[own].tolist(), last[own].tolist(), strict=True)]) if text else None
        yield lang, leading, int(part[a]), suffixes[:, own].tobytes(), counts[own].astype(np.uint32).tobytes(), texts


def frequent_prefixes(suffixes: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(length, a suffix that starts with it, count) of every prefix of at least ``least`` suffixes, by multikey quicksort.

    ``suffixes`` has a row for each place in a suffix and 0 after a suffix's end.  All
    parts are split at once: ``part`` tells the part of every pointer that is left.
    """
    pointer = np.random.default_rng(0).permutation(len(counts))  # so that any member of a part is a random pivot
    count = counts[pointer].astype(np.float64)
    part = np.zeros(len(pointer), dtype=np.int64)
    depth = np.zeros(1, dtype=np.int64)
    while len(pointer):
        word = suffixes[depth[part], pointer]
        pivot = np.zeros(len(depth), dtype=np.uint64)
        pivot[part] = word
        middle = pivot[part]
        side = 3 * part + (word >= middle) + (word > middle)
        size = np.bincount(side, count, minlength=3 * len(depth)).astype(np.int64)
        member = np.zeros(len(size), dtype=np.int64)
        member[side] = pointer
        reached = np.repeat(depth, 3)
        reached[1::3] += 1
        left = size >= least
        left[1::3] &= pivot > 0
        equal = 3 * np.flatnonzero(left[1::3]) + 1
        yield reached[equal], member[equal], size[equal]
        left &= reached < len(suffixes)
        kept = np.flatnonzero(left[side])
        pointer, count, part = pointer[kept], count[kept], (np.cumsum(left) - 1)[side[kept]]
        depth = reached[left]


def _count(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The frequent phrases of every group; the rows of a group follow each other."""
    group, rows = None, []
    for batch in batches:
        for key in range(batch.num_rows):
            own = tuple(batch.column(c)[key].as_py() for c in range(3))
            if own != group and rows:
                yield _phrases(*group[:2], rows, least)
                rows = []
            group = own
            rows.append([batch.column(c)[key].as_py() for c in (3, 4, 5)])
    if rows:
        yield _phrases(*group[:2], rows, least)


def _phrases(lang: str, leading: int, rows: list[list[bytes | None]], least: int) -> pa.RecordBatch:
    places = 1 if leading == 1 else LONGEST
    suffixes = np.concatenate([np.frombuffer(r[0], dtype=np.uint64).reshape(places, -1) for r in rows], axis=1)
    counts = np.concatenate([np.frombuffer(r[1], dtype=np.uint32) for r in rows])
    length, member, size = (np.concatenate(x) for x in zip(*frequent_prefixes(suffixes, counts, least), strict=True))
    # Shorter prefixes are only complete in the groups that are led by fewer words.
    length, member, size = (x[length >= leading] for x in (length, member, size))
    words = [suffixes[:n, k].view(np.int64) for n, k in zip(length.tolist(), member.tolist(), strict=True)]
    sizes, texts = size.tolist(), [None] * len(size)
    if leading == 1:
        known = b"\n".join([r[2] for r in rows]).split(b"\n")
        texts = [known[k].decode() for k in member.tolist()] + [None]
        words.append(np.empty(0, dtype=np.int64))  # all words of the group together
        sizes.append(int(counts.sum(dtype=np.int64)))
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(words, pa.list_(pa.int64())), pa.array(sizes, pa.int64()), pa.array(texts, pa.string())], names=["lang", "words", "n", "text"])


def phrase_counts(df: DataFrame, text: str = "text", lang: str = "lang", least: int = 10) -> DataFrame:
    """(lang, words, n, text): how often every phrase of up to three words occurs in the texts of a language.

    Phrases that occur less than ``least`` times are left out.  ``words`` holds a
    phrase's word ids; single words have their ``text``.  Rows with empty ``words``
    add up to the number of all words.  A null language is ``und``; null texts are empty.
    """
    docs = df.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-size // GROUP_BYTES))
    heavy = _heavy_pairs(docs, min(1.0, SAMPLE_BYTES / max(1, size)))
    routed = rows_in_tasks(docs, lambda batches: _route(batches, groups, heavy), _ROUTED)
    key = ["lang", "leading", "part"]
    return stored(rows_in_tasks(routed.repartition(*key).sortWithinPartitions(*key), lambda batches: _count(batches, least), _FOUND), "phrase-counts")


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exact for counts up to 10 ** 15."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(counts: DataFrame, top: int = 2000, contained_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of every language: (lang, rank, phrase, a, l, r, n, score).

    A phrase that occurs ``a`` times is cut in two where the parts, which occur ``l`` and
    ``r`` times, are least bound to each other.  A phrase is left out if a longer one
    around it occurs at least ``contained_percent`` as often.
    """
    phrases = counts.where(F.size("words") > 1)
    known = counts.where(F.size("words") > 0)
    size = F.size("words")
    cuts = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", 1, F.col("k")).alias("_left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("_right"))
    for side, n in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(known.select("lang", F.col("words").alias(side), F.col("n").alias(n)), ["lang", side])
    scored = cuts.withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    weakest = scored.groupBy("lang", "words").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("_cut")).select("lang", "words", "_cut.*")
    inner = F.filter(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1)), lambda w: F.size(w) > 1)
    around = phrases.select("lang", F.explode(inner).alias("words"), "n").groupBy("lang", "words").agg(F.max("n").alias("_longer"))
    free = weakest.join(around, ["lang", "words"], "left").where(F.coalesce(100 * F.col("_longer") < contained_percent * F.col("a"), F.lit(True)))
    # Ties at the end stay until the phrases can be compared by their text.
    best = stored(free.withColumn("_place", F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))).where(F.col("_place") <= top), "phrase-ranks")
    single = counts.where(size == 1).select("lang", F.get("words", F.lit(0)).alias("_word"), "text")
    spelled = best.select("lang", "words", F.posexplode("words").alias("_at", "_word")).join(single, ["lang", "_word"])
    phrase = spelled.groupBy("lang", "words").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_at", "text"))), lambda w: w["text"]), " ").alias("phrase"))
    totals = counts.where(size == 0).groupBy("lang").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    named = best.join(phrase, ["lang", "words"]).join(F.broadcast(totals), "lang").withColumn("rank", place)
    return named.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most closely bound phrases of two or three words in the documents of every language."""
    return collocations(phrase_counts(spark.read.parquet(f"{tables_dir}/documents.parquet")))
