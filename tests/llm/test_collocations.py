"""Closely bound phrases against plain counting of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tabcourier.llm import collocations
from tests.llm.conftest import prose

COLUMNS = "lang string, text string, words int, n string, part int"


def plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    texts: dict[str, list[str]] = {}
    for lang, text, *_ in rows:
        texts.setdefault(lang or "und", []).append(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    out = []
    for lang, own in texts.items():
        found, total = Counter(), 0
        for piece in re.split("[.,;:!?\x0a-\x0d]", "\n".join(own)):
            words = re.findall("[^\x20\x09]+", piece)
            total += len(words)
            found.update(tuple(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        contained = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * phrases[q]}
        ranked = []
        for p in phrases.keys() - contained:
            a = phrases[p]
            score, k = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, p.decode(), -a, x, y, total, -s) for rank, (s, a, p, x, y) in enumerate(sorted(ranked)[:top], 1)]
    return out


@pytest.fixture(scope="module")
def rows(odd_rows) -> list[tuple]:
    """Made-up texts in several languages with common pairs, repeated phrases and odd words."""
    r = random.Random(13)
    texts = [(lang, text, 1, "x", 2) for _, text, lang, *_ in odd_rows]
    for k in range(60):
        own = prose(2000 + k, 200).split()
        for _ in range(20):
            own.insert(r.randrange(len(own)), r.choice(["of the", "New York City", "New York", "Ünï çödé", "a" * 60 + " b", "x y z"]))
        texts.append((r.choice(["en", "en", "fr", None]), " ".join(own), None, None, None))
    return texts


@pytest.mark.parametrize("spread", [False, True])
def test_phrases_match_plain_counts(spark, rows, spread, monkeypatch):
    if spread:  # many groups, and every common pair spread by its third word
        monkeypatch.setattr(collocations, "GROUP_BYTES", 20_000)
        monkeypatch.setattr(collocations, "HEAVY_SHARE", 0.0)
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    for least, top in ((10, 2000), (3, 25)):
        found = collocations.collocations(collocations.phrase_counts(docs, least=least), top)
        assert sorted(map(tuple, found.collect())) == sorted(plain(rows, least, top))


def test_scores_are_exact_for_large_counts(spark):
    a, left, right = 999_999_999_999_989, 999_999_999_999_999, 1_000_000_000_000_037 - 100
    counts = [([1], left, "one"), ([2], right, "two"), ([1, 2], a, None), ([], left + right, None)]
    df = spark.createDataFrame([("en", *c) for c in counts], "lang string, words array<long>, n long, text string")
    assert [r.score for r in collocations.collocations(df).collect()] == [10**6 * a * a // (left * right)]


def test_prefixes_of_equal_suffixes():
    suffixes = np.array([[5, 5, 5, 7, 7], [6, 6, 0, 7, 7], [0, 9, 0, 7, 8]], dtype=np.uint64)
    found = collocations.frequent_prefixes(suffixes, np.array([3, 1, 2, 1, 1]), 2)
    prefixes = {(tuple(suffixes[:n, k].tolist()), c) for x in found for n, k, c in zip(*(y.tolist() for y in x), strict=True)}
    assert prefixes == {((5,), 6), ((5, 6), 4), ((7,), 2), ((7, 7), 2)}


def test_no_documents(spark, no_docs):
    assert collocations.collocations(collocations.phrase_counts(no_docs)).collect() == []
