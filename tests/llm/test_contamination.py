"""Benchmark passages in documents, against a plain comparison of all phrases at all places."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tabcourier.llm import contamination
from tests.llm.conftest import WORDS, prose

BENCHMARK = "item_id int, text string, place int, item string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def covered(doc: list[str], item: list[str], length: int, slack: int) -> set[int]:
    """The words of ``doc`` inside an occurrence of a phrase of ``item``, trying every place."""
    size = min(length, len(item))
    found = set()
    for k in range(len(item) - size + 1 if item else 0):
        if not set(item[k : k + size]) <= set(doc):
            continue
        for base in range(-slack, len(doc) + slack):
            if all(item[k + i] in doc[max(0, base + i - slack) : max(0, base + i + slack + 1)] for i in range(size)):
                found |= set(range(max(0, base), min(len(doc), base + size)))
    return found


@pytest.fixture(scope="module")
def items(odd_rows) -> list[tuple]:
    """Made-up benchmark items: passages of the documents, copies, nulls and short items."""
    long = odd_rows[20][1]
    texts = [None, "", " .. ", "one", "one two three", "Window, GARDEN!", long[30:150], long[30:150], long[80:170].upper(), prose(99, 40), "Ünïcödé 漢字 text"]
    return [(k, t, 7, "x") for k, t in enumerate(texts)] + [(None, odd_rows[22][1][10:100], None, None), (3, "d e", 1, "y")]


@pytest.mark.parametrize(("length", "slack"), [(10, 0), (4, 0), (5, 2)])
def test_passages_match_all_places(spark, odd_rows, items, length, slack):
    r = random.Random(length)
    rows = [(i, t) for i, t, *_ in odd_rows if len(t or "") < 5000]
    for k in range(20):  # edited passages
        own = words(items[6][1])
        own.insert(r.randrange(len(own)), r.choice(WORDS))
        rows.append((1000 + k, " ".join([*prose(k, 5).split(), *own, "end"])))
    index = contamination.build_index(spark.createDataFrame(rows, "doc_id long, text string"))
    passages = contamination.search(index, spark.createDataFrame(items, BENCHMARK), length=length, slack=slack)
    found = contamination.contamination(index, passages)
    want = []
    for i, t in rows:
        hits = {(k, j): covered(words(t), words(text), length, slack) for j, (k, text, *_) in enumerate(items)}
        want.append((i, len(words(t)), len(set().union(*hits.values())), sorted({str(k) for (k, _), h in hits.items() if h and k is not None})))
    assert sum(n > 0 for _, _, n, _ in want) > 10
    assert sorted(map(str, found.collect())) == sorted(map(str, spark.createDataFrame(want, found.schema).collect()))


def test_a_benchmark_in_several_passes(spark, odd_docs, items, monkeypatch):
    index, benchmark = contamination.build_index(odd_docs), spark.createDataFrame(items, BENCHMARK)
    whole = sorted(map(str, contamination.contamination(index, contamination.search(index, benchmark)).collect()))
    monkeypatch.setattr(contamination, "PASS_WORDS", 20)
    monkeypatch.setattr(contamination, "ITEM_WORDS", 3)
    assert sorted(map(str, contamination.contamination(index, contamination.search(index, benchmark)).collect())) == whole
    assert len(whole) == odd_docs.count()


def test_words_that_differ_in_the_lowest_bits():
    ids = np.array([9, 8, 9, 8, 1 << 60, 9], dtype=np.uint64)
    found, ends, places = contamination._postings(ids)
    assert found.tolist() == [8, 9, 1 << 60] and ends.tolist() == [2, 5, 6] and places.tolist() == [1, 3, 0, 2, 5, 4]


def test_nothing_to_search(spark, no_docs, odd_docs, items):
    empty = contamination.build_index(no_docs)
    assert contamination.contamination(empty, contamination.search(empty, spark.createDataFrame(items, BENCHMARK))).collect() == []
    index = contamination.build_index(odd_docs)
    clean = contamination.contamination(index, contamination.search(index, spark.createDataFrame([], BENCHMARK)))
    assert clean.where("n_hit > 0 or size(items) > 0").isEmpty() and clean.count() == odd_docs.count()
