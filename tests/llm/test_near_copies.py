"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tabcourier.llm import jaccard
from tabcourier.llm.jaccard import link_groups
from tests.llm.conftest import prose


def shingles(text: str | None, words: int) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


def all_pairs(rows: list[tuple], words: int, percent: int) -> Counter:
    sets = [shingles(t, words) for _, t in rows]
    root = list(range(len(rows)))

    def find(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least: dict[int, int] = {}
    for k, (i, _) in enumerate(rows):
        if i is not None:
            least[find(k)] = min(i, least.get(find(k), i))
    return Counter((i, len(s), least.get(find(k), i)) for k, ((i, _), s) in enumerate(zip(rows, sets, strict=True)))


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_groups_match_all_pairs(spark, odd_rows, words, percent):
    rows = [(i, t) for i, t, *_ in odd_rows]
    r = random.Random(words)
    for base in range(40):  # edited copies of texts of all sizes, some just above the limit and some just below
        text = prose(1000 + base, r.choice([5, 6, 8, 12, 15, 20, 30, 60, 150, 400])).split()
        for _ in range(6):
            own = list(text)
            for _ in range(r.randrange(1 + len(own) // 25)):
                own[r.randrange(len(own))] = r.choice("xyz")
            cut = r.randrange(1 + len(own) // 8)
            rows.append((len(rows) + 100, " ".join(own[cut:]).upper() if r.random() < 0.3 else "  ".join(own[cut:])))
    found = link_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=words, percent=percent)
    assert Counter(tuple(x) for x in found.collect()) == all_pairs(rows, words, percent)


def test_links_through_rows_without_an_id(spark):
    words = [f"w{k}" for k in range(120)]
    rows = [(i, " ".join(words[first : first + 100])) for i, first in ((7, 0), (None, 7), (9, 14))]
    found = Counter(tuple(x) for x in link_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == all_pairs(rows, 4, 85) == Counter([(7, 97, 7), (None, 97, 7), (9, 97, 7)])


def test_no_documents(no_docs):
    assert link_groups(no_docs).collect() == []


def test_texts_that_only_share_a_passage_are_not_compared_by_shingles(spark, monkeypatch):
    stored, shingled = jaccard.stored, []

    def counted(df, job):
        out = stored(df, job)
        if "shingles" in out.columns:
            shingled.append(out.count())
        return out

    monkeypatch.setattr(jaccard, "stored", counted)
    passage = prose(1, 60)
    rows = [(k, f"{passage} {prose(2000 + k, 60)}") for k in range(30)] + [(30, f"{passage} {prose(2000, 60)} end")]
    found = link_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(tuple(x) for x in found.collect()) == all_pairs(rows, 4, 85)
    assert sum(shingled) == 2
