"""Small made-up documents with odd rows, for every corpus operator."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone window garden letter morning engine silver market winter candle bridge paper summer forest island mirror pocket thunder valley".split()
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "s", "ly", "er", ","]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """(doc_id, text, lang, source, n_chars): nulls, blanks, a very long text, copies, repeated rows and ids."""
    texts = [None, "", " \n\t ", "one", "one two three", "Ünïcödé 漢字 … text", "12 34 $$ ##", "a\x00b \x1f c d e", prose(1, 120_000)]
    texts += [prose(k, 20 + 7 * k) for k in range(2, 40)]
    texts += [texts[20]] * 5 + [texts[21] + f" ending {k}" for k in range(5)]
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)]
    return [*rows, rows[-1], rows[0], (None, "no id here", None, None, None), (3, "another text under a used id", "en", "s1", 1)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
