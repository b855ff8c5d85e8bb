"""The corpus pipeline on odd rows: every stage keeps what it should."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabcourier.llm import mixing
from tabcourier.llm.stored import stored
from tests.llm.conftest import DOCUMENTS, prose


@pytest.fixture()
def tables(spark, scratch, odd_docs):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 0, 0) for k in range(9, 30)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_stages(spark, tables, odd_docs):
    docs = odd_docs
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, tables), "test-stage")
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.columns == odd_docs.columns
    texts = [r.text for r in kept["language"]]
    assert None not in texts and "12 34 $$ ##" not in texts and "one two three" in texts
    assert len(kept["toxicity"]) == len(kept["language"])  # nothing toxic here
    once = [r.text for r in kept["near copies"]]
    assert len(once) == len(set(once)) and set(once) <= set(texts)
    assert {r.doc_id for r in kept["mixing"]} <= {r.doc_id for r in kept["near copies"]}
    assert {r.doc_id for r in kept["packing"]} == {r.doc_id for r in kept["mixing"]}


def test_documents_without_any_language(spark, scratch, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, scratch)
    assert kept.columns == docs.columns
    expected = [r.text for r in docs.collect() if any(map(str.isalpha, r.text or ""))]
    assert sorted(r.text for r in kept.collect()) == sorted(expected) != []


def test_near_copies_with_repeated_and_missing_ids(spark, scratch):
    one, two, three = (prose(k, 60) for k in (501, 502, 503))
    rows = [(1, one), (2, one + " end"), (2, two), (None, three), (None, three), (None, three + " end"), (3, one)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], DOCUMENTS)
    kept = [r.text for r in corpus_pipeline.distinct_documents(spark, docs, scratch).collect()]
    assert sorted(t.removesuffix(" end") for t in kept) == sorted([one, two, three])


def test_columns_named_like_the_stages_own(spark, tables, odd_docs):
    names = ["row", "doc", "lang_pred", "lang_score", "toxicity", "_source", "_rate", "_n", "copies", "size", "rate", "seed", "file", "_metadata"]
    docs = stored(odd_docs.select("*", *[F.lit(f"own {n}").alias(n) for n in names]), "test-stage")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), "test-stage")
        assert docs.columns == [*odd_docs.columns, *names]
        assert {tuple(r) for r in docs.select(*names).distinct().collect()} == {tuple(f"own {n}" for n in names)}


def test_mix_meets_its_targets_with_missing_and_repeated_ids(spark):
    rows = [(None if k % 3 == 0 else 7 if k % 3 == 1 else k, prose(k, 5 + k % 40), "en", f"s{k % 4}", 0) for k in range(3000)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    words = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(mixing.n_words()).alias("n")).collect()}
    taken = {r.source: r.n for r in mixing.mix(docs).groupBy("source").agg(F.sum(mixing.n_words()).alias("n")).collect()}
    targets = {r.source: r.target for r in mixing.source_targets(docs.select("source", mixing.n_words().alias("size")), (5, 2, 1), 1.5, 2.0).collect()}
    assert all(abs(taken[s] - targets[s]) < 0.02 * words[s] for s in words)


def test_no_documents(spark, scratch, no_docs):
    no_docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
