"""Language, toxicity, quality, mixing, sharding and fingerprints of documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tabcourier.llm import fingerprints, language, mixing, quality, sharding, toxicity
from tabcourier.llm.stored import stored
from tests.llm.conftest import DOCUMENTS, prose

WORD = r"[^\x20\x09-\x0D]+"


def test_language_of_held_out_documents(spark, sf):
    found = language.document_languages(spark, sf).join(spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang"), "doc_id")
    judged = found.where("held_out and lang is not null and lang_pred <> 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.97 * len(judged) > 100


def test_language_of_odd_texts(odd_docs, odd_rows, no_docs):
    model = language.train(odd_docs)
    rows = language.identify(odd_docs.withColumn("SCORE", F.lit("x")), model).collect()
    assert len(rows) == len(odd_rows)
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) and 0 <= r.score <= 1 for r in rows)
    nothing = language.identify(odd_docs, language.train(no_docs)).collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0)}


def test_code_lengths_follow_from_the_counts():
    # After "ab", "c" came three times and "d" once: escape 2 of 6, so c costs log2(6 / 3) bits before scaling by the rest.
    counts = np.zeros((5, 5, 5))
    counts[1, 2, 3], counts[1, 2, 4] = 3, 1
    p = np.exp2(-language._bits(counts))
    assert np.allclose(p[1, 2, 3] / p[1, 2, 4], 3)
    assert np.allclose(p.sum(-1), 1)


def test_toxicity_of_held_out_documents(spark, sf):
    labels = spark.read.parquet(f"{sf}/labels.parquet").where("toxic is not null")
    rows = toxicity.document_toxicity(spark, sf).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == k] for k in (1, 0))
    above = np.mean([(t > c) + (t == c) / 2 for t in toxic for c in clean])
    assert above > 0.8
    assert np.mean([s >= toxicity.TOXIC_FROM for s in clean]) < 0.05


def test_obfuscated_words_are_restored(spark):
    plain = spark.createDataFrame([("an idiot is a stupid loser and the idiots are stupid losers in a house",)] * 20, "text string")
    costs = toxicity.letter_costs(plain)
    for hidden, word in {"1d10t": "idiot", "stuuuupid": "stupid", "l0ser": "loser", "$tup1d": "stupid", "idiot": "idiot"}.items():
        assert toxicity.restore(hidden, costs) == word


def test_obfuscated_words_count_in_every_spelling(spark):
    # Insults and their disguises are made up for this test.
    plain = ["you idiot and you idiots are scum", "what an ass you are and what a böse idiot", "you are an ass and an idiot", "are you scum or what"]
    costs = toxicity.letter_costs(spark.createDataFrame([(t,) for t in plain * 20], "text string"))
    words = np.sort(toxicity._word_hashes(np.frombuffer("idiot scum ass böse".encode(), dtype=np.uint8))[1])
    model = toxicity.ToxicityModel(costs, words, np.ones(4), np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    hidden = ["s c u m", "s  c  u  m", "i - d - i - o - t", "b ö s e", "a$$", "@$$", "you/1d10t", "y o u 1 d 1 0 t", "y o u  1 d 1 0 t"]
    hidden += [sep.join(["what"] * 20 + ["1d10t"] + ["are"] * 20) for sep in (",", "-", "!", "/")]
    clean = ["you are what", "what! are you", "a b", "are/you", "2024-01-02 455", ",".join(["what"] * 40)]
    rows = toxicity.score(spark.createDataFrame([(t,) for t in hidden + clean], "text string"), model).collect()
    assert {r.text for r in rows if r.score > 0} == set(hidden)


def test_whole_words_count_in_every_script(spark):
    long = "rhabarberbarbarabarbarbarenbartbarbierbierbarbaerbelvonobenundunten"
    costs = toxicity.letter_costs(spark.createDataFrame([(f"{long} идиот идиома 傻瓜蛋 傻瓜相机",)] * 20, "text string"))
    words = np.sort(toxicity._word_hashes(np.frombuffer(f"идиот {long} 傻瓜蛋".encode(), dtype=np.uint8))[1])
    model = toxicity.ToxicityModel(costs, words, np.ones(3), np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    texts = {"ты идиот": 1, "вот идиома": 0, "идиотизм": 0, "傻瓜蛋": 1, "傻瓜相机": 0, long: 1, long.replace("vono", "v0no"): 1, long[:-1]: 0}
    found = toxicity.score(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    assert {r.text: r.score for r in found} == texts


def test_toxicity_of_odd_texts(spark, odd_docs, odd_rows, no_docs):
    costs = toxicity.letter_costs(no_docs)
    model = toxicity.train(odd_docs, spark.createDataFrame([(1, None), (None, 1), (5, 0)], "doc_id long, toxic int"), costs)
    rows = toxicity.score(odd_docs, model).collect()
    assert len(rows) == len(odd_rows) and all(0 <= r.score <= 1 for r in rows)


def statistics(text: str | None) -> tuple:
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_statistics(spark, odd_rows):
    line = "the same line of nine words comes again here"
    texts = [t for _, t, *_ in odd_rows if len(t or "") < 50_000] + ["\n".join([line] * 3 + ["x", " ", "x"]), f"{line} {line}", "a b c d e f g h " * 9, "a " * 30, "$# <b> 1|2 😀😀"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    got = {r.k: tuple(r)[1:] for r in quality.with_statistics(rows).select("k", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {k: statistics(t) for k, t in enumerate(texts)}


def test_quality_outliers(spark, no_docs):
    rows = [(k, prose(k, 60), "en", "a" if k % 2 else None, 0) for k in range(400)]
    rows += [(1000 + k, " ".join("#%$" + w * 4 for w in prose(k, 40).split()), "en", "a", 0) for k in range(20)]
    stored_rows = stored(quality.with_statistics(spark.createDataFrame(rows, DOCUMENTS)), "test-quality")
    found = {r.doc_id: r.distance for r in quality.outlier_distances(stored_rows).collect()}
    assert all((d > quality.CUTOFF) == (k >= 1000) for k, d in found.items())
    assert quality.outlier_distances(stored(quality.with_statistics(no_docs), "test-quality")).collect() == []


def test_quality_outliers_of_one_kind_in_a_large_share(spark):
    rows = [(k, prose(k, 60), "en", "a", 0) for k in range(300)]
    rows += [(1000 + k, " ".join("#%$" + w * 2 for w in prose(k, 40).split()), "en", "a", 0) for k in range(200)]
    stored_rows = stored(quality.with_statistics(spark.createDataFrame(rows, DOCUMENTS)), "test-quality")
    found = {r.doc_id: r.distance for r in quality.outlier_distances(stored_rows).collect()}
    assert all((d > quality.CUTOFF) == (k >= 1000) for k, d in found.items())


def test_quality_distances_come_from_the_smallest_determinant(spark):
    r = np.random.default_rng(3)
    # Half of the rows lie close together at one end, then at the other; the rest is spread out.
    close = np.column_stack([r.integers(690, 720, 7), r.integers(40, 44, 7), r.integers(30, 34, 7), r.integers(20, 24, 7)])
    loose = np.column_stack([r.integers(200, 600, 7), r.integers(0, 30, 7), r.integers(0, 20, 7), r.integers(0, 15, 7)])
    for near, far in ((close, loose), (close - close.min(0) + [200, 0, 0, 0], loose + [200, 20, 20, 12])):
        counts = np.concatenate([near, far])
        rows = [(k, "en", "a", 100, *map(int, c), "kept", 1.5, True) for k, c in enumerate(counts)]
        names = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, x0 string, _start double, _row boolean"
        found = quality.outlier_distances(stored(spark.createDataFrame(rows, names), "test-quality"))
        assert found.columns == [n.split()[0] for n in names.split(", ")] + ["distance"]
        x = np.column_stack([counts[:, 0] / 100, np.sqrt(counts[:, 1:] / 100)])
        floor = np.diag([least**2 for _, least in quality.COMPONENTS.values()])
        spread = lambda half: np.cov(x[list(half)].T, bias=True) * quality.CORE_SCALE + floor
        best = min(combinations(range(14), 7), key=lambda half: np.linalg.det(spread(half)))
        rest = x - x[list(best)].mean(0)
        want = np.einsum("ij,jk,ik->i", rest, np.linalg.inv(spread(best)), rest)
        got = {row.doc_id: row.distance for row in found.collect()}
        assert np.allclose([got[k] for k in range(14)], want)


def test_quality_keeps_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "a b", "x", "y", 7)], "doc_id long, text string, row string, _text string, N_words long")
    assert [tuple(r) for r in quality.with_statistics(rows).collect()] == [(1, "x", "y", 2, 2, 0, 0, 0)]


def test_mix_reaches_its_targets(spark, no_docs):
    sources = [None, "a", "b", "c", "d"]
    rows = [(k, prose(k, 5 + k % 90), "en", sources[k * k % 5], 0) for k in range(3000)] + [(None, None, None, "empty", None)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    size = defaultdict(int)
    for _, text, _, source, _ in rows:
        size[source] += len(re.findall(WORD, text or ""))
    order = sorted((s for s in size if s is not None)) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    full, target = set(), {}
    while True:  # whatever lies above twice a source's size is shared among the rest
        left = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: 2 * size[s] if s in full else left * weight[s] / free for s in order}
        above = {s for s in order if s not in full and target[s] >= 2 * size[s]}
        if not above:
            break
        full |= above
    taken, copies = defaultdict(int), Counter()
    for r in mixing.mix(docs).collect():
        taken[r.source] += len(re.findall(WORD, r.text or ""))
        copies[r.doc_id] += 1
    assert all(abs(taken[s] - target[s]) <= 0.03 * target[s] + 90 for s in order)
    assert max(copies.values()) <= 2
    assert Counter(r.doc_id for r in mixing.mix(docs.repartition(7)).collect()) == copies
    assert mixing.mix(no_docs).collect() == []


def test_shards_are_even_and_gapless(spark, odd_docs):
    records = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 1).alias("size"), sharding.slot_of("id", 512).alias("slot"))
    sizes = sharding.slot_sizes(records, 512)
    first = sharding.assign(sizes, 8)
    load = lambda placed, n: [sum(sizes[s] for s, k in placed.items() if k == shard) for shard in range(n)]
    assert max(load(first, 8)) <= 1.01 * min(load(first, 8))
    grown = sharding.assign(sizes, 9, first)
    assert all(grown[s] in (first[s], 8) for s in first)
    assert max(load(grown, 9)) <= 1.05 * min(load(grown, 9))
    places = defaultdict(list)
    for r in sharding.place_in_shards(records, spark.createDataFrame(list(first.items()), "slot int, shard int"), ["doc_id"]).collect():
        places[r.shard].append(r.place)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_slot_maps_keep_their_versions(spark, scratch):
    sharding.save_map(spark, scratch + "/map", {0: 0, 1: 1}, 1)
    sharding.save_map(spark, scratch + "/map", {0: 0, 1: 2}, 2)
    assert sorted(map(tuple, sharding.load_map(spark, scratch + "/map").collect())) == [(0, 0), (1, 2)]
    assert sorted(map(tuple, sharding.load_map(spark, scratch + "/map", 1).collect())) == [(0, 0), (1, 1)]


def test_fingerprints_tell_edited_from_other_texts(spark, odd_docs, odd_rows, no_docs):
    r = np.random.default_rng(3)
    words = [f"w{k}" for k in range(4000)]
    texts = [" ".join(r.choice(words, 300)) for _ in range(60)]
    frozen = fingerprints.lexicon(spark.createDataFrame([(t,) for t in texts], "text string"))
    edited = [" ".join(t.split()[:270]) for t in texts]
    own, near = (fingerprints.fingerprints([t.encode() for t in x], frozen) for x in (texts, edited))
    same = [fingerprints.likeness(a, b) for a, b in zip(own, near, strict=True)]
    other = [fingerprints.likeness(a, b) for a, b in zip(own, own[1:], strict=False)]
    assert min(same) > max(other)
    found = defaultdict(set)
    rows = fingerprints.fingerprint(odd_docs, fingerprints.lexicon(no_docs)).collect()
    for row in rows:
        found[row.text or ""].add(row.fingerprint)
    assert len(rows) == len(odd_rows) and all(len(x) == 1 for x in found.values())
    assert found[""] == found[" \n\t "] == {"-"}
