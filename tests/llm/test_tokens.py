"""Token ids, token files and packed sequences against the tokenizers library."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabcourier.llm import packing, tokens
from tabcourier.llm.encoding import Encoder, tokenizer_file


def library_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(odd_rows, name):
    texts = [t for _, t, *_ in odd_rows] + ["it's  <|endoftext|> here", "a.<|endoftext|>b  <|STARTOFTEXT|><|startoftext|>", "x " * 200_000 + "<|endoftext|>", "a.b,c ... d!?\n\n\n  x", "don't DON'T 3.14", " x \u0085y", "İstanbul ǅ", "x" * 3000, " lead", "trail  "]
    encoder = Encoder(tokenizer_file(name), slots=64)  # so few that chunks displace each other
    for _ in range(2):
        assert [x.tolist() for x in encoder.encode([(t or "").encode() for t in texts])] == library_ids(name, texts)


def test_single_tokens_are_read_without_their_neighbours():
    r = np.random.default_rng(1)
    ids = [r.choice([3, 255, 256, 65_535, 65_536, 2**32 - 1], n).astype(np.uint32) for n in (0, 1, 511, 512, 513, 5000)]
    file = tokens.TokenFile(tokens.encode_file([None, 5, 6, 7, 7, 9], ids))
    whole = np.concatenate(ids)
    assert (file.all_tokens() == whole).all()
    places = r.permutation(len(whole))
    assert (file.tokens(places) == whole[places]).all()
    assert np.diff(file.starts).tolist() == [len(x) for x in ids]
    assert len(tokens.TokenFile(tokens.encode_file([], [])).all_tokens()) == 0


def test_files_hold_all_documents_in_order(odd_docs, odd_rows, no_docs, scratch, monkeypatch):
    monkeypatch.setattr(tokens, "TOKENS_PER_FILE", 1000)
    name = "word_bpe_49k.json"
    files = tokens.write_tokens(odd_docs, tokenizer_file(name), scratch + "/some")
    rows = sorted(tokens.read_documents(files).collect(), key=lambda r: r.start)
    assert [r.doc_id or -1 for r in rows] == sorted((-1 if i is None else i or -1) for i, *_ in odd_rows)
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))]
    want = sorted((-1 if i is None else i, [*ids, 2]) for (i, *_), ids in zip(odd_rows, library_ids(name, [t for _, t, *_ in odd_rows]), strict=True))
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == want
    assert tokens.read_documents(tokens.write_tokens(no_docs, tokenizer_file(name), scratch + "/none")).collect() == []


def test_packed_pieces_fill_sequences_without_gaps(odd_docs, odd_rows, no_docs):
    name = "byte_bpe_50k.json"
    pieces = packing.place_documents(odd_docs, tokenizer_file(name)).collect()
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for own in sequences.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= packing.CAPACITY
    assert len(sequences) <= 1.05 * sum(p.length for p in pieces) / packing.CAPACITY + 1
    want = []
    for (i, *_), ids in zip(odd_rows, library_ids(name, [t for _, t, *_ in odd_rows]), strict=True):
        ids = np.array([*ids, 2], dtype="<u4")
        first = len(ids) % packing.CAPACITY or packing.CAPACITY
        for k, end in enumerate(range(first, len(ids) + 1, packing.CAPACITY)):
            start = end - (packing.CAPACITY if k else first)
            want.append((-1 if i is None else i, k, start, end - start, zlib.crc32(ids[start:end].tobytes())))
    assert sorted((-1 if p.doc_id is None else p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in pieces) == sorted(want)
    assert packing.place_documents(no_docs, tokenizer_file(name)).collect() == []


@pytest.mark.parametrize("counts", [{}, {10: 3}, {6: 5, 4: 5}, {4: 7, 5: 2, 3: 9, 1: 4}, {k: k for k in range(1, 11)}])
def test_plan_places_every_piece_once(counts):
    room, placed = defaultdict(set), defaultdict(list)
    for length, first, last, each, sequence, offset in packing.plan_sequences(counts, 10):
        for rank in range(first, last):
            placed[length].append(rank)
            at = offset + (rank - first) % each * length
            cells = set(range(at, at + length))
            assert max(cells) < 10 and not cells & room[sequence + (rank - first) // each]
            room[sequence + (rank - first) // each] |= cells
    assert {k: sorted(v) for k, v in placed.items()} == {k: list(range(n)) for k, n in counts.items()}


def test_sequences_join_their_pieces(odd_docs):
    pieces = packing.tokenize(odd_docs.where("doc_id in (3, 20)"), tokenizer_file("byte_bpe_50k.json"))
    from tabcourier.llm.stored import stored

    packed = packing.pack(stored(pieces, "test-pieces"), ["doc_id", "piece", "ids"])
    rows = packing.sequences(packed).withColumn("size", F.octet_length("ids")).collect()
    assert all(r.size == 4 * r.n_tokens for r in rows)
    assert sum(r.n_tokens for r in rows) == pieces.agg(F.sum("length")).first()[0]
