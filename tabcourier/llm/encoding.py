"""Token ids of many texts by a tokenizer of the ``tokenizers`` library.

The supported tokenizers never form a token across the start of a run of white
space, nor across a letter and a punctuation mark after it.  Texts are therefore
cut there into chunks, and each distinct chunk is encoded by the library once: a
worker keeps the ids of up to half a million chunks in numpy arrays, found by a 64-bit
hash, and looks up a block of text at a time.  Natural text repeats most of
its chunks, so this saves most of the encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

import numpy as np

from tabcourier.llm.texts import BLOCK_BYTES, blocks, is_space, mix, span_hashes

# Chunks remembered per worker (a power of two) and the most ids of one; longer ones are encoded each time.
SLOTS = 1 << 19
WIDTH = 6

_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[list(b".,;:!?")] = True

# White space of the tokenizers outside the six ASCII characters, and separators that only Python counts as such.
_MAY_BE_RARE = bytes([0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3])
_RARE_SPACE = re.compile(rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def _has_rare_space(text: bytes) -> bool:
    return any(b in text for b in _MAY_BE_RARE) and _RARE_SPACE.search(text) is not None


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    def __init__(self, path: str, slots: int = SLOTS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's workers are the parallelism
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # A special token in a text can join what is otherwise cut, so the library reads such texts whole.
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._keys = np.zeros(slots, dtype=np.uint64)
        self._lengths = np.zeros(slots, dtype=np.uint8)
        self._ids = np.zeros((slots, WIDTH), dtype=np.uint16 if self._tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self._mask = np.uint64(slots - 1)
        upper, lower = self._library([b"QX", b"qx"])
        self._fold_case = upper == lower

    def _library(self, chunks: Sequence[bytes]) -> list[list[int]]:
        texts = [c.decode("utf-8", "replace") for c in chunks]
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _is_whole(self, text: bytes) -> bool:
        """Whether a text must not be cut into chunks."""
        return any(t in text for t in self._special) or _has_rare_space(text)

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """The ids (uint32) of every UTF-8 text."""
        out: list[np.ndarray] = []
        for first, last in blocks(texts):
            part = texts[first:last]
            if len(part) == 1 and len(part[0]) > BLOCK_BYTES:
                out.append(self._long(part[0]))
            elif self._is_whole(b"\n".join(part)):
                plain = [i for i, t in enumerate(part) if not self._is_whole(t)]
                known = dict(zip(plain, self._block([part[i] for i in plain]), strict=True))
                out += [known[i] if i in known else np.array(self._library([t])[0], dtype=np.uint32) for i, t in enumerate(part)]
            else:
                out += self._block(part)
        return out

    def _long(self, text: bytes) -> np.ndarray:
        """A text beyond a block, cut where white space starts."""
        if self._is_whole(text):
            return np.array(self._library([text])[0], dtype=np.uint32)
        pieces, at = [], 0
        while at < len(text):
            space = is_space(np.frombuffer(text[at : at + BLOCK_BYTES], dtype=np.uint8))
            cuts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
            end = at + int(cuts[-1]) if len(cuts) and at + BLOCK_BYTES < len(text) else len(text)
            pieces.append(self._block([text[at:end]])[0])
            at = end
        return np.concatenate(pieces)

    def _block(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        joined = b"".join(texts)
        if not joined:
            return [np.empty(0, dtype=np.uint32) for _ in texts]
        data = np.frombuffer(joined, dtype=np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        space = is_space(data)
        begins = np.empty(len(data) + 1, dtype=bool)
        begins[0] = begins[-1] = True
        np.logical_and(space[1:], ~space[:-1], out=begins[1:-1])
        begins[1:-1] |= _MARK[data[1:]] & _LETTER[data[:-1]]
        begins[ends] = True  # texts don't share chunks
        edges = np.flatnonzero(begins)
        first, last = edges[:-1], edges[1:]
        hashes, where, which = np.unique(span_hashes(data, first, last, self._fold_case), return_index=True, return_inverse=True)
        slots = (hashes & self._mask).astype(np.int64)
        found = self._keys[slots] == hashes
        lengths = np.where(found, self._lengths[slots], 0).astype(np.int64)
        flat = [self._ids[slots[found]][np.arange(WIDTH) < lengths[found][:, None]]]
        starts = np.zeros(len(hashes), dtype=np.int64)
        starts[found] = np.cumsum(lengths[found]) - lengths[found]
        new = np.flatnonzero(~found)
        if len(new):
            fresh = self._library([joined[a:b] for a, b in zip(first[where[new]], last[where[new]], strict=True)])
            lengths[new] = [len(x) for x in fresh]
            starts[new] = len(flat[0]) + np.cumsum(lengths[new]) - lengths[new]
            flat.append(np.fromiter((i for x in fresh for i in x), dtype=np.uint32, count=int(lengths[new].sum())))
        ids = np.concatenate(flat)
        short = new[lengths[new] <= WIDTH]
        if len(short):
            _, kept = np.unique(slots[short], return_index=True)  # of chunks that share a slot, one stays
            short = short[kept]
            rows = np.zeros((len(short), WIDTH), dtype=self._ids.dtype)
            rows[np.arange(WIDTH) < lengths[short][:, None]] = ids[_runs(starts[short], lengths[short])]
            self._keys[slots[short]], self._lengths[slots[short]], self._ids[slots[short]] = hashes[short], lengths[short], rows
        of_chunk = lengths[which]
        tokens = ids.astype(np.uint32)[_runs(starts[which], of_chunk)]
        reached = np.concatenate([[0], np.cumsum(of_chunk)])[np.searchsorted(first, ends)]
        return np.split(tokens, reached[:-1])


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once per worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
