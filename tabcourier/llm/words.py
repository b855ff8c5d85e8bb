"""Words of whole blocks of text by any set of separator bytes, with 64-bit hashes.

A word is a maximal run of bytes that are no separators.  Words are read eight bytes
at a time for a whole block, so the cost depends on the number of words, not on
their letters; the few long words are hashed one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np

from tabcourier.llm.texts import mix

LONG_WORD = 48
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def separator_table(separators: bytes) -> bytes:
    """A table for ``bytes.translate`` that turns separators into 0 and all other bytes into 1."""
    return bytes(0 if b in separators else 1 for b in range(256))


def word_spans(text: bytes, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(first, last) byte positions of all words, ``last`` exclusive."""
    inside = np.frombuffer(b"\0" + text.translate(table) + b"\0", dtype=np.int8)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


def span_ids(text: bytes, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash (uint64) of every span of ``text``; equal spans have equal hashes in any block."""
    length = last - first
    ids = length.astype(np.uint64) * _FACTOR
    eights = np.ndarray((len(text) + 1,), dtype="<u8", buffer=text + bytes(8), strides=(1,))
    at, rest, rows = first, length, None
    for _ in range(0, LONG_WORD, 8):
        read = eights[at] & _LOW[np.minimum(rest, 8)]
        if rows is None:
            ids = mix(ids ^ read)
        else:
            ids[rows] = mix(ids[rows] * _FACTOR ^ read)
        more = np.flatnonzero(rest > 8)
        if not len(more):
            break
        rows = more if rows is None else rows[more]
        at, rest = at[more] + 8, rest[more] - 8
    for k in np.flatnonzero(length > LONG_WORD).tolist():
        ids[k] = int.from_bytes(hashlib.blake2b(text[first[k] : last[k]], digest_size=8).digest(), "little")
    return ids


def joined(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """(all texts with a line feed after each, the position where each starts, and the end)."""
    at = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=at[1:])
    return b"".join(x for t in texts for x in (t, b"\n")), at
