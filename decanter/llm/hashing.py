"""Vectorised word hashes of UTF-8 texts, for use inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np

BLOCK_BYTES = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums of them behave like random numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _tables() -> tuple[np.ndarray, ...]:
    """Byte values (A-Z as a-z), which bytes are in words, and powers of the base and of its inverse."""
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    in_word = np.ones(256, dtype=bool)
    in_word[[9, 10, 11, 12, 13, 32]] = False
    powers = [np.cumprod(np.full(2 * BLOCK_BYTES, b, dtype=np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    return mix(lower + np.uint64(1)), in_word, *powers


def _hash_block(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words in ``data``."""
    values, in_word, powers, inverse = _tables()
    raw = np.frombuffer(data, dtype=np.uint8)
    if len(raw) > len(powers):  # one word longer than a block
        powers, inverse = (np.cumprod(np.full(len(raw), p[0], dtype=np.uint64)) for p in (powers, inverse))
    edges = np.flatnonzero(np.diff(in_word[raw].astype(np.int8), prepend=0, append=0))
    start, end = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[raw] * powers[:len(raw)], dtype=np.uint64)])
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64)), start


def _hash_long(text: bytes) -> np.ndarray:
    """Word hashes of one long text, block by block; blocks end at white space."""
    parts, at = [], 0
    while at < len(text):
        gap = SPACE.search(text, min(len(text), at + BLOCK_BYTES))
        end = gap.end() if gap else len(text)
        parts.append(_hash_block(text[at:end])[0])
        at = end
    return np.concatenate(parts)


def word_hashes(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """For each text the hashes of its white-space separated words, A-Z lower-cased; empty for null."""
    at = 0
    while at < len(texts):
        size, end = 0, at
        while end < len(texts) and (size := size + len(texts[end] or b"") + 1) <= BLOCK_BYTES:
            end += 1
        if end == at:
            yield _hash_long(texts[at])
            at += 1
            continue
        block = [t or b"" for t in texts[at:end]]
        hashes, start = _hash_block(b" ".join(block))
        cuts = np.cumsum([len(t) + 1 for t in block])
        yield from np.split(hashes, np.searchsorted(start, cuts[:-1]))
        at = end
