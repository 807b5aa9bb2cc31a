"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; in UTF-8 those six bytes never occur inside another character,
so splitting bytes and splitting characters give the same words. Each word is known
by a 64-bit hash of its bytes, computed for all words of a chunk with a handful of
array operations instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are worked on in chunks of about this many bytes, so that temporary arrays
# (eight bytes per text byte) stay small whatever the size of an Arrow batch.
CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Everything in ASCII but digits and lower-case letters, for words without punctuation.
PUNCTUATION = np.arange(256) < 0x80
PUNCTUATION[ord("0") : ord("9") + 1] = PUNCTUATION[ord("a") : ord("z") + 1] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose outputs look random (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """(first, end) row ranges of about ``limit`` bytes each; a longer text is a range of its own."""
    n = len(texts)
    if not n:
        return
    ends = text_offsets(texts)[1:]
    first, before = 0, int(text_offsets(texts)[0])
    while first < n:
        end = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield first, end
        first, before = end, int(ends[end - 1])


def as_large(texts: pa.Array) -> pa.Array:
    """Texts with 64-bit offsets and empty strings for nulls."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    return texts.fill_null("") if texts.null_count else texts


def text_offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts end to end, and the n + 1 offsets of the texts in them."""
    offsets = text_offsets(texts)
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, separators: np.ndarray = _WHITE) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word in order, n + 1 offsets of the texts in that list), with A-Z lower-cased first.

    ``separators`` says for each byte value whether it parts words; only ASCII values may.
    """
    raw, offsets = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    raw = _LOWER[raw]
    inside = np.empty(len(raw) + 1, dtype=bool)
    inside[:-1] = ~separators[raw]
    inside[-1] = False
    edge = np.zeros(len(raw) + 1, dtype=bool)  # true where a text begins or ends
    edge[offsets] = True
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    # A power of two, so that few tables of powers are ever built.
    power, inverse = _powers(1 << max(21, int(len(raw)).bit_length()))
    sums = np.empty(len(raw) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[raw] * power[: len(raw)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return hashes, np.searchsorted(starts, offsets)
