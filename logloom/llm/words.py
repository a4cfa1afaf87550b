"""Hashed words and word shingles of many texts at once, computed on their UTF-8 bytes.

A word is a maximal run of word bytes. Its hash is polynomial over a random 64-bit value
per byte, with A-Z valued like a-z, so no lower-cased copy of the text is made. Bytes are
hashed in pieces of bounded size; a word is never cut.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

PIECE = 1 << 20  # bytes hashed at once
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    member = np.zeros(256, bool)
    for first, last in ranges:
        member[first:last + 1] = True
    return member


#: Words between ASCII white space.
SPACED = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
#: Words of ASCII letters and digits and all characters beyond ASCII.
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64-bit values)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


@functools.lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's borders in them; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or borders[-1] == borders[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[borders[0]:borders[-1]]
    return data, borders - borders[0]


def hashed_words(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes in order, and borders: text i has words borders[i] to borders[i + 1]."""
    data, text_borders = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = word_bytes[data]
    fresh = np.zeros(len(data) + 1, bool)  # a text's first byte never continues a word
    fresh[text_borders] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | fresh[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | fresh[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        at = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, at + PIECE, "right")))
        size = int(ends[upto - 1] - at)
        room = PIECE if size <= PIECE else size
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_byte_values()[data[at:at + size]] * _powers(room, _BASE)[:size], out=sums[1:])
        s, e = starts[done:upto] - at, ends[done:upto] - at
        hashes[done:upto] = (sums[e] - sums[s]) * _powers(room, pow(_BASE, -1, 1 << 64))[s]
        done = upto
    return mix(hashes), np.searchsorted(starts, text_borders)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; a shorter text, unless empty, is one run."""
    n = min(n, len(words))
    if n == 0:
        return np.zeros(0, np.uint64)
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = mix(out + words[i:len(words) - n + 1 + i])
    return out
