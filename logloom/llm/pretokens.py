"""Distinct space-separated words of many texts, so that each is tokenized only once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 25  # texts whose words are held at once
PART_WORDS = 1 << 18  # words whose tokens are laid out at once


def batches(texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """The texts in order, in slices of about ``size`` bytes; a longer text is alone in one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(at, upto - at)
        at = upto


def distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(words, codes, borders): text i, split at every space, is the words with the numbers
    codes[borders[i]:borders[i + 1]]. A null or empty text is one empty word."""
    parts = pc.split_pattern(pc.fill_null(texts, ""), " ")
    borders = parts.offsets.to_numpy().astype(np.int64)
    coded = parts.values.slice(borders[0], borders[-1] - borders[0]).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), borders - borders[0]


def lay_out(values: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The values of all codes in order, where code c has values[ends[c]:ends[c + 1]]."""
    parts = [np.zeros(0, values.dtype)]
    for at in range(0, len(codes), PART_WORDS):
        c = codes[at:at + PART_WORDS]
        sizes = ends[c + 1] - ends[c]
        shift = np.repeat(ends[c] - (np.cumsum(sizes) - sizes), sizes)
        parts.append(values[shift + np.arange(len(shift))])
    return np.concatenate(parts)


def sums(per_word: np.ndarray, codes: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """For each text, the sum of a figure over its words."""
    return np.diff(np.concatenate([[0], np.cumsum(per_word[codes])])[borders])
