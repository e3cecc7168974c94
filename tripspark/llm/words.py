"""Vectorised word and shingle hashes over Arrow text columns.

A word is a run of characters other than space and the control characters tab to
carriage return. All of these separators are single bytes in UTF-8, so words are found and
hashed on the raw buffer of an Arrow string array, without creating a Python object per
word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a block of texts: `first[d]:first[d + 1]` are those of text `d`."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def hashes(self, which: int = 0) -> np.ndarray:
        """One 64-bit hash per word; `which` picks one of two independent functions."""
        power, inverse = _powers(which, _round_up(len(self.data) + 1))
        terms = (self.data.astype(np.uint64) + np.uint64(1)) * power[: len(self.data)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        return mix((sums[self.end] - sums[self.start]) * inverse[self.start])

    def shingles(self, size: int, which: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of `size` words inside one text, and the index of its first word."""
        words = self.hashes(which)
        if len(words) < size:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(len(words) - size + 1, np.uint64)
        factor = 1
        for k in range(size):
            factor = factor * MULTIPLIERS[which] % 2**64
            total += words[k : k + len(total)] * np.uint64(factor)
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(words))
        at = np.flatnonzero(left[: len(total)] >= size)
        return mix(total[at]), at

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _round_up(n: int) -> int:
    return max(SLICE_BYTES, 1 << (n - 1).bit_length())


@lru_cache(maxsize=4)
def _powers(which: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    factor = MULTIPLIERS[which]
    out = []
    for base in (factor, pow(factor, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offset of each text; nulls are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of every text; with `lower`, A to Z count as a to z."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_SEPARATOR[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = inside[inner]
    start = np.flatnonzero(begins)
    ends = inside[:-1] & ~inside[1:]
    ends[inner - 1] = inside[inner - 1]
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets), _LOWER[data] if lower else data)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `limit` bytes of text, or a single longer one."""
    for batch in batches:
        if not len(batch):
            continue
        sizes = np.diff(text_bytes(batch.column(column))[1])
        block = np.cumsum(sizes) // limit
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(batch)]])
        for low, high in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(low, high - low)
