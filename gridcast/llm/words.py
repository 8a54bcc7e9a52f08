"""Word and shingle hashes of whole Arrow columns of texts, without a Python object per word.

Words are runs of bytes other than ASCII white space.  A word's 64-bit hash is a polynomial over
its UTF-8 bytes, taken from one running sum over all bytes of a slice, so every step is a NumPy
operation over the slice.  Equal words have equal hashes; unequal ones differ but for a chance of
about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are taken in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 & ~7 | 3
_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_PLACE = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


@dataclass
class Slice:
    """Some texts of a column: their bytes, and where each text begins."""

    first: int  # row of the batch
    data: np.ndarray
    starts: np.ndarray  # one more than texts

    def __len__(self) -> int:
        return len(self.starts) - 1

    def sums(self, folded: bool = False) -> np.ndarray:
        """Running polynomial sums; see `spans`."""
        powers = _power(len(self.data) + 1)[0]
        codes = (_FOLDED_CODES if folded else _BYTE_CODES)[self.data]
        codes *= powers[:len(codes)]
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])

    def spans(self, sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte spans from begin to end."""
        return mix((sums[end] - sums[begin]) * _power(len(self.data) + 1)[1][begin])

    def words(self, in_word: np.ndarray = _IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where words begin and end, and the first word of each text (one more than texts).

        `in_word` tells for each byte value whether words hold it.
        """
        inside = in_word[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.starts] = True
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1] | edge[1:-1]
        end[:-1] &= ~inside[1:] | edge[1:-1]
        begin, end = np.flatnonzero(begin), np.flatnonzero(end) + 1
        return begin, end, np.searchsorted(begin, self.starts)


def slices(texts: pa.Array) -> Iterator[Slice]:
    """Cut a string or binary column into slices; a null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    starts = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2], np.uint8) if raw.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(raw):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + SLICE_BYTES, "right")) - 1)
        yield Slice(first, data[starts[first]:starts[last]], starts[first:last + 1] - starts[first])
        first = last


def joined(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the word runs from begin to end."""
    powers, inverse = _power(len(hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:len(hashes)], dtype=np.uint64)])
    return mix((sums[end] - sums[begin]) * inverse[begin])


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of `size` consecutive words (none if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    total = hashes[:n] * _PLACE[0]
    for k in range(1, size):
        total += hashes[k:k + n] * _PLACE[k]
    return mix(total)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of one text; a shorter text's whole sequence is its only one."""
    return np.unique(windows(hashes, min(size, max(1, len(hashes)))))
