"""Vectorized word scanning over Arrow string columns.

A word is a run of bytes other than the six ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return). Words are found and hashed for
many documents at once; a document is never cut, so every result covers whole
texts. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SLICE_BYTES = 4 << 20
MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
REMIX = np.uint64(0xD6E8FEB86659FD93)
TAIL = np.array([(1 << (8 * i)) - 1 for i in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    """Words of some documents in text order."""

    data: np.ndarray      # bytes of the texts, then eight zero bytes
    offsets: np.ndarray   # document i is data[offsets[i]:offsets[i + 1]]
    start: np.ndarray     # first byte of each word
    length: np.ndarray    # bytes of each word
    first: np.ndarray     # words of document i are first[i] to first[i + 1]

    @property
    def doc(self) -> np.ndarray:
        """Document index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and document offsets of a string column; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into (from, to, bytes, offsets) of about ``limit`` bytes.

    A text longer than the limit is a slice of its own, so memory follows the
    longest text. The bytes end with eight zeros, for reads of whole machine words.
    """
    if not len(texts):
        return
    data, offsets = text_buffers(texts)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + limit, side="right")) - 1
        end = min(max(end, begin + 1), len(texts))
        part = np.zeros(offsets[end] - offsets[begin] + 8, dtype=np.uint8)
        part[:-8] = data[offsets[begin]:offsets[end]]
        yield begin, end, part, offsets[begin:end + 1] - offsets[begin]
        begin = end


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find the words of one slice; ``lower`` maps A-Z to a-z first."""
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) - 6, dtype=bool)
    inside[1:-1] = ~BLANK[data[:-8]]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(begins))]
    begins[edges] |= inside[edges + 1]
    ends[edges - 1] |= inside[edges]
    start = np.flatnonzero(begins)
    length = np.flatnonzero(ends) + 1 - start
    return Words(data, offsets, start, length, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used."""
    x = (x ^ (x >> np.uint64(32))) * REMIX
    x ^= x >> np.uint64(29)
    x *= MULTIPLY
    return x ^ (x >> np.uint64(32))


def hash_spans(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, read eight bytes at a time."""
    eight = np.ndarray((max(len(data) - 7, 0),), dtype="<u8", buffer=data, strides=(1,))
    out = length.astype(np.uint64) * MULTIPLY
    live, at, left = np.arange(len(start)), start, length
    while len(live):
        block = eight[at] & TAIL[np.minimum(left, 8)]
        out[live] = mix(out[live] ^ block)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive values; run i starts at value i."""
    size = max(len(hashes) - n + 1, 0)
    out = hashes[:size].copy()
    for i in range(1, n):
        out *= MULTIPLY
        out += hashes[i:size + i]
    return mix(out)


def sums_by_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags between consecutive offsets."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])
