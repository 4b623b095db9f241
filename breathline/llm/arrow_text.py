"""Vectorised text access for Arrow batches: words, their hashes and shingles.

Words are runs of bytes other than the ASCII white space characters 9-13 and 32.
A hash is polynomial over randomly mapped bytes, so the hash of any byte range
comes from two prefix sums; a final mixing step spreads it over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_U = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 1 << 63, size=256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; grown on demand and kept per process."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, SLICE_BYTES + 1)
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        _powers[base] = known if size <= 4 * SLICE_BYTES else _powers.get(base, known[:1])
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser."""
    h = h ^ (h >> _U(33))
    h = h * _U(0xFF51AFD7ED558CCD)
    h = h ^ (h >> _U(33))
    h = h * _U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string array and its n+1 offsets; null counts as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into row ranges of about max_bytes of text; a longer text stands alone."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
            stop = max(stop, row + 1)
            yield batch.slice(row, stop - row)
            row = stop


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which range_hashes() takes the hash of any byte range."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Unmixed hash of the bytes start..end-1, the same wherever the bytes stand."""
    return (sums[end] - sums[start]) * powers(INVERSE, len(sums))[start]


@dataclass
class Words:
    """Words of several texts: byte ranges, hashes, and per text the first word's index."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words; `first` has one entry per text and a last one."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    solid = ~_IS_SPACE[data]
    after = np.zeros(len(data) + 1, dtype=bool)  # a word can't continue over this place
    after[offsets] = True
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1] | after[1:-1]
    ends[:-1] &= ~solid[1:] | after[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = mix(range_hashes(prefix_hashes(data), start, end))
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))


def sequence_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each k consecutive entries, in order (text borders are the caller's)."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        total *= _U(BASE)
        total += hashes[i:i + n]
    return mix(total)


def shingles_of(words: Words, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, repeats included, and each text's first index.

    A text of fewer than k words has its whole sequence as one shingle; a text
    without words has none.
    """
    count = np.diff(words.first)
    number = np.where(count >= k, count - k + 1, (count > 0).astype(np.int64))
    first = np.zeros(len(number) + 1, dtype=np.int64)
    np.cumsum(number, out=first[1:])
    full = sequence_hashes(words.hash, k)
    out = np.zeros(first[-1], dtype=np.uint64)
    texts = np.repeat(np.arange(len(number)), number)
    source = np.arange(first[-1]) - first[texts] + words.first[texts]
    long = count[texts] >= k
    out[long] = full[source[long]]
    for i in np.flatnonzero((count > 0) & (count < k)):
        own = words.hash[words.first[i]:words.first[i + 1]]
        out[first[i]] = sequence_hashes(own, len(own))[0] ^ _U(len(own))
    return out, first
