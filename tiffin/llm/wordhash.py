"""Hashes of words and word shingles for whole Arrow columns of texts.

The texts of a column are one buffer of UTF-8 bytes, and numpy finds and
hashes all of its words at once, so no Python code runs for a single word.
Null counts as the empty text everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)


def byte_table(letters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(letters)] = True
    return table


#: Everything but ASCII white space belongs to a word.
NOT_SPACE = ~byte_table(b" \t\n\v\f\r")
#: Only letters, digits and bytes of non-ASCII characters belong to a word.
LETTERS = byte_table(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)[LOWER]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text begins; one more offset ends the last."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = 1 << 20, rows: int = 4096) -> Iterator[pa.Array]:
    """The column in order, in parts of about `size` bytes and `rows` texts at most."""
    _, offsets = utf8(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end, start + 1), start + rows, len(column))
        yield column.slice(start, end - start)
        start = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


@lru_cache(1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    base = int(_ODD)
    return _powers(base, BLOCK), _powers(pow(base, -1, 2**64), BLOCK)


def spans(data: np.ndarray, offsets: np.ndarray, of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each word in the bytes, and the number of words before each text."""
    inside = of_word[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts], after[cuts - 1] = False, False
    begin = np.flatnonzero(inside & ~before)
    return begin, np.flatnonzero(inside & ~after) + 1, np.searchsorted(begin, offsets)


def hash_words(column: pa.Array, of_word: np.ndarray = LETTERS) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in order, A-Z as a-z, and the
    number of words before each text (with one more entry at the end)."""
    data, offsets = utf8(column)
    begin, end, first = spans(data, offsets, of_word)
    return hash_spans(data, begin, end), first


def hash_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of each span, from running sums over blocks of bytes."""
    hashes = np.empty(len(begin), np.uint64)
    i = 0
    while i < len(begin):
        j = max(int(np.searchsorted(end, begin[i] + BLOCK, "right")), i + 1)
        base, size = begin[i], int(end[j - 1] - begin[i])
        up, down = _block_powers() if size <= BLOCK else (_powers(int(_ODD), size), np.ones(1, np.uint64))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_VALUES[data[base : base + size]] * up[:size], out=sums[1:])
        hashes[i:j] = (sums[end[i:j] - base] - sums[begin[i:j] - base]) * down[begin[i:j] - base]
        i = j
    return mix(hashes)


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `size` words in a row, and the number of them before each
    text. A text of fewer words is one shingle; one without words has none."""
    counts = np.diff(first)
    kept = np.where(counts > size, counts - size + 1, np.minimum(counts, 1))
    start = np.concatenate([[0], np.cumsum(kept)])
    at = np.arange(start[-1]) + np.repeat(first[:-1] - start[:-1], kept)
    ends = np.repeat(first[1:], kept)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * _ODD + np.where(at + k < ends, padded[at + k], np.uint64(0))
    return mix(total), start
