"""Vectorised splitting and hashing of words in Arrow text columns.

Works on the bytes of a whole batch with numpy.  A word is a maximal run of
bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  Hashes are polynomials modulo 2**64 over random byte values, so the
hash of any word, or of any run of words, comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 2 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_WORD_BASE = 0xD1342543DE82EF95
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser); a bijection."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BYTE_BASE))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**k and base**-k modulo 2**64 for k in 0..n-1 at least."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = 1 << max(12, (n - 1).bit_length())
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, dtype=np.uint64)
            p[0] = 1
            both.append(np.cumprod(p, dtype=np.uint64))
        have = _powers[base] = tuple(both)
    return have


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 offsets of its rows; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most ``limit`` text bytes, or one row, each."""
    if not batch.num_rows:
        return
    sizes = np.diff(text_bytes(batch.column(column))[1])
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and total + size > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    yield batch.slice(start)


def spans_of(data: np.ndarray, offsets: np.ndarray, cut: np.ndarray, inside: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of ``inside`` bytes that begin at every ``cut`` byte or row start."""
    begin = cut & inside
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begin[edges] = inside[edges]
    starts = np.flatnonzero(begin)
    last = np.empty(len(data), dtype=bool)
    if len(data):
        last[:-1] = begin[1:] | ~inside[1:]
        last[-1] = True
        last[offsets[1:][offsets[1:] > 0] - 1] = True
    return starts, np.flatnonzero(last & inside) + 1


def words(data: np.ndarray, offsets: np.ndarray, spaces: bytes = SPACES
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of every row (n + 1 values)."""
    table = np.ones(256, dtype=bool)
    table[list(spaces)] = False
    inside = table[data]
    after_space = np.empty_like(inside)
    after_space[:1] = True
    after_space[1:] = ~inside[:-1]
    starts, ends = spans_of(data, offsets, after_space, inside)
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; spans are in order and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + (1 << 18), side="right")))
        part = data[base:ends[to - 1]]
        up, down = powers(_BYTE_BASE, len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[part] * up[:len(part)], out=sums[1:])
        s, e = starts[at:to] - base, ends[at:to] - base
        out[at:to] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        at = to
    return out


class Sequences:
    """Hashes of runs of consecutive words, from the words' own hashes."""

    def __init__(self, hashes: np.ndarray):
        up, self._down = powers(_WORD_BASE, len(hashes) + 1)
        self._sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(hashes * up[:len(hashes)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the words start..end-1 for each pair of bounds."""
        value = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(value + (ends - starts).astype(np.uint64))


def starts_in_rows(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every position where ``length`` words of one row start, and its row."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    skipped = np.cumsum(counts) - counts
    return np.arange(len(rows)) - np.repeat(skipped - first[:-1], counts), rows
