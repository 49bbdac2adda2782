"""Runs of repeated words: stretches in which a phrase follows itself again and again.

A run of period q is found by holding words against those q places further on.
For every period a grid is laid over the text, so coarse that the whole grid of
all periods has about n log n points, yet so fine that each run covers one of
its period's.  From a grid point with equal words the run is extended both ways.

How far two places agree is looked up, not read word by word.  Places are
sampled by a difference cover: any two have a common offset, below the cover's
size, at which both are sampled.  Only sampled suffixes are sorted; the words
before the offset are compared, and the rest is the least common prefix between
the two suffixes in sorted order, from a sparse table of range minima.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haltline.llm.words import slices, text_bytes, words

LEAST_WORDS = 6
LEAST_REPEATS = 4
SIZE = 16
COVER = np.array([0, 1, 2, 5, 8])  # every difference modulo SIZE is one of two members
_RUNS = "array<struct<start:long,length:long,period:long>>"


def _offsets_to_samples() -> np.ndarray:
    """By the residues of two places: how far on both are sampled."""
    offset = np.full((SIZE, SIZE), SIZE)
    for a in range(SIZE):
        for b in range(SIZE):
            offset[a, b] = min(t for t in range(SIZE) if (a + t) % SIZE in COVER and (b + t) % SIZE in COVER)
    return offset


_OFFSET = _offsets_to_samples()


def _names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers from 0 for pairs, in the order of the pairs."""
    return np.unique(first * (int(second.max(initial=0)) + 1) + second, return_inverse=True)[1].reshape(-1)


class CommonExtensions:
    """How many words agree from two places on, for many pairs of places at once."""

    def __init__(self, tokens: np.ndarray):
        n = len(tokens)
        # The end is unlike everything, so no comparison runs over it.
        self._tokens = np.concatenate([tokens, tokens.max(initial=0) + 1 + np.arange(2 * SIZE)])
        name = self._tokens
        for width in (1, 2, 4, 8):
            name = _names(name[:len(name) - width], name[width:])
        places = np.flatnonzero(np.isin(np.arange(n + SIZE) % SIZE, COVER))
        self._sample = np.full(n + 2 * SIZE, -1)
        self._sample[places] = np.arange(len(places))
        ranks, steps = [np.unique(name[places], return_inverse=True)[1]], [SIZE]
        while len(places) and ranks[-1].max() + 1 < len(places):
            ranks.append(_names(ranks[-1], self._next(ranks[-1], places, steps[-1])))
            steps.append(2 * steps[-1])
        order = np.argsort(ranks[-1], kind="stable")
        self._rank = ranks[-1]
        left, right = places[order[:-1]], places[order[1:]]
        common = np.zeros(len(left), dtype=np.int64)
        for rank, step in zip(reversed(ranks), reversed(steps)):
            a, b = self._at(left + common), self._at(right + common)
            same = (a >= 0) & (b >= 0) & (rank[a] == rank[b])
            common[same] += step
        # minima[k][i]: least common prefix of the sorted suffixes i to i + 2**k.
        self._minima = [common]
        while 2 * (1 << (len(self._minima) - 1)) <= len(common):
            half, last = 1 << (len(self._minima) - 1), self._minima[-1]
            self._minima.append(np.minimum(last[:-half], last[half:]))

    def _at(self, place: np.ndarray) -> np.ndarray:
        return self._sample[np.minimum(place, len(self._sample) - 1)]

    def _next(self, rank: np.ndarray, places: np.ndarray, step: int) -> np.ndarray:
        at = self._at(places + step)
        return np.where(at >= 0, rank[at] + 1, 0)

    def _compared(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words from two places on, at most ``limit``, by comparing them."""
        length = np.zeros(len(a), dtype=np.int64)
        open_ = np.flatnonzero(limit > 0)
        while len(open_):
            at = length[open_]
            open_ = open_[self._tokens[a[open_] + at] == self._tokens[b[open_] + at]]
            length[open_] += 1
            open_ = open_[length[open_] < limit[open_]]
        return length

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        offset = _OFFSET[a % SIZE, b % SIZE]
        length = self._compared(a, b, offset)
        far = np.flatnonzero(length == offset)
        x, y = self._rank[self._at(a[far] + offset[far])], self._rank[self._at(b[far] + offset[far])]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        common = np.zeros(len(far), dtype=np.int64)
        for k in np.unique(level):
            here = level == k
            minima = self._minima[k]
            common[here] = np.minimum(minima[low[here]], minima[high[here] - (1 << int(k))])
        length[far] += common
        # Sampled suffixes are compared by whole blocks; what is left is shorter than one.
        length[far] += self._compared(a[far] + length[far], b[far] + length[far], np.full(len(far), SIZE))
        return length


def _grid(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and period of all grid points of texts with so many words."""
    periods = np.where(sizes >= LEAST_WORDS, sizes // LEAST_REPEATS, 0)
    row = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(row)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    # In a run so many words in a row equal those one period on; one of them is on the grid.
    step = np.maximum(LEAST_WORDS, LEAST_REPEATS * period) - period
    points = (sizes[row] - period + step - 1) // step
    place = (np.arange(int(points.sum())) - np.repeat(np.cumsum(points) - points, points)) * np.repeat(step, points)
    return np.repeat(row, points), place, np.repeat(period, points)


def find_runs(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start, length and period of all runs, by row, start and period.

    ``tokens`` are the words of all rows as numbers, ``first`` the first word of every row (n + 1 values).
    """
    row, place, period = _grid(np.diff(first))
    at = first[row] + place
    hit = np.flatnonzero(tokens[at] == tokens[at + period])
    row, at, period = row[hit], at[hit], period[hit]
    # A run has at least LEAST_WORDS - 1 equal words in a row around the point, for any period.
    around = np.ones(len(at), dtype=np.int64)
    for way in (1, -1):
        open_ = np.arange(len(at))
        for k in range(1, LEAST_WORDS - 1):
            there = at[open_] + way * k
            inside = (there >= first[row[open_]]) & (there + period[open_] < first[row[open_] + 1])
            open_, there = open_[inside], there[inside]
            open_ = open_[tokens[there] == tokens[there + period[open_]]]
            around[open_] += 1
    hit = around >= LEAST_WORDS - 1
    row, at, period = row[hit], at[hit], period[hit]
    if not len(row):
        return row, at, at, period

    # Only rows with such points need the index.  Each ends with a sign of its own.
    used = np.unique(row)
    sizes = np.diff(first)[used]
    begins = np.cumsum(sizes + 1) - (sizes + 1)
    some = np.repeat(tokens.max() + 1 + np.arange(len(used)), sizes + 1)
    inside = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
    some[inside] = tokens[np.repeat(first[used] - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(inside))]
    place = at - first[row]
    at = begins[np.searchsorted(used, row)] + place
    ahead = CommonExtensions(some)(at, at + period)
    # Backwards in the reversed text, with a sign before the first row.
    back = CommonExtensions(np.append(some[::-1], some.max() + 1))(len(some) - at, len(some) - at - period)
    start, length = place - back, back + ahead + period
    enough = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    found = np.stack([row, start, length, period])[:, enough]
    # A stretch is found with multiples of its period too; the least one counts.
    found = found[:, np.lexsort((found[3], found[2], found[1], found[0]))]
    new = np.append(True, (found[:3, 1:] != found[:3, :-1]).any(axis=0))[:found.shape[1]]
    found = found[:, new]
    return tuple(found[:, np.lexsort((found[3], found[1], found[0]))])


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> pa.Array:
    """The given words of every row with one space between them."""
    counts = np.diff(first)
    upto = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    text = np.full(int(upto[-1]), 32, dtype=np.uint8)
    sizes = ends - starts
    before = upto[:-1] - np.arange(len(starts))
    letters = np.arange(int(sizes.sum()))
    text[letters + np.repeat(upto[:-1] - before, sizes)] = data[letters + np.repeat(starts - before, sizes)]
    last = np.ones(len(text), dtype=bool)
    last[upto[first[1:][counts > 0]] - 1] = False  # no space behind a row's last word
    offsets = upto[first] - np.concatenate([[0], np.cumsum(counts > 0)])
    return pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(text[last])])


def _collapse(part: pa.RecordBatch) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Words, runs and the text that is left of every row."""
    data, offsets = text_bytes(part.column("text"))
    starts, ends, first = words(data, offsets)
    tokens = np.zeros(0, dtype=np.int64)
    if len(starts):
        bounds = np.stack([starts, ends], axis=1).reshape(-1).astype(np.int64)
        spans = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        tokens = spans.take(pa.array(np.arange(0, len(spans), 2))).dictionary_encode().indices.to_numpy().astype(np.int64)
    row, start, length, period = find_runs(tokens, first)
    edges = (np.bincount(first[row] + start + period, minlength=len(starts) + 1)
             - np.bincount(first[row] + start + length, minlength=len(starts) + 1))
    kept = np.cumsum(edges)[:-1] == 0
    left = _joined(data, starts[kept], ends[kept], np.concatenate([[0], np.cumsum(kept)])[first])
    of_row = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=part.num_rows))]).astype(np.int32)
    runs = pa.ListArray.from_arrays(pa.array(of_row), pa.StructArray.from_arrays(
        [pa.array(x.astype(np.int64)) for x in (start, length, period)], ["start", "length", "period"]))
    return np.diff(first), runs, left.cast(pa.string())


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_words, ``runs`` and the ``text`` without their repetitions.

    A run is a stretch of at least 6 words that is at least 4 times as long as its least period and can't be
    made longer with that period.  Runs come by start, then period; places count words from 0.  The text keeps
    a run's first period, and its words are parted by one space.  A null or empty text has no words and
    no runs.  Repeated rows are treated each for itself, and other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n_words, runs, text = _collapse(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n_words.astype(np.int64)), runs, text], ["id", "n_words", "runs", "text"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, runs {_RUNS}, text string")
    return found.withColumnRenamed("id", id_col) if id_col != "id" else found
