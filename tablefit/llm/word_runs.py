"""Periodic runs of words: stretches that repeat the same few words at least four times.

Candidates come from a harmonic grid: a run of period q that is four periods
long holds four neighbouring multiples of q, at which the same word stands.
How far a candidate reaches is answered by longest common extensions. Only
suffixes that start at a difference cover are sorted: any two places reach
covered ones after the same few words, and a sparse table over the sorted
suffixes gives the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: A run is at least so many periods and so many words long.
PERIODS, LEAST_WORDS = 4, 6
#: Every difference modulo MODULUS is one of two members of COVER.
MODULUS, COVER = 13, (0, 1, 3, 9)
#: Grid places looked at together, which bounds a worker's memory besides that for the longest text.
GRID = 1_000_000
#: Rows whose results a worker returns at a time.
ROWS = 200

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _shifts() -> np.ndarray:
    """For two places' remainders, the least number of words after which both stand on the cover."""
    shifts = np.zeros((MODULUS, MODULUS), np.int64)
    for a in range(MODULUS):
        for b in range(MODULUS):
            shifts[a, b] = next(s for s in range(MODULUS) if (a + s) % MODULUS in COVER and (b + s) % MODULUS in COVER)
    return shifts


SHIFTS = _shifts()


class Extensions:
    """Longest common extensions of places in a text, given as one number from 0 on for each word."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.words = np.concatenate([words, np.full(2 * MODULUS, -1, words.dtype)])  # -1: behind the end
        places = np.concatenate([np.arange(c, n + 1, MODULUS) for c in COVER])
        m = len(places)
        self.index = np.full(n + MODULUS + 1, -1, np.int64)
        self.index[places] = np.arange(m)
        # Names of ever longer blocks, in the order of the blocks themselves: of MODULUS words at first, then twice as many.
        columns = [self.words[places + k] for k in range(MODULUS)]
        order = np.lexsort(columns[::-1])
        fresh = np.zeros(m, bool)
        for column in columns:
            fresh[1:] |= column[order][1:] != column[order][:-1]
        names = [self._named(order, fresh)]
        ahead = self._ahead(places, MODULUS)
        while names[-1].max() < m - 1:
            rank = names[-1]
            key = rank * (m + 1) + np.where(ahead >= 0, rank[ahead] + 1, 0)
            order = np.argsort(key, kind="stable")
            names.append(self._named(order, np.concatenate([[False], key[order][1:] != key[order][:-1]])))
            ahead = self._ahead(places, MODULUS << len(names) - 1)
        self.rank = names[-1]
        # Common words of neighbours among the sorted suffixes, by the blocks that they share, the longest first.
        sorted_places = places[order]
        a, b = sorted_places[:-1].copy(), sorted_places[1:].copy()
        for level in range(len(names) - 1, -1, -1):
            i, j = self.index[np.minimum(a, n + 1)], self.index[np.minimum(b, n + 1)]
            same = (i >= 0) & (j >= 0) & (names[level][i] == names[level][j])
            a += same * (MODULUS << level)
            b += same * (MODULUS << level)
        common = a - sorted_places[:-1]
        common += self._direct(a, b, np.full(len(a), MODULUS))
        self.table = [common]
        while 2 << len(self.table) - 1 <= len(common):
            half, last = 1 << len(self.table) - 1, self.table[-1]
            self.table.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _named(order: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        names = np.empty(len(order), np.int64)
        names[order] = np.cumsum(fresh)
        return names

    def _ahead(self, places: np.ndarray, distance: int) -> np.ndarray:
        """Where the suffix ``distance`` words after each place is, or -1 behind the end."""
        return self.index[np.minimum(places + distance, len(self.index) - 1)]

    def _direct(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Common words from i and j on, ``limit`` at most, compared one after the other."""
        length, going = np.zeros(len(i), np.int64), np.arange(len(i))
        last = len(self.words) - 1
        for k in range(int(limit.max(initial=0))):
            x, y = np.minimum(i[going] + k, last), np.minimum(j[going] + k, last)
            going = going[(limit[going] > k) & (self.words[x] == self.words[y]) & (self.words[y] >= 0)]
            if not len(going):
                break
            length[going] = k + 1
        return length

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of words that are the same from each i and from each j > i on."""
        shift = SHIFTS[i % MODULUS, j % MODULUS]
        length = self._direct(i, j, shift)
        on = np.flatnonzero(length == shift)
        a, b = self.rank[self.index[i[on] + shift[on]]], self.rank[self.index[j[on] + shift[on]]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(on), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.table[k][low[at]], self.table[k][high[at] - (1 << k)])
        length[on] += found
        return length


def grid(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which runs may be: the words there and just after are the same three periods on."""
    n, period = len(words), 1
    while period <= n // PERIODS:
        # Periods from this one on whose grids fit; a single one is always taken.
        periods = np.arange(period, min(n // PERIODS, period + max(0, GRID * period // n)) + 1)
        counts = (n - 1) // periods - (PERIODS - 2)
        q = np.repeat(periods, counts)
        at = (np.arange(len(q)) - np.repeat(np.cumsum(counts) - counts, counts)) * q
        # Offsets within the first two periods, each with the word one period later.
        for offset in (lambda q: 0, lambda q: q, lambda q: 2 * q, lambda q: 1, lambda q: q // 2, lambda q: q + q // 2):
            keep = words[at + offset(q)] == words[at + offset(q) + q]
            at, q = at[keep], q[keep]
        if len(at):
            yield at, q
        period = int(periods[-1]) + 1


def find_runs(words: np.ndarray) -> np.ndarray:
    """start, length and smallest period of every run in ``words`` (a number for each), by start and period.

    A run keeps its period up to words that break it on both sides.
    """
    found, forward, backward = [np.empty((0, 3), np.int64)], None, None
    for at, period in grid(words):
        if forward is None:
            forward, backward = Extensions(words), Extensions(words[::-1])
        end = at + period + forward.common(at, at + period)
        start = at - backward.common(len(words) - at - period, len(words) - at)
        long = end - start >= np.maximum(LEAST_WORDS, PERIODS * period)
        found.append(np.unique(np.stack([start, end - start, period], 1)[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch is found again with multiples of its smallest period, which comes first.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """``words`` without those that repeat the first period of a run, between single spaces."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def repeated_words(text: str | None) -> tuple[np.ndarray, bytes]:
    """The runs in ``text``, and its words without the repetitions."""
    words = (text or "").encode("utf-8").split()  # at spaces, tabs, line feeds, form feeds and returns
    known: dict[bytes, int] = {}
    numbers = np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(words))
    runs = find_runs(numbers)
    return runs, collapse(words, runs) if len(runs) else b" ".join(words)


def with_runs(docs: DataFrame) -> DataFrame:
    """Add runs (start, length and period in words, by start) and collapsed, the text without repetitions, to ``docs`` (text, ...).

    Words are what stands between ASCII white space. collapsed keeps the
    first period of each run and has single spaces between words. A text
    without words, or null, has no runs and an empty collapsed. Columns of the
    added names are replaced, others stay. A text of n words takes memory in
    proportion to n log n.
    """
    docs = docs.drop("runs", "collapsed")
    at, added = docs.columns.index("text"), T.StructType.fromDDL(f"runs {RUNS}, collapsed string")
    names = [*docs.columns, *added.names]
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                found = [repeated_words(text) for text in part.column(at).to_pylist()]
                fields = np.concatenate([runs for runs, _ in found]) if found else np.empty((0, 3), np.int64)
                ends = np.cumsum([0, *(len(runs) for runs, _ in found)])
                values = pa.StructArray.from_arrays([pa.array(x) for x in fields.T], fields=list(run_type))
                runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                collapsed = pa.array([text.decode("utf-8") for _, text in found], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, runs, collapsed], names)

    return docs.mapInArrow(convert, T.StructType(docs.schema.fields + added.fields))
