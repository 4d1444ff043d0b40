"""Finding stretches of words that repeat themselves, such as looped or templated text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import ship_package

SHORTEST = 24  # words of a run
TURNS = 3  # periods that a run holds at least
TOGETHER = 1_000_000  # words that are searched at once


class Level:
    """One string of a grammar; the strings of all levels stand for the same words.

    From level to level, either each stretch of equal symbols becomes one symbol (block
    compression), or pairs of neighbours do whose first symbol lies in one half of the
    alphabet and whose second lies in the other (pair compression).  Equal symbols
    stand for equal words.  Levels are built when a comparison first needs them.
    """

    def __init__(self, symbols: np.ndarray, number: int = 0):
        self.symbols, self.number, self.blocks = symbols, number, number % 2 == 0

    @cached_property
    def starts(self) -> np.ndarray:
        """Where the symbols of the next level start in this one, and where the last ends."""
        if self.blocks:
            goes_on = self.symbols[1:] == self.symbols[:-1]
        else:
            half = np.random.default_rng(self.number).random(int(self.symbols.max()) + 1) < 0.5
            first = half[self.symbols]
            one_way, other_way = first[:-1] & ~first[1:], ~first[:-1] & first[1:]
            goes_on = one_way if one_way.sum() >= other_way.sum() else other_way
        return np.concatenate([[0], np.flatnonzero(~goes_on) + 1, [len(self.symbols)]])

    @cached_property
    def above(self) -> np.ndarray:
        """Which symbol of the next level each one belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    @cached_property
    def next(self) -> Level:
        first, size = self.starts[:-1], np.diff(self.starts)
        symbols, joined = self.symbols[first], size > 1
        second = size[joined] if self.blocks else self.symbols[first[joined] + 1]
        names = np.unique(symbols[joined] << 32 | second, return_inverse=True)[1]
        symbols[joined] = int(self.symbols.max()) + 1 + names
        return Level(symbols, self.number + 1)

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from ``a`` and ``b`` on, where the next level cuts them differently."""
        if not self.blocks:
            return np.ones(len(a), np.int64)
        return np.minimum(self.starts[self.above[a] + 1] - a, self.starts[self.above[b] + 1] - b)

    def differ(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first places from ``a`` and ``b`` on where the symbols differ, for many pairs at once.

        Pairs with equal symbols go on in the next level, once both stand where one of
        its symbols starts.  What differs there differs here after one common stretch.
        """
        a, b = a.copy(), b.copy()
        same = np.flatnonzero(self.symbols[a] == self.symbols[b])
        if not len(same):
            return a, b
        x, y = a[same], b[same]
        inside = (self.starts[self.above[x]] != x) | (self.starts[self.above[y]] != y)
        step = np.where(inside, self.shared(x, y), 0)
        a[same], b[same] = x + step, y + step
        same = same[self.symbols[a[same]] == self.symbols[b[same]]]
        if len(same):
            x, y = (self.starts[z] for z in self.next.differ(self.above[a[same]], self.above[b[same]]))
            step = np.where(self.symbols[x] == self.symbols[y], self.shared(x, y), 0)
            a[same], b[same] = x + step, y + step
        return a, b


class Mirrored(Level):
    """A level read from right to left; its grammar is the same."""

    def __init__(self, plain: Level):
        super().__init__(plain.symbols[::-1], plain.number)
        self.plain = plain

    @cached_property
    def starts(self) -> np.ndarray:
        return len(self.symbols) - self.plain.starts[::-1]

    @cached_property
    def next(self) -> Level:
        return Mirrored(self.plain.next)


def runs(words: np.ndarray, sizes: np.ndarray, shortest: int = SHORTEST, turns: int = TURNS) -> np.ndarray:
    """All runs of several texts: text, start, length and period, in this order.

    ``words`` holds the numbers (from 1) of the words of all texts, one text after the
    other, and ``sizes`` their counts.  Where a run has period q, its words agree with
    those q further on over a stretch of at least ``turns - 1`` periods.  So a grid of
    that width meets each run, and the two-way extension of each match gives its ends.
    """
    order = np.argsort(-sizes, kind="stable")  # long texts first: those that can hold a period lie together
    owner = np.repeat(order, sizes[order] + 1)
    begins = np.concatenate([[1], 1 + np.cumsum(sizes[order] + 1)])
    text = np.zeros(begins[-1], np.int64)  # 0 stands before, between and behind the texts
    where = np.empty(len(sizes), np.int64)
    where[order] = begins[:-1]
    text[np.repeat(where - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(words))] = words
    owner = np.concatenate([[-1], owner])
    level = Level(text)

    found, longest = [], int(sizes.max(initial=0))
    ends = begins[1:] - 1
    for period in range(1, longest // turns + 1):
        needed = max(shortest, turns * period)
        count = int(np.searchsorted(-sizes[order], -needed, side="right"))
        if not count:
            break
        near = slice(0, ends[count - 1] - period, needed - period)
        far = slice(period, ends[count - 1], needed - period)
        hits = np.flatnonzero((text[near] == text[far]) & (owner[near] == owner[far]) & (text[near] > 0))
        found.append(np.stack([hits * (needed - period), np.full(len(hits), period)]))
    a, period = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    last = len(text) - 1
    end = level.differ(a, a + period)[1]
    start = last - Mirrored(level).differ(last - a - period, last - a)[1] + 1
    long = end - start >= np.maximum(shortest, turns * period)
    found = np.unique(np.stack([start, end, period])[:, long], axis=1)  # sorted, so the smallest period comes first
    start, end, period = found[:, np.append(True, np.any(np.diff(found[:2], axis=1) != 0, axis=0))[:found.shape[1]]]
    mine = owner[start]
    out = np.stack([mine, start - where[mine], end - start, period])
    return out[:, np.lexsort(out[::-1])]


def find_runs(docs: DataFrame, shortest: int = SHORTEST, turns: int = TURNS, key: str = "doc_id",
              text: str = "text") -> DataFrame:
    """One row per document: ``key``, runs (start, length and period in words) and collapsed.

    A run is a longest stretch of words that repeats itself after ``period`` words, the
    smallest such number, holds ``turns`` periods and ``shortest`` words at least.
    Runs come by start, then period.  ``collapsed`` has the words that no run holds
    behind its first period, joined by single spaces.

    Whole texts are searched.  A null text counts as empty and has no runs; repeated
    rows and missing keys each give a row of their own.
    """
    ship_package(docs)

    def search(keys: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        words = pa.array([w for t in texts for w in t], pa.binary())
        sizes = np.array([len(t) for t in texts], np.int64)
        numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
        owner, *run = runs(numbers, sizes, shortest, turns)
        first = np.searchsorted(owner, np.arange(len(texts) + 1))
        for doc in np.unique(owner).tolist():
            kept = np.ones(len(texts[doc]), bool)
            for start, length, period in zip(*(x[first[doc]:first[doc + 1]].tolist() for x in run), strict=True):
                kept[start + period:start + length] = False
            texts[doc] = [texts[doc][i] for i in np.flatnonzero(kept)]
        found = pa.ListArray.from_arrays(pa.array(first, pa.int32()),
                                         pa.StructArray.from_arrays([pa.array(x) for x in run], ["start", "length", "period"]))
        return pa.RecordBatch.from_arrays([keys, found, pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())],
                                          ["_id", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, texts = 0, 0, []
            for i, whole in enumerate(batch.column(1)):
                texts.append((whole.cast(pa.binary()).as_py() or b"").split())
                held += len(texts[-1])
                if held >= TOGETHER or i == batch.num_rows - 1:
                    yield search(batch.column(0).slice(first, len(texts)), texts)
                    first, held, texts = i + 1, 0, []

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
            .mapInArrow(run, f"_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
            .withColumnRenamed("_id", key))
