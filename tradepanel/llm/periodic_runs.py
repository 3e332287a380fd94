"""Find stretches of text that repeat with a period, and keep one period of each.

A text is a row of words.  For every length 1, 2, 4, ... its factors of that
length are numbered, equal ones alike (a dictionary of basic factors): a
factor is a pair of factors of half the length.  A run with a period from
that length to below its double holds a factor that comes again one period
later.  Factors that overlap themselves by half or more stand in arithmetic
progressions; only the last place of such a progression proposes the
distances to the places that follow, which finds every run at a cost in
proportion to the text.  Proposals are extended in both directions with the
same dictionary, and equal runs are counted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tradepanel.llm.common import slices
from tradepanel.session import ship_package

SHORTEST = 12  # words of a run, at least
RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between white space, and where each text's words start (one more entry than texts)."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    words = lists.flatten()
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # white space at an end leaves empty words
    ends = np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))].astype(np.int64)
    return words.filter(pa.array(filled)), np.r_[0, np.cumsum(filled)][ends]


class BasicFactors:
    """Numbers of all factors whose length is a power of two; a factor that occurs once has -1."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.levels: list[np.ndarray] = []
        self.places: list[tuple[np.ndarray, np.ndarray]] = []  # per level: factor and place, in that order
        keys, at, length = words, np.arange(self.size), 1
        while True:
            order = np.argsort(keys, kind="stable")
            keys, at = keys[order], at[order]
            same = keys[1:] == keys[:-1]
            repeated = np.r_[False, same] | np.r_[same, False] if len(keys) else np.zeros(0, bool)
            if not repeated.any():
                return
            factor = np.cumsum(np.r_[True, ~same])[repeated] - 1
            at = at[repeated]
            names = np.full(self.size + 1, -1)  # the last entry stands for what lies behind the text
            names[at] = factor
            self.levels.append(names)
            self.places.append((factor, at))
            at = np.sort(at[at + length < self.size])
            at = at[names[at + length] >= 0]
            keys = names[at] * self.size + names[at + length]
            length *= 2

    def proposals(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and periods, from the level's length to below its double, that a run may have."""
        length, (factor, at) = 1 << level, self.places[level]
        width = 3 * self.size
        keys = factor * width + at
        following = np.r_[np.diff(keys), width]
        last = 2 * following > length
        keys, start = keys[last], at[last]
        first, end = np.searchsorted(factor * width + at, [keys + length, keys + 2 * length])
        count = end - first
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        start = np.repeat(start, count)
        return start, at[np.repeat(first, count) + nth] - start

    def _agreeing(self, a: np.ndarray, b: np.ndarray, backwards: bool) -> np.ndarray:
        """How many words agree from a and b on, or before them."""
        a, b, total = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.levels))):
            names, length = self.levels[level], 1 << level
            step = -length if backwards else 0
            inside = a + step >= 0
            name = names[np.where(inside, a + step, self.size)]
            same = (name >= 0) & (name == names[np.where(inside, b + step, self.size)])
            moved = np.where(same, length, 0)
            total += moved
            a += -moved if backwards else moved
            b += -moved if backwards else moved
        return total

    def runs(self, shortest: int = SHORTEST) -> np.ndarray:
        """Rows of (start, end, period) of all runs, by start and period."""
        found = [np.zeros((0, 3), np.int64)]
        for level in range(len(self.levels)):
            at, period = self.proposals(level)
            start = at - self._agreeing(at, at + period, backwards=True)
            end = at + period + self._agreeing(at, at + period, backwards=False)
            long = end - start >= np.maximum(shortest, 2 * period)
            found.append(np.unique(np.stack([start[long], end[long], period[long]], 1), axis=0))
        rows = np.concatenate(found)
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        smallest = np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(1)][: len(rows)]  # the others are its multiples
        rows = rows[smallest]
        return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _collapsed(texts: pa.Array, shortest: int) -> tuple[pa.Array, pa.Array]:
    """Per text its runs, and the words left when every run keeps one period."""
    words, first = split_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    spelling = words.dictionary_encode()
    codes = spelling.indices.to_numpy().astype(np.int64)
    runs = BasicFactors(text * len(spelling.dictionary) + codes).runs(shortest)  # words of two texts never equal

    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    offsets = np.r_[0, np.cumsum(kept)][first].astype(np.int32)
    lists = pa.ListArray.from_arrays(offsets, words.filter(pa.array(kept)))

    owner = text[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
    columns = [runs[:, 0] - first[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
    rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    listed = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32), rows)
    return listed, pc.binary_join(lists, pa.scalar(" ", pa.large_string()))


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Add ``runs`` and replace ``text`` by its words without the repeats inside runs.

    A run is a stretch of words with smallest period p, at least ``shortest``
    words and two periods long, that cannot be extended.  ``runs`` lists
    start (from 0), length and period, ordered by start and period.  A word
    goes if any run holds it behind that run's first period; the others are
    joined by single spaces.  A null text has no runs and becomes empty.
    Every row is taken by itself, so ids may be missing or repeated; other
    columns are kept, but for one named ``runs``.
    """
    docs = docs.drop("runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                listed, text = _collapsed(part["text"], shortest)
                columns = {**dict(zip(part.schema.names, part.columns)), "text": text.cast(pa.string()), "runs": listed}
                yield pa.record_batch(list(columns.values()), names=list(columns))

    ship_package(docs.sparkSession)
    fields = [StructField(f.name, StringType()) if f.name == "text" else f for f in docs.schema]
    return docs.mapInArrow(run, StructType([*fields, StructField("runs", RUNS)]))
