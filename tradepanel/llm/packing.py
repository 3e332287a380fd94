"""Pack tokenised documents into training sequences, best fit decreasing.

Documents of equal length are interchangeable, so the packing is decided on
the number of pieces of each length: at most ``capacity`` numbers, however
many documents there are.  The resulting plan says where the first, second,
... piece of each length goes, and Spark carries it out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tradepanel.llm.tokens import token_ids
from tradepanel.session import materialize, ship_package

CAPACITY = 2048


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise every whole text, end it with ``end_id`` and cut what exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit).  All pieces of a
    cut document but the first are full.  A null text is an empty one.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                n = len(ids) // 4
                first = n % capacity or capacity
                bounds = [0, *range(first, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                size += len(ids)
                if size > 8 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    return pa.record_batch([pa.array(column, t) for column, t in zip(zip(*rows), types.values())], names=list(types))


class OpenBins:
    """Bins by remaining capacity, in a segment tree that finds the tightest fit in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)  # a node is set if a bin is open below it
        self.bins: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]  # runs of (first bin, count)

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity that still takes ``length``."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:  # climb while there is nothing to the right
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        return node - self.leaves

    def put(self, room: int, first: int, count: int) -> None:
        self.bins[room].append((first, count))
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, room: int, most: int) -> tuple[int, int]:
        """Remove up to ``most`` neighbouring bins of this remaining capacity."""
        first, count = self.bins[room].pop()
        taken = min(most, count)
        if taken < count:
            self.bins[room].append((first + taken, count - taken))
        elif not self.bins[room]:
            node = room + self.leaves
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node >>= 1
                self.filled[node] = 0
        return first, taken


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best fit decreasing for ``counts[length]`` pieces of each length.

    Returns rows of (length, first, bin, offset, each): from the ``first``-th
    piece of that length on, ``each`` pieces go to every bin from ``bin`` on,
    starting at ``offset``.  Bins in the same state are filled in one step,
    to the same result as piece by piece.
    """
    bins, steps, opened = OpenBins(capacity), [], 0
    for length in sorted(counts, reverse=True):
        done, left = 0, counts[length]
        while left:
            room = bins.tightest(length)
            if room is None:
                room, new = capacity, -(-left // (capacity // length))
                bins.put(room, opened, new)
                opened += new
            each = min(room // length, left)  # after the first piece, the same bin is the tightest
            first, count = bins.take(room, left // each)
            steps.append((length, done, first, capacity - room, each))
            if room > each * length:
                bins.put(room - each * length, first, count)
            done, left = done + each * count, left - each * count
    return np.array(steps, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Every sequence is filled without gaps from offset 0.  Other columns are
    kept; pass the ids along to write sequences, or leave them out where only
    the places matter.  The pieces are written down once, as the packing
    reads them twice.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset")).withColumn("_part", F.spark_partition_id())
    by_part = pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_part.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    counts = {row[0]: row[1] for row in by_part.groupBy("length").agg(F.sum("_n")).collect()}  # one row per length
    steps = plan(counts, capacity)
    steps = steps[np.lexsort((steps[:, 1], steps[:, 0]))]
    keys = steps[:, 0] << 40 | steps[:, 1]  # room for 2^40 pieces of one length

    nth = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece"))
    numbered = pieces.withColumn("_nth", nth).join(earlier, ["length", "_part"])
    numbered = numbered.withColumn("_rank", (F.col("_nth") - 1 + F.col("_earlier")).cast("bigint"))
    kept = [name for name in pieces.columns if name != "_part"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[name].to_numpy() for name in ("length", "_rank"))
            step = steps[np.searchsorted(keys, length << 40 | rank, "right") - 1]
            along, within = np.divmod(rank - step[:, 1], step[:, 4])
            columns = [batch[name] for name in kept]
            places = [pa.array(step[:, 2] + along), pa.array(step[:, 3] + within * length)]
            yield pa.record_batch(columns + places, names=[*kept, "sequence_id", "offset"])

    schema = numbered.select(*kept).schema.add("sequence_id", LongType()).add("offset", LongType())
    return numbered.select(*kept, "_rank").mapInArrow(place, schema)
