"""Group near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.llm import golay
from tradepanel.session import materialize, ship_package

SHINGLE = 3
DISTANCE = 3  # the most bits that the Golay keys cover
SMALL_GROUP = 8


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """64-bit majority of the XXH64 hashes (seed 42) of all word shingles, A-Z in lower case.

    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    import xxhash

    words = text.lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    runs = zip(*[words[k:] for k in range(shingle)]) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        part = hashes[at : at + 100_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def as_hex(column: str) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lpad(F.lower(F.hex(column)), 16, "0")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            found = np.array([fingerprint(text.as_py() or b"", shingle) for text in texts], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(found.view(np.int64))], names=["doc_id", "print"])

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, print bigint")


def _group_links(prints: np.ndarray, distance: int) -> tuple[list, list]:
    """Links that connect a group as all its links would, one per fingerprint at most."""
    left, ends, others = prints, [], []
    while len(left):
        near, left = left[:1], left[1:]
        while len(near) and len(left):  # all that the fingerprints found so far reach
            start, near = near[0], near[1:]
            close = np.bitwise_count(left ^ start) <= distance
            found, left = left[close], left[~close]
            ends.append(np.full(len(found), start))
            others.append(found)
            near = np.concatenate([near, found])
    return ends, others


def _links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked fingerprints among rows sorted by key."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[first, len(keys)])
    size = np.repeat(sizes, sizes)
    ends, others = [], []
    for shift in range(1, SMALL_GROUP):
        a, b = prints[:-shift], prints[shift:]
        close = (keys[:-shift] == keys[shift:]) & (size[shift:] <= SMALL_GROUP) & (np.bitwise_count(a ^ b) <= distance)
        ends.append(a[close])
        others.append(b[close])
    for k in np.flatnonzero(sizes > SMALL_GROUP):
        more = _group_links(prints[first[k] : first[k] + sizes[k]], distance)
        ends += more[0]
        others += more[1]
    return np.concatenate(ends), np.concatenate(others)


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits.

    Fingerprints meet under shared Golay keys.  Where many share one, enough
    of their links are returned to connect them, not every pair.
    """
    if distance > DISTANCE:
        raise ValueError(f"the keys find fingerprints up to {DISTANCE} bits apart")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["print"].to_numpy()
            for at in range(0, len(values), 5_000):
                part = values[at : at + 5_000]
                rows, keys = golay.keys(part.view(np.uint64))
                yield pa.record_batch([pa.array(keys), pa.array(part[rows])], names=["key", "print"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the last key, which may go on

        def result() -> pa.RecordBatch:
            rows = [np.concatenate(x) for x in zip(*waiting)]
            a, b = _links(rows[0], rows[1].view(np.uint64), distance)
            return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            keys, values = batch["key"].to_numpy(), batch["print"].to_numpy()
            cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if cut:
                waiting.append((keys[:cut], values[:cut]))
                yield result()
                waiting = []
            waiting.append((keys[cut:], values[cut:]))
        if waiting:
            yield result()

    by_key = prints.mapInArrow(keyed, "key bigint, print bigint").repartition("key").sortWithinPartitions("key")
    return by_key.mapInArrow(meet, "a bigint, b bigint").distinct()


def components(pairs: DataFrame) -> DataFrame:
    """Connected components: ``node`` and ``root``, the smallest node reachable, for all nodes but the roots.

    Alternately hangs the larger and the smaller neighbours of every node on
    its smallest one, until nothing moves; the rounds grow with the logarithm
    of the longest path.
    """

    def hang(edges: DataFrame, onto: str) -> DataFrame:
        least = F.least("u", F.min("v").over(Window.partitionBy("u")))
        edges = edges.withColumn("least", least)
        if onto == "larger":
            moved = edges.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        else:
            both = F.explode(F.array("u", "v"))
            moved = edges.select(both.alias("u"), F.col("least").alias("v")).where("u > v")
        return moved.distinct()

    edges = materialize(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        mirrored = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = materialize(hang(hang(mirrored, "larger"), "smaller"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``: the smallest ``doc_id`` that links reach from the document.

    Fingerprints within ``distance`` bits are linked; equal ones always.
    Equal fingerprints are compared once, however many documents share them.
    Null and blank texts share fingerprint 0.  Rows without a ``doc_id`` take
    part, but name a component only if no other document is in it.
    """
    prints = materialize(fingerprints(docs, shingle))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = components(links(distinct.select("print"), distance))
    rooted = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    named = rooted.withColumn("component_id", F.min("first").over(Window.partitionBy("root")))
    # Written down, so that the join can split a fingerprint that very many documents share.
    return prints.join(materialize(named.select("print", "component_id")), "print").select("doc_id", "print", "component_id")
