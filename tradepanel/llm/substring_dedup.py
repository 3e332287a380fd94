"""Remove passages that occur earlier in the corpus, by relative Lempel-Ziv factors.

The corpus is dealt into reference blocks of whole documents.  A block is
indexed by the suffixes of its texts, and each document is parsed greedily
into factors: the longest stretches copied from earlier text.  A factor of
``window`` words or more is a duplicate span.  Where one ends, the parse goes
on with the first window across its end, so a copy that continues from
another source is still found.

Between blocks, text meets by anchor: the smallest hash of the short runs in
a window.  Only stretches of windows whose anchor occurs in several blocks
leave their block, and there each window at its first place only.  So a
passage that very many documents share meets once per block, not once per
document.  The stretches under an anchor are indexed and parsed in the same
way; a long copy between blocks thus comes as one factor per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepanel.llm import word_hashes
from tradepanel.llm.factors import greedy_factors
from tradepanel.session import ship_package

WINDOW = 20
RUN = 5
BLOCK_BYTES = 6 << 20


class Block:
    """The documents of a block in order, with a hash and an anchor for each window."""

    def __init__(self, table: pa.Table, window: int):
        # Documents that share an id are put in order by their texts.
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        ids = self.table["doc_id"].combine_chunks() if len(table) else pa.array([], pa.int64())
        self.order = ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        texts = self.table["text"].combine_chunks() if len(table) else pa.array([], pa.string())
        hashes, self.first = word_hashes.words(texts)
        self.counts = np.diff(self.first)
        n = max(0, len(hashes) - window + 1)
        document = np.repeat(np.arange(len(self.counts)), self.counts)
        self.start = np.flatnonzero(document[:n] == document[window - 1 :]) if n else np.zeros(0, np.int64)
        self.document = document[self.start]
        self.hash = word_hashes.runs(hashes, window)[self.start]
        least, width, count = word_hashes.runs(hashes, RUN), 1, window - RUN + 1
        while width < count:
            step = min(width, count - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        self.anchor = least[self.start]

    def factors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and length of each stretch copied from earlier in this block."""
        begins = np.r_[True, np.diff(self.start) != 1][: len(self.start)]
        at, n_windows, _ = greedy_factors(self.hash, begins)
        return self.start[at], n_windows + window - 1

    def repeated(self) -> np.ndarray:
        """Windows that start earlier in this block."""
        order = np.argsort(self.hash, kind="stable")
        same = self.hash[order][1:] == self.hash[order][:-1]
        later = np.zeros(len(order), bool)
        later[order[1:][same]] = True
        return later


def _shared_stretches(table: pa.Table, anchors: pa.Table, window: int) -> pa.Table:
    """Neighbouring windows under one anchor that other blocks have too, each window at its first place only."""
    block = Block(table, window)
    known = np.sort(anchors["anchor"].to_numpy().view(np.uint64))
    at = np.minimum(np.searchsorted(known, block.anchor), max(len(known) - 1, 0))
    send = np.flatnonzero((known[at] == block.anchor if len(known) else np.zeros(len(at), bool)) & ~block.repeated())
    start, anchor = block.start[send], block.anchor[send]
    new = np.r_[True, (np.diff(start) != 1) | (anchor[1:] != anchor[:-1]) | (np.diff(block.document[send]) != 0)][: len(send)]
    head = np.flatnonzero(new)
    row = block.document[send][head]
    bounds = np.r_[head, len(send)].astype(np.int32)
    hashes = pa.Array.from_buffers(
        pa.binary(), len(head), [None, pa.py_buffer(bounds * 8), pa.py_buffer(block.hash[send].tobytes())]
    )
    name = table["block"][0].as_py() if len(table) else 0
    return pa.table({
        "anchor": pa.array(anchor[head].view(np.int64)), "block": pa.array(np.full(len(head), name)),
        "doc_order": pa.array(block.order[row]), "row": pa.array(row.astype(np.int32)),
        "start": pa.array(start[head] - block.first[row]), "hashes": hashes,
    })


def _factors(table: pa.Table, window: int) -> pa.RecordBatch:
    """Parse stretches of windows into the longest copies of earlier documents' stretches under the same anchor."""
    table = table.sort_by([(name, "ascending") for name in ("anchor", "doc_order", "block", "row", "start")])
    hashes = table["hashes"].combine_chunks()
    sizes = pc.binary_length(hashes).to_numpy() // 8
    head = np.cumsum(sizes) - sizes
    begins = np.zeros(int(sizes.sum()), bool)
    begins[head] = True
    at, n_windows, source = greedy_factors(np.frombuffer(b"".join(hashes.to_pylist()), np.uint64), begins)
    stretch = lambda places: np.searchsorted(head, places, "right") - 1
    copied, origin = stretch(at), stretch(source)
    column = lambda name, rows: table[name].to_numpy()[rows]
    return pa.record_batch({
        "block": column("block", copied), "row": column("row", copied),
        "start": column("start", copied) + at - head[copied], "n_words": n_windows + window - 1,
        "source_doc": column("doc_order", origin), "source_start": column("start", origin) + source - head[origin],
    })


def _factor_stretches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Parse anchor by anchor; rows come sorted by anchor."""
    waiting: list[pa.RecordBatch] = []  # the last anchor may go on in the next batch
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
        if cut or (waiting and len(anchors) and waiting[-1]["anchor"][-1].as_py() != anchors[0]):
            yield _factors(pa.Table.from_batches([*waiting, batch.slice(0, cut)]), window)
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield _factors(pa.Table.from_batches(waiting), window)


def _without_spans(table: pa.Table, factors: pa.Table, window: int) -> pa.Table:
    """The documents of a block without the words that its own repeats and the factors cover."""
    block = Block(table, window)
    change = np.zeros(block.first[-1] + 1, np.int32)
    elsewhere = block.first[factors["row"].to_numpy()] + factors["start"].to_numpy()
    for start, n_words in (block.factors(window), (elsewhere, factors["n_words"].to_numpy())):
        np.add.at(change, start, 1)
        np.add.at(change, start + n_words, -1)
    keep = np.cumsum(change)[:-1] == 0
    texts = []
    for text, a, b in zip(block.table["text"].cast(pa.large_binary()), block.first, block.first[1:]):
        text = text.as_py()
        found = (text or b"").split()
        if not keep[a:b].all():
            found = [word for word, stays in zip(found, keep[a:b].tolist()) if stays]
        texts.append(None if text is None else b" ".join(found))
    kept = np.add.reduceat(np.r_[keep, False].astype(np.int64), block.first[:-1]) * (block.counts > 0) if len(texts) else block.counts
    return pa.table({
        "doc_id": block.table["doc_id"], "text": pa.array(texts, pa.binary()).cast(pa.string()),
        "n_words": pa.array(block.counts.astype(np.int64)), "n_removed": pa.array((block.counts - kept).astype(np.int64)),
        "others": block.table["others"],
    })


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word inside a window of ``window`` words that also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or before it in the
    same one.  All windows are judged on the texts as given.  Returns
    ``doc_id``, ``text`` (the words that stay, joined by single spaces),
    ``n_words``, ``n_removed``, and the other columns as they are; they give
    way to these names.  A null text stays null and has no words.  Documents
    without a ``doc_id`` count as last.  Rows that share a ``doc_id``, or
    have none, each stay a row; of equal passages in them, one is kept.
    """
    if window < RUN:
        raise ValueError(f"a window has {RUN} words at least")
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    # All steps read the same shuffle of the texts, so they are dealt out once.
    name = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("bigint")
    further = [c for c in docs.columns if c.lower() not in ("doc_id", "text", "n_words", "n_removed")]
    others = F.struct(*further) if further else F.lit(None).cast("boolean")
    dealt = docs.select(name.alias("block"), F.col("doc_id").cast("bigint").alias("doc_id"), "text", others.alias("others"))

    def anchors(table: pa.Table) -> pa.Table:
        found = np.unique(Block(table, window).anchor).view(np.int64)
        return pa.table({"anchor": found, "block": pa.array(np.full(len(found), table["block"][0].as_py()))})

    indexed = dealt.groupBy("block").applyInArrow(anchors, "anchor bigint, block bigint")
    shared = (
        indexed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("anchor"))).where("n > 1").select("block", "anchor")
    )
    stretches = (
        dealt.groupBy("block")
        .cogroup(shared.groupBy("block"))
        .applyInArrow(
            lambda texts, known: _shared_stretches(texts, known, window),
            "anchor bigint, block bigint, doc_order bigint, row int, start bigint, hashes binary",
        )
    )
    factors = (
        stretches.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            lambda batches: _factor_stretches(batches, window),
            "block bigint, row int, start bigint, n_words bigint, source_doc bigint, source_start bigint",
        )
    )
    cleaned = (
        dealt.groupBy("block")
        .cogroup(factors.groupBy("block"))
        .applyInArrow(
            lambda texts, found: _without_spans(texts, found, window),
            T.StructType.fromDDL("doc_id bigint, text string, n_words bigint, n_removed bigint").add(dealt.schema["others"]),
        )
    )
    return cleaned.select("doc_id", "text", "n_words", "n_removed", *(["others.*"] if further else []))
