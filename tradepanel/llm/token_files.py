"""Store a corpus as compressed token ids, and read it back by document.

A token folder holds Parquet files in ascending ``doc_id`` order.  Each row is
a segment of whole documents: their ids and lengths, how often each token id
occurs, and the token ids cut into blocks that decode independently of each
other, each with its checksum.
Parquet brings atomic commits and any file system that Spark can reach.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark import TaskContext

from tradepanel.llm import range_coder
from tradepanel.llm.tokens import token_ids
from tradepanel.session import ship_package

SEGMENT = 2 << 20  # ids after which a segment is closed
FORMAT = (
    "part int, before bigint, doc_ids array<bigint>, lengths array<bigint>, counts array<int>, "
    "sizes array<bigint>, checksums array<bigint>, payload binary"
)


def _segment(part: int, before: int, doc_ids: list, texts: list[bytes], vocabulary: int) -> dict:
    ids = np.frombuffer(b"".join(texts), "<u4")
    if len(ids) and ids.max() >= vocabulary:
        raise ValueError("a token id lies outside the vocabulary")
    blocks = np.pad(ids, (0, -len(ids) % range_coder.BLOCK)).reshape(-1, range_coder.BLOCK)
    counts = np.bincount(ids, minlength=vocabulary).astype(np.int32)
    words, sizes = range_coder.encode(blocks, counts)
    return {
        "part": part, "before": before, "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in texts],
        "counts": counts, "sizes": sizes.tolist(), "checksums": [zlib.crc32(b) for b in blocks],
        "payload": words.tobytes(),
    }


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenise every whole text, end it with ``end_id`` and write the folder ``path``, which must be new.

    A null text is an empty one.  Documents without a ``doc_id`` come first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = token_ids(tokenizer)
        vocabulary = max(to_ids.tokenizer.get_vocab_size(), end_id + 1)
        end = np.array([end_id], "<u4").tobytes()
        part, before, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        texts: list[bytes] = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                texts.append(to_ids(text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT:
                    yield _row(_segment(part, before, doc_ids, texts, vocabulary))
                    before, size, doc_ids, texts = before + size, 0, [], []
        if texts:
            yield _row(_segment(part, before, doc_ids, texts, vocabulary))

    ship_package(docs.sparkSession)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, FORMAT).write.parquet(path)


def _row(segment: dict) -> pa.RecordBatch:
    many = pa.list_(pa.int64())
    types = [pa.int32(), pa.int64(), many, many, pa.list_(pa.int32()), many, many, pa.binary()]
    return pa.record_batch([pa.array([v], t) for v, t in zip(segment.values(), types)], names=list(segment))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token folder: ``doc_id``, ``start`` (ids of all before it), ``n_tokens`` and ``ids``.

    Raises an error if a block does not match its checksum.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = np.frombuffer(row["payload"], "<u4")
                blocks = range_coder.decode(words, np.array(row["sizes"]), range_coder.BLOCK, np.array(row["counts"]))
                if [zlib.crc32(block) for block in blocks] != row["checksums"]:
                    raise ValueError(f"damaged token block in part {row['part']}")
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                data = blocks.astype("<u4", copy=False).tobytes()
                ids = [data[4 * (end - n) : 4 * end] for end, n in zip(ends, lengths)]
                n = len(ids)
                yield pa.record_batch(
                    [
                        pa.array([row["part"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["before"] + ends - lengths), pa.array(lengths), pa.array(ids, pa.binary()),
                    ],
                    names=["part", "doc_id", "at", "n_tokens", "ids"],
                )

    ship_package(spark)
    stored = spark.read.schema(FORMAT).parquet(path)
    documents = stored.mapInArrow(decode, "part int, doc_id bigint, at bigint, n_tokens bigint, ids binary")
    # One row per part that was written, so this table stays small.
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return documents.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("at") + F.col("earlier")).alias("start"), "n_tokens", "ids"
    )
