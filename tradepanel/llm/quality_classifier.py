"""Score texts for quality from word vectors that the corpus itself gives, without labels.

Random indexing: every word has a fixed random direction, and its vector is
the sum of the directions of its neighbours over all texts.  A document is
the mean and the spread of its words' vectors and the likeness of neighbours.
A network of two layers, whose probabilities a temperature calibrates, tells
good documents from poor ones.  Words share a table of fixed size by their hash, so the model stays
the same size whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tradepanel.llm import word_hashes
from tradepanel.llm.common import slices
from tradepanel.session import ship_package

BUCKETS, SIZE, HIDDEN = 1 << 15, 32, 24
POOLED = 2 * SIZE + 1  # numbers that stand for a document
REACH = 2  # neighbours on either side
SAMPLE = 20_000  # labelled documents that the network learns from, at most
LIMIT = 3.0  # deviations from the mean at which the network's inputs are cut
PIECE = 50_000  # words pooled in one step
STRIPES = 16  # parts of the word table that are added up apart

_LETTER = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_KIND = np.where(word_hashes.WHITE, 0, np.where(_LETTER, 1, 2)).astype(np.int8)


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every run of letters or of other characters, and where each text's runs start."""
    data, offsets = word_hashes.text_bytes(texts)
    kind = _KIND[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    borders = np.flatnonzero(change)
    starts, ends = borders[:-1], borders[1:]
    words = kind[starts] > 0
    starts, ends = starts[words], ends[words]
    return (word_hashes.hashed_spans(data, starts, ends) % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(starts, offsets)


def _directions() -> tuple[np.ndarray, np.ndarray]:
    """Two places of every bucket's direction, and their signs."""
    draw = np.random.default_rng(17)
    return draw.integers(0, SIZE, (2, BUCKETS)), draw.choice([-1.0, 1.0], (2, BUCKETS))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One vector for every bucket, from the neighbours of its words in all texts.

    A task adds up its texts in a table of ``BUCKETS`` x ``SIZE`` numbers,
    and the tables are added up in Spark.  Eight partitions are merged into
    one, but for small inputs, so that the tables stay small against the
    texts.  The vectors have unit length around their common mean.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    tasks = max(2 * spark.sparkContext.defaultParallelism, texts.rdd.getNumPartitions() // 8)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _directions()
        total = np.zeros(BUCKETS * SIZE)
        for batch in batches:
            for part in slices(batch, "text"):
                words, first = _buckets(part["text"])
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for step in range(1, REACH + 1):
                    near = text[step:] == text[:-step]
                    a, b = words[:-step][near], words[step:][near]
                    for word, other in ((a, b), (b, a)):
                        for place, sign in zip(places, signs):
                            np.add.at(total, word * SIZE + place[other], sign[other])
        for k, stripe in enumerate(total.astype(np.float32).reshape(STRIPES, -1)):
            if stripe.any():
                yield pa.record_batch([pa.array([k]), pa.array([stripe.tobytes()])], names=["stripe", "total"])

    def join(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * SIZE // STRIPES)
        for batch in batches:
            for part in batch["total"]:
                total += np.frombuffer(part.as_py(), np.float32)
        yield pa.record_batch([pa.array([key[0].as_py()]), pa.array([total.astype(np.float32).tobytes()])], names=["stripe", "total"])

    ship_package(spark)
    tables = texts.coalesce(tasks).mapInArrow(add_up, "stripe bigint, total binary")
    vectors = np.zeros((STRIPES, BUCKETS * SIZE // STRIPES), np.float32)
    for row in tables.groupBy("stripe").applyInArrow(join, "stripe bigint, total binary").collect():
        vectors[row[0]] = np.frombuffer(row[1], np.float32)
    vectors = vectors.reshape(BUCKETS, SIZE)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    seen = vectors.any(1)
    vectors[seen] -= vectors[seen].mean(0) if seen.any() else 0
    return vectors


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and deviation of every text's word vectors, and how alike neighbours are; zeros without words."""
    words, first = _buckets(texts)
    totals = np.zeros((len(texts), POOLED))
    for total, start, end in zip(totals, first[:-1], first[1:]):
        for at in range(start, end, PIECE):  # in pieces, whatever the length of a text
            seen = vectors[words[at : min(end, at + PIECE + 1)]]
            own = seen[:PIECE]
            total[:SIZE] += own.sum(0)
            total[SIZE:-1] += np.einsum("ij,ij->j", own, own)
            total[-1] += np.vdot(seen[1:], seen[:-1])
    totals /= np.maximum(np.diff(first), 1)[:, None]
    spread = totals[:, SIZE:-1] - totals[:, :SIZE] ** 2
    totals[:, SIZE:-1] = np.sqrt(np.maximum(spread, 0))
    return totals


@dataclass
class QualityModel:
    """Word vectors and the layers that read a pooled document."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]  # weights and offsets of the first layer, then of the second
    temperature: float = 1.0

    def inputs(self, documents: np.ndarray) -> np.ndarray:
        """Standardised, and cut so that a text of one repeated word doesn't drown its small spread."""
        return np.clip((documents - self.centre) / self.scale, -LIMIT, LIMIT)

    def logits(self, documents: np.ndarray) -> np.ndarray:
        hidden = np.tanh(self.inputs(documents) @ self.layers[0] + self.layers[1])
        return hidden @ self.layers[2] + self.layers[3][0]

    def probabilities(self, documents: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(documents) / self.temperature, -30, 30)))


def _fit(vectors: np.ndarray, documents: np.ndarray, good: np.ndarray, rounds: int = 60, batch: int = 64) -> QualityModel:
    """Learn from four fifths of the documents; the rest sets the temperature."""
    draw = np.random.default_rng(5)
    centre, scale = documents.mean(0), documents.std(0) + 1e-6
    layers = [draw.normal(0, SIZE**-0.5, (POOLED, HIDDEN)), np.zeros(HIDDEN), draw.normal(0, 0.1, HIDDEN), np.zeros(1)]
    model = QualityModel(vectors, centre, scale, layers)
    if len(np.unique(good)) < 2:
        model.layers[2][:], model.layers[3][0] = 0, 30.0 if good.any() else -30.0
        return model
    order = draw.permutation(len(good))
    held, order = order[: len(order) // 5], order[len(order) // 5 :]
    inputs = model.inputs(documents)
    first, second = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    turn = 0
    for _ in range(rounds):
        draw.shuffle(order)
        for at in range(0, len(order), batch):
            own, turn = order[at : at + batch], turn + 1
            hidden = np.tanh(inputs[own] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3][0], -30, 30))) - good[own]) / len(own)
            back = error[:, None] * layers[2] * (1 - hidden * hidden)
            grads = [inputs[own].T @ back + 1e-3 * layers[0], back.sum(0), hidden.T @ error + 1e-3 * layers[2], error.sum(keepdims=True)]
            for layer, mean, square, grad in zip(layers, first, second, grads):
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                layer -= 0.004 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    if len(held):
        logits = model.logits(documents[held])
        signs = np.where(good[held] > 0, 1, -1)
        temperatures = np.geomspace(0.25, 8, 61)
        loss = [np.logaddexp(0, -signs * logits / t).mean() for t in temperatures]
        model.temperature = float(temperatures[np.argmin(loss)])
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Word vectors from all texts, and a network from up to ``sample`` labelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good); rows without a
    label are ignored, and a document labelled more than once is good only if
    every label says so.  The sample is drawn by a hash of the id, and only
    pooled vectors reach the driver.  Without labels every score is 0.
    """
    vectors = word_vectors(docs)
    one = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    drawn = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality")

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = pooled(part["text"], vectors)
                yield pa.record_batch([pa.array(list(rows)), part["quality"].cast(pa.float64())], names=["document", "good"])

    found = texts.mapInArrow(pool, "document array<double>, good double").toArrow()
    if not found.num_rows:
        return _fit(vectors, np.zeros((1, POOLED)), np.zeros(1))
    documents = found["document"].combine_chunks().flatten().to_numpy().reshape(-1, POOLED)
    return _fit(vectors, documents, found["good"].to_numpy())


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality``: the probability, from 0 to 1, that a text is good.  Only the text is looked at."""
    docs = docs.drop("quality")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                quality = model.probabilities(pooled(part["text"], model.vectors))
                yield pa.record_batch([*part.columns, pa.array(quality, pa.float64())], names=[*part.schema.names, "quality"])

    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, StructType([*docs.schema, StructField("quality", DoubleType())]))
