"""Score texts for toxicity with a small convolutional network over hashed words.

A word's embedding is the sum of those of its hash and of the hash of its
first letters, so unseen endings of a known stem still count.  Filters of
one, two and three words run over the text, each keeps its maximum, and a
logistic layer turns the maxima into a score.  A threshold per language,
recognised from common words in the text, is then moved to 0.5.  The network
learns from a bounded sample; the thresholds rest on all labels of a tenth of
the documents, which it never sees while learning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tradepanel.llm import word_hashes
from tradepanel.session import ship_package

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 14, 12, 16, (1, 2, 3)
STEM_BYTES = 4
SAMPLE = 3_000  # labelled texts of each class that the network learns from, at most
STEP_WORDS = 40_000
BINS = 16  # logits are counted in steps of one part in so many
POOLED = 50  # texts that the counts of all languages together stand for beside each language's own
UNSURE = 0.5  # how far a text's logit may be off when thresholds are set

# Frequent function words by language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "with", "is", "that", "for"),
    "fr": ("le", "la", "les", "et", "des", "une", "est", "dans"),
    "de": ("der", "die", "und", "das", "mit", "von", "ist", "nicht"),
    "es": ("el", "los", "las", "que", "del", "con", "por", "una"),
}

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of every word and of its stem, where each text starts, and the language of each text.

    Every text ends with padding as long as the widest filter reaches, so no
    filter sees two texts.  Padding is bucket 0.
    """
    data, offsets = word_hashes.text_bytes(texts)
    starts, ends = word_hashes.word_spans(data, offsets, _APART)
    data = _LOWER[data]
    word = word_hashes.hashed_spans(data, starts, ends)
    stem = word_hashes.hashed_spans(data, starts, np.minimum(ends, starts + STEM_BYTES))
    first = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    common = np.zeros((len(texts), len(COMMON_WORDS)), np.int64)
    for k, known in enumerate(_common_hashes()):
        common[:, k] = np.bincount(text[np.isin(word, known)], minlength=len(texts))
    padding = WIDTHS[-1]
    at = np.arange(len(word)) + text * padding
    rows = np.zeros((len(word) + padding * len(texts), 2), np.int32)
    rows[at] = np.stack([word, stem ^ np.uint64(1)], 1) % np.uint64(BUCKETS - 1) + np.uint64(1)
    return rows, first + np.arange(len(texts) + 1) * padding, common.argmax(1)


def _common_hashes() -> list[np.ndarray]:
    return [word_hashes.words(pa.array([" ".join(known)]))[0] for known in COMMON_WORDS.values()]


@dataclass
class ToxicityModel:
    """Weights of the network and the score that counts as toxic in each language."""

    embeddings: np.ndarray
    filters: np.ndarray  # one column of weights for each filter and word it sees
    bias: np.ndarray
    output: np.ndarray
    offset: float
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(COMMON_WORDS)))

    @classmethod
    def untrained(cls, seed: int = 7) -> ToxicityModel:
        draw = np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, 0.3, shape).astype(np.float32)
        embeddings = normal(BUCKETS, SIZE) / 6  # small, so that words never learnt stay quiet
        embeddings[0] = 0
        return cls(embeddings, normal(SIZE, FILTERS * sum(WIDTHS)), np.zeros(FILTERS * len(WIDTHS), np.float32),
                   normal(FILTERS * len(WIDTHS)), 0.0)

    def maxima(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of every filter in every text, and the word where it starts."""
        texts = len(first) - 1
        best = np.full((texts, FILTERS * len(WIDTHS)), -np.inf, np.float32)
        place = np.zeros(best.shape, np.int64)
        reach = WIDTHS[-1] - 1
        usable = len(rows) - reach
        for a in range(0, max(usable, 0), STEP_WORDS):  # in pieces, whatever the length of a text
            b = min(a + STEP_WORDS, usable)
            part = rows[a : b + reach]
            seen = (self.embeddings[part[:, 0]] + self.embeddings[part[:, 1]]) @ self.filters
            response, column = np.empty((b - a, best.shape[1]), np.float32), 0
            for k, width in enumerate(WIDTHS):
                total = seen[: b - a, column : column + FILTERS].copy()
                for step in range(1, width):
                    total += seen[step : b - a + step, column + step * FILTERS : column + (step + 1) * FILTERS]
                response[:, k * FILTERS : (k + 1) * FILTERS] = total
                column += width * FILTERS
            some = np.arange(np.searchsorted(first, a, "right") - 1, min(np.searchsorted(first, b), texts))
            cuts = np.maximum(first[some], a) - a
            top = np.maximum.reduceat(response, cuts)
            better = top > best[some]
            best[some] = np.maximum(top, best[some])
            if self.learning:
                for i, cut, end in zip(some, cuts, np.r_[cuts[1:], b - a]):
                    place[i] = np.where(better[i - some[0]], a + cut + response[cut:end].argmax(0), place[i])
        return best + self.bias, place

    learning = False

    def logits(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.maximum(self.maxima(rows, first)[0], 0) @ self.output + self.offset

    def scores(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        rows, first, language = _word_rows(texts)
        return 1 / (1 + np.exp(-np.clip(self.logits(rows, first) - self.thresholds[language], -30, 30)))

    def fit(self, texts: pa.Array, toxic: np.ndarray, steps: int = 600, batch: int = 48) -> None:
        """Learn the weights from a sample of labelled texts."""
        rows, first, _ = _word_rows(texts)
        order = np.arange(len(toxic))
        parts = [self.embeddings, self.filters, self.bias, self.output]
        squares = [np.full(p.shape, 1e-6, np.float32) for p in parts]
        self.learning = True
        for turn in range(-(-steps * batch // len(order))):
            order = np.random.default_rng(turn).permutation(order)
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                sizes = first[chosen + 1] - first[chosen]
                own = np.concatenate([rows[first[i] : first[i + 1]] for i in chosen])
                start = np.r_[0, np.cumsum(sizes)]
                peaks, place = self.maxima(own, start)
                active = np.maximum(peaks, 0)
                error = 1 / (1 + np.exp(-np.clip(active @ self.output + self.offset, -30, 30))) - toxic[chosen]
                error = (error / len(chosen)).astype(np.float32)
                back = error[:, None] * self.output * (peaks > 0)
                grads = [np.zeros_like(p) for p in parts[:2]] + [back.sum(0), error @ active + 1e-4 * self.output]
                column = 0
                for k, width in enumerate(WIDTHS):
                    flow, where = back[:, k * FILTERS : (k + 1) * FILTERS], place[:, k * FILTERS : (k + 1) * FILTERS]
                    for step in range(width):
                        pair = own[np.minimum(where + step, len(own) - 1)]
                        seen = self.embeddings[pair[..., 0]] + self.embeddings[pair[..., 1]]
                        lane = slice(column + step * FILTERS, column + (step + 1) * FILTERS)
                        grads[1][:, lane] += np.einsum("tf,tfs->sf", flow, seen)
                        change = flow[..., None] * self.filters[:, lane].T[None]
                        np.add.at(grads[0], pair[..., 0], change)
                        np.add.at(grads[0], pair[..., 1], change)
                    column += width * FILTERS
                grads[0][0] = 0
                for part, square, grad in zip(parts, squares, grads):
                    square += grad * grad
                    part -= 0.05 * grad / np.sqrt(square)
                self.offset -= 0.5 * float(error.sum())
        self.learning = False

    def calibrate(self, counts: np.ndarray) -> None:
        """Set each language's threshold from rows of language, logit, label and number of texts."""
        language, logits, toxic, n = counts.T
        pooled = n * POOLED / max(n.sum(), 1)
        for k in range(len(COMMON_WORDS)):
            self.thresholds[k] = _threshold(logits, toxic, pooled + n * (language == k))


def _threshold(logits: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """The logit at which F1 is best if every text's own logit is a little unsure, so that no single text decides."""
    if not (weights * toxic).any():
        return 0.0
    cuts = np.arange(-30, 30, 1 / 8)
    above = 1 / (1 + np.exp(np.clip((cuts[:, None] - logits) / UNSURE, -50, 50)))
    f1 = 2 * above @ (weights * toxic) / (above @ weights + weights @ toxic)
    return float(np.median(cuts[f1 >= f1.max() - 1e-3]))


def _logit_counts(texts: DataFrame, model: ToxicityModel) -> np.ndarray:
    """How many texts have which language, logit (rounded) and label: a few thousand rows, however many texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, first, language = _word_rows(part["text"])
                steps = np.round(np.clip(model.logits(rows, first), -30, 30) * BINS).astype(np.int64)
                yield pa.record_batch({"language": language, "step": steps, "toxic": part["toxic"].cast(pa.int64())})

    ship_package(texts.sparkSession)
    rows = texts.select("text", "toxic").mapInArrow(run, "language bigint, step bigint, toxic bigint")
    counts = rows.groupBy("language", "step", "toxic").count().collect()
    return np.array([(r.language, r.step / BINS, r.toxic, r["count"]) for r in counts], float).reshape(-1, 4)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit the network on whole labelled texts, up to ``sample`` of each class, then set the thresholds.

    ``labels`` has ``doc_id`` and ``toxic``; a document labelled more than
    once is toxic if one label says so.  A hash of the id sets a tenth of the
    labels aside for the thresholds and draws the sample from the others.
    With labels of one class only to learn from, every score is that class.
    """
    one = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    aside = F.pmod(F.xxhash64(F.lit("aside"), "doc_id"), F.lit(10)) == 0
    learnt = one.where(~aside)
    classes = [row[0] for row in learnt.select("toxic").distinct().collect()]
    model = ToxicityModel.untrained()
    if len(classes) < 2:
        model.output[:], model.offset = 0, 30.0 if 1 in classes else -30.0
        return model
    drawn = [learnt.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in classes]
    texts = docs.select("doc_id", "text")
    table = texts.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("text", "toxic").toArrow()
    model.fit(table["text"].combine_chunks(), table["toxic"].to_numpy().astype(np.float32))
    model.calibrate(_logit_counts(texts.join(one.where(aside), "doc_id"), model))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1; from 0.5 on a text counts as toxic.  Only the text is looked at."""
    docs = docs.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.record_batch(
                    [*part.columns, pa.array(model.scores(part["text"]), pa.float64())], names=[*part.schema.names, "toxicity"]
                )

    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, StructType([*docs.schema, StructField("toxicity", DoubleType())]))
