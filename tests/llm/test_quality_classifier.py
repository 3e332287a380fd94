"""The quality classifier on made-up texts: poor ones have symbols behind their words or repeat a word."""

import random

import numpy as np
import pyarrow as pa

from tradepanel.llm import quality_classifier as quality


def test_held_out_texts_are_told_apart(spark):
    draw = random.Random(2)
    rows = []
    for i in range(900):
        words = [f"w{int(draw.paretovariate(0.7)) % 500}x" for _ in range(draw.randint(20, 80))]
        if i % 6 == 0:
            words = [w + draw.choice(["###", "%%", "&&&"]) for w in words] if i % 4 else words[:1] * 60
        rows.append((i, " ".join(words), int(i % 6 > 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, good int").repartition(3)
    model = quality.train(table, table.where("doc_id % 5 != 0").selectExpr("doc_id", "good as quality"))
    held = quality.score(table.where("doc_id % 5 = 0").withColumnRenamed("good", "quality_label"), model).collect()
    right = sum((r.quality >= 0.3) == (r.quality_label == 1) for r in held)
    assert right >= 0.95 * len(held) and all(0 <= r.quality <= 1 for r in held)


def test_odd_texts_and_labels(docs, no_docs, rows):
    labels = docs.selectExpr("doc_id", "if(doc_id = 0, null, 1) as quality")
    model = quality.train(docs, labels.union(labels))  # repeated, and one class only
    scored = quality.score(docs.selectExpr("*", "'x' as quality"), model).collect()
    assert len(scored) == len(rows) and all(r.quality > 0.99 and r.toxicity == 2 for r in scored)
    assert quality.score(no_docs, quality.train(no_docs, labels)).count() == 0


def test_pooled_vectors_equal_their_definition():
    texts = ["ab, cd ab", None, "", "é é!", "x"]
    vectors = np.random.default_rng(1).normal(size=(quality.BUCKETS, quality.SIZE)).astype(np.float32)
    words, first = quality._buckets(pa.array(texts))
    assert np.diff(first).tolist() == [4, 0, 0, 3, 1] and words[0] == words[3] and words[4] == words[5]
    found = quality.pooled(pa.array(texts), vectors)
    seen = vectors[words[:4]].astype(float)
    expected = [*seen.mean(0), *seen.std(0), sum(a @ b for a, b in zip(seen, seen[1:])) / 4]
    assert np.allclose(found[0], expected, atol=1e-5) and not found[1:3].any()
