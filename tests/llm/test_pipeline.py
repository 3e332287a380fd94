"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

import random

import corpus_pipeline


def test_stages_take_missing_and_repeated_ids(spark, scratch_dir):
    """Made-up texts: two groups of copies, unique ones without an id, and a benchmark passage without an id."""
    draw = random.Random(3)
    a, b, c, d, e, passage = (" ".join(f"w{draw.randint(0, 9_999)}" for _ in range(60)) for _ in range(6))
    rows = [(7, a), (7, a), (3, a), (None, a), (None, b), (None, b), (None, c), (5, d), (5, e), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, scratch_dir)
    key = lambda row: (row[0] or 0, row[1])
    expected = [(3, a), (None, b), (None, c), (5, d), (5, e), (None, passage)]
    assert sorted(map(tuple, kept.collect()), key=key) == sorted(expected, key=key)

    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, kept, scratch_dir)
    assert sorted(map(tuple, clean.collect()), key=key) == sorted(expected[:-1], key=key)
