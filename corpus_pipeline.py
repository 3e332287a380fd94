"""Prepare the documents of a corpus for training, stage by stage.

``STAGES`` lists the stages in order.  Each takes the documents that the one
before kept, and is written as Parquet before the next begins, so a lost
executor or a restart repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.llm import decontaminate, line_dedup, packing, simhash, toxicity
from tradepanel.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifier does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    return scored.where("toxicity < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of three lines seen earlier; a document left without a word goes."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    emptied = (F.col("n_lines_removed") > 0) & (F.btrim("text", F.lit(" \t\n\x0b\f\r")) == "")
    cleaned = cleaned.where(~F.coalesce(emptied, F.lit(False)))
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_lines_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", changed)
    return cleaned.select(docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in ``_row``, since ids can be missing or repeated.

    Written down, so that the numbers stay the same however often they are read.
    """
    path = scratch_path(spark, "numbered-documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies: the one with the smallest id, or any if none has one."""
    numbered = _numbered(spark, docs)
    texts = numbered.select(F.col("_row").alias("doc_id"), "text")
    groups = simhash.near_duplicates(texts, shingle=3, distance=3).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = numbered.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    kept = first.select("first._row")
    return numbered.join(kept, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that do not repeat benchmark passages."""
    numbered = _numbered(spark, docs)
    texts = numbered.select(F.col("_row").alias("doc_id"), "text")
    found = decontaminate.contamination(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    contaminated = found.where("contaminated").select(F.col("doc_id").alias("_row"))
    return numbered.join(contaminated, "_row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and give every piece its place in a training sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(docs, tokenizer)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
