"""The corpus jobs over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.llm import (
    centroid_clustering, decontaminate, line_dedup, packing, periodic_runs, personal_data, quality, quality_classifier,
    simhash, substring_dedup, token_files, toxicity,
)
from tradepanel.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the standard policy's verdict for every document."""
    entries = quality.ledger(_table(spark, folder, "documents"))
    base_failed = ~quality.passes(quality.BASE)
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & quality.passes(quality.STANDARD)).alias("kept"),
        "failed_rules",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it repeats benchmark passages, and whether that contaminates it."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the three-line windows that occur earlier, with the lines it lost."""
    cleaned = line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "n_lines_removed")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", simhash.as_hex("print").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every tokenised document, or piece of one, in training sequences of 2,048 tokens."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def stored_token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and list what each document holds there."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many lie in 20-word passages seen earlier, and a digest of the rest."""
    cleaned = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by a checksum of the id, is held out for testing."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, and how many of the certain spans are of each kind."""
    found = personal_data.find(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == personal_data.KINDS.index(kind)))
    return found.select(
        "doc_id", *[count(kind).cast("bigint").alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(personal_data.listed("certain"), 256).alias("base_sha256"), personal_data.listed("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels, by a checksum of the id, is held out for testing."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_classifier.train(docs, labels.where(~held_out))
    return quality_classifier.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"),
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the longest one, and digests of all runs and of what is kept."""
    found = periodic_runs.collapse_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shortness"), r["start"], r["period"])))
    return found.select("*", longest.alias("longest")).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.shortness")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.shortness div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, its distance to the centroid, and how tight the cluster is."""
    return centroid_clustering.cluster_vectors(_table(spark, folder, "embeddings"))
