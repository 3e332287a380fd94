"""Find benchmark passages in documents by winnowed fingerprints.

A text is a row of words; its fingerprints are, for every window of words,
the smallest hash of the short word runs in that window.  Equal windows
have equal fingerprints, so joining the fingerprints of both sides misses no
shared window.  Only windows behind a shared fingerprint are then compared
word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.common import indexes
from tradepanel.operators.common import possibly_in
from tradepanel.session import materialize

WINDOW = 13
RUN = 5  # words hashed together
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BROADCAST_BYTES = 64 << 20  # benchmark windows up to this size go to every executor


def plain_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case and nothing else changed."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.filter(F.split(lower, SEPARATORS), lambda word: word != "")


def _runs(run: int) -> Column:
    return F.transform(
        indexes(F.size("words") - run + 1),
        lambda i: F.xxhash64(F.lit(run), *[F.get("words", i + k) for k in range(run)]),
    )


def _with_fingerprints(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``w<length>``: for every window of that many words its fingerprint, in text order.

    The smallest hash of a window comes from the smallest ones of its two
    halves, which may overlap.  Each step is a column of its own, so that no
    hash is computed twice.
    """
    others = texts.columns
    runs = {run: f"_runs{run}" for run in {min(RUN, length) for length in lengths}}
    texts = texts.withColumns({name: _runs(run) for run, name in runs.items()})
    for length in lengths:
        name, count, width = runs[min(RUN, length)], length - min(RUN, length) + 1, 1
        while width < count:
            step = min(width, count - width)
            halves = F.zip_with(name, F.slice(name, step + 1, F.size(name)), lambda a, b: F.least(a, b))
            width += step
            name = f"_smallest{length}_{width}"
            texts = texts.withColumn(name, halves)
        whole = F.greatest(F.size("words") - length + 1, F.lit(0))
        texts = texts.withColumn(f"w{length}", F.slice(name, 1, whole))
    return texts.select(*others, *[f"w{n}" for n in lengths])


def _distinct_prints(length: int) -> Column:
    """The fingerprints of one window length, each once, marked with that length."""
    return F.transform(
        F.array_distinct(f"w{length}"), lambda p: F.struct(F.lit(length).alias("length"), p.alias("print"))
    )


def _candidate_spans(length: int) -> Column:
    """Place and words of every window whose fingerprint is among ``prints``."""
    listed = lambda i: F.array_contains(
        "prints", F.struct(F.lit(length).alias("length"), F.get(f"w{length}", i).alias("print"))
    )
    return F.transform(
        F.filter(indexes(F.size(f"w{length}")), listed),
        lambda i: F.struct(i.alias("at"), F.slice("words", i + 1, length).alias("words")),
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct window of the items, with the items that hold it; a shorter item is one window."""
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    return (
        items.withColumn("length", length)
        .withColumn("at", F.explode(indexes(F.size("words") - F.col("length") + 1)))
        .select("length", "item_id", F.slice("words", F.col("at") + 1, F.col("length")).alias("words"))
        .groupBy("length", "words")
        .agg(F.collect_set("item_id").alias("items"))
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document the words that lie in benchmark windows, and the items these come from.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of
    any window), ``item_ids`` (as strings, sorted; items without an id count
    for ``n_hit`` only) and ``contaminated``: a twentieth of the words or
    more are hit.  Null and empty texts have no words; an empty benchmark
    hits nothing.  Rows that share a ``doc_id``, or have none, are each
    measured by their own text.
    """
    # A row is known by its id and text, so that missing and repeated ids find their own hits.
    key = ["_id", "_text"]
    docs = docs.select(
        "doc_id", "text",
        F.coalesce("doc_id", F.xxhash64(F.lit("no id"), "text")).alias("_id"), F.xxhash64("text").alias("_text"),
    )
    counted = docs.select("doc_id", *key, F.size(plain_words(F.col("text"))).cast("bigint").alias("n_words"))
    windows = materialize(_benchmark_windows(benchmark, window))
    size = F.octet_length(F.array_join("words", " ")) + 16 * (F.size("words") + F.size("items")) + 64
    sizes = dict(windows.groupBy("length").agg(F.sum(size)).collect())  # at most ``window`` rows
    small = F.broadcast if sum(sizes.values()) <= BROADCAST_BYTES else (lambda df: df)
    lengths = sorted(sizes)
    if not lengths:
        none = F.lit(0).cast("bigint")
        empty = F.array().cast("array<string>")
        return counted.select("doc_id", "n_words", none.alias("n_hit"), empty.alias("item_ids"), F.lit(False).alias("contaminated"))

    def fingerprints(texts: DataFrame) -> DataFrame:
        prints = F.concat(*[_distinct_prints(n) for n in lengths])
        others = [name for name in texts.columns if name != "words"]
        return _with_fingerprints(texts, lengths).select(*others, F.explode(prints).alias("of"))

    known = fingerprints(windows.select("words")).select("of.length", "of.print").distinct()
    texts = docs.select(*key, "text")
    with_words = lambda df: df.withColumn("words", plain_words(F.col("text"))).drop("text")
    shared = materialize(
        fingerprints(with_words(texts))
        .select(*key, "of.length", "of.print")
        .join(small(known), ["length", "print"], "left_semi")
        .groupBy(*key)
        .agg(F.collect_set(F.struct("length", "print")).alias("prints"))
    )

    # Extend: compare the words of the windows behind the shared fingerprints.  Few documents have any, so the
    # texts of the others are left out before the join.
    matching = possibly_in(texts, shared, "_id").join(shared, key)
    candidates = _with_fingerprints(with_words(matching), lengths)
    spans = F.concat(*[_candidate_spans(n) for n in lengths])
    hits = (
        candidates.select(*key, F.explode(spans).alias("span"))
        .select(*key, "span.at", "span.words")
        .join(small(windows.select("words", "length", "items")), "words")
    )
    by_doc = hits.groupBy(*key).agg(
        F.collect_set(F.struct("at", "length")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    word_positions = F.flatten(
        F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1))
    )
    found = by_doc.select(
        *key,
        F.size(F.array_distinct(word_positions)).cast("bigint").alias("n_hit"),
        F.sort_array(F.transform("items", lambda item: item.cast("string"))).alias("item_ids"),
    )
    none = F.coalesce(F.col("n_hit"), F.lit(0).cast("bigint"))
    return (
        counted.join(found, key, "left")
        .drop(*key)
        .withColumns({"n_hit": none, "item_ids": F.coalesce("item_ids", F.array().cast("array<string>"))})
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )
