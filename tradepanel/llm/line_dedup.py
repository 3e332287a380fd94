"""Remove passages of lines that occur earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.common import NOT_BLANK, attach, computed_once, indexes
from tradepanel.session import materialize

WINDOW = 3


def _windows(docs: DataFrame, size: int) -> DataFrame:
    """One row per run of ``size`` lines that are not blank, under two hashes of these lines."""
    lines = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_BLANK)).alias("lines")
    )
    run = lambda i: F.slice("lines", i + 1, size)
    hashed = F.transform(
        indexes(F.size("lines") - size + 1),
        lambda i: F.struct(F.xxhash64(run(i)).alias("key"), F.hash(run(i)).alias("check")),
    )
    # The outer form, as for the other the optimizer adds a test for emptiness below, which hashes line by line anew.
    placed = lines.select("doc_id", F.posexplode_outer(hashed).alias("at", "of")).where(F.col("at").isNotNull())
    return placed.select("doc_id", "at", "of.key", "of.check")


def remove_repeated_lines(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Drop every line inside a window of ``size`` lines that starts earlier elsewhere.

    Earlier means a smaller ``doc_id``, or a smaller line number in the same
    document, so the first occurrence stays.  Overlapping windows merge.
    Blank lines count for no window and stay.  Returns the documents with the
    remaining text and ``n_lines_removed``.  A null text stays null; rows
    without a ``doc_id`` and texts of fewer lines stay as they are; rows that
    share a ``doc_id`` lose the same line numbers.
    """
    windows = _windows(docs, size)
    first = windows.groupBy("key", "check").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("n")
    )
    # Written down before the join: then both sides are dealt out for it, and
    # a window that very many documents hold can be split over tasks.
    repeated = materialize(first.where("n > 1").drop("n"))
    later = windows.join(repeated, ["key", "check"]).where(F.struct("doc_id", "at") > F.col("first"))
    found = later.groupBy("doc_id").agg(F.collect_set("at").alias("_windows"))

    # Other columns travel in one, where their names can't clash with those used here.
    others = [name for name in docs.columns if name.lower() not in ("doc_id", "text", "n_lines_removed")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_none"), *others).alias("_others"))
    joined = computed_once(attach(packed, found), {"_lines": F.split("text", "\n")})
    filled = F.filter(indexes(F.size("_lines")), lambda i: F.get("_lines", i).rlike(NOT_BLANK))
    joined = computed_once(joined, {"_filled": F.when(F.col("_windows").isNotNull(), filled)})
    gone = F.array_distinct(
        F.flatten(F.transform("_windows", lambda at: F.array(*[F.get("_filled", at + k) for k in range(size)])))
    )
    joined = computed_once(joined, {"_gone": gone})
    kept = F.transform(F.array_except(indexes(F.size("_lines")), "_gone"), lambda i: F.get("_lines", i))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    removed = F.coalesce(F.size("_gone"), F.lit(0)).cast("bigint")
    removed = F.when(F.col("_gone").isNull(), 0).otherwise(removed)
    result = computed_once(joined, {"text": text, "n_lines_removed": removed})
    own = ("doc_id", "text")
    columns = [name if name.lower() in own else F.col("_others")[name].alias(name) for name in docs.columns
               if name.lower() != "n_lines_removed"]
    return result.select(*columns, "n_lines_removed")
