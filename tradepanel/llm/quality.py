"""Quality rules kept as a ledger: one bit and one measurement per rule and document.

The rules run once over the texts.  A policy is a named choice of rules: it
reads only the failure bits, so a new version, or a question such as "what
would we keep without this rule", never touches the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.common import NOT_BLANK, computed_once, covered, indexes, words

PHRASE = 3  # words in a phrase that may repeat


@dataclass(frozen=True)
class Rule:
    name: str
    bit: int
    failed: Column


@dataclass(frozen=True)
class Policy:
    version: str
    rules: tuple[str, ...]


def rules() -> list[Rule]:
    """The rules over the measurements.  A rule keeps its bit for good; new rules take new bits."""
    c = F.col
    return [
        Rule("too_short", 0, c("n_words") < 50),
        Rule("repeated_phrases", 1, 100 * c("n_repeat_words") > 50 * c("n_words")),
        Rule("symbols", 2, 10 * c("n_symbols") > c("n_words")),
        Rule("shouting", 3, 2 * c("n_capitals") > c("word_chars")),
        Rule("exclamations", 4, 10 * c("n_exclamations") > c("n_words")),
        Rule("repeated_lines", 5, 10 * c("n_dup_lines") > 3 * c("n_lines")),
        Rule("odd_word_length", 6, (c("word_chars") < 2 * c("n_words")) | (c("word_chars") > 20 * c("n_words"))),
    ]


BASE = Policy("base", ("too_short", "repeated_phrases"))
STANDARD = Policy("2027-01", ("too_short", "repeated_phrases", "symbols", "shouting", "exclamations", "odd_word_length"))


def measurements(docs: DataFrame) -> DataFrame:
    """Measure every whole text; a null or blank text measures zero throughout."""
    text = F.coalesce("text", F.lit(""))
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = docs.select(
        "doc_id",
        words(F.col("text")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_BLANK)).alias("lines"),
        without(r"[#*$%&|<>]").cast("bigint").alias("n_symbols"),
        without(r"\p{Lu}").cast("bigint").alias("n_capitals"),
        without(r"!").cast("bigint").alias("n_exclamations"),
    )
    word = F.col("words")
    phrases = F.transform(
        indexes(F.size(word) - PHRASE + 1), lambda i: F.xxhash64(*[F.get(word, i + k) for k in range(PHRASE)])
    )
    counted = lines.select(
        "doc_id",
        F.size(word).cast("bigint").alias("n_words"),
        F.aggregate(word, F.lit(0).cast("bigint"), lambda total, w: total + F.length(w)).alias("word_chars"),
        "n_symbols",
        "n_capitals",
        "n_exclamations",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        phrases.alias("phrases"),
    )
    # Only texts in which some phrase repeats have theirs sorted, to find where.
    placed = F.sort_array(F.transform("phrases", lambda phrase, i: F.struct(phrase.alias("phrase"), i.alias("at"))))
    repeats = F.size(F.array_distinct("phrases")) < F.size("phrases")
    ordered = counted.withColumn("placed", F.when(repeats, placed)).drop("phrases")
    at = F.col("placed")
    same = lambda phrase, i: F.coalesce(F.get(at, i)["phrase"] == phrase, F.lit(False))
    repeated = F.filter(at, lambda x, i: same(x["phrase"], i - 1) | same(x["phrase"], i + 1))
    starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    n_repeat = F.coalesce(covered(starts, PHRASE), F.lit(0)).cast("bigint")
    return computed_once(ordered, {"n_repeat_words": n_repeat}).drop("placed")


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: its measurements and ``failed_rules``, a bit for every rule that it fails."""
    bits = [F.when(rule.failed, F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("bigint") for rule in rules()]
    return measurements(docs).withColumn("failed_rules", reduce(lambda a, b: a.bitwiseOR(b), bits))


def mask(policy: Policy) -> int:
    bits = {rule.name: 1 << rule.bit for rule in rules()}
    return sum(bits[name] for name in policy.rules)


def passes(policy: Policy) -> Column:
    """True if a ledger row fails no rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(policy)).cast("bigint")) == 0


def ablations(entries: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that would be kept without it.

    The ledger is first counted by failure bits, of which there are few, so
    no text and no document row is read per rule.
    """
    failed = F.col("failed_rules").bitwiseAND(F.lit(mask(policy)).cast("bigint"))
    by_bits = entries.groupBy(failed.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    chosen = F.array(*[
        F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << rule.bit).cast("bigint").alias("bit"))
        for rule in rules() if rule.name in policy.rules
    ])
    hit = F.col("bits").bitwiseAND(F.col("of.bit")) != 0
    return by_bits.withColumn("of", F.explode(chosen)).groupBy(F.col("of.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("of.bit"), F.col("n"))), F.lit(0)).alias("n_failed_alone"),
    )
