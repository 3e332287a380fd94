"""Quality rules, contamination, toxicity and personal data on small texts."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradepanel.llm import decontaminate, personal_data, quality, toxicity


def test_measurements(docs, rows):
    found = {r.doc_id: r for r in quality.ledger(docs).collect()}
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places: dict = {}
        for i in range(len(words) - 2):
            places.setdefault(tuple(words[i : i + 3]), []).append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert found[rows[-1][0]].n_dup_lines == 5


def test_policies_read_only_the_bits(spark):
    ledger = spark.createDataFrame([(1, 0), (2, 1), (3, 3), (4, 4)], "doc_id bigint, failed_rules bigint")
    kept = {r.doc_id for r in ledger.where(quality.passes(quality.BASE)).collect()}
    assert kept == {1, 4}
    found = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality.ablations(ledger, quality.BASE).collect()}
    assert found == {"too_short": (2, 1), "repeated_phrases": (1, 0)}


def test_contamination_matches_every_window(spark, docs, rows):
    """Items taken from the documents, one shorter than a window, one null and one without words."""
    whole = rows[10][1].split()
    items = [(1, " ".join(whole[40:70]).upper()), (2, "TWO  words!"), (3, None), (4, "..."), (5, " ".join(whole[50:63]))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    plain = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows: dict = {}
    for item, text in items:
        words = plain(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(str(item))
    found = {r.doc_id: r for r in decontaminate.contamination(docs, benchmark).collect()}
    for doc_id, text, _ in rows:
        words, hit, held = plain(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    held |= ids
        row = found[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(held))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    assert sum(r.n_hit > 0 for r in found.values()) > 2
    assert decontaminate.contamination(docs, benchmark.where("false")).where("n_hit > 0").count() == 0


def test_contamination_by_row_where_ids_are_missing_or_repeated(spark):
    """Made-up texts: the same benchmark passage in rows without an id and in one of two that share an id."""
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(None, passage), (None, "clean one"), (4, passage + " more"), (4, "clean two"), (None, passage), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    benchmark = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    found = sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in decontaminate.contamination(docs, benchmark).collect())
    assert found == [(0, 0, 0), (0, 2, 0), (0, 20, 20), (0, 20, 20), (4, 2, 0), (4, 21, 20)]


def test_thresholds_follow_each_language():
    """Counts made up for the test: toxic texts score above 1 in the first language and above -2 in the second."""
    logits = {0: (0.5, 1.5), 1: (-2.5, -1.5)}
    counts = [(k, pair[label], label, 1_000) for k, pair in logits.items() for label in (0, 1)]
    model = toxicity.ToxicityModel.untrained()
    model.calibrate(np.array(counts, float))
    assert 0.5 < model.thresholds[0] < 1.5 and -2.5 < model.thresholds[1] < -1.5
    model.calibrate(np.zeros((0, 4)))
    assert not model.thresholds.any()


def test_toxicity_learns_held_out_texts(spark):
    """Invented texts: those with an insult from a made-up list are toxic."""
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.concat(F.lit("w"), F.pmod(F.xxhash64("doc_id", i), F.lit(300)))))
    insult = F.element_at(F.array(*map(F.lit, ["grumpo", "fizzard", "blorkish"])), (F.col("doc_id") % 3 + 1).cast("int"))
    toxic = (F.col("doc_id") % 4 == 0).cast("int")
    texts = spark.range(800).withColumnRenamed("id", "doc_id").select(
        "doc_id", toxic.alias("toxic"), F.when(toxic == 1, F.concat_ws(" ", text, insult, text)).otherwise(text).alias("text")
    )
    model = toxicity.train(texts, texts.where("doc_id % 5 != 0").select("doc_id", "toxic"))
    held = toxicity.score(texts.where("doc_id % 5 = 0"), model).collect()
    right = sum((r.toxicity >= 0.5) == (r.toxic == 1) for r in held)
    assert right >= 0.95 * len(held)


def test_toxicity_takes_odd_texts(docs, no_docs, rows):
    labels = docs.selectExpr("doc_id", "1 as toxic")
    model = toxicity.train(docs, labels)  # one class only
    scores = toxicity.score(docs, model).select("toxicity").collect()
    assert len(scores) == len(rows) and all(r.toxicity > 0.99 for r in scores)
    assert toxicity.score(no_docs, toxicity.train(docs, labels.where("false"))).count() == 0


def test_personal_data(spark):
    """Addresses and numbers are invented; the card number is a common test number."""
    texts = ["é a.b@c.org, 10.0.0.1 and 300.1.1.1", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "+1 (212) 555-0100!", None, "", "x@y.z" * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = personal_data.find(docs)
    listed = {r.doc_id: r.s for r in found.select("doc_id", personal_data.listed("certain").alias("s")).collect()}
    assert [listed[i] for i in range(5)] == ["email:2:11,ip:13:21", "card:5:24", "phone:0:17", "", ""]
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[0] == "é [email], [ip] and 300.1.1.1" and clean[2] == "[phone]!" and clean[3] is None


@pytest.mark.parametrize("every", [1, 50])
def test_loose_personal_data_is_found_however_common(spark, every):
    """Addresses and numbers are made up for the test; every so many documents hold them."""
    loose = ["ann (at) example (dot) org", "bo.li [at] example.com", "(212) 555-0100", "212-555-0101"]
    other = ["4829301842", "2021-03-04", "52.5200066", "1234567890123456"]
    text = lambda i: f"we saw {loose[i // every % 4]}. Then order {other[i % 4]} came" if i % every == 0 else f"order {other[i % 4]} came"
    docs = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id bigint, text string")
    found = {r.doc_id: r.s for r in personal_data.find(docs).select("doc_id", personal_data.listed("spans").alias("s")).collect()}
    for i in range(400):
        span = loose[i // every % 4]
        kind = "email" if "at" in span else "phone"
        assert found[i] == (f"{kind}:7:{7 + len(span)}" if i % every == 0 else ""), text(i)


def test_words_before_a_number_decide(spark):
    """Numbers are made up; one form stands for a phone number or for something else."""
    other = ["order 415-203-9981 shipped", "ref 030-555-1234 ok", "isbn 978-316-1484", "batch 800-100-2000 and lot 300-400-5000"]
    phones = ["call 212-555-0100", "please phone (212) 555-0100 now"]
    docs = spark.createDataFrame(list(enumerate(other + phones)), "doc_id bigint, text string")
    found = {r.doc_id: len(r.spans) for r in personal_data.find(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 0, 4: 1, 5: 1}


def test_redaction_takes_missing_and_repeated_ids(spark):
    """Made-up addresses in rows without an id, with the same one, and beside a column named like the spans."""
    rows = [(None, "to a.b@c.org"), (1, "see 10.0.0.1 there"), (1, "x@y.org and z@y.org"), (1, None), (None, "none")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'kept' as spans")
    clean = personal_data.redact(docs)
    assert clean.columns == docs.columns
    expected = [(1, "[email] and [email]"), (1, "see [ip] there"), (1, None), (None, "none"), (None, "to [email]")]
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=str) == sorted(expected, key=str)
