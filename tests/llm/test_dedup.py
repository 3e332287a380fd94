"""Deduplication against plain searches over all texts."""

import re

import numpy as np
import pytest

from tradepanel.llm import golay, line_dedup, simhash, substring_dedup
from tradepanel.operators.common import possibly_in

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("block_bytes", [3_000, 6 << 20])
def test_repeated_passages_go_whatever_the_blocks(docs, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block_bytes)
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs, window=20).collect()}
    seen = set()
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                keep[at : at + 20] = [False] * 20
            seen.add(window)
        left = " ".join(w for w, k in zip(words, keep) if k)
        row = found[doc_id]
        assert (row.text, row.n_words, row.n_removed) == (None if text is None else left, len(words), keep.count(False))
        assert (row._lines, row.source) == ("kept", dict((r[0], r[2]) for r in rows)[doc_id])
    assert len(found) == len(rows)


@pytest.mark.parametrize("block_bytes", [300, 6 << 20])
def test_of_a_passage_in_rows_without_an_id_one_stays(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block_bytes)
    passage = " ".join(f"w{i}" for i in range(30))
    texts = [(None, f"{passage} end{i}", i) for i in range(12)] + [(7, f"{passage} seven{i}", i) for i in range(12)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, n_words int").repartition(3)
    for ids, kept_in in (("doc_id is null", 1), ("true", 1), ("doc_id = 7", 1)):
        left = substring_dedup.remove_repeated_passages(docs.where(ids)).collect()
        assert len(left) == docs.where(ids).count() and {r.n_words for r in left} == {31}
        assert sum("w5" in (r.text or "") for r in left) == kept_in
    assert {r.doc_id for r in left if "w5" in r.text} == {7}


def test_repeated_lines_keep_their_first_place(docs, rows):
    result = line_dedup.remove_repeated_lines(docs)
    assert sorted(result.columns) == sorted(docs.columns)
    found = {r.doc_id: r for r in result.collect()}
    seen = set()
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if WORD.search(line)]
        gone = set()
        for at in range(len(filled) - 2):
            window = tuple(lines[i] for i in filled[at : at + 3])
            if window in seen:
                gone |= set(filled[at : at + 3])
            seen.add(window)
        left = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        assert (found[doc_id].text, found[doc_id].n_lines_removed) == (None if text is None else left, len(gone))
        assert found[doc_id]._lines == "kept"


def test_golay_keys_meet_up_to_three_bits():
    draw = np.random.default_rng(3)
    prints = draw.integers(0, 1 << 63, 300, dtype=np.uint64)
    for bits in range(4):
        near = prints.copy()
        for i in range(len(near)):
            for bit in draw.choice(64, bits, replace=False):
                near[i] ^= np.uint64(1) << np.uint64(bit)
        mine, theirs = (set(zip(*map(np.ndarray.tolist, golay.keys(x)))) for x in (prints, near))
        assert {i for i, _ in mine & theirs} == set(range(300))


def test_near_duplicates_are_the_components_of_all_close_pairs(docs, rows):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {doc_id: simhash.fingerprint((text or "").encode()) for doc_id, text, _ in rows}
    root = {doc_id: doc_id for doc_id in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert {k: r.component_id for k, r in found.items()} == root
    assert {k: r.print % (1 << 64) for k, r in found.items()} == prints


def test_a_crowded_key_still_connects_all(spark):
    """Two hundred fingerprints in a chain of single bits, and one apart from them."""
    chain = [0]
    for i in range(40):
        chain.append(chain[-1] ^ 1 << i)
    prints = spark.createDataFrame([(p,) for p in [*chain, (1 << 62) - 1 - (1 << 50)]], "print bigint")
    roots = simhash.components(simhash.links(prints)).collect()
    assert {r.node for r in roots} == set(chain) - {0} and {r.root for r in roots} == {0}


def test_empty_tables(no_docs):
    assert substring_dedup.remove_repeated_passages(no_docs).count() == 0
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0


def test_a_bitmap_drops_rows_that_cannot_match(spark):
    wanted = spark.range(0, 3000, 7).withColumnRenamed("id", "doc_id")
    rows = spark.range(5000).selectExpr("id as doc_id", "'x' as text").union(spark.sql("select null, 'y'"))
    kept = {r.doc_id for r in possibly_in(rows, wanted, "doc_id").collect()}
    assert set(range(0, 3000, 7)) <= kept and len(kept) < 450
    assert possibly_in(rows, wanted.where("false"), "doc_id").count() == 0
