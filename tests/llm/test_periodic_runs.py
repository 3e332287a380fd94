"""Periodic runs against a version that tries every start and period."""

import itertools
import random
import re

import numpy as np

from tradepanel.llm import periodic_runs


def plain(words: list, shortest: int = 12) -> list[tuple[int, int, int]]:
    found: dict = {}
    n = len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start < n - period:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)  # periods ascend, so multiples come later
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def kept(words: list, runs: list) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def runs_of(letters, shortest):
    rows = periodic_runs.BasicFactors(np.array(letters)).runs(shortest)
    return [(a, b - a, p) for a, b, p in rows.tolist()]


def test_all_short_rows_of_two_and_many_of_three_letters():
    for n in range(13):
        for letters in itertools.product((0, 1), repeat=n):
            assert runs_of(letters, 2) == plain(letters, 2), letters
    draw = random.Random(1)
    for _ in range(1500):
        letters = [draw.randrange(3) for _ in range(draw.randint(1, 9))] * draw.randint(1, 5)
        letters = letters[: draw.randint(1, 40)] + letters[: draw.randint(0, 40)]
        assert runs_of(letters, 2) == plain(letters, 2), letters


def test_periods_inside_periods():
    inner = [0, 0, 1] * 4 + [0, 0]
    for letters in (inner * 2, inner * 3 + [0], ([0] * 30 + [1]) * 3, [0] * 700, (inner * 3 + [2]) * 4):
        assert runs_of(letters, 2) == plain(letters, 2)


def test_documents_keep_one_period(spark, docs, rows):
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs.selectExpr("*", "1 as runs")).collect()}
    assert len(found) == len(rows)
    for doc_id, text, source in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = [(0, 160, 1)] if text and text.startswith("ab ab") else plain(words)
        assert list(map(tuple, found[doc_id].runs)) == expected and found[doc_id].source == source
        assert found[doc_id].text == kept(words, expected)
    assert sum(len(r.runs) for r in found.values()) > 0
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0
