"""Runs that change a store: whole commits, fetching, repairs and item updates.

All payload bodies and items below are invented for the tests.
"""

from __future__ import annotations

import json
import os

import pytest
import support
from test_ingest import  body, quote, snapshots
from tradepanel.operators import audit
from tradepanel.sources import payloads as P
from tradepanel.sources.commits import ADDED, REMOVED, REPLACING, WHOLE, CommitLog


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_commits_add_replace_remove_and_restart(spark, scratch_dir):
    table = lambda *rows: spark.createDataFrame(rows, "k int, v string")
    log, schema = CommitLog(spark, scratch_dir), table((1, "a")).schema
    read = lambda after=None: rows_of(log.read("t", table((1, "a"), (1, "a"), (2, "b")), schema, ["k"], after))
    assert read() == [(1, "a"), (1, "a"), (2, "b")]
    log.commit([("t", ADDED, table((3, "c"))), ("other", ADDED, table((9, "z")))])
    log.commit([("t", REPLACING, table((1, "A"), (4, "d")))])
    assert read() == [(1, "A"), (2, "b"), (3, "c"), (4, "d")] and read(after=1) == [(1, "A"), (4, "d")]
    log.commit([("t", REMOVED, table((4, "")).select("k")), ("t", ADDED, table((4, "new")))], seen=3)
    assert read() == [(1, "A"), (2, "b"), (3, "c"), (4, "new")]
    assert log.commit([("t", WHOLE, table((5, "e")))]) == 4 and read() == [(5, "e")]
    assert log.state()["notes"] == {"seen": 3}


def test_text_behind_a_body_fails_it_and_the_last_entry_wins(spark):
    good = body({"1": quote(high=7)})
    twice = good[:-2] + ', "1": ' + json.dumps(quote(high=3)) + "}}"
    bodies = [good, good + "] oops", good + "} oops", good + ' , "b": 1', good + " \n", good + "," + good, twice]
    found = {r.body: r.failed for r in P.decode_snapshots(snapshots(spark, [(2, b, i) for i, b in enumerate(bodies)])).collect()}
    assert [found[b] for b in bodies] == [False, True, True, True, False, True, False]
    assert [r.avgHighPrice for r in audit.landed_quotes(snapshots(spark, [(2, twice, 1)])).collect()] == [3]


def runs_at():
    from tradepanel.plans.jobs import RUN_TIME

    return RUN_TIME
