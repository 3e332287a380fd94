"""Ingest on small stores built here: calendar, work hours, payload outcomes, writes and re-runs.

All payload bodies below are invented for the tests.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tradepanel import schemas
from tradepanel.operators import ingest as I
from tradepanel.sources import payloads as P
from tradepanel.sources.store import PriceStore, SchemaMismatch
from tradepanel.streaming.snapshot_stream import SnapshotStream, read_snapshot_stream

T0 = datetime(2022, 1, 1, tzinfo=timezone.utc)
E0 = int(T0.timestamp())
AS_OF = T0 + timedelta(days=1, hours=4, minutes=30)  # calendar: hours 0..4


def hour(h):
    return T0 + timedelta(hours=h)


def quote(high=10, hv=1, low=9, lv=1):
    return {"avgHighPrice": high, "highPriceVolume": hv, "avgLowPrice": low, "lowPriceVolume": lv}


def body(data):
    return json.dumps({"data": data})


def landed(minutes):
    return T0 + timedelta(days=2, minutes=minutes)


def make_store(spark, root, price_hours=(0, 1), blacklist_hours=(3,)):
    store = PriceStore(spark, root)
    prices = [(1, 10, 1, 9, 1, hour(h)) for h in price_hours]
    spark.createDataFrame(prices, schemas.PRICES).write.parquet(store.path("prices"))
    spark.createDataFrame([(1, "one", "", False, None, None, None, 1, "")], schemas.CATALOGUE).write.parquet(
        store.path("catalogue")
    )
    if blacklist_hours is not None:
        rows = [(hour(h), E0 + 3600 * h) for h in blacklist_hours]
        spark.createDataFrame(rows, schemas.BLACKLIST).write.parquet(store.path("blacklist"))
    return store


def snapshots(spark, rows):
    """Rows of (hour, body, landing minute)."""
    return spark.createDataFrame([(E0 + 3600 * h, b, landed(m)) for h, b, m in rows], schemas.SNAPSHOTS)


SNAPSHOT_ROWS = [
    (0, body({"1": quote()}), 1),  # stored hour: ignored
    (2, body({"1": quote(high=11), "2": quote(high=20)}), 2),
    (2, '{"error": "bad gateway"}', 3),
    (2, body({"1": quote(high=12)}), 5),  # later landing wins for item 1
    (4, '{"error": "upstream timeout"}', 4),
    (4, '{"data": {"1": {"avgHi', 6),  # cut off: not JSON
    (5, body({"1": quote()}), 7),  # outside the calendar
]


def test_calendar_ends_one_day_before_the_run(spark):
    hours = I.calendar_hours(spark, datetime(2022, 1, 2, 2, 30, tzinfo=timezone.utc)).orderBy("timestamp").collect()
    assert [r["timestamp"] for r in hours] == [1640995200, 1640998800, 1641002400]
    assert I.calendar_hours(spark, datetime(2021, 12, 31, tzinfo=timezone.utc)).count() == 0


def test_work_hours_skip_stored_and_blacklisted(spark, scratch_dir):
    store = make_store(spark, scratch_dir)
    work = I.missing_hours(I.calendar_hours(spark, AS_OF), store.prices(), store.blacklist())
    assert sorted(r["timestamp"] for r in work.collect()) == [E0 + 7200, E0 + 4 * 3600]


def test_absent_blacklist_reads_as_empty(spark, scratch_dir):
    store = make_store(spark, scratch_dir, blacklist_hours=None)
    assert store.blacklist().count() == 0 and store.blacklist().schema == schemas.BLACKLIST


def test_scan_rejects_a_retyped_column(spark, scratch_dir):
    path = os.path.join(scratch_dir, "prices.parquet")
    spark.createDataFrame([(1, 1.5)], "item_id bigint, avgHighPrice double").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        PriceStore(spark, scratch_dir).prices()


def test_payload_statuses(spark):
    rows = [
        (0, body({"1": quote()}), 1),
        (0, body({}), 2),
        (0, body({"1": {"avgHighPrice": None, "highPriceVolume": 0, "avgLowPrice": 5, "lowPriceVolume": 3}}), 3),
        (0, '{"error": "x"}', 4),
        (0, "not json", 5),
        (0, "not json", 5),  # exact repeat counts once
    ]
    got = sorted((r["status"], r["n_quotes"], r["n_complete"]) for r in P.classify_payloads(snapshots(spark, rows)).collect())
    assert got == [("empty", 0, 0), ("error", 0, 0), ("not_json", 0, 0), ("ok", 1, 1), ("one_sided", 1, 0)]


def test_equal_landing_prefers_the_greater_body(spark):
    a = body({"1": quote(high=30)})
    b = body({"1": quote(high=40)})
    decoded = P.decode_snapshots(snapshots(spark, [(2, a, 1), (2, b, 1)]))
    winner = I.latest_quotes(decoded).collect()[0]["avgHighPrice"]
    assert winner == (30 if a > b else 40)


def test_mapping_keeps_text_exactly(spark):
    pages = spark.createDataFrame(
        [(landed(0), 0, '[{"id": 7, "name": "Cafe\\u0301  x"}, {"id": 8, "name": "Café"}]')], schemas.MAPPING_PAGES
    )
    names = {r["id"]: r["name"] for r in P.parse_item_mapping(pages).collect()}
    assert names == {7: "Café  x", 8: "Café"}


def _write_parts(spark, folder, rows, parts, start=0):
    for i, chunk in enumerate(parts, start):
        snapshots(spark, [rows[j] for j in chunk]).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_stream_matches_the_batch_update_across_restarts(spark, scratch_dir):
    store = make_store(spark, os.path.join(scratch_dir, "store"))
    source = os.path.join(scratch_dir, "landing")
    order = [[3, 6], [1], [5, 0], [2, 4]]
    _write_parts(spark, source, SNAPSHOT_ROWS, order[:2])
    stream = SnapshotStream(store, os.path.join(scratch_dir, "state"), AS_OF)
    files = source + "/*/*.parquet"
    stream.start(read_snapshot_stream(spark, files, max_files_per_trigger=1)).awaitTermination()
    first = stream.quotes().count()
    _write_parts(spark, source, SNAPSHOT_ROWS, order[2:], start=2)  # land later, then restart
    stream.start(read_snapshot_stream(spark, files, max_files_per_trigger=1)).awaitTermination()
    batch = I.plan_update(store.prices(), store.blacklist(), snapshots(spark, SNAPSHOT_ROWS), AS_OF)
    key = ["item_id", "datetime"]
    assert sorted(map(tuple, stream.quotes().orderBy(key).collect())) == sorted(map(tuple, batch.new_rows.orderBy(key).collect()))
    assert first <= stream.quotes().count()
    logged = stream.payloads().count()
    stream._write_batch(snapshots(spark, SNAPSHOT_ROWS[:3]), 0)  # a replayed batch overwrites its own folder
    assert stream.payloads().count() <= logged
    assert stream.publish() == (2, 0)
    assert stream.publish() == (0, 0)
    assert store.prices().where(F.col("datetime") == F.lit(hour(2))).count() == 2
    late = snapshots(spark, [(2, body({"1": quote(high=12), "7": quote(high=70)}), 30)])
    late.write.parquet(os.path.join(source, "part9"))
    stream.start(read_snapshot_stream(spark, files)).awaitTermination()
    assert stream.publish() == (2, 0)  # a quote that the replayed batch had lost, and the item that was missing
    assert store.prices().where("item_id = 7").count() == 1


def test_fetch_lands_responses_and_failures(spark):
    from tradepanel.sources.fetch import fetch_snapshots

    answer = body({"1": quote()})
    second, third = E0 + 7200, E0 + 3 * 3600

    def fetcher(timestamp):  # an invented service: hour 2 answers twice, hour 3 fails
        if timestamp == third:
            raise TimeoutError("no answer")
        return [answer] * (2 if timestamp == second else 1)

    hours = spark.createDataFrame([(E0 + 3600 * h,) for h in (1, 2, 3)], "timestamp bigint")
    landed_rows = fetch_snapshots(hours, fetcher, max_concurrent=2)
    assert landed_rows.schema == schemas.SNAPSHOTS
    statuses = sorted((r["timestamp"], r["status"]) for r in P.classify_payloads(landed_rows).collect())
    assert [s for _, s in statuses].count("error") == 1 and len(statuses) >= 3


def test_mirror_fetcher_reads_one_body_per_line(scratch_dir):
    from tradepanel.sources.fetch import mirror_fetcher

    folder = os.path.join(scratch_dir, f"timestamp={E0}")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as handle:
        handle.write(body({}) + "\n" + body({"1": quote()}) + "\n")
    fetch = mirror_fetcher("file:" + scratch_dir)
    assert len(fetch(E0)) == 2 and fetch(E0 + 3600) == []


def test_a_mirror_on_a_remote_file_system_is_read(spark, scratch_dir):
    """The view file system has paths that only Spark's readers can open."""
    from tradepanel.sources.fetch import mirror_fetcher, read_mirror

    bodies = [(E0, body({})), (E0, body({"1": quote()})), (E0 + 3600, body({}))]
    landed = spark.createDataFrame(bodies, "timestamp bigint, body string")
    landed.write.partitionBy("timestamp").text(f"{scratch_dir}/mirror")
    spark.conf.set("fs.viewfs.mounttable.mirrors.link./in", f"file://{scratch_dir}")
    hours = spark.createDataFrame([(E0,), (E0 + 7200,)], "timestamp bigint")
    found = read_mirror(hours, "viewfs://mirrors/in/mirror")
    assert found.columns == schemas.SNAPSHOTS.names
    assert sorted((r.timestamp, r.body) for r in found.collect()) == sorted(bodies[:2])
    with pytest.raises(ValueError):
        mirror_fetcher("viewfs://mirrors/in/mirror")
    with pytest.raises(FileNotFoundError):
        mirror_fetcher(f"{scratch_dir}/none")(E0)


def test_a_part_file_of_another_shape_is_rejected(spark, scratch_dir):
    path = f"{scratch_dir}/prices.parquet"
    good = spark.createDataFrame([], schemas.PRICES)
    good.write.parquet(path)
    PriceStore(spark, scratch_dir).prices()
    good.withColumnRenamed("avgLowPrice", "low").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        PriceStore(spark, scratch_dir).prices()
