"""Command line: run a job against a store folder and write or show its result.

    python -m tradepanel preprocess --store /data/store --n-hours 6 --out /data/panel
    python -m tradepanel update --store /data/store --landing /data/landing/snapshots.parquet --as-of 2022-08-01T23:00Z
    python -m tradepanel fetch --store /data/store --url https://prices.example/1h --user-agent "me@example.org"
    python -m tradepanel items --store /data/store --pages /data/landing/mapping_pages.parquet
    python -m tradepanel repair --store /data/store --landing /data/landing/snapshots.parquet
    python -m tradepanel bootstrap --store /data/new-store --landing-dir /data/landing
    python -m tradepanel job item_quality_report --store /data/store --show 20
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from tradepanel.operators import clean
from tradepanel.plans import ingest as runs
from tradepanel.plans import jobs
from tradepanel.schemas import MAPPING_PAGES, SNAPSHOTS
from tradepanel.session import build_session, materialize
from tradepanel.sources.fetch import fetch_snapshots, http_fetcher
from tradepanel.sources.store import PriceStore, read_table, table_path


def _time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _emit(df, out: str | None, show: int) -> None:
    if out:
        df.write.mode("errorifexists").parquet(out)
    else:
        df.show(show, truncate=False)


def _tell(report: runs.IngestReport) -> None:
    print(
        f"stored {report.stored_rows} rows in {report.stored_hours} hours; "
        f"blacklisted {report.blacklisted_hours} hours; {report.failed_hours} hours failed and will be retried"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tradepanel")
    parser.add_argument("--master", default=None, help="Spark master; default: as configured by spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    pre = sub.add_parser("preprocess", help="build the cleaned, resampled panel")
    pre.add_argument("--store", required=True)
    pre.add_argument("--n-hours", type=int, default=clean.RESAMPLE_HOURS)
    pre.add_argument("--out")
    pre.add_argument("--show", type=int, default=20)

    upd = sub.add_parser("update", help="append landed payloads to the store")
    upd.add_argument("--store", required=True)
    upd.add_argument("--landing", required=True, help="landed snapshots (Parquet)")
    upd.add_argument("--as-of", type=_time, default=datetime.now(timezone.utc))

    get = sub.add_parser("fetch", help="request every missing hour from the price service and update the store")
    get.add_argument("--store", required=True)
    get.add_argument("--url", required=True, help="asked with ?timestamp=<epoch seconds> for every hour")
    get.add_argument("--user-agent", required=True)
    get.add_argument("--as-of", type=_time, default=datetime.now(timezone.utc))

    items = sub.add_parser("items", help="bring the item dimension up to date with landed catalogue pages")
    items.add_argument("--store", required=True)
    items.add_argument("--pages", required=True, help="landed catalogue pages (Parquet)")

    fix = sub.add_parser("repair", help="bring in lost and corrected quotes of stored hours")
    fix.add_argument("--store", required=True)
    fix.add_argument("--landing", required=True, help="landed snapshots (Parquet)")

    boot = sub.add_parser("bootstrap", help="create a new store from landed catalogue pages and payloads")
    boot.add_argument("--store", required=True)
    boot.add_argument("--landing-dir", required=True, help="folder with snapshots.parquet and mapping_pages.parquet")

    job = sub.add_parser("job", help="run any store job by name")
    job.add_argument("name")
    job.add_argument("--store", required=True)
    job.add_argument("--out")
    job.add_argument("--show", type=int, default=20)

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "preprocess":
        store = PriceStore(spark, args.store)
        panel = clean.preprocess(store.prices(), store.catalogue(), args.n_hours, keep=materialize)
        _emit(panel, args.out, args.show)
    elif args.command == "update":
        landed = read_table(spark, args.landing, SNAPSHOTS)
        _tell(runs.update_prices(PriceStore(spark, args.store), landed, args.as_of))
    elif args.command == "fetch":
        service = http_fetcher(args.url, args.user_agent)
        report = runs.fetch_and_update(PriceStore(spark, args.store), lambda hours: fetch_snapshots(hours, service), args.as_of)
        _tell(report)
        print(f"{report.unanswered.count()} hours got no answer")
    elif args.command == "items":
        pages = read_table(spark, args.pages, MAPPING_PAGES)
        runs.update_items(PriceStore(spark, args.store), pages).groupBy("status").count().show()
    elif args.command == "repair":
        landed = read_table(spark, args.landing, SNAPSHOTS)
        runs.repair_store(PriceStore(spark, args.store), landed).groupBy("change").count().show()
    elif args.command == "bootstrap":
        pages = read_table(spark, table_path(args.landing_dir, "mapping_pages"), MAPPING_PAGES)
        landed = read_table(spark, table_path(args.landing_dir, "snapshots"), SNAPSHOTS)
        store = runs.bootstrap_store(spark, args.store, pages, landed)
        print(f"created store at {store.root} with {store.catalogue().count()} items")
    else:
        fn = getattr(jobs, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"unknown job {args.name}")
        _emit(fn(spark, args.store), args.out, args.show)


if __name__ == "__main__":
    main()
