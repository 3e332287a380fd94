"""Fetching hourly payloads from the remote price service into a landing table.

The work hours are a DataFrame; each task fetches the hours of its partition
with an injected ``fetcher`` and emits the raw response text.  The number of
partitions caps the concurrent requests sent to the service.  A failed
request lands as an error body, so the hour is reported as failed and fetched
again on the next run instead of being lost.
"""

from __future__ import annotations

import json
import os
import urllib.parse
import urllib.request
from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel import schemas
from tradepanel.session import ship_package

Fetcher = Callable[[int], list[str]]
MAX_CONCURRENT_REQUESTS = 8  # politeness cap towards the remote service


def http_fetcher(base_url: str, user_agent: str, timeout: float = 30.0) -> Fetcher:
    """GET ``base_url?timestamp=<epoch>``; one response body per hour."""

    def fetch(timestamp: int) -> list[str]:
        query = urllib.parse.urlencode({"timestamp": int(timestamp)})
        request = urllib.request.Request(f"{base_url}?{query}", headers={"User-Agent": user_agent})
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return [response.read().decode("utf-8")]

    return fetch


def mirror_fetcher(root: str) -> Fetcher:
    """Read payloads from a local mirror folder laid out as ``timestamp=<epoch>/*.txt``, one body per line.

    Serves replays and offline runs; an hour missing from the mirror yields
    no payload, like an hour never answered.  A missing mirror is an error.
    ``read_mirror`` reads mirrors on any file system.
    """
    if "://" in root and not root.startswith("file:"):
        raise ValueError(f"{root} is no local folder; read_mirror reads it")
    local_root = urllib.parse.urlparse(root).path if root.startswith("file:") else root

    def fetch(timestamp: int) -> list[str]:
        folder = os.path.join(local_root, f"timestamp={int(timestamp)}")
        if not os.path.isdir(local_root):
            raise FileNotFoundError(f"no mirror at {local_root}")
        if not os.path.isdir(folder):
            return []
        bodies: list[str] = []
        for name in sorted(os.listdir(folder)):
            if name.startswith((".", "_")):
                continue
            with open(os.path.join(folder, name), encoding="utf-8") as handle:
                bodies.extend(line.rstrip("\n") for line in handle if line.strip())
        return bodies

    return fetch


def read_mirror(hours: DataFrame, root: str) -> DataFrame:
    """The payloads that a mirror holds for ``hours``, in the landing table's schema.

    The mirror is laid out as for ``mirror_fetcher``, but Spark reads it, so it
    can lie on any file system that Spark knows.  Raises if there is none.
    """
    lines = hours.sparkSession.read.text(root)
    if "timestamp" not in lines.columns:  # a mirror without any hour
        lines = lines.where("false").withColumn("timestamp", F.lit(None))
    bodies = lines.where(F.col("value").rlike(r"\S")).select(F.col("timestamp").cast("bigint"), F.col("value").alias("body"))
    return hours.select("timestamp").join(bodies, "timestamp").select(
        "timestamp", "body", F.current_timestamp().alias("fetched_at")
    )


def fetch_snapshots(hours: DataFrame, fetcher: Fetcher, max_concurrent: int = MAX_CONCURRENT_REQUESTS) -> DataFrame:
    """Fetch every hour of ``hours`` (column ``timestamp``) and land the responses.

    Returns ``timestamp, body, fetched_at`` rows, the landing table's schema.
    """
    ship_package(hours.sparkSession)

    def run(batches):
        for pdf in batches:
            rows = []
            for ts in pdf["timestamp"]:
                try:
                    bodies = fetcher(int(ts))
                except Exception as error:  # every failure lands as an error payload
                    bodies = [json.dumps({"error": f"{type(error).__name__}: {error}"})]
                landed = datetime.now(timezone.utc)
                rows.extend((int(ts), body, landed) for body in bodies)
            yield pd.DataFrame(rows, columns=["timestamp", "body", "fetched_at"])

    return (
        hours.select("timestamp")
        .repartition(max_concurrent)
        .mapInPandas(run, schemas.SNAPSHOTS)
    )
