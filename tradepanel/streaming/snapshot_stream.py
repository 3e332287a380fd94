"""Streaming ingest of landed hourly payloads.

Payload files are read with ``readStream`` as they land.  Each micro-batch
keeps the distinct payloads requested for a work hour (fixed when the stream
first starts), decodes them on the executors and writes them to a payload log
under its own batch folder.  A replayed batch after a crash overwrites its own
folder, and the streaming checkpoint records which files were consumed, so a
restart neither loses nor duplicates payloads.

Quotes are upserted by (item_id, datetime) with merge-on-read: the current
rows are the latest-landing, greatest-body quote per key over the whole log,
computed by the same functions as the batch update, so any order and batching
of the payloads gives the batch result.  Hour outcomes are judged on every
payload seen.  ``publish`` brings the store in line with them, as often as
wanted.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradepanel import schemas
from tradepanel.operators import ingest as I
from tradepanel.session import materialize
from tradepanel.sources import payloads as P
from tradepanel.sources.commits import ADDED, REMOVED, REPLACING
from tradepanel.sources.store import PriceStore, _exists

DECODED_SCHEMA = (
    "timestamp bigint, body string, fetched_at timestamp, "
    "data map<string, struct<avgHighPrice: bigint, highPriceVolume: bigint, avgLowPrice: bigint, lowPriceVolume: bigint>>, "
    "is_json boolean, failed boolean, n_quotes int, n_complete int"
)


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, one file as an exact glob."""
    if os.path.isdir(path) or "://" in path:
        return path
    return path[:-1] + f"[{path[-1]}]"


def read_snapshot_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed payload files as a stream with the declared snapshot schema."""
    reader = spark.readStream.schema(schemas.SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


@dataclass
class SnapshotStream:
    """Payload log of a streaming ingest into ``store``, kept under ``state_root``."""

    store: PriceStore
    state_root: str
    as_of: datetime

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    @property
    def log_path(self) -> str:
        return os.path.join(self.state_root, "payload_log")

    @property
    def work_path(self) -> str:
        return os.path.join(self.state_root, "work_hours")

    @property
    def checkpoint_path(self) -> str:
        return os.path.join(self.state_root, "checkpoint")

    def work_hours(self) -> DataFrame:
        """Work hours fixed at the first start, so a restart judges the same hours."""
        if not _exists(self.spark, self.work_path):
            s = self.store
            calendar = I.calendar_hours(self.spark, self.as_of)
            I.missing_hours(calendar, s.prices(), s.blacklist()).write.mode("errorifexists").parquet(self.work_path)
        return self.spark.read.schema(schemas.BLACKLIST).parquet(self.work_path)

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        work = F.broadcast(self.spark.read.schema(schemas.BLACKLIST).parquet(self.work_path).select("timestamp"))
        requested = batch.dropDuplicates(["timestamp", "body", "fetched_at"]).join(work, "timestamp", "left_semi")
        decoded = P.decode_snapshots(requested)
        decoded.write.mode("overwrite").parquet(os.path.join(self.log_path, f"batch={batch_id}"))

    def start(self, source: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start consuming ``source``; ``trigger`` as for ``DataStreamWriter.trigger``."""
        self.work_hours()
        writer = source.writeStream.foreachBatch(self._write_batch).option("checkpointLocation", self.checkpoint_path)
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()

    def payloads(self) -> DataFrame:
        """Every distinct payload logged so far."""
        if not _exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], DECODED_SCHEMA)
        logged = self.spark.read.schema(DECODED_SCHEMA).parquet(self.log_path).drop("batch")
        return logged.dropDuplicates(["timestamp", "body", "fetched_at"])

    def quotes(self) -> DataFrame:
        """The upserted quotes: one row per new (item_id, datetime)."""
        return I.latest_quotes(self.payloads())

    def hour_outcomes(self) -> DataFrame:
        logged = self.payloads()
        return I.hour_outcomes(logged, I.latest_quotes(logged))

    def publish(self) -> tuple[int, int]:
        """Bring the store in line with all payloads seen; returns (quotes, hours) changed.

        In one commit, new quotes are added, quotes that a later payload
        corrects are replaced, hours found empty are blacklisted, and hours
        that a late payload proves otherwise leave the blacklist.  Publishing
        twice changes nothing, and the store then equals one batch update.
        """
        s, quote = self.store, F.struct(*schemas.QUOTE_FIELDS)
        key = ["item_id", "datetime"]
        stored = s.prices().join(F.broadcast(self.work_hours()), "datetime", "left_semi").select(*key, quote.alias("old"))
        current = self.quotes().select(*key, quote.alias("new"))
        differs = F.col("old").isNull() | ~F.col("old").eqNullSafe(F.col("new"))
        rows = materialize(
            current.join(stored.distinct(), key, "left").where(differs)
            .select(*key, "new.*", F.col("old").isNotNull().alias("known")).distinct()
        )
        outcomes = materialize(self.hour_outcomes())
        empty = outcomes.where("outcome = 'blacklisted'").select("datetime", "timestamp")
        listed = s.blacklist().select("timestamp").distinct()
        wrong = materialize(listed.join(outcomes.where("outcome != 'blacklisted'"), "timestamp", "left_semi"))
        empty = materialize(empty.join(listed, "timestamp", "left_anti"))
        n_rows, n_hours = rows.count(), empty.count() + wrong.count()
        if n_rows or n_hours:
            kind = ADDED if rows.where("known").isEmpty() else REPLACING
            s.commit([("prices", kind, rows), ("blacklist", REMOVED, wrong), ("blacklist", ADDED, empty)])
        return n_rows, n_hours
