"""Planning of an incremental ingest run: which hours to fetch and what each payload yields.

A run covers the calendar from the history origin to one day before the run
time.  Work hours are calendar hours neither stored nor blacklisted; only
payloads requested for work hours are used.  Per item and hour the quote of
the latest landed payload wins (then the greatest body).  A work hour ends
stored when it got a complete quote, blacklisted when its payloads all parsed
but held no complete quote, and failed (left for a retry) when nothing was
stored and some payload failed.  Hours without payloads stay missing.

Everything here is a lazy plan over the store and the landed payloads; the
writes are in :mod:`tradepanel.plans.ingest`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepanel.functions.measures import SECONDS_PER_DAY, SECONDS_PER_HOUR
from tradepanel.operators.common import BROADCAST_ROW_LIMIT
from tradepanel.sources import payloads as P

ORIGIN = datetime(2022, 1, 1, tzinfo=timezone.utc)  # first hour of the history


def _epoch(value: datetime) -> int:
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return int(value.timestamp())


def calendar_end(as_of: datetime) -> int:
    """Last calendar hour (epoch seconds): the run time floored to the hour, minus one day."""
    return _epoch(as_of) // SECONDS_PER_HOUR * SECONDS_PER_HOUR - SECONDS_PER_DAY


def calendar_hours(spark: SparkSession, as_of: datetime, origin: datetime = ORIGIN) -> DataFrame:
    """Every hour from ``origin`` to one day before ``as_of``, both ends included."""
    start, end = _epoch(origin), calendar_end(as_of)
    hours = spark.range(start, max(end + 1, start), SECONDS_PER_HOUR)
    return hours.select(F.timestamp_seconds("id").alias("datetime"), F.col("id").alias("timestamp"))


def calendar_size(as_of: datetime, origin: datetime = ORIGIN) -> int:
    return max(0, (calendar_end(as_of) - _epoch(origin)) // SECONDS_PER_HOUR + 1)


def hour_calendar(snapshots: DataFrame, origin: datetime = ORIGIN) -> DataFrame:
    """The calendar of a run whose time is the latest payload landing.

    The run time is a scalar subquery (the greatest ``fetched_at``); no
    landing means no calendar.
    """
    latest = snapshots.select(F.max(F.unix_seconds("fetched_at")).alias("t")).scalar()
    end = F.floor(latest / F.lit(float(SECONDS_PER_HOUR))).cast("long") * F.lit(SECONDS_PER_HOUR) - F.lit(
        SECONDS_PER_DAY
    )
    start = F.lit(_epoch(origin))
    seq = F.when(end >= start, F.sequence(start, end, F.lit(SECONDS_PER_HOUR))).otherwise(F.array().cast("array<bigint>"))
    return (
        snapshots.sparkSession.range(1)
        .select(F.explode(seq).alias("timestamp"))
        .select(F.timestamp_seconds("timestamp").alias("datetime"), "timestamp")
    )


def stored_hours(prices: DataFrame) -> DataFrame:
    """Distinct hours present in the quote store."""
    return prices.select("datetime").distinct()


def missing_hours(calendar: DataFrame, prices: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Calendar hours with no stored quote and no blacklist entry."""
    return (
        calendar.join(stored_hours(prices), "datetime", "left_anti")
        .join(blacklist.select("timestamp"), "timestamp", "left_anti")
        .select("datetime", "timestamp")
    )


def _bounded_broadcast(df: DataFrame, bound: int) -> DataFrame:
    """Broadcast a table known to hold at most ``bound`` rows."""
    return F.broadcast(df) if bound <= BROADCAST_ROW_LIMIT else df


@dataclass
class IngestPlan:
    """Lazy results of one ingest run over landed payloads."""

    work_hours: DataFrame  # datetime, timestamp
    payloads: DataFrame  # distinct decoded payloads of work hours
    new_rows: DataFrame  # quotes to append, one per (item_id, datetime)
    hour_outcomes: DataFrame  # datetime, timestamp, outcome, n_payloads, n_failed, n_rows
    ignored_payloads: DataFrame  # distinct payloads not requested for a work hour

    def blacklist_hours(self) -> DataFrame:
        return self.hour_outcomes.where(F.col("outcome") == "blacklisted").select("datetime", "timestamp")

    def failed_hours(self) -> DataFrame:
        return self.hour_outcomes.where(F.col("outcome") == "failed").select(
            "datetime", "timestamp", F.col("n_failed").cast("int").alias("n_failed")
        )

    def summary(self) -> DataFrame:
        """One row: hours and rows stored, hours blacklisted and failed, payloads ignored."""
        outcome = F.col("outcome")
        per_hour = self.hour_outcomes.agg(
            F.count(F.when(outcome == "stored", 1)).alias("stored_hours"),
            F.coalesce(F.sum(F.when(outcome == "stored", F.col("n_rows"))), F.lit(0)).alias("stored_rows"),
            F.count(F.when(outcome == "blacklisted", 1)).alias("blacklisted_hours"),
            F.count(F.when(outcome == "failed", 1)).alias("failed_hours"),
        )
        ignored = self.ignored_payloads.select(F.count(F.lit(1))).scalar()
        columns = ("stored_hours", "stored_rows", "blacklisted_hours", "failed_hours")
        return per_hour.select(
            *[F.col(c).cast("long").alias(c) for c in columns], ignored.cast("long").alias("ignored_payloads")
        )


def payload_version() -> Column:
    """Rank of a payload among those of its hour landed at the same instant, by body.

    Together with ``fetched_at`` it orders payloads as (latest landing,
    greatest body) while only a small integer, not the body, travels with
    each quote.
    """
    same_landing = Window.partitionBy("timestamp", "fetched_at").orderBy("body")
    return F.dense_rank().over(same_landing)


def latest_quotes(decoded: DataFrame) -> DataFrame:
    """Complete quotes, one per (item_id, datetime): latest landing, greatest body, last entry in the body."""
    versioned = decoded.where(F.col("n_complete") > 0).withColumn("_version", payload_version())
    quotes = P.drop_incomplete_quotes(P.explode_quotes(versioned, ("_version",))).where(F.col("item_id").isNotNull())
    order = F.struct("fetched_at", "_version", "_place")
    winner = F.max_by(F.struct(*P.QUOTE_FIELDS), order)
    return (
        quotes.groupBy("item_id", "datetime")
        .agg(winner.alias("_q"))
        .select("item_id", *[F.col("_q")[c].alias(c) for c in P.QUOTE_FIELDS], "datetime")
    )


def plan_update(
    prices: DataFrame,
    blacklist: DataFrame,
    snapshots: DataFrame,
    as_of: datetime,
    origin: datetime = ORIGIN,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> IngestPlan:
    """Plan one ingest run at time ``as_of`` over the store and the landed payloads.

    The work hours are a subset of the calendar, whose size is known from
    ``as_of`` alone, so they are broadcast to select payloads without a
    shuffle.  ``keep`` is applied to the decoded payloads and to the new rows,
    the two results the rest of the run reuses (a writer passes a checkpoint
    so that both appends and the report see one evaluation).
    """
    spark = prices.sparkSession
    calendar = calendar_hours(spark, as_of, origin)
    work = missing_hours(calendar, prices, blacklist)
    work_lookup = _bounded_broadcast(work.select("timestamp"), calendar_size(as_of, origin))
    distinct = snapshots.dropDuplicates(["timestamp", "body", "fetched_at"])
    requested = distinct.join(work_lookup, "timestamp", "left_semi")
    ignored = distinct.join(work_lookup, "timestamp", "left_anti")
    decoded = keep(P.decode_snapshots(requested))
    new_rows = keep(latest_quotes(decoded))
    return IngestPlan(work, decoded, new_rows, hour_outcomes(decoded, new_rows), ignored)


def hour_outcomes(decoded: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Per requested hour: stored, blacklisted or failed, with payload and row counts."""
    rows_per_hour = new_rows.groupBy(F.unix_seconds("datetime").alias("timestamp")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    facts = decoded.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("n_payloads"), F.count(F.when(F.col("failed"), 1)).alias("n_failed")
    )
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0))
    outcome = F.when(n_rows > 0, "stored").when(F.col("n_failed") == 0, "blacklisted").otherwise("failed")
    return facts.join(rows_per_hour, "timestamp", "left").select(
        F.timestamp_seconds("timestamp").alias("datetime"),
        "timestamp",
        outcome.alias("outcome"),
        "n_payloads",
        "n_failed",
        n_rows.alias("n_rows"),
    )


def union_batches(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored rows followed by a new batch, columns matched by name."""
    return stored.unionByName(batch.select(*stored.columns), allowMissingColumns=False)
