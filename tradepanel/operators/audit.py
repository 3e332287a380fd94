"""Compare stored quotes with the landed payloads, and work out a repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.operators import ingest as I
from tradepanel.schemas import PRICES, QUOTE_FIELDS
from tradepanel.session import materialize
from tradepanel.sources import payloads as P

KEY = ["item_id", "datetime"]


def landed_quotes(snapshots: DataFrame) -> DataFrame:
    """The complete quotes of all payloads, one per item and hour: the latest landing wins, then the greatest body."""
    return materialize(I.latest_quotes(P.decode_snapshots(snapshots)))


def _digests(quotes: DataFrame) -> DataFrame:
    """Per hour a digest of its quotes that neither their order nor repeated rows change."""
    hashed = quotes.select("datetime", F.xxhash64(*PRICES.names).cast("decimal(20,0)").alias("h")).distinct()
    return hashed.groupBy("datetime").agg(F.count("h").alias("n"), F.sum("h").alias("total"))


def _sides(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Both sides' fields per item and hour, as structs ``stored`` and ``landed``; null where a side has no quote."""
    side = lambda quotes, name: quotes.select(*KEY, F.struct(*QUOTE_FIELDS).alias(name))
    return side(stored, "stored").join(side(landed, "landed"), KEY, "full")


def _differ() -> Column:
    return ~F.col("stored").eqNullSafe(F.col("landed"))


def audit_store(prices: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Quotes on which the store and the payloads disagree, in hours that both know.

    ``problem`` is 'missing' (only landed), 'unlanded' (only stored) or
    'different' (a null differs from a value).  Hours are compared by digest
    first, so only the rows of differing hours meet in a join.  The hours
    are as many as the history has, whatever the number of items.
    """
    landed = landed_quotes(snapshots)
    stored = prices.join(F.broadcast(landed.select("datetime").distinct()), "datetime", "left_semi")
    ours, theirs = _digests(stored).alias("s"), _digests(landed).alias("l")
    suspect = ours.join(theirs, "datetime").where("s.n != l.n or s.total != l.total").select("datetime")
    suspect = F.broadcast(materialize(suspect))
    inside = lambda quotes: quotes.join(suspect, "datetime", "left_semi")
    problem = F.when(F.col("stored").isNull(), "missing").when(F.col("landed").isNull(), "unlanded").otherwise("different")
    fields = [F.col(side)[c].alias(f"{side}_{c}") for c in QUOTE_FIELDS for side in ("stored", "landed")]
    return _sides(inside(stored).distinct(), inside(landed)).where(_differ()).select(*KEY, problem.alias("problem"), *fields)


def repaired_prices(prices: DataFrame, blacklist: DataFrame, snapshots: DataFrame) -> DataFrame:
    """All quotes after a repair, each once, with ``change``: 'kept', 'added' or 'replaced'.

    In hours that are stored or blacklisted, a landed quote is added where
    none is stored and replaces one that differs.  Everything else is kept.
    """
    known = prices.select("datetime").union(blacklist.select("datetime")).distinct()
    landed = landed_quotes(snapshots).join(F.broadcast(known), "datetime", "left_semi")
    change = (
        F.when(F.col("landed").isNull() | ~_differ(), "kept").when(F.col("stored").isNull(), "added").otherwise("replaced")
    )
    quote = F.coalesce("landed", "stored")
    return _sides(prices.distinct(), landed).select(
        "item_id", *[quote[c].alias(c) for c in QUOTE_FIELDS], "datetime", change.alias("change")
    )


def item_changes(catalogue: DataFrame, landed: DataFrame) -> DataFrame:
    """The item dimension after an update, with ``status``: new, changed, unchanged or withdrawn.

    Landed values replace stored ones, nulls included; items that are no
    longer landed keep theirs, as stored quotes still need the names.  A
    stored id that is there twice counts once.
    """
    columns = [c for c in catalogue.columns if c != "id"]
    row = F.struct(*columns)
    stored = catalogue.groupBy("id").agg(F.max(row).alias("old"))
    both = stored.join(landed.select("id", row.alias("new")), "id", "full")
    status = (
        F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "withdrawn")
        .when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("changed")
    )
    value = F.coalesce("new", "old")
    return both.select("id", *[value[c].alias(c) for c in columns], status.alias("status"))
