"""Exploration and serving operators over the hourly or six-hourly panel."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.functions import measures as M
from tradepanel.operators import clean
from tradepanel.operators.common import BROADCAST_ROW_LIMIT, ordinal

HISTOGRAM_BINS = 500  # equal-width bins of an item's price changes
SAMPLE_SEED = 42  # seed of the reproducible item samples
SAMPLE_ITEMS = 5  # items drawn for the forecasting study


def filter_time_series(
    panel: DataFrame,
    item_ids: Sequence[int] | None = None,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
) -> DataFrame:
    """Rows of the finished panel for some items and an inclusive time range.

    Each argument is optional; ``item_ids=[]`` selects nothing and a start
    after the end is an error.  Apply this to a cleaned panel, never before
    cleaning: the thresholds and means upstream depend on every row.
    """
    if start is not None and end is not None:
        s, e = _as_timestamp(start), _as_timestamp(end)
        if s > e:
            raise ValueError("start must not be after end")
    out = panel
    if item_ids is not None:
        out = out.where(F.col("item_id").isin([int(i) for i in item_ids]) if item_ids else F.lit(False))
    if start is not None:
        out = out.where(F.col("datetime") >= F.lit(_as_timestamp(start)))
    if end is not None:
        out = out.where(F.col("datetime") <= F.lit(_as_timestamp(end)))
    return out


def _as_timestamp(value: datetime | str) -> datetime:
    """A time with its zone; UTC where none is given."""
    parsed = value if isinstance(value, datetime) else datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def price_band(panel: DataFrame, item_id: int) -> DataFrame:
    """One item's price with the band price - margin .. price + margin."""
    return panel.where(F.col("item_id") == F.lit(int(item_id))).select(
        "item_id",
        "datetime",
        "price",
        (F.col("price") - F.col("margin")).alias("lower"),
        (F.col("price") + F.col("margin")).alias("upper"),
    )


def series_by_name(panel: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Series of the items whose names were selected, compared exactly.

    ``None`` selects every item, an empty list none.  A name shared by
    several items returns all of them.
    """
    if names is None:
        return panel
    if not names:
        return panel.where(F.lit(False))
    return panel.where(F.col("name").isin(list(names)))


def item_key(panel: DataFrame) -> DataFrame:
    """Distinct (item_id, name) pairs of the panel."""
    return panel.select("item_id", "name").dropDuplicates(["item_id", "name"])


def sorted_distinct(panel: DataFrame, column: str = "name") -> DataFrame:
    """Distinct values of ``column`` with their 0-based position in code-point order."""
    return ordinal(panel.where(F.col(column).isNotNull()), column, "position").select("position", column)


def ordered_head(panel: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows in item and time order (a distributed top-n)."""
    return panel.orderBy("item_id", "datetime").limit(n)


def sample_items(panel: DataFrame, n: int = SAMPLE_ITEMS, seed: int = SAMPLE_SEED) -> DataFrame:
    """Whole series of ``n`` distinct items chosen by a seeded hash order.

    The choice is a top-n over the distinct items, so at most ``n`` ids are
    broadcast back to select the rows.
    """
    chosen = (
        panel.select("item_id")
        .distinct()
        .withColumn("_key", M.sample_key(F.col("item_id"), seed))
        .orderBy("_key", "item_id")
        .limit(n)
        .select("item_id")
    )
    return panel.join(F.broadcast(chosen), "item_id", "left_semi")


def standardize(panel: DataFrame) -> DataFrame:
    """Per-item (price - mean) / sample deviation over the item's non-null prices.

    Null for a null price, an item with fewer than two prices, or a zero
    deviation.
    """
    mean = F.avg("price").over(clean.by_item())
    deviation = F.stddev_samp("price").over(clean.by_item())
    scaled = F.when(deviation > 0, (F.col("price") - mean) / deviation)
    return panel.select("item_id", "name", "datetime", "price", scaled.alias("price_scaled"))


def change_histogram(hourly: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Per item, counts of price changes in ``bins`` equal-width bins.

    Bins span the item's smallest to largest change; the last bin is closed,
    and an item whose changes are all equal has them all in bin 1.
    """
    changes = hourly.withColumn("price_change", clean.price_change())
    lo = F.min("price_change").over(clean.by_item())
    hi = F.max("price_change").over(clean.by_item())
    raw = F.floor((F.col("price_change") - lo) / (hi - lo) * F.lit(float(bins))) + 1
    bin_no = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")
    return changes.withColumn("bin", bin_no).groupBy("item_id", "bin").agg(F.count(F.lit(1)).alias("count"))


def duplicate_item_names(catalogue: DataFrame) -> DataFrame:
    """Names carried by two or more catalogue ids, compared exactly."""
    return (
        catalogue.groupBy("name")
        .agg(F.count_distinct("id").alias("n_items"))
        .where(F.col("n_items") >= 2)
    )


def item_quality_report(
    prices: DataFrame,
    catalogue: DataFrame,
    threshold: float = clean.LIQUIDITY_THRESHOLD,
    share: float = clean.COVERAGE_SHARE,
) -> DataFrame:
    """Per stored item: name, distinct rows, turnover and the two filter verdicts.

    ``covered`` items are exactly those the panel loader keeps.
    """
    quotes = clean.distinct_quotes(prices).withColumn(
        "_turnover", F.avg(M.high_side_value()).over(clean.by_item())
    )
    min_rows = clean.coverage_threshold(quotes.where(F.col("_turnover") > F.lit(float(threshold))), share)
    per_item = quotes.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.first("_turnover").alias("amnt_traded_high")
    )
    liquid = F.coalesce(F.col("amnt_traded_high") > F.lit(float(threshold)), F.lit(False))
    return (
        clean.attach_names(per_item, catalogue)
        .withColumn("liquid", liquid)
        .withColumn("covered", F.col("liquid") & (F.col("n_rows") >= min_rows))
        .select("item_id", "name", "n_rows", "amnt_traded_high", "liquid", "covered")
    )


def pivot_wide(scaled: DataFrame, value: str = "price_scaled", item_ids: Sequence[int] | None = None) -> DataFrame:
    """One row per time, one column per item holding ``value``.

    Columns are keyed on item_id and labelled with the item's name.  Names
    that differ at most in case, or equal the time column's, get the id
    appended, so no two columns clash in a stored table.  The reshape is wide
    by nature: the chosen items are read to name the columns.
    """
    rows = scaled if item_ids is None else scaled.where(F.col("item_id").isin([int(i) for i in item_ids]))
    items = item_key(rows).orderBy("item_id").collect()
    plain = Counter((r["name"] or "").lower() for r in items)
    plain["datetime"] += 1
    clashes = lambda r: r["name"] is None or plain[r["name"].lower()] > 1
    labels = {r["item_id"]: f"{r['name']} [{r['item_id']}]" if clashes(r) else r["name"] for r in items}
    wide = rows.groupBy("datetime").pivot("item_id", list(labels)).agg(F.first(value))
    return wide.select("datetime", *[F.col(f"`{i}`").alias(label) for i, label in labels.items()])


def item_gap_report(hourly: DataFrame) -> DataFrame:
    """Per item of the cleaned hourly panel: the observed hours it lacks and its longest run of them.

    Observed hours are those at which any panel item is quoted; gap filling
    gives every item a row at each of them from the item's mean.
    ``longest_gap`` is the longest stretch of consecutive observed hours
    without a row (before the first row, between two rows or after the last),
    which shows where the imputed mean carries a series.

    The observed hours are numbered once with the distributed ``ordinal``; a
    gap is then a difference of numbers inside the item's own window
    partition.  The numbering has one row per hour of the history, counted
    before it is broadcast.
    """
    hours = ordinal(hourly, "datetime", "_h")
    total = hours.count()
    lookup = F.broadcast(hours) if total <= BROADCAST_ROW_LIMIT else hours
    previous = F.lag("_h").over(Window.partitionBy("item_id").orderBy("_h"))
    before = (F.col("_h") - F.coalesce(previous, F.lit(-1)) - 1).cast("long")
    per_item = (
        hourly.select("item_id", "name", "datetime")
        .join(lookup, "datetime")
        .select("item_id", "name", "_h", before.alias("_gap"))
        .groupBy("item_id", "name")
        .agg(F.count(F.lit(1)).alias("n_hours"), F.max("_gap").alias("_inner"), F.max("_h").alias("_last"))
    )
    after = (F.lit(total - 1) - F.col("_last")).cast("long")
    return per_item.select(
        "item_id",
        "name",
        F.lit(total).cast("long").alias("observed_hours"),
        "n_hours",
        (F.lit(total) - F.col("n_hours")).cast("long").alias("n_missing"),
        F.greatest(F.col("_inner"), after).alias("longest_gap"),
    )
