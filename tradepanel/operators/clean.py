"""Cleaning operators: from stored quotes to a regular per-item panel.

The chain is distinct quotes -> liquidity -> coverage -> names -> measures ->
outlier removal -> dense grid -> mean imputation -> resampling.  Per-item
statistics are window aggregates over ``item_id`` so that, after the first
shuffle on the item key, the later windows and the per-item aggregation reuse
the same partitioning instead of joining statistics back.  An item's rows are
bounded by the number of hours in the history, so an item partition stays
small whatever the number of items.  The panel loader deals stored rows out by
item at once, with tasks set from the number of rows: the copies of a quote
meet in one task, which keeps one of them as they come in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.functions import measures as M
from tradepanel.operators.common import possibly_in
from tradepanel.schemas import PANEL_COLUMNS, QUOTE_FIELDS
from tradepanel.session import materialize

LIQUIDITY_THRESHOLD = 10_000_000.0  # mean high-side value traded per hour
COVERAGE_SHARE = 0.95  # share of observed hours an item must be quoted in
OUTLIER_Z = 3.0  # z-score of an upward price change that drops the row
ANOMALY_Z = 5.0  # z-score of an upward price change that flags the row
RESAMPLE_HOURS = 6  # width of the analysis buckets
ROWS_PER_TASK = 500_000  # rows whose items one task cleans, fills and resamples


def by_item():
    """All of an item's rows, unordered."""
    return Window.partitionBy("item_id")


def by_item_in_time():
    """An item's rows in time order, up to the current row."""
    return Window.partitionBy("item_id").orderBy("datetime")


def whole_item():
    """All of an item's rows, sorted like ``by_item_in_time`` so both share one sort."""
    return by_item_in_time().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def distinct_quotes(prices: DataFrame) -> DataFrame:
    """The store read as a set: one row per (item, hour).

    Rows sharing item and hour are exact copies, so the key alone decides.
    """
    return prices.dropDuplicates(["item_id", "datetime"])


def item_turnover(prices: DataFrame) -> DataFrame:
    """Per item, mean high-side value traded over the hours quoting both high fields."""
    return (
        distinct_quotes(prices)
        .groupBy("item_id")
        .agg(F.avg(M.high_side_value()).alias("amnt_traded_high"))
        .where(F.col("amnt_traded_high").isNotNull())
    )


def _turnover_over_item() -> Column:
    return F.avg(M.high_side_value()).over(by_item())


def liquidity_filter(prices: DataFrame, threshold: float = LIQUIDITY_THRESHOLD) -> DataFrame:
    """All distinct rows of items whose mean high-side turnover exceeds ``threshold``."""
    quotes = distinct_quotes(prices)
    return (
        quotes.withColumn("_turnover", _turnover_over_item())
        .where(F.col("_turnover") > F.lit(float(threshold)))
        .select(*quotes.columns)
    )


def coverage_threshold(rows: DataFrame, share: float = COVERAGE_SHARE) -> Column:
    """round-half-even(share x distinct hours of ``rows``) as a scalar subquery."""
    return rows.select(
        F.bround(F.lit(float(share)) * F.count_distinct("datetime"), 0).alias("min_rows")
    ).scalar()


def coverage_filter(liquid: DataFrame, share: float = COVERAGE_SHARE) -> DataFrame:
    """Rows of items quoted in at least ``share`` of the hours the input observes.

    The input must already be distinct.  The hour count is one scalar
    subquery, so there is no join and no collect to the driver.
    """
    return (
        liquid.withColumn("_n_rows", F.count(F.lit(1)).over(by_item()))
        .where(F.col("_n_rows") >= coverage_threshold(liquid, share))
        .drop("_n_rows")
    )


def attach_names(quotes: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left join to the item dimension; items not catalogued keep a null name.

    Only ``id`` and ``name`` are read from the catalogue.  A small catalogue is
    broadcast by the planner from its file size; a large one is shuffled once
    onto the quotes' item partitioning.
    """
    names = catalogue.select(F.col("id").alias("item_id"), "name")
    return quotes.join(names, "item_id", "left")


def price_measures(quotes: DataFrame) -> DataFrame:
    """Replace the two quote sides by price, margin and volume (doubles)."""
    keep = [c for c in quotes.columns if c not in QUOTE_FIELDS]
    return quotes.select(*keep, M.mid_price(), M.margin(), M.total_volume())


def kept_items(prices: DataFrame, threshold: float = LIQUIDITY_THRESHOLD, share: float = COVERAGE_SHARE) -> DataFrame:
    """Ids of the items that both filters keep, found without moving whole rows.

    Items are dealt out once, with hour and traded value alone, and copies
    merged there.  Every item then has its turnover, its number of hours, and
    a bitmap of these hours; the bitmaps of the liquid items together count
    the hours that coverage is measured against.
    """
    hour = F.floor(M.epoch_seconds() / M.SECONDS_PER_HOUR)
    traded = prices.select("item_id", "datetime", M.high_side_value().alias("_value"))
    once = whole_items_apart(traded, prices.count()).groupBy("item_id", "datetime").agg(F.max("_value").alias("_value"))
    parts = once.groupBy("item_id", F.bitmap_bucket_number(hour).alias("_bucket")).agg(
        F.sum("_value").alias("_total"),
        F.count("_value").alias("_n_values"),
        F.count(F.lit(1)).alias("_n_hours"),
        F.bitmap_construct_agg(F.bitmap_bit_position(hour)).alias("_hours"),
    )
    items = parts.groupBy("item_id").agg(
        (F.sum("_total") / F.nullif(F.sum("_n_values"), F.lit(0))).alias("_turnover"),
        F.sum("_n_hours").alias("_n_hours"),
        F.collect_list(F.struct("_bucket", "_hours")).alias("_parts"),
    )
    liquid = materialize(items.where(F.col("_turnover") > F.lit(float(threshold))))  # one row per item, read three times
    observed = liquid.select(F.inline("_parts")).groupBy("_bucket").agg(F.bitmap_count(F.bitmap_or_agg("_hours")).alias("_n"))
    least = observed.select(F.bround(F.lit(float(share)) * F.coalesce(F.sum("_n"), F.lit(0)), 0)).scalar()
    return liquid.where(F.col("_n_hours") >= least).select("item_id")


def load_price_data(
    prices: DataFrame,
    catalogue: DataFrame,
    threshold: float = LIQUIDITY_THRESHOLD,
    share: float = COVERAGE_SHARE,
) -> DataFrame:
    """Hourly panel of liquid, well-covered items with names and measures.

    The items to keep are found first, from narrow rows; rows of most other
    items are then dropped before any shuffle, and whole rows are shuffled
    once, by item: copies are removed there, and later steps per item stay
    there.  No item or time filter may act before this: both thresholds
    depend on every stored row.
    """
    items = kept_items(prices, threshold, share)
    stored = whole_items_apart(possibly_in(prices, items, "item_id"), prices.count())
    quotes = distinct_quotes(stored).join(items, "item_id", "left_semi")
    return price_measures(attach_names(quotes, catalogue)).select(*PANEL_COLUMNS)


def price_change() -> Column:
    """Change from the item's previous row, however long the gap; 0 when undefined."""
    return F.coalesce(F.col("price") - F.lag("price").over(by_item_in_time()), F.lit(0.0))


def with_change_zscore(panel: DataFrame) -> DataFrame:
    """Add ``price_change`` and its per-item z-score (population deviation).

    The z-score is null when the deviation is 0 (a constant or one-row item),
    never NaN or infinite.
    """
    changed = panel.withColumn("price_change", price_change())
    mean = F.avg("price_change").over(whole_item())
    deviation = F.stddev_pop("price_change").over(whole_item())
    return changed.withColumn(
        "zscore", F.when(deviation != 0, (F.col("price_change") - mean) / deviation)
    )


def change_zscore(panel: DataFrame) -> DataFrame:
    return with_change_zscore(panel).select("item_id", "datetime", "price_change", "zscore")


def flag_anomalies(panel: DataFrame, z: float = ANOMALY_Z) -> DataFrame:
    """Keep every row; ``anomalous`` = 1 where the upward z-score exceeds ``z``."""
    scored = with_change_zscore(panel)
    flag = F.when(F.col("zscore") > F.lit(float(z)), 1).otherwise(0).cast("int")
    return scored.select("item_id", "datetime", "price", "zscore", flag.alias("anomalous"))


def remove_outliers(panel: DataFrame, z: float = OUTLIER_Z) -> DataFrame:
    """Drop rows whose price change is more than ``z`` deviations above the item mean.

    One-sided and applied once: an upward spike is dropped, while a downward
    spike stays and the rebound after it may be dropped.  Null scores stay.
    """
    scored = with_change_zscore(panel)
    return scored.where(~F.coalesce(F.col("zscore") > F.lit(float(z)), F.lit(False))).select(*panel.columns)


def whole_items_apart(rows: DataFrame, count: int) -> DataFrame:
    """Deal ``count`` rows, or fewer, out by item, with about ROWS_PER_TASK to a task.

    The number of tasks comes from the number of rows: narrow rows compress
    so well that partitions merged by their size in bytes would hold many
    times more than one task should sort.  Later steps per item stay on it.
    """
    tasks = -(-count // ROWS_PER_TASK)
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), "item_id")


def dense_grid(panel: DataFrame) -> DataFrame:
    """Every item of the panel at every time the panel observes.

    Times are the panel's own distinct ones, not the calendar.  The grid is
    generated inside each item's partition: every row emits itself and the
    observed times up to the item's next row (the item's first row also
    emits the times before it, its last row those after it), sliced from
    their sorted array.  No cross join, no join back and no shuffle beyond
    the one on the item key.  Gap rows have null measures.  The array grows
    with the length of the history, not with the number of items or rows.
    """
    observed = panel.agg(F.sort_array(F.collect_set("datetime")).alias("times"))
    times = observed.scalar()
    numbered = observed.select(F.posexplode("times").alias("_k", "datetime"))
    placed = whole_items_apart(panel, panel.count()).join(F.broadcast(numbered), "datetime").select(
        "*",
        F.coalesce(F.lead("_k").over(by_item_in_time()), F.size(times)).alias("_next"),
        F.lag("_k").over(by_item_in_time()).isNull().alias("_first"),
    )
    before = F.when(F.col("_first"), F.slice(times, 1, F.col("_k"))).otherwise(F.array().cast("array<timestamp>"))
    after = F.slice(times, F.col("_k") + 2, F.greatest(F.col("_next") - F.col("_k") - 1, F.lit(0)))
    own = F.array(F.lit(None).cast("timestamp"))  # marks the row's own time
    spread = placed.select("*", F.explode(F.concat(before, own, after)).alias("_time"))
    mine = F.col("_time").isNull()
    return spread.select(
        "item_id",
        "name",
        F.coalesce("_time", "datetime").alias("datetime"),
        *[F.when(mine, F.col(c)).alias(c) for c in ("price", "margin", "volume")],
    )


def impute_mean(grid: DataFrame, columns: tuple[str, ...] = ("price", "margin", "volume")) -> DataFrame:
    """Fill nulls with the item's mean of that column over its whole history."""
    filled = {c: F.coalesce(F.col(c), F.avg(c).over(by_item())).alias(c) for c in columns}
    return grid.select(*[filled.get(c, F.col(c)) for c in grid.columns])


def fill_missing(panel: DataFrame) -> DataFrame:
    """Dense grid of items x observed hours with gaps filled by item means."""
    return impute_mean(dense_grid(panel))


def validate_hours(n_hours) -> int:
    if isinstance(n_hours, bool) or not isinstance(n_hours, int) or n_hours <= 1:
        raise ValueError("n_hours must be an integer greater than 1")
    return n_hours


def resample(filled: DataFrame, n_hours: int = RESAMPLE_HOURS) -> DataFrame:
    """Aggregate each named item's hourly rows into ``n_hours`` buckets.

    Buckets are left-closed, labelled by their start and anchored at midnight
    UTC of the item's first day.  price and margin are means of non-null
    values, volume a sum (0 when empty).  Buckets with no rows between an
    item's first and last are emitted from the previous bucket with a window
    ``lead``, so the whole step stays on the item partitioning.
    """
    width = validate_hours(n_hours) * M.SECONDS_PER_HOUR
    epoch = M.epoch_seconds("datetime")
    anchor = M.day_start(F.min(epoch).over(by_item()))
    buckets = (
        filled.where(F.col("name").isNotNull())
        .select("*", M.bucket_start(epoch, anchor, width).alias("_bucket"))
        .groupBy("item_id", "name", "_bucket")
        .agg(
            F.avg("price").alias("price"),
            F.avg("margin").alias("margin"),
            F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        )
    )
    following = F.lead("_bucket").over(Window.partitionBy("item_id", "name").orderBy("_bucket"))
    last = F.coalesce(F.col("_next") - F.lit(width), F.col("_bucket"))
    spread = buckets.select("*", following.alias("_next")).select(
        "*", F.explode(F.sequence(F.col("_bucket"), last, F.lit(width))).alias("_start")
    )
    own = F.col("_start") == F.col("_bucket")
    return spread.select(
        "item_id",
        "name",
        F.timestamp_seconds("_start").alias("datetime"),
        F.when(own, F.col("price")).alias("price"),
        F.when(own, F.col("margin")).alias("margin"),
        F.when(own, F.col("volume")).otherwise(F.lit(0.0)).alias("volume"),
    )


def preprocess(
    prices: DataFrame,
    catalogue: DataFrame,
    n_hours: int = RESAMPLE_HOURS,
    threshold: float = LIQUIDITY_THRESHOLD,
    share: float = COVERAGE_SHARE,
    z: float = OUTLIER_Z,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Flagship panel: liquid, covered, cleaned, gap-filled and resampled prices.

    ``keep`` receives the cleaned hourly panel, which both the grid's hour
    set and the grid itself read; a checkpoint there (as the jobs pass) lets
    them read it once instead of recomputing the filters twice.
    """
    validate_hours(n_hours)
    hourly = keep(remove_outliers(load_price_data(prices, catalogue, threshold, share), z))
    return resample(fill_missing(hourly), n_hours)
