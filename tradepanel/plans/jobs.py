"""Jobs runnable against a store folder: ``job(spark, store_root) -> DataFrame``.

Each job reads the tables it needs from ``store_root`` with declared schemas
and returns a lazy DataFrame (a few analysis jobs checkpoint the panel they
reuse).  Parameters default to the values the analysis uses.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tradepanel.operators import audit, clean, cluster, explore, forecast, ingest
from tradepanel.operators import direct_forecast as learned
from tradepanel.operators.ingest import IngestPlan, plan_update
from tradepanel.plans import ingest as ingest_runs
from tradepanel.session import materialize
from tradepanel.session import scratch_path
from tradepanel.sources import payloads
from tradepanel.sources import store as store_io
from tradepanel.sources.store import PriceStore

SERVING_START = "2022-03-01T00:00:00+00:00"  # time window the serving example asks for
SERVING_END = "2022-03-31T18:00:00+00:00"
BAND_ITEM = 9  # item whose price band is charted
SELECTED_NAMES = ("Cinder shot", "cinder shot", "Cinder shot ")  # a user's selection, compared exactly
ITEM_SUMMARY_SQL = """
SELECT item_id, count(*) AS n_rows, count(DISTINCT datetime) AS n_hours,
       min(datetime) AS first_hour, max(datetime) AS last_hour
FROM prices GROUP BY item_id
"""


def _store(spark: SparkSession, root: str) -> PriceStore:
    return PriceStore(spark, root)


def _hourly(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return clean.load_price_data(s.prices(), s.catalogue())


def _panel(spark: SparkSession, root: str, n_hours: int = clean.RESAMPLE_HOURS) -> DataFrame:
    s = _store(spark, root)
    return clean.preprocess(s.prices(), s.catalogue(), n_hours, keep=materialize)


# -- scans -----------------------------------------------------------------
def scan_prices(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root).prices()


def scan_items(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root).catalogue()


def scan_blacklist(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root).blacklist()


def sql_query(spark: SparkSession, root: str, statement: str = ITEM_SUMMARY_SQL) -> DataFrame:
    return store_io.sql_query(_store(spark, root), statement)


# -- cleaning ----------------------------------------------------------------
def item_turnover(spark: SparkSession, root: str) -> DataFrame:
    return clean.item_turnover(_store(spark, root).prices())


def liquidity_filter(spark: SparkSession, root: str) -> DataFrame:
    return clean.liquidity_filter(_store(spark, root).prices())


def coverage_filter(spark: SparkSession, root: str) -> DataFrame:
    return clean.coverage_filter(clean.liquidity_filter(_store(spark, root).prices()))


def attach_names(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return clean.attach_names(clean.distinct_quotes(s.prices()), s.catalogue())


def price_measures(spark: SparkSession, root: str) -> DataFrame:
    quotes = clean.distinct_quotes(_store(spark, root).prices())
    return clean.price_measures(quotes).select("item_id", "datetime", "price", "margin", "volume")


def load_price_data(spark: SparkSession, root: str) -> DataFrame:
    return _hourly(spark, root)


def price_change(spark: SparkSession, root: str) -> DataFrame:
    hourly = _hourly(spark, root)
    return hourly.select("item_id", "datetime", "price", clean.price_change().alias("price_change"))


def change_zscore(spark: SparkSession, root: str) -> DataFrame:
    return clean.change_zscore(_hourly(spark, root))


def flag_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return clean.flag_anomalies(_hourly(spark, root))


def remove_outliers(spark: SparkSession, root: str) -> DataFrame:
    return clean.remove_outliers(_hourly(spark, root))


def dense_grid(spark: SparkSession, root: str) -> DataFrame:
    return clean.dense_grid(materialize(clean.remove_outliers(_hourly(spark, root))))


def fill_missing(spark: SparkSession, root: str) -> DataFrame:
    return clean.fill_missing(materialize(clean.remove_outliers(_hourly(spark, root))))


def resample(spark: SparkSession, root: str, n_hours: int = 5) -> DataFrame:
    return clean.resample(clean.fill_missing(materialize(clean.remove_outliers(_hourly(spark, root)))), n_hours)


def preprocess(spark: SparkSession, root: str, n_hours: int = clean.RESAMPLE_HOURS) -> DataFrame:
    return _panel(spark, root, n_hours)


# -- exploration ---------------------------------------------------------------
def item_quality_report(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return explore.item_quality_report(s.prices(), s.catalogue())


def item_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return explore.item_gap_report(materialize(clean.remove_outliers(_hourly(spark, root))))


def duplicate_item_names(spark: SparkSession, root: str) -> DataFrame:
    return explore.duplicate_item_names(_store(spark, root).catalogue())


def price_band(spark: SparkSession, root: str, item_id: int = BAND_ITEM) -> DataFrame:
    return explore.price_band(_hourly(spark, root), item_id)


def change_histogram(spark: SparkSession, root: str) -> DataFrame:
    return explore.change_histogram(_hourly(spark, root))


def ordered_head(spark: SparkSession, root: str) -> DataFrame:
    return explore.ordered_head(_hourly(spark, root))


def filter_time_series(
    spark: SparkSession, root: str, item_ids=None, start=SERVING_START, end=SERVING_END
) -> DataFrame:
    return explore.filter_time_series(_panel(spark, root), item_ids, start, end)


def series_by_name(spark: SparkSession, root: str, names=SELECTED_NAMES) -> DataFrame:
    return explore.series_by_name(_panel(spark, root), None if names is None else list(names))


def item_key(spark: SparkSession, root: str) -> DataFrame:
    return explore.item_key(_panel(spark, root))


def sorted_distinct(spark: SparkSession, root: str) -> DataFrame:
    return explore.sorted_distinct(_panel(spark, root), "name")


def sample_items(spark: SparkSession, root: str) -> DataFrame:
    return explore.sample_items(_panel(spark, root))


def standardize(spark: SparkSession, root: str) -> DataFrame:
    return explore.standardize(_panel(spark, root))


def pivot_wide(spark: SparkSession, root: str) -> DataFrame:
    scaled = materialize(explore.standardize(_panel(spark, root)))
    return explore.pivot_wide(scaled)


# -- forecasting ---------------------------------------------------------------
def time_steps(spark: SparkSession, root: str) -> DataFrame:
    return forecast.time_steps(_panel(spark, root))


def cv_folds(spark: SparkSession, root: str) -> DataFrame:
    return forecast.cv_folds(forecast.step_index(_panel(spark, root)))


def baseline_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.baseline_forecast(materialize(_panel(spark, root)))


def forecast_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_vs_actual(materialize(_panel(spark, root)))


def mape_by_step(spark: SparkSession, root: str) -> DataFrame:
    return forecast.mape_by_step(forecast.forecast_vs_actual(materialize(_panel(spark, root))))


def backtest(spark: SparkSession, root: str) -> DataFrame:
    _pairs, mape = forecast.backtest(materialize(_panel(spark, root)))
    return mape


def backtest_by_item(spark: SparkSession, root: str) -> DataFrame:
    return forecast.mape_by_item(forecast.forecast_vs_actual(materialize(_panel(spark, root))))


def backtest_five_items(spark: SparkSession, root: str) -> DataFrame:
    sampled = materialize(explore.sample_items(_panel(spark, root)))
    _pairs, mape = forecast.backtest(sampled)
    return mape


def direct_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Backtest of the forecast learned across items, beside the baseline."""
    return learned.direct_forecast(materialize(_panel(spark, root)))


def forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Mean percentage error per step ahead, of the learned forecast and of the baseline."""
    return learned.forecast_errors(direct_forecast(spark, root))


def next_prices(spark: SparkSession, root: str) -> DataFrame:
    """The learned forecast of the seven steps after the panel's last, for every item."""
    return learned.next_prices(materialize(_panel(spark, root)))


# -- ingest ------------------------------------------------------------------
RUN_TIME = datetime(2022, 8, 1, 23, 0, tzinfo=timezone.utc)  # run time of the landed batch


def _plan(spark: SparkSession, root: str, as_of: datetime = RUN_TIME) -> IngestPlan:
    s = _store(spark, root)
    return plan_update(s.prices(), s.blacklist(), s.snapshots(), as_of)


def hour_calendar(spark: SparkSession, root: str) -> DataFrame:
    return ingest.hour_calendar(_store(spark, root).snapshots())


def stored_hours(spark: SparkSession, root: str) -> DataFrame:
    return ingest.stored_hours(_store(spark, root).prices())


def missing_hours(spark: SparkSession, root: str, as_of: datetime = RUN_TIME) -> DataFrame:
    return _plan(spark, root, as_of).work_hours


def classify_payloads(spark: SparkSession, root: str) -> DataFrame:
    return payloads.classify_payloads(_store(spark, root).snapshots())


def parse_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_snapshots(_store(spark, root).snapshots())


def drop_incomplete_quotes(spark: SparkSession, root: str) -> DataFrame:
    return payloads.drop_incomplete_quotes(payloads.parse_snapshots(_store(spark, root).snapshots()))


def parse_item_mapping(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_item_mapping(_store(spark, root).mapping_pages()).select("id", "name")


def update_prices(spark: SparkSession, root: str, as_of: datetime = RUN_TIME) -> DataFrame:
    """The rows an update at ``as_of`` appends (planned, not written)."""
    return _plan(spark, root, as_of).new_rows


def blacklist_empty_hours(spark: SparkSession, root: str, as_of: datetime = RUN_TIME) -> DataFrame:
    return _plan(spark, root, as_of).blacklist_hours()


def failed_fetch_hours(spark: SparkSession, root: str, as_of: datetime = RUN_TIME) -> DataFrame:
    return _plan(spark, root, as_of).failed_hours()


def ingest_summary(spark: SparkSession, root: str, as_of: datetime = RUN_TIME) -> DataFrame:
    return _plan(spark, root, as_of).summary()


def union_batches(spark: SparkSession, root: str, as_of: datetime = RUN_TIME) -> DataFrame:
    return ingest.union_batches(_store(spark, root).prices(), _plan(spark, root, as_of).new_rows)


def bootstrap_store(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Create a new store from the landed catalogue pages and payloads; return its items.

    ``target`` defaults to a new folder under the shared checkpoint folder.
    """
    s = _store(spark, root)
    target = target or scratch_path(spark, "store")
    created = ingest_runs.bootstrap_store(spark, target, s.mapping_pages(), s.snapshots())
    return created.catalogue()


def audit_store(spark: SparkSession, root: str) -> DataFrame:
    """Stored quotes that are missing from, differ from or lie beyond the landed payloads."""
    s = _store(spark, root)
    return audit.audit_store(s.prices(), s.snapshots())


# -- clustering ----------------------------------------------------------------
TARGET_ITEM = 9  # item whose look-alikes are searched


def _series(spark: SparkSession, root: str) -> DataFrame:
    """Scaled six-hourly series, one row per item, checkpointed for the DTW rounds."""
    return materialize(cluster.spread(cluster.series_arrays(explore.standardize(_panel(spark, root)))))


def series_arrays(spark: SparkSession, root: str) -> DataFrame:
    return cluster.series_arrays(explore.standardize(_panel(spark, root)))


def dtw_distance_to_item(spark: SparkSession, root: str, item_id: int = TARGET_ITEM) -> DataFrame:
    return cluster.dtw_distance_to_item(_series(spark, root), item_id)


def dtw_assign(spark: SparkSession, root: str) -> DataFrame:
    return cluster.dtw_assign(_series(spark, root))


def dba_centroids(spark: SparkSession, root: str) -> DataFrame:
    return cluster.dba_centroids(_series(spark, root))


def dtw_kmeans(spark: SparkSession, root: str) -> DataFrame:
    return cluster.dtw_kmeans(_series(spark, root))


def cluster_centroid_distances(spark: SparkSession, root: str) -> DataFrame:
    """How far apart the shape clusters are: distances between all their centroids."""
    return cluster.centroid_distances(spark, cluster.fit_dtw_kmeans(_series(spark, root))[1])


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    return cluster.cluster_sizes(cluster.dtw_assign(_series(spark, root)))


def sample_per_cluster(spark: SparkSession, root: str) -> DataFrame:
    return cluster.sample_per_cluster(cluster.dtw_assign(_series(spark, root)))


def cluster_series(spark: SparkSession, root: str) -> DataFrame:
    scaled = materialize(explore.standardize(_panel(spark, root)))
    series = materialize(cluster.spread(cluster.series_arrays(scaled)))
    sampled = cluster.sample_per_cluster(cluster.dtw_assign(series))
    return cluster.cluster_series(scaled, sampled)


def ingest_hour_outcomes(spark: SparkSession, root: str, as_of: datetime = RUN_TIME) -> DataFrame:
    """Per requested work hour: stored, blacklisted or failed, with payload, failure and row counts."""
    return _plan(spark, root, as_of).hour_outcomes
