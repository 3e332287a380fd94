"""The cleaned six-hourly panel, built once and kept for serving and analysis."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradepanel.operators import clean, explore
from tradepanel.session import materialize
from tradepanel.sources.store import PriceStore


class PricePanel:
    """Serving view of the flagship panel.

    The panel is computed from the store once and checkpointed; the filters
    then act on the finished panel, as a dashboard would ask for them.
    """

    def __init__(self, spark: SparkSession, store_root: str, n_hours: int = clean.RESAMPLE_HOURS):
        clean.validate_hours(n_hours)
        store = PriceStore(spark, store_root)
        self.prices = materialize(clean.preprocess(store.prices(), store.catalogue(), n_hours, keep=materialize))
        self.item_key = explore.item_key(self.prices)

    def filter_time_series(
        self,
        item_ids: Sequence[int] | None = None,
        start: datetime | str | None = None,
        end: datetime | str | None = None,
    ) -> DataFrame:
        return explore.filter_time_series(self.prices, item_ids, start, end)

    def series_by_name(self, names: Sequence[str] | None = None) -> DataFrame:
        return explore.series_by_name(self.prices, names)

    def names(self) -> DataFrame:
        return explore.sorted_distinct(self.prices, "name")
