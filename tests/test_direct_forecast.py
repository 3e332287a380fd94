"""The learned forecast on made-up panels: what it may see, and what it learns."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradepanel.operators import direct_forecast as D
from tradepanel.operators import forecast as B

T0 = datetime(2022, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def panel(spark):
    """Prices that wander, so the last one says most, with gaps; one item has no price at all."""
    draw, rows = np.random.default_rng(8), []
    for item in range(8):
        price = 100.0 * 10 ** (item % 4)
        for step in range(120):
            price *= 1 + draw.normal(0, 0.03)
            value = None if item == 7 or (item == 3 and step % 9 < 2) else float(price)
            rows.append((item, T0 + timedelta(hours=6 * step), value))
    return spark.createDataFrame(rows, "item_id bigint, datetime timestamp, price double").repartition(3).cache()


def test_one_row_for_each_baseline_row_and_a_smaller_error(panel):
    found = D.direct_forecast(panel, initial=60)
    rows = {(r.item_id, r.fold, r.step): r for r in found.collect()}
    baseline = {(r.item_id, r.fold, r.step): r for r in B.forecast_vs_actual(panel, initial=60).collect()}
    assert rows.keys() == baseline.keys() and len(rows) == 8 * 8 * 7
    for key, row in rows.items():
        assert (row.baseline, row.actual, row.datetime) == (baseline[key].predicted, baseline[key].actual, baseline[key].datetime)
        assert (row.predicted is None) == (row.baseline is None) and (row.predicted is None or math.isfinite(row.predicted))
    errors = D.forecast_errors(found).collect()
    assert len(errors) == 7 and sum(r.model for r in errors) < sum(r.baseline for r in errors)


def test_later_prices_never_change_an_earlier_fold(panel):
    window = T0 + timedelta(hours=6 * (60 + 7 * 3))  # where fold 3 is tested
    later = panel.withColumn("price", F.when(F.col("datetime") < F.lit(window), F.col("price")).otherwise(F.lit(7.0)))
    known = lambda p: {(r.item_id, r.fold, r.step): r.predicted for r in D.direct_forecast(p, initial=60).where("fold <= 3").collect()}
    assert known(panel) == known(later)


def test_all_sums_equal_a_plain_regression(panel):
    steps = B.step_index(panel)
    found = D.examples(panel, steps).cache()
    rows = [r for r in found.collect() if r.step <= 60 - 7 and None not in r.ahead]
    known, ahead = np.clip([r.known for r in rows], -1, 1), np.clip([r.ahead for r in rows], -1, 1)
    expected = np.linalg.solve(known.T @ known + D.RIDGE * len(rows) * np.eye(known.shape[1]), known.T @ ahead)
    weights = {r.step: r.weights for r in D.coefficients(found, {0: 60}).collect()}
    assert np.allclose(np.array([weights[h] for h in range(7)]).T, expected)


def test_next_prices_and_short_panels(panel):
    coming = D.next_prices(panel).collect()
    assert {(r.item_id, r.step) for r in coming} == {(i, h) for i in range(7) for h in range(7)}
    assert D.direct_forecast(panel, initial=500).count() == 0
    assert D.next_prices(panel.where("false")).count() == 0
