"""Hand-computed cases for the cleaning, exploration and backtest rules, on rows built here."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tradepanel import schemas
from tradepanel.operators import clean, explore, forecast
from tradepanel.sources import payloads

T0 = datetime(2022, 1, 1, tzinfo=timezone.utc)


def hour(h: int) -> datetime:
    return T0 + timedelta(hours=h)


def seen(h: int) -> datetime:
    """An hour as collected from Spark: naive, in the session's UTC clock."""
    return hour(h).replace(tzinfo=None)


def panel(spark, rows):
    """Rows of (item_id, name, hour, price, margin, volume)."""
    data = [(i, n, hour(h), p, m, v) for i, n, h, p, m, v in rows]
    return spark.createDataFrame(data, "item_id bigint, name string, datetime timestamp, price double, margin double, volume double")


def quotes(spark, rows):
    """Rows of (item_id, high, high volume, low, low volume, hour)."""
    data = [(i, a, b, c, d, hour(h)) for i, a, b, c, d, h in rows]
    return spark.createDataFrame(data, schemas.PRICES)


def test_price_measures_of_one_quote(spark):
    out = clean.price_measures(quotes(spark, [(1, 160, 900, 155, 400, 0)])).collect()[0]
    assert (out["price"], out["margin"], out["volume"]) == (157.5, 5.0, 1300.0)


def test_liquidity_is_strictly_above_ten_million(spark):
    rows = [(1, 10_000_000, 1, 1, 1, 0), (2, 10_000_001, 1, 1, 1, 0)]
    kept = {r["item_id"] for r in clean.liquidity_filter(quotes(spark, rows)).collect()}
    assert kept == {2}


def test_liquidity_multiplies_without_overflow(spark):
    rows = [(1, 2_147_483_647, 2_147_483_647, 1, 1, 0)]
    assert clean.item_turnover(quotes(spark, rows)).collect()[0]["amnt_traded_high"] == pytest.approx(2_147_483_647.0**2)


def test_coverage_rounds_half_to_even(spark):
    # 30 observed hours: round(28.5) is 28, so 28 rows pass and 27 do not.
    rows = [(1, 10**8, 1, 1, 1, h) for h in range(30)]
    rows += [(2, 10**8, 1, 1, 1, h) for h in range(28)]
    rows += [(3, 10**8, 1, 1, 1, h) for h in range(27)]
    kept = {r["item_id"] for r in clean.coverage_filter(quotes(spark, rows)).collect()}
    assert kept == {1, 2}


def test_repeated_rows_count_once(spark):
    rows = [(1, 10**8, 1, 1, 1, h) for h in range(10)] * 3
    assert clean.load_price_data(quotes(spark, rows), spark.createDataFrame([], schemas.CATALOGUE)).count() == 10


def _flat_with(spark, value):
    rows = [(1, "a", h, 100.0, 0.0, 1.0) for h in range(30)]
    rows[10] = (1, "a", 10, value, 0.0, 1.0)
    return panel(spark, rows)


def test_upward_spike_is_dropped_but_not_flagged_at_five(spark):
    df = _flat_with(spark, 200.0)
    scored = {r["datetime"]: r for r in clean.flag_anomalies(df).collect()}
    assert scored[seen(10)]["zscore"] == pytest.approx(math.sqrt(15))
    assert scored[seen(10)]["anomalous"] == 0
    kept = {r["datetime"] for r in clean.remove_outliers(df).collect()}
    assert seen(10) not in kept and len(kept) == 29


def test_downward_spike_stays_and_its_rebound_goes(spark):
    kept = {r["datetime"] for r in clean.remove_outliers(_flat_with(spark, 0.0)).collect()}
    assert seen(10) in kept and seen(11) not in kept


def test_constant_and_single_row_items_have_no_zscore(spark):
    df = panel(spark, [(1, "a", h, 5.0, 0.0, 1.0) for h in range(4)] + [(2, "b", 0, 7.0, 0.0, 1.0)])
    assert all(r["zscore"] is None for r in clean.change_zscore(df).collect())
    assert clean.remove_outliers(df).count() == 5


def test_grid_uses_observed_hours_and_item_means(spark):
    df = panel(
        spark,
        [(1, "A", 0, 1.0, 1.0, 1.0), (1, "A", 1, 1.0, 1.0, 1.0), (1, "A", 3, 1.0, 1.0, 1.0),
         (2, "B", 0, 10.0, 0.0, 2.0), (2, "B", 3, 20.0, 0.0, 4.0)],
    )
    grid = clean.fill_missing(df)
    rows = {(r["item_id"], r["datetime"]): r for r in grid.collect()}
    assert len(rows) == 6  # 2 items x 3 observed hours; hour 2 is nobody's
    assert rows[(2, seen(1))]["price"] == 15.0 and rows[(2, seen(1))]["volume"] == 3.0
    assert (2, seen(2)) not in rows


def test_grid_adds_hours_before_an_items_first_row_and_keeps_null_names(spark):
    df = panel(spark, [(1, None, 2, 4.0, 0.0, 1.0), (2, "B", 0, 1.0, 0.0, 1.0), (2, "B", 1, 3.0, 0.0, 1.0)])
    grid = clean.dense_grid(df)
    mine = sorted((r["datetime"], r["price"]) for r in grid.where(F.col("item_id") == 1).collect())
    assert mine == [(seen(0), None), (seen(1), None), (seen(2), 4.0)]
    assert grid.count() == 6


def test_resample_six_hours_with_empty_bucket(spark):
    df = panel(spark, [(1, "a", 0, 10.0, 0.0, 1.0), (1, "a", 1, 20.0, 0.0, 2.0), (1, "a", 13, 30.0, 0.0, 4.0)])
    out = {r["datetime"]: (r["price"], r["volume"]) for r in clean.resample(df, 6).collect()}
    assert out == {seen(0): (15.0, 3.0), seen(6): (None, 0.0), seen(12): (30.0, 4.0)}


def test_resample_five_hours_is_anchored_at_midnight(spark):
    df = panel(spark, [(1, "a", 3, 1.0, 0.0, 1.0), (1, "a", 5, 2.0, 0.0, 1.0)])
    assert {r["datetime"] for r in clean.resample(df, 5).collect()} == {seen(0), seen(5)}


def test_resample_drops_unnamed_items(spark):
    df = panel(spark, [(1, None, 0, 1.0, 0.0, 1.0), (2, "b", 0, 1.0, 0.0, 1.0)])
    assert {r["item_id"] for r in clean.resample(df, 6).collect()} == {2}


@pytest.mark.parametrize("bad", [1, 0, 2.5, True, "6"])
def test_resample_rejects_bad_widths(spark, bad):
    with pytest.raises(ValueError):
        clean.resample(panel(spark, [(1, "a", 0, 1.0, 0.0, 1.0)]), bad)


def test_standardize_uses_sample_deviation(spark):
    df = panel(spark, [(1, "a", h, p, 0.0, 1.0) for h, p in enumerate([1.0, 2.0, 3.0])] + [(2, "b", 0, 5.0, 0.0, 1.0)])
    scaled = {(r["item_id"], r["datetime"]): r["price_scaled"] for r in explore.standardize(df).collect()}
    assert [scaled[(1, seen(h))] for h in range(3)] == pytest.approx([-1.0, 0.0, 1.0])
    assert scaled[(2, seen(0))] is None


def test_histogram_closes_the_last_bin(spark):
    df = panel(spark, [(1, "a", h, p, 0.0, 1.0) for h, p in enumerate([0.0, 0.0, 5.0, 15.0])])
    # changes are 0, 0, 5, 10 -> with 2 bins: [0, 5) holds 2, [5, 10] holds 2
    counts = {r["bin"]: r["count"] for r in explore.change_histogram(df, 2).collect()}
    assert counts == {1: 2, 2: 2}


def test_filter_time_series_bounds(spark):
    df = panel(spark, [(1, "a", h, 1.0, 0.0, 1.0) for h in range(5)] + [(2, "b", 0, 1.0, 0.0, 1.0)])
    assert explore.filter_time_series(df, start=hour(2), end=hour(2)).count() == 1
    assert explore.filter_time_series(df, start=hour(3)).count() == 2
    assert explore.filter_time_series(df, end=hour(0)).count() == 2
    assert explore.filter_time_series(df, item_ids=[]).count() == 0
    assert explore.filter_time_series(df, item_ids=[2]).count() == 1
    with pytest.raises(ValueError):
        explore.filter_time_series(df, start=hour(3), end=hour(2))


def test_series_by_name_is_exact(spark):
    df = panel(spark, [(1, "Cinder shot", 0, 1.0, 0.0, 1.0), (2, "cinder shot", 0, 1.0, 0.0, 1.0), (3, "Cinder shot", 0, 1.0, 0.0, 1.0)])
    assert {r["item_id"] for r in explore.series_by_name(df, ["Cinder shot", "Cinder shot "]).collect()} == {1, 3}
    assert explore.series_by_name(df, None).count() == 3
    assert explore.series_by_name(df, []).count() == 0


def test_sorted_distinct_uses_code_points(spark):
    df = panel(spark, [(i, n, 0, 1.0, 0.0, 1.0) for i, n in enumerate(["apple", "Zinc", "éclair", "Zinc"])])
    out = [(r["position"], r["name"]) for r in explore.sorted_distinct(df).orderBy("position").collect()]
    assert out == [(0, "Zinc"), (1, "apple"), (2, "éclair")]


def test_ordinal_positions_do_not_depend_on_partitioning(spark):
    values = spark.range(0, 997).select((F.col("id") * 7919 % 997).alias("v")).repartition(13)
    ranked = sorted((r["v"], r["p"]) for r in explore.ordinal(values, "v", "p").collect())
    assert ranked == [(v, v) for v in range(997)]


def test_sample_items_draws_distinct_items(spark):
    df = panel(spark, [(i, str(i), h, 1.0, 0.0, 1.0) for i in range(20) for h in range(3)])
    chosen = {r["item_id"] for r in explore.sample_items(df, 5).collect()}
    assert len(chosen) == 5
    assert {r["item_id"] for r in explore.sample_items(df, 50).collect()} == set(range(20))


def _steps(spark, n):
    return spark.range(n).select(F.timestamp_seconds(F.col("id") * 21600).alias("datetime"))


@pytest.mark.parametrize("steps,folds", [(506, 0), (507, 1), (513, 1), (514, 2)])
def test_fold_counts(spark, steps, folds):
    assert forecast.cv_folds(forecast.time_steps(_steps(spark, steps))).count() == folds


def test_backtest_of_a_rising_series(spark):
    df = panel(spark, [(1, "a", 6 * h, float(h + 1), 0.0, 1.0) for h in range(8)])
    pairs, mape = forecast.backtest(df, initial=4, horizon=2, lookback=2)
    predicted = sorted({(r["fold"], r["predicted"]) for r in pairs.collect()})
    assert predicted == [(0, 3.5), (1, 5.5)]
    errors = {r["step"]: r["MAPE"] for r in mape.collect()}
    assert errors[0] == pytest.approx(0.257143, abs=1e-6) and errors[1] == pytest.approx(0.364583, abs=1e-6)


def test_backtest_by_item_separates_items(spark):
    # Item 1 rises as above; item 2 is flat, so its forecast is exact.
    rows = [(1, "a", 6 * h, float(h + 1), 0.0, 1.0) for h in range(8)]
    rows += [(2, "b", 6 * h, 4.0, 0.0, 1.0) for h in range(8)]
    pairs, _ = forecast.backtest(panel(spark, rows), initial=4, horizon=2, lookback=2)
    errors = {(r["item_id"], r["step"]): (r["MAPE"], r["n_folds"]) for r in forecast.mape_by_item(pairs).collect()}
    assert errors[(2, 0)] == (0.0, 2) and errors[(2, 1)] == (0.0, 2)
    assert errors[(1, 0)][0] == pytest.approx(0.257143, abs=1e-6) and errors[(1, 0)][1] == 2


def test_gap_report_counts_leading_inner_and_trailing_gaps(spark):
    # Observed hours 0..9 (item 1 is quoted at all of them); item 2 lacks 0-1, 4-6 and 9,
    # item 3 lacks 1-9 and has no name.
    rows = [(1, "a", h, 1.0, 0.0, 1.0) for h in range(10)]
    rows += [(2, "b", h, 1.0, 0.0, 1.0) for h in (2, 3, 7, 8)]
    rows += [(3, None, 0, 1.0, 0.0, 1.0)]
    report = {r["item_id"]: r for r in explore.item_gap_report(panel(spark, rows)).collect()}
    assert {i: (r["observed_hours"], r["n_hours"], r["n_missing"], r["longest_gap"]) for i, r in report.items()} == {
        1: (10, 10, 0, 0),
        2: (10, 4, 6, 3),
        3: (10, 1, 9, 9),
    }
    assert report[3]["name"] is None


def test_no_folds_gives_no_rows(spark):
    df = panel(spark, [(1, "a", 6 * h, 1.0, 0.0, 1.0) for h in range(5)])
    pairs, mape = forecast.backtest(df)
    assert pairs.count() == 0 and mape.count() == 0


def test_training_precedes_testing(spark):
    df = panel(spark, [(i, str(i), 6 * h, float(h % 7 + i), 0.0, 1.0) for i in range(3) for h in range(30)])
    steps = forecast.time_steps(df)
    folds = {r["fold"]: r["test_start"] for r in forecast.cv_folds(steps, initial=10, horizon=3).collect()}
    pairs = forecast.forecast_vs_actual(df, initial=10, horizon=3, lookback=4)
    step_of = {r["datetime"]: r["step"] for r in steps.collect()}
    for r in pairs.collect():
        assert step_of[r["datetime"]] >= folds[r["fold"]]


def test_grid_takes_times_between_hours(spark):
    """A quote at 01:30 is a time of its own for every item."""
    df = panel(spark, [(1, "A", 0, 1.0, 1.0, 1.0), (2, None, 3, 3.0, 0.0, 2.0)])
    half = df.where("item_id = 1").withColumn("datetime", F.col("datetime") + F.expr("interval 90 minutes"))
    grid = clean.dense_grid(df.union(half)).collect()
    times = {r["datetime"] for r in grid}
    assert len(grid) == 6 and len(times) == 3
    assert sum(r["price"] is not None for r in grid) == 3


def test_wide_columns_that_differ_by_case_can_be_stored(spark, scratch_dir):
    rows = [(1, "Ore", 0, 1.0), (2, "ore", 0, 2.0), (3, "Datetime", 0, 3.0), (4, "Log", 0, 4.0)]
    df = spark.createDataFrame(rows, "item_id bigint, name string, h int, price_scaled double")
    df = df.withColumn("datetime", F.timestamp_seconds("h"))
    explore.pivot_wide(df).write.parquet(f"{scratch_dir}/wide")
    stored = spark.read.parquet(f"{scratch_dir}/wide")
    assert stored.columns == ["datetime", "Ore [1]", "ore [2]", "Datetime [3]", "Log"]
    assert tuple(stored.first())[1:] == (1.0, 2.0, 3.0, 4.0)


def test_only_whole_json_bodies_count_and_bad_entries_cost_only_themselves(spark):
    """Deliberately malformed payloads, made up for the test."""
    quote = '{"avgHighPrice": 1, "highPriceVolume": 2, "avgLowPrice": 3, "lowPriceVolume": 4}'
    bodies = {
        1: f'{{"data": {{"1": {quote}}}}} and more',
        2: f'{{"data": {{"1": {quote}, "2": 5}}}}',
        3: '{"data": 5}',
        4: '{"data": {}}  ',
        5: f'{{"data": {{"1": {quote}}}',
    }
    df = spark.createDataFrame([(k, v, 0) for k, v in bodies.items()], "timestamp bigint, body string, t int")
    df = df.select("timestamp", "body", F.timestamp_seconds("t").alias("fetched_at"))
    found = {r["timestamp"]: (r["status"], r["n_quotes"], r["n_complete"]) for r in payloads.classify_payloads(df).collect()}
    assert found == {1: ("not_json", 0, 0), 2: ("ok", 2, 1), 3: ("error", 0, 0), 4: ("empty", 0, 0), 5: ("not_json", 0, 0)}


def test_ordinals_do_not_depend_on_reused_shuffles(spark):
    from tradepanel.operators.common import ordinal

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = ordinal(spark.range(1_500_000).selectExpr("id * 3 as value"), "value", "at")
        assert numbered.where("value != 3 * at").count() == 0 and numbered.count() == 1_500_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
