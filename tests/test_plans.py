"""Physical plans: no cartesian products, Python only where it must be, pruned scans, and
results that do not depend on partitioning."""

from __future__ import annotations

import re

import pytest

import support
from tradepanel.operators import clean, explore, forecast
from tradepanel.operators.common import possibly_in
from tradepanel.plans import jobs
from tradepanel.sources.store import PriceStore

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")
CARTESIAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def store(spark):
    return PriceStore(spark, support.data_dir("sf0.001"))


def test_flagship_has_no_cartesian_product_and_no_python(spark, store, capsys):
    hourly = clean.remove_outliers(clean.load_price_data(store.prices(), store.catalogue()))
    for df in (hourly, clean.preprocess(store.prices(), store.catalogue())):
        text = plan_text(df, capsys)
        assert not any(node in text for node in CARTESIAN_NODES + PYTHON_NODES)


def test_loader_shuffles_whole_rows_once_and_only_those_of_kept_items(spark, store, capsys):
    text = plan_text(clean.load_price_data(store.prices(), store.catalogue()), capsys)
    widths = re.findall(r"^\(\d+\) Exchange\nInput \[(\d+)\]", text, flags=re.MULTILINE)
    assert len([width for width in widths if int(width) > 4]) == 1  # a whole row has six columns
    assert "ReadSchema: struct<id:bigint,name:string>" in text

    items = clean.kept_items(store.prices())
    few = possibly_in(store.prices(), items, "item_id").select("item_id").distinct()
    assert few.count() == items.count() < store.prices().select("item_id").distinct().count()


def test_cleaning_keeps_whole_rows_where_the_loader_dealt_them(spark, store, capsys):
    text = plan_text(clean.remove_outliers(clean.load_price_data(store.prices(), store.catalogue())), capsys)
    widths = re.findall(r"^\(\d+\) Exchange\nInput \[(\d+)\]", text, flags=re.MULTILINE)
    assert len([width for width in widths if int(width) > 4]) == 1


def test_stored_rows_are_dealt_out_by_their_number(spark, store, capsys, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(clean, "materialize", lambda df: df)  # shows the plan behind the items to keep
    quotes = "id % 40 as item_id, 9L avgHighPrice, 9L highPriceVolume, 7L avgLowPrice, 7L lowPriceVolume"
    prices = spark.range(400).selectExpr(*quotes.split(", "), "timestamp_seconds(3600 * (id div 40)) as datetime")
    for df in (clean.kept_items(prices), clean.load_price_data(prices, store.catalogue())):
        tasks = re.findall(r"hashpartitioning\(item_id#\d+L, (\d+)\), REPARTITION_BY_NUM", plan_text(df, capsys))
        assert set(tasks) == {"40"}  # 400 rows, 10 to a task


def test_grid_deals_out_the_panel_once(spark, store, capsys):
    panel = jobs._panel(spark, support.data_dir("sf0.001"))
    text = plan_text(panel, capsys)
    dealt = re.findall(r"^Arguments: (\w+).*(ENSURE_REQUIREMENTS|REPARTITION_BY_\w+)", text, flags=re.MULTILINE)
    # Once by item, over a number of tasks set from the rows; the others gather the set of observed times into one row.
    by_item = ("hashpartitioning", "REPARTITION_BY_NUM")
    assert dealt.count(by_item) == 1 and set(dealt) <= {by_item, ("SinglePartition", "ENSURE_REQUIREMENTS")}
    assert not any(node in text for node in CARTESIAN_NODES)


@pytest.mark.parametrize("query", [jobs.item_key, jobs.sample_items, jobs.series_arrays, jobs.standardize])
def test_steps_after_the_grid_stay_in_its_tasks(spark, capsys, query):
    """A further exchange by item would be merged by its size in bytes, and one task would hold ever more rows."""
    text = plan_text(query(spark, support.data_dir("sf0.001")), capsys)
    dealt = re.findall(r"^Arguments: hashpartitioning.*(ENSURE_REQUIREMENTS|REPARTITION_BY_\w+)", text, flags=re.MULTILINE)
    assert set(dealt) == {"REPARTITION_BY_NUM"}


def test_backtest_plan_has_no_python_and_no_cartesian_product(spark, store, capsys):
    panel = clean.preprocess(store.prices(), store.catalogue())
    pairs, mape = forecast.backtest(panel)
    text = plan_text(mape, capsys)
    assert not any(node in text for node in CARTESIAN_NODES + PYTHON_NODES)


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_panel_does_not_depend_on_partitioning(spark, store, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    expected = support.spark_frame(clean.preprocess(store.prices(), store.catalogue()))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        prices = store.prices().repartition(int(partitions) + 2)
        actual = support.spark_frame(clean.preprocess(prices, store.catalogue()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    support.assert_frames_match(actual, expected, ["item_id", "datetime"], rel=1e-12)


def test_named_volume_is_conserved_by_resampling(spark, store):
    filled = clean.fill_missing(clean.remove_outliers(clean.load_price_data(store.prices(), store.catalogue())))
    named = filled.where("name IS NOT NULL").agg({"volume": "sum"}).collect()[0][0]
    resampled = clean.resample(filled, 6).agg({"volume": "sum"}).collect()[0][0]
    assert resampled == pytest.approx(named, rel=1e-12)


def test_grid_has_items_times_hours_rows(spark, store):
    hourly = clean.remove_outliers(clean.load_price_data(store.prices(), store.catalogue()))
    items = hourly.select("item_id").distinct().count()
    hours = hourly.select("datetime").distinct().count()
    assert clean.dense_grid(hourly).count() == items * hours


def test_standardized_panel_keeps_every_row(spark, store):
    panel = clean.preprocess(store.prices(), store.catalogue())
    assert explore.standardize(panel).count() == panel.count()


def test_serving_panel_filters_the_finished_panel(spark):
    from tradepanel.plans.panel import PricePanel

    served = PricePanel(spark, support.data_dir("sf0.001"))
    total = served.prices.count()
    march = served.filter_time_series(start="2022-03-01T00:00Z", end="2022-03-31T18:00Z").count()
    assert 0 < march < total
    names = [r["name"] for r in served.names().orderBy("position").collect()]
    assert names == sorted(names) and served.series_by_name(names[:1]).count() > 0
    with pytest.raises(ValueError):
        PricePanel(spark, support.data_dir("sf0.001"), n_hours=1)


def test_tasks_per_item_grow_with_the_rows_not_the_bytes(spark, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_PER_TASK", 10)
    apart = clean.whole_items_apart(spark.range(400).selectExpr("id % 40 as item_id", "id"), 400)
    places = apart.selectExpr("item_id", "spark_partition_id() as task").distinct().collect()
    assert apart.rdd.getNumPartitions() == 40  # 400 rows, 10 to a task
    assert len(places) == 40  # every item whole in one task
