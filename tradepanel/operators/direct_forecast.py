"""A price forecast learned across all items, one linear model per step ahead.

Every time step of an item gives one example: what was known before it,
divided by the mean of the last seven prices so that cheap and dear items
count alike, and the seven prices that followed.  Least squares needs only
sums of products of these, which Spark adds up per time step.  The model of a
fold uses the running total up to the last example that ends before the
fold's test window, so all folds are fitted from one pass over the panel, and
nothing from the window on can change them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.functions import measures as M
from tradepanel.operators import forecast as B
from tradepanel.session import materialize

RECENT = (1, 2, 3, 4)  # steps back whose prices are used: the last day of six-hourly prices
MEANS = (14, 28, 84)  # steps back over which means are taken
RIDGE = 1e-3  # pull of the coefficients towards the flat forecast, per example


def _between(first: int, last: int):
    return Window.partitionBy("item_id").orderBy("step").rangeBetween(first, last)


def examples(panel: DataFrame, steps: B.Steps, horizon: int = B.HORIZON, lookback: int = B.LOOKBACK) -> DataFrame:
    """Per item and step: ``level``, what was known before the step (``known``) and what followed (``ahead``).

    ``known`` and ``ahead`` are prices relative to ``level``, the mean of the
    last ``lookback`` prices; missing ones count as that mean in ``known``
    and stay null in ``ahead``.  One step behind the panel's last is added,
    for the forecast of what comes next.  Steps without a level are left out.
    """
    rows = B.stepped(panel, steps).select("item_id", "step", "price")
    coming = rows.select("item_id").distinct().select("item_id", F.lit(steps.count).alias("step"), F.lit(None).cast("double").alias("price"))
    level = F.avg("price").over(_between(-lookback, -1))
    at = lambda k: F.max("price").over(_between(k, k))
    known = [*[at(-k) for k in RECENT], *[F.avg("price").over(_between(-k, -1)) for k in MEANS]]
    relative = lambda column: column / F.col("level")
    return (
        rows.union(coming)
        .select("item_id", "step", level.alias("level"), F.array(*known).alias("known"), F.array(*[at(k) for k in range(horizon)]).alias("ahead"))
        .where("level > 0")
        .select(
            "item_id", "step", "level",
            F.concat(F.array(F.lit(1.0)), F.transform("known", lambda x: F.coalesce(relative(x), F.lit(1.0)) - 1)).alias("known"),
            F.transform("ahead", lambda x: relative(x) - 1).alias("ahead"),
        )
    )


def _sums(found: DataFrame, features: int, horizon: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per step, as running totals: products of the known values with each other and with what followed.

    An example counts once all its following prices are there; values are
    cut at one level up or down, so single wild prices don't rule the model.
    Three arrays with one row per step of the history reach the driver.
    """
    whole = found.where(F.forall("ahead", lambda x: x.isNotNull()))
    cut = lambda name, i: F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.get(name, F.lit(i))))
    known = [cut("known", i).alias(f"k{i}") for i in range(features)]
    ahead = [cut("ahead", h).alias(f"a{h}") for h in range(horizon)]
    pairs = [(f"k{i}", f"k{j}") for i in range(features) for j in range(i, features)]
    pairs += [(f"k{i}", f"a{h}") for i in range(features) for h in range(horizon)]
    sums = whole.select("step", *known, *ahead).groupBy("step").agg(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs])
    table = np.array(sums.orderBy("step").collect(), dtype=float).reshape(-1, 1 + len(pairs))
    totals = np.cumsum(table[:, 1:], axis=0)
    products, n = np.zeros((len(table), features, features)), features * (features + 1) // 2
    upper = np.triu_indices(features)
    products[:, upper[0], upper[1]] = products[:, upper[1], upper[0]] = totals[:, :n]
    return table[:, 0].astype(int), products, totals[:, n:].reshape(-1, features, horizon)


def coefficients(found: DataFrame, starts: dict[int, int], horizon: int = B.HORIZON) -> DataFrame:
    """``fold``, ``step`` (ahead) and ``weights``: the model of each fold, by the step its test window starts at.

    A fold without examples before it gets zero weights, the flat forecast.
    """
    features = 1 + len(RECENT) + len(MEANS)
    at, products, targets = _sums(found, features, horizon)
    rows = []
    for fold, start in starts.items():
        last = int(np.searchsorted(at, start - horizon, "right")) - 1  # its following prices end before the window
        weights = np.zeros((features, horizon))
        if last >= 0:
            pull = RIDGE * max(products[last, 0, 0], 1) * np.eye(features)
            weights = np.linalg.solve(products[last] + pull, targets[last])
        rows += [(fold, h, weights[:, h].tolist()) for h in range(horizon)]
    return found.sparkSession.createDataFrame(rows, "fold int, step int, weights array<double>")


def _predicted() -> Column:
    change = F.aggregate(F.zip_with("known", "weights", lambda x, w: F.greatest(F.lit(-1.0), F.least(F.lit(1.0), x)) * w), F.lit(0.0), lambda a, b: a + b)
    return F.col("level") * F.greatest(1 + change, F.lit(0.0))


def _forecasts(found: DataFrame, starts: dict[int, int], horizon: int) -> DataFrame:
    """``item_id``, ``fold``, ``step`` and ``predicted`` for windows starting at the given steps."""
    spark = found.sparkSession
    windows = spark.createDataFrame(list(starts.items()), "fold int, start int")  # a few rows for every fold
    origins = found.join(F.broadcast(windows), F.col("step") == F.col("start")).select("item_id", "fold", "level", "known")
    models = coefficients(found, starts, horizon)
    return origins.join(F.broadcast(models), "fold").select("item_id", "fold", "step", _predicted().alias("predicted"))


def direct_forecast(
    panel: DataFrame, initial: int = B.INITIAL_STEPS, horizon: int = B.HORIZON, lookback: int = B.LOOKBACK
) -> DataFrame:
    """Backtest of the learned forecast beside the flat baseline, for every price of every test window.

    Returns ``item_id, fold, step, datetime, predicted, baseline, actual``.
    Where an item has no price to learn from, ``predicted`` is the baseline.
    """
    steps = B.step_index(panel)
    pairs = B.forecast_vs_actual(panel, None, initial, horizon, lookback, steps).withColumnRenamed("predicted", "baseline")
    starts = {fold: initial + horizon * fold for fold in range(steps.folds(initial, horizon))}
    if not starts:
        return pairs.select("item_id", "fold", "step", "datetime", F.col("baseline").alias("predicted"), "baseline", "actual")
    learned = _forecasts(materialize(examples(panel, steps, horizon, lookback)), starts, horizon)
    return pairs.join(learned, ["item_id", "fold", "step"], "left").select(
        "item_id", "fold", "step", "datetime", F.coalesce("predicted", "baseline").alias("predicted"), "baseline", "actual"
    )


def forecast_errors(pairs: DataFrame) -> DataFrame:
    """Mean absolute percentage error per step ahead, of the learned forecast and of the baseline."""
    error = lambda name: F.avg(M.absolute_percentage_error(F.col("actual"), F.col(name)))
    complete = pairs.where("predicted is not null and baseline is not null and actual is not null")
    return complete.groupBy("step").agg(error("predicted").alias("model"), error("baseline").alias("baseline"))


def next_prices(panel: DataFrame, horizon: int = B.HORIZON, lookback: int = B.LOOKBACK) -> DataFrame:
    """``item_id``, ``step`` (0 is the first step after the panel's last) and ``predicted`` for every item with recent prices."""
    steps = B.step_index(panel)
    found = materialize(examples(panel, steps, horizon, lookback))
    return _forecasts(found, {0: steps.count}, horizon).drop("fold")
