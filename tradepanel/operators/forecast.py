"""Rolling-origin backtest of a baseline forecast on the six-hourly panel.

Time steps number the panel's distinct times 0, 1, ...  With T steps there are
``max(0, floor((T - initial) / horizon))`` folds; fold f trains on steps
``[0, initial + horizon * f)`` and tests the next ``horizon`` steps.  The
baseline predicts, per item and fold, the mean of the item's non-null prices
at the ``lookback`` steps just before the test window, flat over the horizon.

All folds run in one plan: each panel row is assigned by arithmetic on its
step to the folds whose lookback or test window holds it, so no per-fold loop
and no fold x panel join is needed.  The only lookup is the step of a time,
from a table with one row per distinct time (bounded by the history span),
so the fold count is a plain number known when the plan is built.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.functions import measures as M
from tradepanel.session import materialize

INITIAL_STEPS = 500  # steps in the first training window
HORIZON = 7  # steps predicted per fold
LOOKBACK = 7  # training steps averaged by the baseline


@dataclass(frozen=True)
class Steps:
    """The step of every distinct panel time, and how many there are."""

    table: DataFrame  # datetime, step
    count: int

    def folds(self, initial: int = INITIAL_STEPS, horizon: int = HORIZON) -> int:
        """Number of whole folds: max(0, floor((T - initial) / horizon))."""
        return max(0, (self.count - initial) // horizon)


def time_steps(panel: DataFrame) -> DataFrame:
    """Each distinct time of the panel with the number of earlier distinct times."""
    return step_index(panel).table


def step_index(panel: DataFrame) -> Steps:
    """Number the panel's distinct times.

    They are numbered from their sorted set, which grows with the length of
    the history, not with the number of items or rows.
    """
    observed = panel.agg(F.sort_array(F.collect_set("datetime")).alias("times"))
    table = materialize(observed.select(F.posexplode("times").alias("step", "datetime")).select("datetime", "step"))
    return Steps(table, table.count())


def cv_folds(steps: DataFrame | Steps, initial: int = INITIAL_STEPS, horizon: int = HORIZON) -> DataFrame:
    """One row per fold: its test window [test_start, test_end) of step indexes."""
    index = steps if isinstance(steps, Steps) else Steps(steps, steps.count())
    spark = index.table.sparkSession
    start = F.lit(initial) + F.lit(horizon) * F.col("id")
    return spark.range(index.folds(initial, horizon)).select(
        F.col("id").cast("int").alias("fold"),
        start.cast("int").alias("test_start"),
        (start + F.lit(horizon)).cast("int").alias("test_end"),
    )


def stepped(panel: DataFrame, steps: Steps) -> DataFrame:
    """The panel with each row's global step; a bounded step table is broadcast."""
    table = F.broadcast(steps.table)  # one row per time of the history
    return panel.join(table, "datetime")


def baseline_forecast(
    panel: DataFrame,
    initial: int = INITIAL_STEPS,
    horizon: int = HORIZON,
    lookback: int = LOOKBACK,
    steps: Steps | None = None,
) -> DataFrame:
    """Per item and fold, the mean non-null price over the ``lookback`` steps before the test window.

    A row at step s lies in the lookback of folds f with
    ``initial + horizon*f - lookback <= s < initial + horizon*f``; those folds
    are generated from s directly and clipped to the existing folds.
    """
    steps = step_index(panel) if steps is None else steps
    n_folds = steps.folds(initial, horizon)
    s = F.col("step")
    first = F.greatest(F.ceil((s + 1 - F.lit(initial)) / F.lit(float(horizon))), F.lit(0)).cast("int")
    last = F.least(F.floor((s + F.lit(lookback) - F.lit(initial)) / F.lit(float(horizon))), F.lit(n_folds - 1)).cast("int")
    folds = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    return (
        stepped(panel, steps)
        .select("item_id", "price", F.explode(folds).alias("fold"))
        .groupBy("item_id", "fold")
        .agg(F.avg("price").alias("predicted"))
        .select("item_id", F.col("fold").cast("int"), "predicted")
    )


def test_rows(
    panel: DataFrame, initial: int = INITIAL_STEPS, horizon: int = HORIZON, steps: Steps | None = None
) -> DataFrame:
    """Panel rows inside a fold's test window, with the fold and position in the window."""
    steps = step_index(panel) if steps is None else steps
    n_folds = steps.folds(initial, horizon)
    offset = F.col("step") - F.lit(initial)
    fold = F.floor(offset / F.lit(float(horizon))).cast("int")
    return (
        stepped(panel, steps)
        .where((offset >= 0) & (fold < F.lit(n_folds)))
        .select(
            "item_id",
            fold.alias("fold"),
            (offset - fold * F.lit(horizon)).cast("int").alias("step"),
            "datetime",
            F.col("price").alias("actual"),
        )
    )


def forecast_vs_actual(
    panel: DataFrame,
    predictions: DataFrame | None = None,
    initial: int = INITIAL_STEPS,
    horizon: int = HORIZON,
    lookback: int = LOOKBACK,
    steps: Steps | None = None,
) -> DataFrame:
    """Each prediction paired with the actual price at every test time of its fold."""
    steps = step_index(panel) if steps is None else steps
    if predictions is None:
        predictions = baseline_forecast(panel, initial, horizon, lookback, steps)
    actual = test_rows(panel, initial, horizon, steps)
    return actual.join(predictions, ["item_id", "fold"]).select(
        "item_id", "fold", "step", "datetime", "predicted", "actual"
    )


def mape_by_step(pairs: DataFrame) -> DataFrame:
    """Mean absolute percentage error (a fraction) per horizon step over pairs with both values."""
    return (
        pairs.where(F.col("predicted").isNotNull() & F.col("actual").isNotNull())
        .groupBy("step")
        .agg(F.avg(M.absolute_percentage_error(F.col("actual"), F.col("predicted"))).alias("MAPE"))
    )


def mape_by_item(pairs: DataFrame) -> DataFrame:
    """Per item and horizon step: mean absolute percentage error and the folds it pools.

    Pairs without both values do not count.  One aggregation on (item, step);
    the result has at most items x horizon rows.
    """
    return (
        pairs.where(F.col("predicted").isNotNull() & F.col("actual").isNotNull())
        .groupBy("item_id", "step")
        .agg(
            F.avg(M.absolute_percentage_error(F.col("actual"), F.col("predicted"))).alias("MAPE"),
            F.count(F.lit(1)).alias("n_folds"),
        )
    )


def backtest(
    panel: DataFrame, initial: int = INITIAL_STEPS, horizon: int = HORIZON, lookback: int = LOOKBACK
) -> tuple[DataFrame, DataFrame]:
    """The per-pair rows and the error per horizon step of the baseline backtest."""
    steps = step_index(panel)
    pairs = forecast_vs_actual(panel, None, initial, horizon, lookback, steps)
    return pairs, mape_by_step(pairs)
