"""Reference SQL (DuckDB dialect) for the backtest operators.

The defaults are 500 initial steps, a horizon of 7 and a lookback of 7 over
the six-hourly panel; ``steps`` numbers the panel's distinct times.
"""

from tradepanel.operators.clean_sql import PANEL_CTE


def _backtest_ctes(source: str) -> str:
    return f"""
steps AS (
  SELECT datetime, CAST(row_number() OVER (ORDER BY datetime) - 1 AS INTEGER) AS step
  FROM (SELECT DISTINCT datetime FROM {source})),
nf AS (SELECT CAST(greatest(floor((count(*) - 500) / 7), 0) AS INTEGER) AS n_folds FROM steps),
folds AS (
  SELECT CAST(f AS INTEGER) AS fold, CAST(500 + 7 * f AS INTEGER) AS test_start,
         CAST(500 + 7 * f + 7 AS INTEGER) AS test_end
  FROM nf, generate_series(0, nf.n_folds - 1) AS g(f) WHERE nf.n_folds > 0),
ps AS (SELECT p.*, s.step FROM {source} p JOIN steps s USING (datetime)),
pred AS (
  SELECT ps.item_id, folds.fold, avg(ps.price) AS predicted
  FROM ps JOIN folds ON ps.step >= folds.test_start - 7 AND ps.step < folds.test_start
  GROUP BY ALL),
pairs AS (
  SELECT ps.item_id, folds.fold, CAST(ps.step - folds.test_start AS INTEGER) AS step, ps.datetime,
         pred.predicted, ps.price AS actual
  FROM ps JOIN folds ON ps.step >= folds.test_start AND ps.step < folds.test_end
  JOIN pred ON pred.item_id = ps.item_id AND pred.fold = folds.fold),
mape AS (
  SELECT step, avg(abs(actual - predicted) / greatest(abs(actual), 2.220446049250313e-16)) AS MAPE
  FROM pairs WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY step)
"""


_PANEL = "WITH " + PANEL_CTE + ","

TIME_STEPS_SQL = _PANEL + _backtest_ctes("panel") + " SELECT * FROM steps"

CV_FOLDS_SQL = _PANEL + _backtest_ctes("panel") + " SELECT * FROM folds"

BASELINE_FORECAST_SQL = _PANEL + _backtest_ctes("panel") + " SELECT * FROM pred"

FORECAST_VS_ACTUAL_SQL = _PANEL + _backtest_ctes("panel") + " SELECT * FROM pairs"

MAPE_BY_STEP_SQL = _PANEL + _backtest_ctes("panel") + " SELECT * FROM mape"

BACKTEST_SQL = MAPE_BY_STEP_SQL

BACKTEST_FIVE_ITEMS_SQL = (
    _PANEL
    + """
chosen AS (
  SELECT item_id FROM (SELECT DISTINCT item_id FROM panel)
  ORDER BY md5('42:' || CAST(item_id AS VARCHAR)), item_id LIMIT 5),
sampled AS (SELECT * FROM panel WHERE item_id IN (SELECT item_id FROM chosen)),"""
    + _backtest_ctes("sampled")
    + " SELECT * FROM mape"
)

BACKTEST_BY_ITEM_SQL = (
    _PANEL
    + _backtest_ctes("panel")
    + """ SELECT item_id, step,
       avg(abs(actual - predicted) / greatest(abs(actual), 2.220446049250313e-16)) AS MAPE,
       count(*) AS n_folds
FROM pairs WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY item_id, step"""
)
