"""Reference SQL (DuckDB dialect) for the cleaning operators.

Each constant states, as plain SQL over the stored tables ``prices`` and
``catalogue``, what the matching operator in ``clean`` returns.  The tests run
them in DuckDB and compare with the Spark plans; they are written for clarity,
not speed.  The stages are CTEs so later constants reuse earlier ones.
"""

# Distinct quotes, liquidity (mean high-side value > ten million) and coverage
# (rows >= round-half-even(0.95 x distinct hours of liquid rows)).
_LIQUID_COVERED = """
q AS (SELECT DISTINCT * FROM prices),
t AS (
  SELECT item_id,
         avg(CAST(avgHighPrice AS DOUBLE) * CAST(highPriceVolume AS DOUBLE)) AS turnover,
         count(*) AS n_rows
  FROM q GROUP BY item_id),
liquid AS (SELECT q.*, t.n_rows FROM q JOIN t USING (item_id) WHERE t.turnover > 10000000),
cover AS (SELECT round_even(0.95 * count(DISTINCT datetime), 0) AS min_rows FROM liquid),
covered AS (SELECT liquid.* FROM liquid, cover WHERE liquid.n_rows >= cover.min_rows)
"""

_MEASURES = """
  (CAST(avgLowPrice AS DOUBLE) + CAST(avgHighPrice AS DOUBLE)) / 2 AS price,
  CAST(avgHighPrice AS DOUBLE) - CAST(avgLowPrice AS DOUBLE) AS margin,
  CAST(highPriceVolume AS DOUBLE) + CAST(lowPriceVolume AS DOUBLE) AS volume
"""

_LOAD = (
    _LIQUID_COVERED
    + """,
lpd AS (
  SELECT covered.item_id, c.name, covered.datetime,"""
    + _MEASURES
    + """
  FROM covered LEFT JOIN catalogue c ON c.id = covered.item_id)
"""
)

_ZSCORE = """
ch AS (
  SELECT *, coalesce(price - lag(price) OVER (PARTITION BY item_id ORDER BY datetime), 0) AS price_change
  FROM lpd),
zs AS (
  SELECT *, CASE WHEN stddev_pop(price_change) OVER (PARTITION BY item_id) <> 0
                 THEN (price_change - avg(price_change) OVER (PARTITION BY item_id))
                      / stddev_pop(price_change) OVER (PARTITION BY item_id) END AS zscore
  FROM ch)
"""

_REMOVE = """
ro AS (SELECT item_id, name, datetime, price, margin, volume FROM zs WHERE NOT coalesce(zscore > 3, false))
"""

_GRID = """
hrs AS (SELECT DISTINCT datetime FROM ro),
its AS (SELECT DISTINCT item_id, name FROM ro),
grid AS (
  SELECT its.item_id, its.name, hrs.datetime, ro.price, ro.margin, ro.volume
  FROM its CROSS JOIN hrs
  LEFT JOIN ro ON ro.item_id = its.item_id AND ro.datetime = hrs.datetime)
"""

_FILL = """
fm AS (
  SELECT item_id, name, datetime,
         coalesce(price, avg(price) OVER (PARTITION BY item_id)) AS price,
         coalesce(margin, avg(margin) OVER (PARTITION BY item_id)) AS margin,
         coalesce(volume, avg(volume) OVER (PARTITION BY item_id)) AS volume
  FROM grid)
"""


def _resample(source: str, n_hours: int) -> str:
    width = n_hours * 3600
    return f"""
rb AS (
  SELECT *, CAST(epoch(datetime) AS BIGINT) AS e,
         CAST(floor(min(epoch(datetime)) OVER (PARTITION BY item_id) / 86400) * 86400 AS BIGINT) AS d0
  FROM {source} WHERE name IS NOT NULL),
agg AS (
  SELECT item_id, name, d0 + CAST(floor((e - d0) / {width}) AS BIGINT) * {width} AS bucket,
         avg(price) AS price, avg(margin) AS margin, coalesce(sum(volume), 0) AS volume
  FROM rb GROUP BY ALL),
rng AS (SELECT item_id, name, min(bucket) AS lo, max(bucket) AS hi FROM agg GROUP BY ALL),
allb AS (SELECT item_id, name, unnest(generate_series(lo, hi, {width})) AS bucket FROM rng),
rs AS (
  SELECT allb.item_id, allb.name, to_timestamp(allb.bucket) AS datetime,
         agg.price, agg.margin, coalesce(agg.volume, 0) AS volume
  FROM allb LEFT JOIN agg ON agg.item_id = allb.item_id AND agg.bucket = allb.bucket)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


ITEM_TURNOVER_SQL = """
SELECT item_id, avg(CAST(avgHighPrice AS DOUBLE) * CAST(highPriceVolume AS DOUBLE)) AS amnt_traded_high
FROM (SELECT DISTINCT * FROM prices)
WHERE avgHighPrice IS NOT NULL AND highPriceVolume IS NOT NULL
GROUP BY item_id
"""

LIQUIDITY_FILTER_SQL = (
    _with(_LIQUID_COVERED)
    + """
SELECT item_id, avgHighPrice, highPriceVolume, avgLowPrice, lowPriceVolume, datetime FROM liquid
"""
)

COVERAGE_FILTER_SQL = (
    _with(_LIQUID_COVERED)
    + """
SELECT item_id, avgHighPrice, highPriceVolume, avgLowPrice, lowPriceVolume, datetime FROM covered
"""
)

ATTACH_NAMES_SQL = """
SELECT q.*, c.name FROM (SELECT DISTINCT * FROM prices) q LEFT JOIN catalogue c ON c.id = q.item_id
"""

PRICE_MEASURES_SQL = (
    "SELECT item_id, datetime,"
    + _MEASURES
    + " FROM (SELECT DISTINCT * FROM prices)"
)

LOAD_PRICE_DATA_SQL = _with(_LOAD) + " SELECT item_id, name, datetime, price, margin, volume FROM lpd"

PRICE_CHANGE_SQL = _with(_LOAD, _ZSCORE) + " SELECT item_id, datetime, price, price_change FROM zs"

CHANGE_ZSCORE_SQL = _with(_LOAD, _ZSCORE) + " SELECT item_id, datetime, price_change, zscore FROM zs"

FLAG_ANOMALIES_SQL = (
    _with(_LOAD, _ZSCORE)
    + " SELECT item_id, datetime, price, zscore, CASE WHEN zscore > 5 THEN 1 ELSE 0 END AS anomalous FROM zs"
)

REMOVE_OUTLIERS_SQL = _with(_LOAD, _ZSCORE, _REMOVE) + " SELECT * FROM ro"

DENSE_GRID_SQL = _with(_LOAD, _ZSCORE, _REMOVE, _GRID) + " SELECT * FROM grid"

FILL_MISSING_SQL = _with(_LOAD, _ZSCORE, _REMOVE, _GRID, _FILL) + " SELECT * FROM fm"


def resample_sql(n_hours: int) -> str:
    """Gap-filled hourly panel resampled to ``n_hours`` buckets."""
    return _with(_LOAD, _ZSCORE, _REMOVE, _GRID, _FILL, _resample("fm", n_hours)) + " SELECT * FROM rs"


RESAMPLE_5H_SQL = resample_sql(5)

PREPROCESS_SQL = resample_sql(6)

# The six-hourly panel as a CTE named ``panel`` for the analysis queries.
PANEL_CTE = _LOAD + "," + _ZSCORE + "," + _REMOVE + "," + _GRID + "," + _FILL + "," + _resample("fm", 6) + ", panel AS (SELECT * FROM rs)"


def panel_ctes_over(source: str, n_hours: int = 6) -> str:
    """The cleaning CTE chain (ending in ``rs``) reading quotes from ``source`` instead of ``prices``."""
    first = _LOAD.replace("q AS (SELECT DISTINCT * FROM prices)", f"q AS (SELECT DISTINCT * FROM {source})")
    return ",".join([first, _ZSCORE, _REMOVE, _GRID, _FILL, _resample("fm", n_hours)])
