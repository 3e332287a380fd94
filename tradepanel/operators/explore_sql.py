"""Reference SQL (DuckDB dialect) for the exploration operators.

``panel`` is the six-hourly cleaned panel and ``lpd`` the hourly one, both as
CTEs from ``clean_sql``; the constants state what each operator returns.
"""

from tradepanel.operators.clean_sql import PANEL_CTE, _LOAD, _REMOVE, _ZSCORE, _with

_PANEL = "WITH " + PANEL_CTE

FILTER_TIME_SERIES_MARCH_SQL = (
    _PANEL
    + """
SELECT * FROM panel
WHERE datetime >= TIMESTAMPTZ '2022-03-01 00:00:00+00' AND datetime <= TIMESTAMPTZ '2022-03-31 18:00:00+00'
"""
)

PRICE_BAND_ITEM_9_SQL = (
    _with(_LOAD)
    + " SELECT item_id, datetime, price, price - margin AS lower, price + margin AS upper FROM lpd WHERE item_id = 9"
)

SERIES_BY_NAME_CINDER_SQL = (
    _PANEL + " SELECT * FROM panel WHERE name IN ('Cinder shot', 'cinder shot', 'Cinder shot ')"
)

ITEM_KEY_SQL = _PANEL + " SELECT DISTINCT item_id, name FROM panel"

SORTED_NAMES_SQL = (
    _PANEL
    + " SELECT CAST(row_number() OVER (ORDER BY name) - 1 AS INTEGER) AS position, name"
    + " FROM (SELECT DISTINCT name FROM panel WHERE name IS NOT NULL)"
)

ORDERED_HEAD_SQL = _with(_LOAD) + " SELECT * FROM lpd ORDER BY item_id, datetime LIMIT 5"

SAMPLE_FIVE_ITEMS_SQL = (
    _PANEL
    + """
, chosen AS (
  SELECT item_id FROM (SELECT DISTINCT item_id FROM panel)
  ORDER BY md5('42:' || CAST(item_id AS VARCHAR)), item_id LIMIT 5)
SELECT * FROM panel WHERE item_id IN (SELECT item_id FROM chosen)
"""
)

_STANDARDIZE = """
sc AS (
  SELECT item_id, name, datetime, price,
         CASE WHEN stddev_samp(price) OVER (PARTITION BY item_id) > 0
              THEN (price - avg(price) OVER (PARTITION BY item_id)) / stddev_samp(price) OVER (PARTITION BY item_id)
         END AS price_scaled
  FROM panel)
"""

STANDARDIZE_SQL = _PANEL + "," + _STANDARDIZE + " SELECT * FROM sc"

CHANGE_HISTOGRAM_SQL = (
    _with(_LOAD, _ZSCORE)
    + """,
lh AS (SELECT *, min(price_change) OVER (PARTITION BY item_id) AS lo,
              max(price_change) OVER (PARTITION BY item_id) AS hi FROM zs)
SELECT item_id,
       CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((price_change - lo) / (hi - lo) * 500) + 1, 500) END AS INTEGER) AS bin,
       count(*) AS count
FROM lh GROUP BY ALL
"""
)

DUPLICATE_ITEM_NAMES_SQL = """
SELECT name, count(DISTINCT id) AS n_items FROM catalogue GROUP BY name HAVING count(DISTINCT id) >= 2
"""

ITEM_QUALITY_REPORT_SQL = """
WITH q AS (SELECT DISTINCT * FROM prices),
t AS (
  SELECT item_id, count(*) AS n_rows,
         avg(CAST(avgHighPrice AS DOUBLE) * CAST(highPriceVolume AS DOUBLE)) AS amnt_traded_high
  FROM q GROUP BY item_id),
cover AS (
  SELECT round_even(0.95 * count(DISTINCT q.datetime), 0) AS min_rows
  FROM q JOIN t USING (item_id) WHERE t.amnt_traded_high > 10000000)
SELECT t.item_id, c.name, t.n_rows, t.amnt_traded_high,
       coalesce(t.amnt_traded_high > 10000000, false) AS liquid,
       coalesce(t.amnt_traded_high > 10000000, false) AND t.n_rows >= cover.min_rows AS covered
FROM t CROSS JOIN cover LEFT JOIN catalogue c ON c.id = t.item_id
"""

ITEM_GAP_REPORT_SQL = (
    _with(_LOAD, _ZSCORE, _REMOVE)
    + """,
oh AS (SELECT datetime, row_number() OVER (ORDER BY datetime) - 1 AS h FROM (SELECT DISTINCT datetime FROM ro)),
n_oh AS (SELECT count(*) AS n FROM oh),
st AS (
  SELECT ro.item_id, ro.name, oh.h,
         oh.h - coalesce(lag(oh.h) OVER (PARTITION BY ro.item_id ORDER BY oh.h), -1) - 1 AS gap
  FROM ro JOIN oh USING (datetime))
SELECT item_id, name, n_oh.n AS observed_hours, count(*) AS n_hours, n_oh.n - count(*) AS n_missing,
       greatest(max(gap), n_oh.n - 1 - max(h)) AS longest_gap
FROM st, n_oh GROUP BY item_id, name, n_oh.n
"""
)
