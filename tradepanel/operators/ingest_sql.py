"""Reference SQL (DuckDB dialect) for ingest planning over ``prices``, ``blacklist`` and ``snapshots``.

The run time is 2022-08-01 23:00 UTC, so the calendar runs from 2022-01-01
00:00 (epoch 1640995200) to 2022-07-31 23:00 (epoch 1659308400).
"""

_RUN = """
cal AS (SELECT to_timestamp(t) AS datetime, t AS timestamp FROM generate_series(1640995200, 1659308400, 3600) AS g(t)),
work AS (
  SELECT * FROM cal
  WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.datetime = cal.datetime)
    AND NOT EXISTS (SELECT 1 FROM blacklist b WHERE b.timestamp = cal.timestamp)),
pay AS (SELECT DISTINCT timestamp, body, fetched_at FROM snapshots),
dec AS (
  SELECT *, try_cast(body AS JSON) AS j,
         coalesce(json_type(try_cast(body AS JSON), '$.data') = 'OBJECT', false) AS has_data
  FROM pay),
wdec AS (SELECT * FROM dec WHERE timestamp IN (SELECT timestamp FROM work)),
quotes AS (
  SELECT timestamp, fetched_at, body, TRY_CAST(k AS BIGINT) AS item_id,
         CAST((j->'data'->k)->>'avgHighPrice' AS BIGINT) AS avgHighPrice,
         CAST((j->'data'->k)->>'highPriceVolume' AS BIGINT) AS highPriceVolume,
         CAST((j->'data'->k)->>'avgLowPrice' AS BIGINT) AS avgLowPrice,
         CAST((j->'data'->k)->>'lowPriceVolume' AS BIGINT) AS lowPriceVolume
  FROM wdec, unnest(json_keys(j->'data')) AS u(k)
  WHERE has_data),
complete AS (
  SELECT * FROM quotes
  WHERE item_id IS NOT NULL AND avgHighPrice IS NOT NULL AND highPriceVolume IS NOT NULL
    AND avgLowPrice IS NOT NULL AND lowPriceVolume IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id, timestamp ORDER BY fetched_at DESC, body DESC) AS rn
  FROM complete),
new_rows AS (
  SELECT item_id, avgHighPrice, highPriceVolume, avgLowPrice, lowPriceVolume, to_timestamp(timestamp) AS datetime
  FROM ranked WHERE rn = 1),
facts AS (
  SELECT timestamp, count(*) AS n_payloads, count(*) FILTER (WHERE NOT has_data) AS n_failed
  FROM wdec GROUP BY timestamp),
rows_per_hour AS (SELECT CAST(epoch(datetime) AS BIGINT) AS timestamp, count(*) AS n_rows FROM new_rows GROUP BY 1),
outcomes AS (
  SELECT to_timestamp(f.timestamp) AS datetime, f.timestamp, f.n_failed, coalesce(r.n_rows, 0) AS n_rows,
         CASE WHEN coalesce(r.n_rows, 0) > 0 THEN 'stored'
              WHEN f.n_failed = 0 THEN 'blacklisted' ELSE 'failed' END AS outcome
  FROM facts f LEFT JOIN rows_per_hour r USING (timestamp))
"""

_W = "WITH " + _RUN

MISSING_HOURS_SQL = _W + " SELECT datetime, timestamp FROM work"

UPDATE_PRICES_SQL = _W + " SELECT * FROM new_rows"

BLACKLIST_EMPTY_HOURS_SQL = _W + " SELECT datetime, timestamp FROM outcomes WHERE outcome = 'blacklisted'"

FAILED_FETCH_HOURS_SQL = (
    _W + " SELECT datetime, timestamp, CAST(n_failed AS INTEGER) AS n_failed FROM outcomes WHERE outcome = 'failed'"
)

INGEST_SUMMARY_SQL = (
    _W
    + """
SELECT CAST(count(*) FILTER (WHERE outcome = 'stored') AS BIGINT) AS stored_hours,
       CAST(coalesce(sum(n_rows) FILTER (WHERE outcome = 'stored'), 0) AS BIGINT) AS stored_rows,
       CAST(count(*) FILTER (WHERE outcome = 'blacklisted') AS BIGINT) AS blacklisted_hours,
       CAST(count(*) FILTER (WHERE outcome = 'failed') AS BIGINT) AS failed_hours,
       (SELECT CAST(count(*) AS BIGINT) FROM pay WHERE timestamp NOT IN (SELECT timestamp FROM work)) AS ignored_payloads
FROM outcomes
"""
)

UNION_BATCHES_SQL = (
    _W
    + """
SELECT item_id, avgHighPrice, highPriceVolume, avgLowPrice, lowPriceVolume, datetime FROM prices
UNION ALL
SELECT item_id, avgHighPrice, highPriceVolume, avgLowPrice, lowPriceVolume, datetime FROM new_rows
"""
)

STORED_HOURS_SQL = "SELECT DISTINCT datetime FROM prices"

HOUR_CALENDAR_SQL = """
WITH bounds AS (
  SELECT CAST(floor(max(epoch(fetched_at)) / 3600) AS BIGINT) * 3600 - 86400 AS last FROM snapshots)
SELECT to_timestamp(t) AS datetime, t AS timestamp
FROM bounds, generate_series(1640995200, bounds.last, 3600) AS g(t)
WHERE bounds.last >= 1640995200
"""

CLASSIFY_PAYLOADS_SQL = (
    _W
    + """,
counted AS (
  SELECT timestamp, fetched_at, j, has_data,
         CASE WHEN has_data THEN json_keys(j->'data') END AS keys
  FROM dec),
scored AS (
  SELECT timestamp, fetched_at, j, has_data,
         coalesce(len(keys), 0) AS n_quotes,
         coalesce(len(list_filter(keys, lambda k:
             TRY_CAST(k AS BIGINT) IS NOT NULL
             AND json_type(j->'data'->k) = 'OBJECT'
             AND CAST((j->'data'->k)->>'avgHighPrice' AS BIGINT) IS NOT NULL
             AND CAST((j->'data'->k)->>'highPriceVolume' AS BIGINT) IS NOT NULL
             AND CAST((j->'data'->k)->>'avgLowPrice' AS BIGINT) IS NOT NULL
             AND CAST((j->'data'->k)->>'lowPriceVolume' AS BIGINT) IS NOT NULL)), 0) AS n_complete
  FROM counted)
SELECT timestamp, fetched_at,
       CASE WHEN j IS NULL THEN 'not_json' WHEN NOT has_data THEN 'error'
            WHEN n_quotes = 0 THEN 'empty' WHEN n_complete = 0 THEN 'one_sided' ELSE 'ok' END AS status,
       CAST(n_quotes AS INTEGER) AS n_quotes, CAST(n_complete AS INTEGER) AS n_complete
FROM scored
"""
)

PARSE_SNAPSHOTS_SQL = """
WITH pay AS (SELECT DISTINCT timestamp, body, fetched_at FROM snapshots),
dec AS (
  SELECT *, try_cast(body AS JSON) AS j,
         coalesce(json_type(try_cast(body AS JSON), '$.data') = 'OBJECT', false) AS has_data
  FROM pay)
SELECT DISTINCT TRY_CAST(k AS BIGINT) AS item_id,
       CAST((j->'data'->k)->>'avgHighPrice' AS BIGINT) AS avgHighPrice,
       CAST((j->'data'->k)->>'highPriceVolume' AS BIGINT) AS highPriceVolume,
       CAST((j->'data'->k)->>'avgLowPrice' AS BIGINT) AS avgLowPrice,
       CAST((j->'data'->k)->>'lowPriceVolume' AS BIGINT) AS lowPriceVolume,
       to_timestamp(timestamp) AS datetime, fetched_at
FROM dec, unnest(json_keys(j->'data')) AS u(k)
WHERE has_data
"""

DROP_INCOMPLETE_QUOTES_SQL = (
    "SELECT * FROM ("
    + PARSE_SNAPSHOTS_SQL
    + ") WHERE avgHighPrice IS NOT NULL AND highPriceVolume IS NOT NULL"
    + " AND avgLowPrice IS NOT NULL AND lowPriceVolume IS NOT NULL"
)

PARSE_ITEM_MAPPING_SQL = """
WITH pages AS (SELECT DISTINCT fetched_at, page, body FROM mapping_pages),
objs AS (
  SELECT fetched_at, page, o.pos, o.obj
  FROM pages, unnest(list_transform(
      json_transform(body, '[{"id":"BIGINT","name":"VARCHAR"}]'),
      lambda x, i: {'pos': i, 'obj': x})) AS t(o)),
ranked AS (
  SELECT obj.id AS id, obj.name AS name,
         row_number() OVER (PARTITION BY obj.id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn
  FROM objs WHERE obj.id IS NOT NULL)
SELECT id, name FROM ranked WHERE rn = 1
"""

INGEST_HOUR_OUTCOMES_SQL = (
    _W
    + """
SELECT o.datetime, o.timestamp, o.outcome, f.n_payloads, o.n_failed, o.n_rows
FROM outcomes o JOIN facts f USING (timestamp)
"""
)
