"""Reference SQL (DuckDB dialect) for the writing ingest runs.

The refreshed panel is the six-hourly panel over the stored quotes plus the
rows an update at 2022-08-01 23:00 UTC appends; the bootstrap's item
dimension is the catalogue pages' latest object per id.
"""

from tradepanel.operators.clean_sql import panel_ctes_over
from tradepanel.operators.ingest_sql import _RUN

REFRESH_PANEL_SQL = (
    "WITH "
    + _RUN
    + """,
after AS (
  SELECT item_id, avgHighPrice, highPriceVolume, avgLowPrice, lowPriceVolume, datetime FROM prices
  UNION ALL
  SELECT item_id, avgHighPrice, highPriceVolume, avgLowPrice, lowPriceVolume, datetime FROM new_rows),"""
    + panel_ctes_over("after")
    + " SELECT * FROM rs"
)

BOOTSTRAP_ITEMS_SQL = """
WITH pages AS (SELECT DISTINCT fetched_at, page, body FROM mapping_pages),
objs AS (
  SELECT fetched_at, page, o.pos, o.obj
  FROM pages, unnest(list_transform(
      json_transform(body, '[{"id":"BIGINT","name":"VARCHAR","examine":"VARCHAR","members":"BOOLEAN",
                             "lowalch":"BIGINT","highalch":"BIGINT","limit":"BIGINT","value":"BIGINT","icon":"VARCHAR"}]'),
      lambda x, i: {'pos': i, 'obj': x})) AS t(o)),
ranked AS (
  SELECT obj, row_number() OVER (PARTITION BY obj.id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn
  FROM objs WHERE obj.id IS NOT NULL)
SELECT obj.id AS id, obj.name AS name, obj.examine AS examine, obj.members AS members,
       obj.lowalch AS lowalch, obj.highalch AS highalch, obj."limit" AS buy_limit, obj.value AS value, obj.icon AS icon
FROM ranked WHERE rn = 1
"""
