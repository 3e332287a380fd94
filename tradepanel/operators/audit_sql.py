"""Reference SQL (DuckDB dialect) for the audit, the repair, the item update and the failed payloads."""

from tradepanel.operators.ingest_sql import _RUN
from tradepanel.plans.ingest_sql import BOOTSTRAP_ITEMS_SQL

_FIELDS = ("avgHighPrice", "highPriceVolume", "avgLowPrice", "lowPriceVolume")
_SIDES = ", ".join(f"s.{c} AS stored_{c}, l.{c} AS landed_{c}" for c in _FIELDS)
_SAME = " AND ".join(f"s.{c} IS NOT DISTINCT FROM l.{c}" for c in _FIELDS)
_QUOTES = "item_id, avgHighPrice, highPriceVolume, avgLowPrice, lowPriceVolume, datetime"

# The landed quotes of all payloads, whatever their hour, and the stored ones.
_BOTH = (
    "WITH "
    + _RUN.replace("FROM wdec, unnest", "FROM dec, unnest")
    + f", landed AS (SELECT * FROM new_rows), stored AS (SELECT DISTINCT {_QUOTES} FROM prices)"
)

AUDIT_STORE_SQL = (
    _BOTH
    + f"""
SELECT coalesce(s.item_id, l.item_id) AS item_id, coalesce(s.datetime, l.datetime) AS datetime,
       CASE WHEN s.item_id IS NULL THEN 'missing' WHEN l.item_id IS NULL THEN 'unlanded' ELSE 'different' END AS problem,
       {_SIDES}
FROM stored s FULL JOIN landed l ON s.item_id = l.item_id AND s.datetime = l.datetime
WHERE coalesce(s.datetime, l.datetime) IN (SELECT datetime FROM stored)
  AND coalesce(s.datetime, l.datetime) IN (SELECT datetime FROM landed)
  AND (s.item_id IS NULL OR l.item_id IS NULL OR NOT ({_SAME}))
"""
)

REPAIR_STORE_SQL = (
    _BOTH
    + f""",
wanted AS (
  SELECT * FROM landed
  WHERE datetime IN (SELECT datetime FROM prices) OR datetime IN (SELECT datetime FROM blacklist))
SELECT coalesce(l.item_id, s.item_id) AS item_id,
       {", ".join(f"CASE WHEN l.item_id IS NULL THEN s.{c} ELSE l.{c} END AS {c}" for c in _FIELDS)},
       coalesce(l.datetime, s.datetime) AS datetime,
       CASE WHEN s.item_id IS NULL THEN 'added' WHEN l.item_id IS NULL OR ({_SAME}) THEN 'kept' ELSE 'replaced' END AS change
FROM stored s FULL JOIN wanted l ON s.item_id = l.item_id AND s.datetime = l.datetime
"""
)

FAILED_PAYLOADS_SQL = (
    "WITH "
    + _RUN
    + """
SELECT timestamp, body, fetched_at, CASE WHEN j IS NULL THEN 'not_json' ELSE 'error' END AS reason,
       timestamp IN (SELECT timestamp FROM outcomes WHERE outcome = 'failed') AS retry
FROM dec WHERE NOT has_data
"""
)

_ITEM = ("name", "examine", "members", "lowalch", "highalch", "buy_limit", "value", "icon")

UPDATE_ITEMS_SQL = f"""
WITH landed AS ({BOOTSTRAP_ITEMS_SQL})
SELECT coalesce(l.id, c.id) AS id,
       {", ".join(f"CASE WHEN l.id IS NULL THEN c.{x} ELSE l.{x} END AS {x}" for x in _ITEM)},
       CASE WHEN c.id IS NULL THEN 'new' WHEN l.id IS NULL THEN 'withdrawn'
            WHEN {" AND ".join(f"c.{x} IS NOT DISTINCT FROM l.{x}" for x in _ITEM)} THEN 'unchanged'
            ELSE 'changed' END AS status
FROM catalogue c FULL JOIN landed l ON c.id = l.id
"""
