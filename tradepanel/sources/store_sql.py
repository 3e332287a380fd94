"""Reference SQL (DuckDB dialect) for the store scans."""

SCAN_PRICES_SQL = "SELECT item_id, avgHighPrice, highPriceVolume, avgLowPrice, lowPriceVolume, datetime FROM prices"

SCAN_ITEMS_SQL = "SELECT id, name, examine, members, lowalch, highalch, buy_limit, value, icon FROM catalogue"

SCAN_BLACKLIST_SQL = "SELECT datetime, timestamp FROM blacklist"
