"""Declared schemas of the stored tables, landed payloads and derived relations."""

from pyspark.sql import types as T

QUOTE_FIELDS = ["avgHighPrice", "highPriceVolume", "avgLowPrice", "lowPriceVolume"]

PRICES = T.StructType(
    [T.StructField("item_id", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in QUOTE_FIELDS]
    + [T.StructField("datetime", T.TimestampType())]
)

CATALOGUE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("examine", T.StringType()),
        T.StructField("members", T.BooleanType()),
        T.StructField("lowalch", T.LongType()),
        T.StructField("highalch", T.LongType()),
        T.StructField("buy_limit", T.LongType()),
        T.StructField("value", T.LongType()),
        T.StructField("icon", T.StringType()),
    ]
)

BLACKLIST = T.StructType(
    [T.StructField("datetime", T.TimestampType()), T.StructField("timestamp", T.LongType())]
)

SNAPSHOTS = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

FAILED_PAYLOADS = T.StructType([*SNAPSHOTS, T.StructField("reason", T.StringType())])

MAPPING_PAGES = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# One hourly quote inside a snapshot body, and the body itself.
QUOTE = T.StructType([T.StructField(c, T.LongType()) for c in QUOTE_FIELDS])
SNAPSHOT_BODY = T.StructType([T.StructField("data", T.MapType(T.StringType(), QUOTE))])

# One object of a catalogue page; "limit" is the JSON name of buy_limit.
MAPPING_OBJECT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("examine", T.StringType()),
        T.StructField("members", T.BooleanType()),
        T.StructField("lowalch", T.LongType()),
        T.StructField("highalch", T.LongType()),
        T.StructField("limit", T.LongType()),
        T.StructField("value", T.LongType()),
        T.StructField("icon", T.StringType()),
    ]
)
MAPPING_BODY = T.ArrayType(MAPPING_OBJECT)

PANEL_COLUMNS = ["item_id", "name", "datetime", "price", "margin", "volume"]
