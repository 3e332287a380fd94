"""Decoding of landed raw payloads: hourly price snapshots and catalogue pages.

Payload bodies are parsed on the executors with built-in JSON functions into
typed columns, so only compact quote rows, never the raw text, travel through
later shuffles.  A payload is one distinct landed row: exact repeats count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel import schemas

QUOTE_FIELDS = schemas.QUOTE_FIELDS


def _complete(quote: Column) -> Column:
    """All four quote fields present (a zero volume counts as present)."""
    cond = quote.isNotNull()
    for field in QUOTE_FIELDS:
        cond = cond & quote[field].isNotNull()
    return cond


def _one_json_value(body: Column) -> Column:
    """The body as it is if it holds one JSON value and nothing else, else null.

    Spark's parser ignores what follows a value, so the body is parsed inside
    an array and inside an object: text behind the value could close one of
    them too early, but not both.
    """
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")
    member = F.from_json(F.concat(F.lit('{"value":'), body, F.lit("}")), "value string, _corrupt_record string")
    return F.when((F.size(values) == 1) & member["_corrupt_record"].isNull(), body)


def decode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Distinct payloads with their ``data`` map and validity flags.

    ``data`` is null when the body is not one whole JSON value (``is_json``
    is false then) or has no object ``data``; such a payload has ``failed``
    set.  Entries are decoded one by one, so an entry that is no quote costs
    only itself.  ``n_quotes`` counts data entries and ``n_complete`` the
    entries with an integer key and all four fields.
    """
    entries = F.from_json("_json", "data map<string, string>")["data"]
    decoded = (
        snapshots.dropDuplicates(["timestamp", "body", "fetched_at"])
        .withColumn("_json", _one_json_value(F.col("body")))
        .withColumn("data", F.transform_values(entries, lambda _, entry: F.from_json(entry, schemas.QUOTE)))
    )
    complete_entries = F.filter(
        F.map_entries("data"), lambda e: e["key"].try_cast("long").isNotNull() & _complete(e["value"])
    )
    return decoded.select(
        "timestamp",
        "body",
        "fetched_at",
        "data",
        F.col("_json").isNotNull().alias("is_json"),
        F.col("data").isNull().alias("failed"),
        F.coalesce(F.size("data"), F.lit(0)).cast("int").alias("n_quotes"),
        F.coalesce(F.size(complete_entries), F.lit(0)).cast("int").alias("n_complete"),
    )


def classify_payloads(snapshots: DataFrame) -> DataFrame:
    """Status of every distinct payload: not_json, error, empty, one_sided or ok."""
    status = (
        F.when(~F.col("is_json"), "not_json")
        .when(F.col("failed"), "error")
        .when(F.col("n_quotes") == 0, "empty")
        .when(F.col("n_complete") == 0, "one_sided")
        .otherwise("ok")
    )
    return decode_snapshots(snapshots).select("timestamp", "fetched_at", status.alias("status"), "n_quotes", "n_complete")


def explode_quotes(decoded: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per data entry of the decoded payloads, stamped with the requested hour.

    ``carry`` names extra payload columns copied onto each quote; with any,
    ``_place`` tells where in its payload the entry stands.
    """
    entries = decoded.where(F.col("data").isNotNull()).select(
        "timestamp", "fetched_at", *carry, F.posexplode("data").alias("_place", "_key", "_q")
    )
    return entries.select(
        F.col("_key").try_cast("long").alias("item_id"),
        *[F.col("_q")[c].alias(c) for c in QUOTE_FIELDS],
        F.timestamp_seconds("timestamp").alias("datetime"),
        "fetched_at",
        *((*carry, "_place") if carry else ()),
    )


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Every landed payload flattened to one quote row per item, without exact repeats."""
    rows = explode_quotes(decode_snapshots(snapshots))
    return rows.dropDuplicates()


def drop_incomplete_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes whose four fields are all present; one-sided quotes are lost."""
    cond = F.lit(True)
    for field in QUOTE_FIELDS:
        cond = cond & F.col(field).isNotNull()
    return quotes.where(cond)


def parse_item_mapping(mapping_pages: DataFrame) -> DataFrame:
    """The item dimension from landed catalogue pages: one row per id.

    When an id appears on several pages the object from the latest fetch
    wins, then the higher page, then the later position on the page.  Text
    is kept exactly as decoded from JSON.  Bodies that are not JSON arrays
    and objects without an id give no items.
    """
    listed = F.when(F.ltrim("body").startswith("["), _one_json_value(F.col("body")))  # a lone object is no page
    objects = mapping_pages.dropDuplicates(["fetched_at", "page", "body"]).select(
        "fetched_at", "page", F.posexplode(F.from_json(listed, schemas.MAPPING_BODY)).alias("pos", "obj")
    )
    latest = (
        objects.where(F.col("obj.id").isNotNull())
        .groupBy(F.col("obj.id").alias("id"))
        .agg(F.max_by("obj", F.struct("fetched_at", "page", "pos")).alias("obj"))
    )
    return latest.select(
        "id",
        F.col("obj.name").alias("name"),
        F.col("obj.examine").alias("examine"),
        F.col("obj.members").alias("members"),
        F.col("obj.lowalch").alias("lowalch"),
        F.col("obj.highalch").alias("highalch"),
        F.col("obj.limit").alias("buy_limit"),
        F.col("obj.value").alias("value"),
        F.col("obj.icon").alias("icon"),
    )
