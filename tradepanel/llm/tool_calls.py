"""Link tool calls to their results and put them into a valid, canonical order for chat training."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.session import materialize, ship_package

KEY = ["conv_id", "call_id"]
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)}


def _one_each(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The earliest row of every call; ties go to the smallest content."""
    order = F.struct("turn", *[name for name in columns if name != "turn"])
    return rows.where(F.col("call_id").isNotNull()).groupBy(*KEY).agg(F.min(order).alias("row"), F.count(F.lit(1)).alias("copies"))


def _levels(needs: DataFrame, calls: DataFrame) -> DataFrame:
    """How many calls lie below each call in the longest chain of needed results.

    Each round settles the calls whose needs are all settled, so there are as
    many rounds as the longest chain has links.  Calls in a circle, or behind
    one, and calls that need an unknown call are never settled and are left out.
    """
    counted = calls.join(needs.groupBy(*KEY).agg(F.count(F.lit(1)).alias("open")), KEY, "left")
    settled = materialize(counted.where("open is null").select(*KEY, F.lit(0).alias("level")))
    waiting = materialize(needs)
    result = settled
    while settled.take(1):
        done = settled.select("conv_id", F.col("call_id").alias("needed"), F.lit(True).alias("now"), F.col("level").alias("below"))
        seen = waiting.drop("now", "below").join(done, ["conv_id", "needed"], "left")
        seen = seen.withColumn("met", F.greatest("met", F.col("below") + 1))
        waiting = materialize(seen.select(*KEY, "needed", "met"))
        ready = waiting.groupBy(*KEY).agg(F.count("met").alias("met"), F.count(F.lit(1)).alias("all"), F.max("met").alias("level"))
        newly = ready.where(F.col("met") == F.col("all")).select(*KEY, "level").join(result.select(*KEY), KEY, "left_anti")
        settled = materialize(newly)
        result = result.union(settled)
    return result


def _is(value: object, kind: str) -> bool:
    return isinstance(value, TYPES[kind]) and (kind == "boolean" or not isinstance(value, bool))


def _mismatch(value: object, schema: dict, place: str) -> str | None:
    """Where a value breaks its schema (types, listed values, members and elements), or None."""
    if isinstance(value, dict) and set(value) == {"result_of"}:
        return None  # filled in from an earlier call
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, kind) for kind in kinds):
        return f"{place} is no {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{place} is none of the listed values"
    found = []
    if isinstance(value, dict) and ("properties" in schema or "required" in schema):
        found = _members(value, schema, f"{place}.")
    elif isinstance(value, list) and "items" in schema:
        found = [_mismatch(element, schema["items"], f"{place}[{k}]") for k, element in enumerate(value)]
    return next((problem for problem in found if problem), None)


def _members(value: dict, schema: dict, place: str) -> list[str | None]:
    known = schema.get("properties", {})
    found = [f"missing {place}{name}" for name in schema.get("required", []) if name not in value]
    return found + [_mismatch(v, known[k], place + k) if k in known else f"unknown {place}{k}" for k, v in value.items()]


def _problems(arguments: object, schema: dict | None) -> str | None:
    """What is wrong with the arguments of a call, or None."""
    if schema is None:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "arguments are no object"
    return next((problem for problem in _members(arguments, schema, "argument ") if problem), None)


def _parsed(text: str | None) -> object:
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def canonical(value: object) -> str:
    """JSON with sorted keys and no white space, the same text for the same value."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)  # halves of a pair are no text


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call and per result without a call, as a canonical JSON message pair.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name`` and
    ``arguments`` (JSON; the value ``{"result_of": id}`` stands for the result
    of another call).  ``results`` has ``conv_id``, ``turn``, ``call_id`` and
    ``content``.  ``schemas`` maps tool names to JSON schemas of
    their arguments (``type``, ``enum``, ``properties``, ``required`` and
    ``items`` are checked).

    Returns ``conv_id``, ``call_id``, ``turn``, ``level``, ``problem``,
    ``message`` and ``copies``, the number of calls with that id.  Ordering a conversation by ``level``, ``turn`` and
    ``call_id`` puts every call behind those whose results it needs.
    ``problem`` is null for a sound call; a call that can have no place in the
    order has no level.  Of repeated ids the earliest counts.  Rows without a
    ``call_id`` belong to no call and are left out.
    """
    # A missing conversation id is an id like any other: inside a struct, nulls are equal.
    calls, results = (rows.withColumn("conv_id", F.struct("conv_id")) for rows in (calls, results))
    asked = materialize(_one_each(calls, ["turn", "name", "arguments"]).select(*KEY, "row.*", "copies"))
    answered = _one_each(results, ["turn", "content"]).select(
        *KEY, F.col("row.turn").alias("result_turn"), F.col("row.content").alias("content"), F.lit(True).alias("answered")
    )
    named = F.regexp_extract_all("arguments", F.lit(r'"result_of"\s*:\s*"([^"]*)"'), F.lit(1))
    needs = asked.select(*KEY, F.explode(F.array_distinct(named)).alias("needed"), F.lit(None).cast("int").alias("met"))
    linked = asked.withColumn("asked", F.lit(True)).join(answered, KEY, "full").join(_levels(needs, asked), KEY, "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            out = []
            for row in rows:
                arguments = _parsed(row["arguments"])
                if not row["asked"]:
                    problem = "result without a call"
                elif row["level"] is None:
                    problem = "needs a call that is missing or circular"
                else:
                    problem = _problems(arguments, schemas.get(row["name"])) or (None if row["answered"] else "no result")
                call = {"id": row["call_id"], "name": row["name"], "arguments": arguments}
                message = {"call": call if row["asked"] else None, "result": row["content"]}
                turn = row["turn"] if row["asked"] else row["result_turn"]
                conv_id = row["conv_id"]["conv_id"]
                out.append((conv_id, row["call_id"], turn, row["level"], problem, canonical(message), row["copies"] or 0))
            types = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int64()]
            columns = list(zip(*out)) or [()] * len(types)
            names = ["conv_id", "call_id", "turn", "level", "problem", "message", "copies"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    ship_package(calls.sparkSession)
    columns = "conv_id bigint, call_id string, turn bigint, level int, problem string, message string, copies bigint"
    return linked.mapInArrow(write, columns)
