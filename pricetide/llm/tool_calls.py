"""Chat messages with tool calls and their results, linked, ordered and written
as canonical JSON.

A message's text is plain, or, for an assistant's turn with calls, the object
{"content": ..., "tool_calls": [{"id", "name", "arguments"}, ...]}, or, in the role
"tool", {"tool_call_id", "content"}. Arguments can hold {"$result": id} for what
another call returned. The result has a row per message, call and result with the
columns that order a conversation, so that no conversation has to fit in a task.

Null texts are empty messages, null roles are written as null. Of calls that
repeat an id in a conversation the first is linked, of results too; the others get
the problem "repeated id". Rows without conv_id are left out, further columns are
ignored. A text or an argument string counts as plain text if it isn't JSON, holds
numbers that JSON can't write, or nests deeper than NESTED. Halves of surrogate
pairs are written as their escapes.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.corpus import keep

ORDER = ["at", "level", "turn", "place"]
KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
NESTED = 100  # levels of objects and lists
HALVES = re.compile("[\ud800-\udfff]")
EVENTS = "conv_id long, turn long, place int, kind string, call_id string, json string, needs array<string>, problem string"


def writable(text: str) -> str:
    """Halves of surrogate pairs, which no encoding can write, as their escapes."""
    return HALVES.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value: object) -> str:
    return writable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def parsed(text: str) -> object:
    """The value of a JSON text; ValueError for what counts as plain text."""
    try:
        value = json.loads(text)
    except RecursionError:
        raise ValueError("nested too deeply") from None
    level = [value]
    for _ in range(NESTED):
        if any(isinstance(x, float) and not math.isfinite(x) for x in level):
            raise ValueError("not a finite number")
        level = [y for x in level if isinstance(x, (dict, list)) for y in (x.values() if isinstance(x, dict) else x)]
        if not level:
            return value
    raise ValueError("nested too deeply")


def fault(value: object, schema: dict | bool, path: str = "arguments") -> str | None:
    """The first way in which a value breaks its schema: type (one or a list),
    enum, required, properties, additionalProperties and items are looked at. The
    schemas true and false allow everything and nothing."""
    if isinstance(value, dict) and list(value) == ["$result"]:
        return None  # only known once the call has run
    if isinstance(schema, bool):
        return None if schema else f"{path} is not allowed"
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, KINDS[k]) and not (isinstance(value, bool) and k in ("integer", "number")) for k in kinds):
        return f"{path} is not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path} is none of the allowed values"
    inner = []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        if missing := [k for k in schema.get("required", []) if k not in value]:
            return f"{path}.{missing[0]} is missing"
        if schema.get("additionalProperties") is False and (extra := sorted(set(value) - set(known))):
            return f"{path}.{extra[0]} is unknown"
        inner = [(v, known.get(k, {}), f"{path}.{k}") for k, v in sorted(value.items())]
    elif isinstance(value, list):
        inner = [(v, schema.get("items", {}), f"{path}[{k}]") for k, v in enumerate(value)]
    return next((found for x in inner if (found := fault(*x))), None)


def references(value: object) -> set[str]:
    if isinstance(value, dict):
        if list(value) == ["$result"]:
            return {writable(str(value["$result"]))}
        value = list(value.values())
    return set().union(*map(references, value)) if isinstance(value, list) else set()


def events_of(role: str | None, text: str | None, schemas: dict[str, dict]) -> list[tuple]:
    """(kind, call_id, json, needs, problem) of one message and its calls."""
    try:
        said = parsed(text) if role in ("assistant", "tool") and (text or "").startswith("{") else None
    except ValueError:
        said = None
    if role == "tool":
        if not isinstance(said, dict) or said.get("tool_call_id") is None:
            return [("result", None, canonical({"content": text, "role": role}), [], "no call id")]
        name = writable(str(said["tool_call_id"]))
        return [("result", name, canonical({"content": said.get("content"), "role": role, "tool_call_id": name}), [], None)]
    calls = said.get("tool_calls") if isinstance(said, dict) else None
    if not isinstance(calls, list):
        return [("message", None, canonical({"content": text or "", "role": role}), [], None)]
    out = [("message", None, canonical({"content": said.get("content") or "", "role": role}), [], None)]
    for call in calls:
        call = call if isinstance(call, dict) else {}
        name, arguments = call.get("name"), call.get("arguments")
        if isinstance(arguments, str):
            try:
                arguments = parsed(arguments)
            except ValueError:
                pass
        problem = "no call id" if call.get("id") is None else fault(arguments, schemas[name]) if isinstance(name, str) and name in schemas else "unknown tool"
        one = None if call.get("id") is None else writable(str(call["id"]))
        out.append(("call", one, canonical({"arguments": arguments, "id": one, "name": name}), sorted(references(arguments)), problem and writable(problem)))
    return out


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """(conv_id, at, level, turn, place, kind, call_id, json, problem).

    Ordered by at, level, turn and place, every result follows its call, and every
    call follows the results that its arguments name. schemas: JSON schema of each
    tool's arguments.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "turn", "place", "kind", "call_id", "json", "needs", "problem"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.string()]
        for batch in batches:
            rows = [(r["conv_id"], r["turn"], 2 * k, *e) for r in batch.to_pylist() for k, e in enumerate(events_of(r["role"], r["text"], schemas))]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)

    plain = messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"), "role", "text").where("conv_id is not null")
    # Equal rows are told apart by a number, so that one of them is the first.
    events = keep(plain.mapInArrow(run, EVENTS).withColumn("event", F.monotonically_increasing_id()), "chat-events")
    named = events.where("call_id is not null and kind <> 'message'")
    first = named.groupBy("conv_id", "call_id", "kind").agg(F.min(F.struct("turn", "place", "event")).alias("first"))
    calls = first.where("kind = 'call'").select("conv_id", "call_id", F.col("first.event").alias("event"), F.col("first.turn").alias("turn"), F.col("first.place").alias("place"))
    results = first.where("kind = 'result'").select("conv_id", "call_id", F.col("first.event").alias("result"))
    # A call is placed in the round after the last call that it needs.
    waiting = calls.join(events.select("event", "needs"), "event").join(results, ["conv_id", "call_id"], "left")
    needs = keep(waiting.select("conv_id", "call_id", F.explode("needs").alias("needed")), "call-needs")
    waiting, placed, level = keep(waiting.drop("needs"), "calls"), None, 0
    while waiting.take(1):
        if placed is None:
            ready = waiting.join(needs, ["conv_id", "call_id"], "left_anti").withColumn("at", F.col("turn"))
        else:
            known = placed.select("conv_id", F.col("call_id").alias("needed"), F.col("at").alias("after"))
            met = needs.join(known, ["conv_id", "needed"], "left").groupBy("conv_id", "call_id").agg(F.max("after").alias("after"), F.count_if(F.col("after").isNull()).alias("open"))
            ready = waiting.join(met.where("open = 0").drop("open"), ["conv_id", "call_id"]).withColumn("at", F.greatest("turn", "after")).drop("after")
        ready = keep(ready.withColumn("level", F.lit(2 * level + 1)), "placed-calls")
        if not ready.take(1) and placed is not None:
            break
        placed = ready if placed is None else placed.union(ready)
        waiting, level = keep(waiting.join(ready, ["conv_id", "call_id"], "left_anti"), "calls"), level + 1
    # What is left needs itself or a call that isn't there.
    stuck = waiting.withColumns({"at": F.col("turn"), "level": F.lit(2 * level + 1)})
    ordered = stuck.withColumn("stuck", F.lit(True))
    if placed is not None:
        ordered = ordered.unionByName(placed.withColumn("stuck", F.lit(False)))
    spots = ordered.select("event", "at", "level", "stuck", F.col("turn").alias("own_turn"), F.col("place").alias("own_place"), F.col("result").isNull().alias("unanswered"))
    after = ordered.where("result is not null").select(F.col("result").alias("event"), "at", "level", F.lit(False).alias("stuck"), F.col("turn").alias("own_turn"), (F.col("place") + 1).alias("own_place"), F.lit(False).alias("unanswered"))
    joined = events.join(spots.union(after), "event", "left")
    repeated = (F.col("kind") != "message") & F.col("call_id").isNotNull() & F.col("at").isNull()
    return joined.select(
        "conv_id", F.coalesce("at", "turn").alias("at"), F.coalesce("level", F.lit(0)).alias("level"), F.coalesce("own_turn", "turn").alias("turn"), F.coalesce("own_place", "place").alias("place"),
        "kind", "call_id", "json",
        F.coalesce("problem", F.when(F.col("stuck"), "needs a call that can't come first"), F.when(F.col("unanswered"), "no result"),
                   F.when(repeated, F.when(F.col("kind") == "call", "repeated id").otherwise("repeated id or no call"))).alias("problem"))
