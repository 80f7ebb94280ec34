"""Linking of tool calls with their results in chat transcripts.

Calls and results are joined on the call's identifier.  A call may name the
calls whose results it uses; calls are ordered so that each comes after all
that it uses.  Arguments are validated against the tools' JSON schemas, and each linked
pair is written as canonical JSON: sorted keys, no spaces, plain UTF-8.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orchard.llm.store import stored

_TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "number": (int, float), "integer": int,
}


def canonical_json(value: Any) -> str:
    """Equal values give equal text: keys sorted, no spaces, whole numbers without a fraction."""

    def plain(x: Any) -> Any:
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        return int(x) if isinstance(x, float) and x.is_integer() and abs(x) < 2**53 else x

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _is(value: Any, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    if kind == "integer" and isinstance(value, float):
        return value.is_integer()
    return isinstance(value, _TYPES[kind])


def schema_errors(value: Any, schema: dict, path: str = "$") -> list[str]:
    """What in ``value`` breaks the schema, in document order.

    Knows type, enum, const, required, properties, additionalProperties, items, minItems, maxItems, minLength,
    maxLength, pattern, minimum and maximum.
    """
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, k) for k in kinds):
        return [f"{path}: not of type {' or '.join(kinds)}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{path}: not one of the allowed values")
    if "const" in schema and value != schema["const"]:
        errors.append(f"{path}: not the fixed value")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for key in sorted(value):
            rule = known.get(key, schema.get("additionalProperties", True))
            if rule is False:
                errors.append(f"{path}.{key}: not allowed")
            elif isinstance(rule, dict):
                errors += schema_errors(value[key], rule, f"{path}.{key}")
    size = len(value) if isinstance(value, (list, str)) else 0
    least, most = ("minItems", "maxItems") if isinstance(value, list) else ("minLength", "maxLength")
    if isinstance(value, (list, str)) and not schema.get(least, 0) <= size <= schema.get(most, size):
        errors.append(f"{path}: length {size} out of range")
    if isinstance(value, list) and "items" in schema:
        errors += [e for i, v in enumerate(value) for e in schema_errors(v, schema["items"], f"{path}[{i}]")]
    if isinstance(value, str) and "pattern" in schema and not re.search(schema["pattern"], value):
        errors.append(f"{path}: doesn't match the pattern")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if not schema.get("minimum", value) <= value <= schema.get("maximum", value):
            errors.append(f"{path}: out of range")
    return errors


def _chain_ends(state: DataFrame) -> DataFrame:
    """Follow every chain of calls that use one call each to its end.

    Takes and returns ``call_id, back, steps, ended``.  Each round doubles the distance looked back, so a chain of n
    calls takes log2(n) joins.  Chains that run into a circle never end.
    """
    state, reach, total = stored(state, "call-chains"), 1, state.count()
    while reach < 2 * total and not state.where("not ended").isEmpty():
        behind = state.select(F.col("call_id").alias("back"), F.col("back").alias("further"), F.col("steps").alias("more"), F.col("ended").alias("there"))
        further = state.where("not ended").join(behind, "back").select(
            "call_id", F.col("further").alias("back"), (F.col("steps") + F.col("more")).alias("steps"), F.col("there").alias("ended")
        )
        state = stored(further.union(state.where("ended")), "call-chains")
        reach *= 2
    return state


def _join_levels(uses: DataFrame) -> DataFrame:
    """``call_id, level`` of the calls that use several, from ``call_id, back, level``.

    A row says that the call comes ``level`` steps behind the call ``back``, which uses several too, or behind a start if
    that is null.  Each round settles the calls that wait for no other.
    """
    found = []
    while True:
        uses = stored(uses, "call-uses")
        ready = uses.groupBy("call_id").agg(F.max("level").alias("level"), F.count("back").alias("waits")).where("waits = 0")
        ready = stored(ready.select("call_id", "level"), "call-levels")
        found.append(ready)
        if ready.isEmpty():
            return reduce(DataFrame.union, found)
        behind = ready.select(F.col("call_id").alias("back"), F.col("level").alias("more"))
        # Uses that wait for no call skip the join: their null keys would meet in one task.
        waiting = uses.where("back is not null").join(behind, "back", "left").select(
            "call_id", F.when(F.col("more").isNull(), F.col("back")).alias("back"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")
        )
        uses = waiting.union(uses.where("back is null").join(ready.select("call_id"), "call_id", "left_anti"))


def call_levels(calls: DataFrame) -> DataFrame:
    """Order calls by what they use: ``call_id`` and ``level``, one more than the highest level among the calls it uses.

    Takes distinct ``call_id`` and ``uses``, an array of ids.  Null, repeated and unknown ids in it don't count, and a call
    that uses none has level 0.  Calls on or behind a circle are left out.  Chains of calls that use one call each are
    cut short first.  What is left takes one round for each call that uses several along the longest path, and no
    conversation is gathered into one task.
    """
    known = calls.select(F.col("call_id").alias("back"))
    uses = stored(calls.select("call_id", F.explode(F.array_distinct("uses")).alias("back")).join(known, "back").select("call_id", "back"), "call-uses")
    counted = uses.groupBy("call_id").agg(F.count("back").alias("many"), F.min("back").alias("back"))
    one = F.coalesce(F.col("many") == 1, F.lit(False))
    chains = _chain_ends(calls.select("call_id").join(counted, "call_id", "left").select(
        "call_id", F.when(one, F.col("back")).when(F.col("many") > 1, F.col("call_id")).alias("back"), one.cast("long").alias("steps"), (~one).alias("ended")
    ))
    several = counted.where("many > 1").select("call_id")
    behind = chains.select(F.col("call_id").alias("used"), "back", (F.col("steps") + 1).alias("level"))
    joined = _join_levels(uses.join(several, "call_id").withColumnRenamed("back", "used").join(behind, "used").select("call_id", "back", "level"))
    later = chains.where("ended and back is not null").join(joined.withColumnRenamed("call_id", "back"), "back")
    first = chains.where("ended and back is null").select("call_id", F.col("steps").alias("level"))
    return first.union(later.select("call_id", F.col("steps") + F.col("level")))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Join calls with their results, order and validate them, and write each pair as canonical JSON.

    ``calls`` has ``conversation_id``, ``turn``, ``call_id``, ``tool``, ``arguments`` (JSON text) and ``uses``, the id of a call or
    an array of them; ``results`` has ``call_id``, ``turn`` and ``content``.  Other columns are ignored.  ``schemas`` maps tools to the JSON schemas of their
    arguments.  Returns one row per call or result without a call:

    * ``status``: linked, unanswered (a call without result) or orphaned (a result without call);
    * ``level``: sorting a conversation by level, turn and call_id puts each call after those it uses; null on and behind circles;
    * ``errors``: what is wrong with the arguments; a tool without a schema is an error, as are null and broken arguments;
    * ``message``: the pair as canonical JSON.

    Of rows that repeat a call_id the first by turn counts; rows with a null call_id are left out.
    """
    first = lambda df, columns: (
        df.where("call_id is not null").groupBy("call_id").agg(F.min(F.struct("turn", *columns)).alias("row")).select("call_id", "row.*")
    )
    asked = first(calls, ["conversation_id", "tool", "arguments", "uses"])
    given = first(results, ["content"]).select("call_id", F.col("turn").alias("result_turn"), "content", F.lit(True).alias("answered"))
    several = isinstance(calls.schema["uses"].dataType, ArrayType)
    levels = call_levels(asked.select("call_id", (F.col("uses") if several else F.array("uses")).alias("uses")))
    linked = (
        asked.withColumn("asked", F.lit(True)).join(levels, "call_id", "left").join(given, "call_id", "full")
        .withColumn("status", F.when(F.col("asked").isNull(), "orphaned").when(F.col("answered").isNull(), "unanswered").otherwise("linked"))
        .select("conversation_id", "level", "turn", "call_id", "tool", "uses", "result_turn", "status", "arguments", "content")
    )

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors, messages = [], []
            for row in batch.select(["call_id", "tool", "arguments", "content", "status"]).to_pylist():
                wrong, arguments = [], None
                if row["status"] != "orphaned":
                    try:
                        arguments = json.loads(row["arguments"] or "", parse_constant=lambda x: None)
                        rule = schemas.get(row["tool"])
                        wrong = ["$: unknown tool"] if rule is None else schema_errors(arguments, rule)
                    except (ValueError, RecursionError):
                        wrong = ["$: not JSON"]
                call = None if row["status"] == "orphaned" else {"name": row["tool"], "arguments": arguments}
                errors.append(wrong)
                messages.append(canonical_json({"id": row["call_id"], "call": call, "result": row["content"]}))
            rest = [batch.column(i) for i, c in enumerate(batch.schema.names) if c not in ("arguments", "content")]
            names = [c for c in batch.schema.names if c not in ("arguments", "content")]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(errors, pa.list_(pa.string())), pa.array(messages, pa.string())], names=[*names, "errors", "message"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in linked.schema if f.name not in ("arguments", "content"))
    return linked.mapInArrow(check, f"{kinds}, errors array<string>, message string")
